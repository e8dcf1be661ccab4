"""Mean-delay ranking jobs over the typed flights of the topic."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import rankings as R
from skyledger.plans.inputs import flights_from_csv, flights_from_topic
from skyledger.schema import WATCHED_ORIGINS, WATCHED_ROUTES
from skyledger.sources.csv_lines import csv_rejects
from skyledger.sources.tables import read_table
from skyledger.storage import fresh_dir


def weekday_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weekday value ranked by mean arrival delay, lowest first, no limit."""
    return R.weekday_ranking(flights_from_topic(spark, tables_dir))


def carrier_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven carriers with the lowest mean arrival delay, null means first."""
    return R.carrier_ranking(flights_from_topic(spark, tables_dir), k=11)


def carrier_ranking_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven carriers with the lowest mean arrival delay among carriers with one."""
    return R.carrier_ranking(flights_from_topic(spark, tables_dir), k=11, drop_null=True)


def top_carriers_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every origin, the ten carriers with the lowest mean departure delay."""
    return R.top_carriers_by_origin(flights_from_topic(spark, tables_dir), k=10)


def top_dests_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every origin, the ten destinations with the lowest mean departure delay."""
    return R.top_dests_by_origin(flights_from_topic(spark, tables_dir), k=10)


def top_carriers_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every directed route, the ten carriers with the lowest mean arrival delay."""
    return R.top_carriers_by_route(flights_from_topic(spark, tables_dir), k=10)


def watched_route_rankings(spark: SparkSession, tables_dir: str, routes=tuple(WATCHED_ROUTES)) -> DataFrame:
    """Top ten carriers of the routes the live job watches; the filter reaches the scan side."""
    return R.top_carriers_by_route(flights_from_topic(spark, tables_dir), k=10, routes=routes)


def watched_origin_rankings(spark: SparkSession, tables_dir: str, origins=tuple(WATCHED_ORIGINS)) -> DataFrame:
    """Top ten carriers and destinations by departure delay for the watched origins."""
    return R.watched_origin_rankings(flights_from_topic(spark, tables_dir), origins, k=10)


def mean_delay_by_route_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full mean departure and arrival delay per route and carrier, no limit."""
    return R.mean_delay_by_route_carrier(flights_from_topic(spark, tables_dir))


def delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, missing arrivals and arrival delays by month and carrier, with all subtotals."""
    return R.delay_report(flights_from_topic(spark, tables_dir))


def airport_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All airports by the number of flights leaving from and arriving at each."""
    return R.airport_traffic(flights_from_topic(spark, tables_dir))


def rankings_from_csv(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Carriers per route by mean arrival delay, straight from the accepted CSV lines.

    The other lines go to the quarantine folder with their reason.
    """
    rejects = csv_rejects(read_table(spark, tables_dir, "flight_csv_lines"))
    rejects.write.mode("append").parquet(quarantine_dir or fresh_dir(spark, "flight-csv-quarantine"))
    return R.top_carriers_by_route(flights_from_csv(spark, tables_dir), k=10)


_DECIMAL_RE = r"[ \t\n\r\f\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\v]*"

# DuckDB statement of rankings_from_csv over the view flight_csv_lines.
RANKINGS_FROM_CSV_SQL = f"""
WITH s AS (
  SELECT line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM flight_csv_lines), p AS (
  SELECT body, string_split(body, ',') AS p FROM s), ok AS (
  SELECT p[3] AS carrier, p[5] AS origin, p[6] AS dest,
         CASE WHEN regexp_full_match(p[12], '{_DECIMAL_RE}') THEN TRY_CAST(trim(p[12]) AS DOUBLE) END AS arr_delay
  FROM p
  WHERE NOT regexp_full_match(body, '[ \\t\\n\\r\\f\\v]*') AND p[1] <> 'DayOfWeek' AND len(p) = 12), a AS (
  SELECT origin, dest, carrier, avg(arr_delay) AS avg_delay FROM ok GROUP BY ALL), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY origin, dest
                                    ORDER BY avg_delay ASC NULLS FIRST, carrier ASC NULLS FIRST) AS INTEGER) AS rank
  FROM a)
SELECT origin, dest, carrier, avg_delay, rank FROM r WHERE rank <= 10
"""


def _ranking_sql(keys: list[str], measure: str, group: list[str], tie: str, k: int | None,
                 where: str = "TRUE") -> str:
    part = f"PARTITION BY {', '.join(group)}" if group else ""
    limit = f"WHERE rank <= {k}" if k is not None else ""
    return f"""
WITH a AS (SELECT {', '.join(keys)}, avg({measure}) AS avg_delay FROM typed_flights WHERE {where} GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER ({part} ORDER BY avg_delay ASC NULLS FIRST, {tie} ASC NULLS FIRST)
                     AS INTEGER) AS rank FROM a)
SELECT {', '.join(keys)}, avg_delay, rank FROM r {limit}
"""


# DuckDB statements of the rankings over a view typed_flights of typed flight rows.
WEEKDAY_RANKING_SQL = _ranking_sql(["day_of_week"], "arr_delay", [], "day_of_week", None)
CARRIER_RANKING_SQL = _ranking_sql(["carrier"], "arr_delay", [], "carrier", 11)
TOP_CARRIERS_BY_ORIGIN_SQL = _ranking_sql(["origin", "carrier"], "dep_delay", ["origin"], "carrier", 10)
TOP_DESTS_BY_ORIGIN_SQL = _ranking_sql(["origin", "dest"], "dep_delay", ["origin"], "dest", 10)
TOP_CARRIERS_BY_ROUTE_SQL = _ranking_sql(["origin", "dest", "carrier"], "arr_delay", ["origin", "dest"], "carrier", 10)
MEAN_DELAY_BY_ROUTE_CARRIER_SQL = """
SELECT origin, dest, carrier, count(*) AS flights, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM typed_flights GROUP BY ALL
"""
