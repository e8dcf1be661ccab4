"""Two-leg itinerary jobs over the typed flights of the topic."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import itineraries as I
from skyledger.operators.items import itinerary_items as render_itinerary_items
from skyledger.plans.inputs import flights_from_topic
from skyledger.sources.tables import read_table


def first_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights of 2008 leaving from 00:00 to 12:00 inclusive."""
    return I.first_legs(flights_from_topic(spark, tables_dir))


def second_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights of 2008 leaving at 12:00 or later."""
    return I.second_legs(flights_from_topic(spark, tables_dir))


def min_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum arrival delay per half-day, route and day."""
    return I.min_delay(I.halves(flights_from_topic(spark, tables_dir)))


def best_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flights tying for the lowest arrival delay per half-day, route and day."""
    best = I.best_legs(I.halves(flights_from_topic(spark, tables_dir)))
    return best.select("half", *I.LEG_COLUMNS)


def connect_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best first legs paired with best second legs two days later from their destination."""
    return I.connect_legs(I.best_legs(I.halves(flights_from_topic(spark, tables_dir))))


def best_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best X -> Y -> Z trips of 2008 with report columns and trip key."""
    return I.best_itineraries(flights_from_topic(spark, tables_dir))


def requested_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best itineraries of the trips users requested, matched exactly on the trip key.

    Only the legs a requested key can use are ranked and connected.
    """
    return I.itineraries_for_requests(flights_from_topic(spark, tables_dir),
                                      read_table(spark, tables_dir, "trip_requests"))


def answer_trip_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip request with its number of best itineraries and lowest total delay, or why there is none."""
    return I.answer_requests(requested_itineraries(spark, tables_dir), read_table(spark, tables_dir, "trip_requests"))


def find_trip(spark: SparkSession, tables_dir: str, x: str = "BOS", y: str = "ATL", z: str = "LAX",
              day: dt.date = dt.date(2008, 4, 3)) -> DataFrame:
    """Best itineraries of one trip; only that trip's legs are ranked."""
    return I.find_trip(flights_from_topic(spark, tables_dir), x, y, z, day)


def itinerary_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested itineraries as items of the keyed table q3.2."""
    return render_itinerary_items(requested_itineraries(spark, tables_dir))


# DuckDB statement of best_itineraries over a view typed_flights of typed
# flight rows, written as minimum plus join-back rather than a window.
BEST_ITINERARIES_SQL = """
WITH legs AS (
  SELECT 'first' AS half, * FROM typed_flights
  WHERE flight_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31' AND sched_dep IS NOT NULL
    AND hour(sched_dep) * 60 + minute(sched_dep) <= 720
  UNION ALL
  SELECT 'second' AS half, * FROM typed_flights
  WHERE flight_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31' AND sched_dep IS NOT NULL
    AND hour(sched_dep) * 60 + minute(sched_dep) >= 720),
m AS (SELECT half, origin, dest, flight_date, min(arr_delay) AS d FROM legs GROUP BY ALL),
best AS (SELECT l.* FROM legs l JOIN m ON l.half = m.half AND l.origin = m.origin AND l.dest = m.dest
         AND l.flight_date = m.flight_date AND l.arr_delay = m.d)
SELECT a.origin || '-' || a.dest || '-' || b.dest || '-' || strftime(a.flight_date, '%d-%m-%Y') AS trip_key,
       a.partition AS partition_1, a."offset" AS offset_1, a.origin AS origin_1, a.dest AS dest_1,
       a.carrier || ' ' || a.flight_num AS flight_1, strftime(a.sched_dep, '%H:%M %d/%m/%Y') AS sched_depart_1,
       a.arr_delay AS arr_delay_1,
       b.partition AS partition_2, b."offset" AS offset_2, b.origin AS origin_2, b.dest AS dest_2,
       b.carrier || ' ' || b.flight_num AS flight_2, strftime(b.sched_dep, '%H:%M %d/%m/%Y') AS sched_depart_2,
       b.arr_delay AS arr_delay_2, a.arr_delay + b.arr_delay AS total_arr_delay
FROM best a JOIN best b ON a.half = 'first' AND b.half = 'second' AND a.dest = b.origin
  AND b.flight_date = a.flight_date + INTERVAL 2 DAY
"""
