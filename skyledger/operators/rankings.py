"""Mean-delay aggregates and top-k rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.sequence import number_rows


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures and arrivals of every airport code, busiest first; ties by code."""
    ends = F.array(F.struct(F.col("origin").alias("airport"), F.lit(1).alias("out"), F.lit(0).alias("in")),
                   F.struct(F.col("dest").alias("airport"), F.lit(0).alias("out"), F.lit(1).alias("in")))
    counts = flights.select(F.inline(ends)).where(F.col("airport").isNotNull()).groupBy("airport").agg(
        F.sum("out").alias("departures"), F.sum("in").alias("arrivals"))
    counts = counts.withColumn("flights", F.col("departures") + F.col("arrivals"))
    return number_rows(counts, [F.desc("flights"), "airport"], "rank").withColumn("rank", F.col("rank").cast("int"))


def delay_report(flights: DataFrame) -> DataFrame:
    """Arrival delays by month and carrier, with the subtotals of both and the total.

    ``level`` names the columns that a row is for; the others are null, as are months
    and carriers that flights lack.  Median and 90th percentile are values that occur:
    the smallest that so large a share of the delays doesn't exceed.  Spark counts
    equal delays before it shuffles them, so a total costs each task one entry a value.
    """

    def percentile(share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY arr_delay)")

    months = flights.select(F.trunc("flight_date", "month").alias("month"), "carrier", "arr_delay")
    found = months.cube("month", "carrier").agg(
        F.grouping_id().alias("summed"), F.count("*").alias("flights"), F.count_if(F.col("arr_delay").isNull()).alias("no_arrival"),
        F.avg("arr_delay").alias("avg_delay"), percentile(0.5).alias("median_delay"), percentile(0.9).alias("p90_delay"))
    level = F.element_at(F.array(*map(F.lit, ("month_carrier", "month", "carrier", "all"))), (F.col("summed") + 1).cast("int"))
    return found.select(level.alias("level"), "month", "carrier", "flights", "no_arrival", "avg_delay", "median_delay", "p90_delay")


def mean_delay(flights: DataFrame, keys: list[str], measure: str, name: str = "avg_delay") -> DataFrame:
    """Mean of the non-null ``measure`` per group; null for a group with none.

    Keys are taken exactly as given and a null key is one group.  The
    aggregate is partial on the map side, so a hot key costs one row per task.
    """
    return flights.groupBy(*keys).agg(F.avg(measure).alias(name))


def ranking_order(value: str, tie_keys: list[str]) -> list[Column]:
    """Ascending on the value with nulls first, then on the keys with nulls first."""
    return [F.col(value).asc_nulls_first()] + [F.col(k).asc_nulls_first() for k in tie_keys]


def rank_within(agg: DataFrame, group: list[str], tie_keys: list[str], k: int | None,
                value: str = "avg_delay") -> DataFrame:
    """Number rows 1, 2, 3... within each group and keep the first ``k``.

    Ties on the value are broken by the tie keys, so the order is total.  With
    no group the rows are one ranking: a top-k keeps it to k rows on the map
    side before the final sort (k rows are then numbered together); without
    k it is a distributed sort numbered by ``number_rows``.
    """
    order = ranking_order(value, tie_keys)
    if group:
        w = Window.partitionBy(*group).orderBy(*order)
        ranked = agg.withColumn("rank", F.row_number().over(w))
        return ranked.where(F.col("rank") <= k) if k is not None else ranked
    if k is None:
        return number_rows(agg, order, "rank").withColumn("rank", F.col("rank").cast("int"))
    top = agg.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def weekday_ranking(flights: DataFrame) -> DataFrame:
    """Every weekday value ranked by mean arrival delay, lowest first."""
    agg = mean_delay(flights, ["day_of_week"], "arr_delay")
    return rank_within(agg, [], ["day_of_week"], None).select("day_of_week", "avg_delay", "rank")


def carrier_ranking(flights: DataFrame, k: int = 11, drop_null: bool = False) -> DataFrame:
    """The k carriers with the lowest mean arrival delay; null means first."""
    agg = mean_delay(flights, ["carrier"], "arr_delay")
    if drop_null:
        agg = agg.where(F.col("avg_delay").isNotNull())
    return rank_within(agg, [], ["carrier"], k).select("carrier", "avg_delay", "rank")


def top_carriers_by_origin(flights: DataFrame, k: int = 10, origins=None) -> DataFrame:
    """Per origin, the k carriers with the lowest mean departure delay."""
    if origins is not None:
        flights = flights.where(F.col("origin").isin(list(origins)))
    agg = mean_delay(flights, ["origin", "carrier"], "dep_delay")
    return rank_within(agg, ["origin"], ["carrier"], k).select("origin", "carrier", "avg_delay", "rank")


def top_dests_by_origin(flights: DataFrame, k: int = 10, origins=None) -> DataFrame:
    """Per origin, the k destinations with the lowest mean departure delay."""
    if origins is not None:
        flights = flights.where(F.col("origin").isin(list(origins)))
    agg = mean_delay(flights, ["origin", "dest"], "dep_delay")
    return rank_within(agg, ["origin"], ["dest"], k).select("origin", "dest", "avg_delay", "rank")


def route_filter(routes) -> Column:
    """Exact match on any of the (origin, dest) pairs."""
    cond = F.lit(False)
    for o, d in routes:
        cond = cond | ((F.col("origin") == F.lit(o)) & (F.col("dest") == F.lit(d)))
    return cond


def top_carriers_by_route(flights: DataFrame, k: int = 10, routes=None) -> DataFrame:
    """Per directed route, the k carriers with the lowest mean arrival delay."""
    if routes is not None:
        flights = flights.where(route_filter(routes))
    agg = mean_delay(flights, ["origin", "dest", "carrier"], "arr_delay")
    return rank_within(agg, ["origin", "dest"], ["carrier"], k) \
        .select("origin", "dest", "carrier", "avg_delay", "rank")


def mean_delay_by_route_carrier(flights: DataFrame) -> DataFrame:
    """Flight count and mean departure and arrival delay for every route and carrier."""
    return flights.groupBy("origin", "dest", "carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        F.avg("arr_delay").alias("avg_arr_delay"),
    )


def watched_origin_rankings(flights: DataFrame, origins, k: int = 10) -> DataFrame:
    """Top carriers and top destinations for a few origins, in one long table."""
    watched = flights.where(F.col("origin").isin(list(origins)))
    carriers = top_carriers_by_origin(watched, k).select(
        F.lit("carrier").alias("kind"), "origin", F.col("carrier").alias("other"), "avg_delay", "rank")
    dests = top_dests_by_origin(watched, k).select(
        F.lit("dest").alias("kind"), "origin", F.col("dest").alias("other"), "avg_delay", "rank")
    return carriers.unionByName(dests)


def route_carrier_state(flights: DataFrame) -> DataFrame:
    """Sums and counts of both delays per route and carrier.

    Every coarser mean is a weighted roll-up of these groups, so one pass over
    the flights serves all the rankings.
    """
    return flights.groupBy("origin", "dest", "carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("dep_delay").alias("dep_sum"), F.count("dep_delay").alias("dep_n"),
        F.sum("arr_delay").alias("arr_sum"), F.count("arr_delay").alias("arr_n"),
    )


def _mean(total: str, n: str) -> Column:
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


def rollup_mean(state: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Mean delay per ``keys`` from the route-carrier state (``measure`` 'dep' or 'arr')."""
    s, n = f"{measure}_sum", f"{measure}_n"
    agg = state.groupBy(*keys).agg(F.sum(s).alias(s), F.sum(n).alias(n))
    return agg.select(*keys, _mean(s, n).alias("avg_delay"))


def rankings_from_state(state: DataFrame, k: int = 10) -> dict:
    """The per-origin carrier, per-origin destination and per-route carrier rankings."""
    return {
        "origin_carrier": rank_within(rollup_mean(state, ["origin", "carrier"], "dep"), ["origin"], ["carrier"], k)
        .select("origin", "carrier", "avg_delay", "rank"),
        "origin_dest": rank_within(rollup_mean(state, ["origin", "dest"], "dep"), ["origin"], ["dest"], k)
        .select("origin", "dest", "avg_delay", "rank"),
        "route_carrier": rank_within(rollup_mean(state, ["origin", "dest", "carrier"], "arr"),
                                     ["origin", "dest"], ["carrier"], k)
        .select("origin", "dest", "carrier", "avg_delay", "rank"),
    }
