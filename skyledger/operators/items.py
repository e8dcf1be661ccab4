"""Rendering results as items of the keyed tables, and combining item sets."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import shortest_decimal_text
from skyledger.operators.rankings import rankings_from_state
from skyledger.schema import ITINERARY_TABLE, ORIGIN_CARRIER_TABLE, ORIGIN_DEST_TABLE, ROUTE_CARRIER_TABLE

NONE_TEXT = "None"
ITEM_SCHEMA = "table_name string, item_key string, value string"


def key_text(*parts: str) -> Column:
    """Key parts joined by '-', a null part written 'None'."""
    return F.concat_ws("-", *[F.coalesce(F.col(p), F.lit(NONE_TEXT)) for p in parts])


def _one_per_key(items: DataFrame, order: list[Column]) -> DataFrame:
    w = Window.partitionBy("table_name", "item_key").orderBy(*order)
    return items.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def ranking_items(ranking: DataFrame, table: str, key_parts: list[str]) -> DataFrame:
    """Items of a ranking table: the key parts joined by '-', the mean as text.

    When two rows render the same key, the smaller rank wins, then the
    smaller first key part.
    """
    items = ranking.select(
        F.lit(table).alias("table_name"),
        key_text(*key_parts).alias("item_key"),
        shortest_decimal_text(F.col("avg_delay"), NONE_TEXT).alias("value"),
        "rank", F.col(key_parts[0]).alias("_first"),
    )
    return _one_per_key(items, [F.col("rank"), F.col("_first").asc_nulls_first()]) \
        .select("table_name", "item_key", "value")


def origin_carrier_items(ranking: DataFrame) -> DataFrame:
    return ranking_items(ranking, ORIGIN_CARRIER_TABLE, ["origin", "carrier"])


def origin_dest_items(ranking: DataFrame) -> DataFrame:
    return ranking_items(ranking, ORIGIN_DEST_TABLE, ["origin", "dest"])


def route_carrier_items(ranking: DataFrame) -> DataFrame:
    return ranking_items(ranking, ROUTE_CARRIER_TABLE, ["origin", "dest", "carrier"])


def ranking_item_sets(state: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """Items of the three ranking tables by table name, all from one route-carrier aggregate."""
    ranked = rankings_from_state(state, k)
    return {
        ORIGIN_CARRIER_TABLE: origin_carrier_items(ranked["origin_carrier"]),
        ORIGIN_DEST_TABLE: origin_dest_items(ranked["origin_dest"]),
        ROUTE_CARRIER_TABLE: route_carrier_items(ranked["route_carrier"]),
    }


def all_ranking_items(state: DataFrame, k: int = 10) -> DataFrame:
    """Items of the three ranking tables in one table."""
    return reduce(DataFrame.unionByName, ranking_item_sets(state, k).values())


def itinerary_items(itineraries: DataFrame, table: str = ITINERARY_TABLE) -> DataFrame:
    """Items of the itinerary table.

    Key: both airports of leg 1, leg 2's destination and both departures,
    joined by '-'.  Value: the two leg delays as text joined by ','.  Rows
    sharing a key are tied legs with equal delays, so one row per key is kept.
    """
    items = itineraries.select(
        F.lit(table).alias("table_name"),
        F.concat_ws("-", "origin_1", "dest_1", "dest_2", "sched_depart_1", "sched_depart_2").alias("item_key"),
        F.concat_ws(",", shortest_decimal_text(F.col("arr_delay_1")),
                    shortest_decimal_text(F.col("arr_delay_2"))).alias("value"),
    )
    return items.groupBy("table_name", "item_key").agg(F.min("value").alias("value"))


def existing_items(keyed: DataFrame, tables=None) -> DataFrame:
    """Distinct stored items (copies of a key are identical rows)."""
    if tables is not None:
        keyed = keyed.where(F.col("table_name").isin(list(tables)))
    return keyed.select("table_name", "item_key", "value", "written_at") \
        .dropDuplicates(["table_name", "item_key"])


def upsert(existing: DataFrame, new: DataFrame, keys=("table_name", "item_key")) -> DataFrame:
    """Put new items over existing ones by key: the new value wins, nothing is deleted.

    Returns every key of either side with ``source`` 'new' or 'kept'.
    """
    keys = list(keys)
    old = existing.select(*keys, F.col("value").alias("_old"))
    fresh = new.select(*keys, F.col("value").alias("_new"), F.lit(True).alias("_is_new"))
    joined = old.join(fresh, keys, "full_outer")
    return joined.select(
        *keys,
        F.when(F.col("_is_new"), F.col("_new")).otherwise(F.col("_old")).alias("value"),
        F.when(F.col("_is_new"), F.lit("new")).otherwise(F.lit("kept")).alias("source"),
    )


def stale_items(existing: DataFrame, current: DataFrame, tables) -> DataFrame:
    """Stored items of the given tables whose key the current items no longer hold."""
    old = existing.where(F.col("table_name").isin(list(tables)))
    return old.join(current.select("table_name", "item_key"), ["table_name", "item_key"], "left_anti") \
        .select("table_name", "item_key", "value", "written_at")
