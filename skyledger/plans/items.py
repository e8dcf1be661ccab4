"""Keyed-table jobs: rendering rankings as items and refreshing the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import items as IT
from skyledger.operators import itineraries as I
from skyledger.operators import rankings as R
from skyledger.operators import tokens as TK
from skyledger.plans.inputs import flights_from_topic, shard_payloads
from skyledger.schema import RANKING_TABLES, STREAM_ITEMS_TABLE
from skyledger.sinks.snapshots import SnapshotTable, put_over
from skyledger.sources.tables import read_table
from skyledger.storage import fresh_dir


def origin_carrier_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-origin carrier ranking as items of q2.1.0."""
    return IT.origin_carrier_items(R.top_carriers_by_origin(flights_from_topic(spark, tables_dir)))


def origin_dest_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-origin destination ranking as items of q2.2.0."""
    return IT.origin_dest_items(R.top_dests_by_origin(flights_from_topic(spark, tables_dir)))


def route_carrier_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-route carrier ranking as items of q2.3.0."""
    return IT.route_carrier_items(R.top_carriers_by_route(flights_from_topic(spark, tables_dir)))


def ranking_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of all three ranking tables (q2.1.0, q2.2.0, q2.3.0) from one pass.

    The flights are decoded once and aggregated once per route and carrier;
    the per-origin means are rolled up from those sums and counts.
    """
    return IT.all_ranking_items(R.route_carrier_state(flights_from_topic(spark, tables_dir)))


def upsert_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route-carrier items put over the stored items: new values win, nothing deleted."""
    existing = IT.existing_items(read_table(spark, tables_dir, "keyed_items"))
    return IT.upsert(existing, route_carrier_items(spark, tables_dir))


def stale_ranking_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ranking items the current rankings no longer hold."""
    existing = IT.existing_items(read_table(spark, tables_dir, "keyed_items"), RANKING_TABLES)
    return IT.stale_items(existing, ranking_items(spark, tables_dir), RANKING_TABLES)


def new_stream_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and archived payloads as ``item_key, value``; the archive wins a shared id."""
    payloads = shard_payloads(spark, tables_dir)
    archive = TK.archive_payloads(payloads).select(F.col("id").alias("item_key"), F.col("payload").alias("value"))
    tokens = TK.token_items(TK.token_counts(TK.split_tokens(payloads))) \
        .select(F.col("id").alias("item_key"), F.col("payload").alias("value"))
    return archive.unionByName(tokens.join(archive.select("item_key"), "item_key", "left_anti"))


def publish_token_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream items after putting the latest token counts and archived payloads."""
    existing = IT.existing_items(read_table(spark, tables_dir, "keyed_items"), [STREAM_ITEMS_TABLE]) \
        .select("item_key", "value")
    return IT.upsert(existing, new_stream_items(spark, tables_dir), keys=("item_key",))


def publish_all_rankings(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Refresh all five keyed tables, kept as snapshots under ``store_root``, and return their contents.

    They start from the stored items.  The three ranking tables are replaced; q3.2 and
    stream-items get the new items put on top.  Running it again leaves the contents
    unchanged.  The rankings share one aggregate of all flights, which is stored first.
    Trips read the topic again, and rank only the legs that requests can use.
    """
    store = SnapshotTable(spark, store_root or fresh_dir(spark, "keyed-tables"), IT.ITEM_SCHEMA)
    held = store.read() if store.newest() else IT.existing_items(read_table(spark, tables_dir, "keyed_items")).drop("written_at")
    path = fresh_dir(spark, "route-carrier-delays")
    R.route_carrier_state(flights_from_topic(spark, tables_dir)).write.parquet(path)
    trips = I.itineraries_for_requests(flights_from_topic(spark, tables_dir), read_table(spark, tables_dir, "trip_requests"))
    streamed = new_stream_items(spark, tables_dir).withColumn("table_name", F.lit(STREAM_ITEMS_TABLE))
    kept = put_over(held.where(~F.col("table_name").isin(RANKING_TABLES)), IT.itinerary_items(trips).unionByName(streamed), ["table_name", "item_key"])
    store.write(kept.unionByName(IT.all_ranking_items(spark.read.parquet(path))))
    return store.read()
