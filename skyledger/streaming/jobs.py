"""The streaming jobs as runnable entry points.

Each job reads one stored table of a tables folder as a stream, whether the
table is one file or a folder of files, drains the backlog with an
available-now trigger, and returns what it wrote as a batch DataFrame.  Its
checkpoint and results go to ``state_dir``, where a later call resumes, or to
fresh folders under the session's checkpoint folder.  Against live
sources the same ``run_*`` functions take a Kafka or Kinesis stream and a
processing-time trigger instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.items import existing_items
from skyledger.operators.itineraries import ITINERARY_COLUMNS
from skyledger.schema import (ORIGIN_CARRIER_TABLE, ORIGIN_DEST_TABLE, RANKING_TABLES, ROUTE_CARRIER_TABLE,
                              TYPED_FLIGHT_COLUMNS, WATCHED_ORIGINS, WATCHED_ROUTES, WATCHED_TRIPS)
from skyledger.sinks.external import FolderStore, put_partitions
from skyledger.sources.streams import read_shard_streams, read_topic_stream
from skyledger.sources.tables import read_table
from skyledger.storage import fresh_dir, path_exists
from skyledger.streaming import itineraries as SI
from skyledger.streaming import rankings as SR
from skyledger.streaming import stores as SS
from skyledger.streaming import tokens as ST

#: Folders between a tables folder and a shard's own table, at most.
SHARD_DEPTH = 8


def topic_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The stored topic table as a stream; Spark streams a single file only if a pattern names it."""
    opts = {"basePath": tables_dir}
    if max_files:
        opts["maxFilesPerTrigger"] = str(max_files)
    return read_topic_stream(spark, f"{tables_dir.rstrip('/')}/{{flight_messages.parquet}}", options=opts)


def shard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of all shards as one stream, so that records of new shards are read too.

    A shard may have its own table, up to ``SHARD_DEPTH`` folders below ``tables_dir``.
    """
    places = ",".join("[^_.]*/" * depth + "shard_records.parquet" for depth in range(SHARD_DEPTH + 1))
    return read_shard_streams(spark, [f"{tables_dir.rstrip('/')}/{{{places}}}"], options={"recursiveFileLookup": "true"})


def _dir(spark: SparkSession, state_dir: str | None, name: str) -> str:
    """A job's folder under ``state_dir``, where a restart finds it, or a new one."""
    return f"{state_dir.rstrip('/')}/{name}" if state_dir else fresh_dir(spark, name)


def _ranking_job(spark, tables_dir, state_dir, table, name, **kw) -> DataFrame:
    store = SR.run_ranking_items(spark, topic_stream(spark, tables_dir), table, _dir(spark, state_dir, f"{name}-store"),
                                 _dir(spark, state_dir, f"{name}-checkpoint"), **kw)
    return store.read()


def stream_sync_ranking_store(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ranking items that an external store held before the run or holds after it, each stored or deleted.

    The store starts with the stored items of all tables.
    """
    folder = _dir(spark, state_dir, "external-store")
    store, stored = FolderStore(folder), read_table(spark, tables_dir, "keyed_items")
    if not path_exists(spark, folder):
        put_partitions(existing_items(stored).select("table_name", "item_key", "value"), lambda: FolderStore(folder), batch_size=1000)
    held = existing_items(stored, RANKING_TABLES).select("table_name", "item_key", "value")
    SR.run_store_sync(spark, topic_stream(spark, tables_dir), lambda: FolderStore(folder), held,
                      _dir(spark, state_dir, "sync-sent"), _dir(spark, state_dir, "sync-checkpoint"))
    keys = ["table_name", "item_key"]
    now = store.read(spark).where(F.col("table_name").isin(RANKING_TABLES)).withColumn("status", F.lit("stored"))
    return held.select(*keys).join(now, keys, "full_outer").select(*keys, F.coalesce("status", F.lit("deleted")).alias("status"), "value")


def stream_route_carrier_ranking(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The live job: top ten carriers of the four watched routes, published to q2.3.0."""
    return _ranking_job(spark, tables_dir, state_dir, ROUTE_CARRIER_TABLE, "route-carrier", routes=WATCHED_ROUTES)


def stream_all_route_rankings(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Top ten carriers of every directed route, published to q2.3.0."""
    return _ranking_job(spark, tables_dir, state_dir, ROUTE_CARRIER_TABLE, "all-routes")


def stream_origin_carrier_ranking(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Top ten carriers by departure delay of the five watched origins, to q2.1.0."""
    return _ranking_job(spark, tables_dir, state_dir, ORIGIN_CARRIER_TABLE, "origin-carrier", origins=WATCHED_ORIGINS)


def stream_origin_dest_ranking(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Top ten destinations by departure delay of the five watched origins, to q2.2.0."""
    return _ranking_job(spark, tables_dir, state_dir, ORIGIN_DEST_TABLE, "origin-dest", origins=WATCHED_ORIGINS)


def stream_weekday_ranking(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Whole weekday ranking by mean arrival delay, re-emitted on every trigger."""
    return SR.run_whole_ranking(spark, topic_stream(spark, tables_dir), "weekday", _dir(spark, state_dir, "weekday-out"),
                                _dir(spark, state_dir, "weekday-checkpoint"))


def stream_carrier_ranking(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The eleven carriers with the lowest mean arrival delay, re-emitted on every trigger."""
    return SR.run_whole_ranking(spark, topic_stream(spark, tables_dir), "carrier", _dir(spark, state_dir, "carrier-out"),
                                _dir(spark, state_dir, "carrier-checkpoint"))


def stream_best_itineraries(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Best itineraries of the four requested trips over all flights seen, to q3.2."""
    store = SI.run_requested_items(spark, topic_stream(spark, tables_dir), WATCHED_TRIPS,
                                   _dir(spark, state_dir, "itinerary-store"), _dir(spark, state_dir, "itinerary-work"),
                                   _dir(spark, state_dir, "itinerary-checkpoint"))
    return store.read()


def stream_requested_itineraries(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Best itineraries of every requested trip key over all flights seen."""
    trips = SI.run_requested_itineraries(spark, topic_stream(spark, tables_dir), read_table(spark, tables_dir, "trip_requests"),
                                         _dir(spark, state_dir, "requested-out"), _dir(spark, state_dir, "requested-work"),
                                         _dir(spark, state_dir, "requested-checkpoint"))
    return trips.read().select(*ITINERARY_COLUMNS)


def stream_store_flights(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Typed flight table of accepted topic messages, written by flight year."""
    folder = _dir(spark, state_dir, "flights")
    SS.run_store_flights(spark, topic_stream(spark, tables_dir), folder, _dir(spark, state_dir, "store-flights-checkpoint"))
    return SS.read_flights(spark, folder).select("partition", "offset", *TYPED_FLIGHT_COLUMNS)


def stream_token_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per token, the count of its latest two-second window, kept in stream-items."""
    store = ST.run_token_items(spark, shard_stream(spark, tables_dir), _dir(spark, state_dir, "token-store"),
                               _dir(spark, state_dir, "token-checkpoint"))
    return store.read()


def stream_window_token_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every two-second window's token counts, keyed by window and token."""
    return ST.run_window_counts(spark, shard_stream(spark, tables_dir), _dir(spark, state_dir, "window-counts"),
                                _dir(spark, state_dir, "window-checkpoint")).read()


def stream_token_counts_watermarked(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Token counts of closed two-second windows, with a ten-second watermark."""
    out = _dir(spark, state_dir, "watermarked-counts")
    ST.run_watermarked_counts(spark, shard_stream(spark, tables_dir), out, _dir(spark, state_dir, "watermark-checkpoint"))
    return spark.read.parquet(out).select("window_start", "window_end", "token", "count")


def stream_payload_archive(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each payload archived under its 32-bit string hash in stream-items."""
    store = ST.run_payload_archive(spark, shard_stream(spark, tables_dir), _dir(spark, state_dir, "archive-store"),
                                   _dir(spark, state_dir, "archive-checkpoint"))
    return store.read()
