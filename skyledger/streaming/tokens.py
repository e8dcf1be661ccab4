"""Streaming token counts and payload archive over the shard stream.

Windows are on the record's arrival time, so a replay gives the same counts.
Without a watermark no record is dropped for arriving late; the state keeps
every (window, token) count.  The watermarked variant bounds that state and
drops records older than the watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import java_string_hash
from skyledger.operators import tokens as TK
from skyledger.schema import STREAM_ITEMS_TABLE
from skyledger.sinks.snapshots import SnapshotTable, put_over
from skyledger.sources.shards import decode_shard_payloads
from skyledger.streaming.runner import drain, start


def token_stream(records: DataFrame) -> DataFrame:
    return TK.split_tokens(decode_shard_payloads(records))


def _keep(spark: SparkSession, changes: DataFrame, table: SnapshotTable, keys: list[str], checkpoint: str, trigger, timeout_s,
          newest: tuple[str, ...] = (), prepare=lambda batch: batch) -> SnapshotTable:
    """Put each micro-batch's updated rows over the table."""

    def publish(batch: DataFrame, epoch: int) -> None:
        table.write(put_over(table.read(epoch), prepare(batch), keys, newest), epoch)

    q = start(changes, checkpoint, output_mode="update", foreach_batch=publish, trigger=trigger)
    drain(q, timeout_s)
    return table


def run_token_items(spark: SparkSession, records: DataFrame, store_root: str, checkpoint: str,
                    window: str = "2 seconds", trigger: dict | None = None, timeout_s=None) -> SnapshotTable:
    """Keep, per token, the count of its latest window as an item of stream-items.

    Counts are updated in place per window (update mode).  A late update of an
    older window never overwrites a newer window's count.
    """
    table = SnapshotTable(spark, store_root, "table_name string, id string, payload string, window_start timestamp")
    return _keep(spark, TK.token_counts(token_stream(records), window), table, ["id"], checkpoint, trigger, timeout_s,
                 ("window_start",), lambda counts: TK.token_items(counts))


def run_window_counts(spark: SparkSession, records: DataFrame, out_root: str, checkpoint: str,
                      window: str = "2 seconds", trigger: dict | None = None, timeout_s=None) -> SnapshotTable:
    """Keep every window's token counts, keyed by window and token, updated in place."""
    table = SnapshotTable(spark, out_root, "window_start timestamp, window_end timestamp, token string, count bigint")
    return _keep(spark, TK.token_counts(token_stream(records), window), table, ["window_start", "token"], checkpoint, trigger, timeout_s)


def run_watermarked_counts(spark: SparkSession, records: DataFrame, out_root: str, checkpoint: str,
                           window: str = "2 seconds", delay: str = "10 seconds", trigger: dict | None = None,
                           timeout_s=None) -> None:
    """Token counts per window with a watermark: state is dropped once a window
    closes and records later than the watermark are ignored.  Each closed
    window is written once (append mode, file sink)."""
    tokens = token_stream(records).withWatermark("approximate_arrival", delay)
    counts = TK.token_counts(tokens, window)
    q = start(counts, checkpoint, output_mode="append", fmt="parquet", path=out_root, trigger=trigger)
    drain(q, timeout_s)


def run_payload_archive(spark: SparkSession, records: DataFrame, store_root: str, checkpoint: str,
                        trigger: dict | None = None, timeout_s=None) -> SnapshotTable:
    """Archive each payload under its 32-bit string hash in stream-items.

    The winner per id (latest arrival, then shard id, then sequence number) is
    kept as streaming state, so each update written is the current winner.
    """
    hashed = decode_shard_payloads(records).withColumn("id", java_string_hash(F.col("text")))
    order = F.struct("approximate_arrival", "shard_id", "sequence_number")
    winners = hashed.groupBy("id").agg(F.max_by("text", order).alias("payload"))
    table = SnapshotTable(spark, store_root, "table_name string, id string, payload string")
    named = winners.select(F.lit(STREAM_ITEMS_TABLE).alias("table_name"), F.col("id").cast("string").alias("id"), "payload")
    return _keep(spark, named, table, ["id"], checkpoint, trigger, timeout_s)
