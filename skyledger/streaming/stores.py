"""Streams written to tables: typed flights from the topic, messages from CSV files.

Typed flights use Spark's file sink, whose commit log makes every
micro-batch land exactly once; accepted and rejected messages are partitions
of one table, so each message is decoded once.  The CSV producer numbers
lines per micro-batch in ``foreachBatch`` and writes only the lines that its
epoch doesn't hold yet.  Either way a restart from the checkpoint neither
repeats nor skips a row.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.flights import typed_flights
from skyledger.sources import csv_lines
from skyledger.sources.messages import classify_messages, message_value
from skyledger.storage import path_exists
from skyledger.streaming.runner import drain, start

log = logging.getLogger(__name__)


def run_store_flights(spark: SparkSession, messages: DataFrame, table_root: str, checkpoint: str,
                      trigger: dict | None = None, timeout_s=None) -> None:
    """Store every message once: typed flights by flight year, and rejects with their reason and text.

    Both are partitions of the table under ``table_root``; see ``read_flights`` and ``read_rejects``.
    """
    decoded = typed_flights(classify_messages(messages), id_columns=("partition", "offset", "reason", "value_text"))
    accepted = F.col("reason").isNull()
    stored = decoded.withColumns({
        "value_text": F.when(~accepted, F.col("value_text")),
        "outcome": F.when(accepted, "accepted").otherwise("rejected"),
        "flight_year": F.when(accepted, F.year("flight_date")),
    })
    q = start(stored, checkpoint, fmt="parquet", path=table_root, partition_by=["outcome", "flight_year"], trigger=trigger)
    drain(q, timeout_s)


def read_flights(spark: SparkSession, table_root: str) -> DataFrame:
    """Typed flights of the accepted messages, with their flight year."""
    return spark.read.parquet(table_root).where("outcome = 'accepted'").drop("outcome", "reason", "value_text")


def read_rejects(spark: SparkSession, table_root: str) -> DataFrame:
    """Rejected messages with their reason."""
    return spark.read.parquet(table_root).where("outcome = 'rejected'").select("partition", "offset", "reason", "value_text")


def append_missing(rows: DataFrame, root: str, epoch: int, keys: list[str]) -> DataFrame:
    """Make an epoch's folder hold each of ``rows`` once; its rows are returned.

    A micro-batch that stopped while it was written leaves some of its files behind.
    When it runs again, only the rows whose keys those files lack are added.
    """
    spark, target = rows.sparkSession, f"{root.rstrip('/')}/epoch={epoch}"
    if path_exists(spark, target):
        rows = rows.join(spark.read.schema(rows.schema).parquet(target).select(*keys), keys, "left_anti")
    rows.write.mode("append").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def run_ingest_csv(spark: SparkSession, lines: DataFrame, topic_root: str, quarantine_root: str,
                   checkpoint_root: str, trigger: dict | None = None, timeout_s=None, publish_to=None,
                   progress_root: str | None = None) -> None:
    """Publish each accepted line of new CSV files once as an unkeyed JSON message.

    ``lines`` is the raw line stream of ``sources.streams.read_csv_file_stream``.
    Each micro-batch numbers its lines, then writes its messages and its
    rejected lines (with their reason) as one epoch of the topic and of the
    quarantine folder.  A restart, or a micro-batch that runs again, neither
    repeats nor skips a line.  ``publish_to(messages, epoch)``
    sends the messages elsewhere instead, e.g. to a Kafka topic with
    ``sinks.topic.publish_messages(..., fmt="kafka", ...)``; such a broker
    sink is at-least-once.  With ``progress_root``, each epoch also stores there
    how many messages the topic folder holds up to it.
    """
    place = ["file_name", "line_no"]

    def publish(batch: DataFrame, epoch: int) -> None:
        numbered = csv_lines.number_file_lines(batch)
        fields = csv_lines.with_reject_reason(csv_lines.split_csv_lines(numbered)).persist()
        msgs = fields.where(F.col("reason").isNull()).select(
            *place, F.lit(None).cast("binary").alias("key"), message_value(fields).alias("value"))
        append_missing(fields.where(F.col("reason").isNotNull()).select(*place, "reason", "line"), quarantine_root, epoch, place)
        if publish_to is not None:
            publish_to(msgs.select("key", "value"), epoch)
        else:
            count = append_missing(msgs, topic_root, epoch, place).count()
            if progress_root is not None:
                report_progress(spark, progress_root, epoch, count)
        fields.unpersist()

    q = start(lines, f"{checkpoint_root}/csv", foreach_batch=publish, trigger=trigger)
    drain(q, timeout_s)


def report_progress(spark: SparkSession, root: str, epoch: int, count: int) -> None:
    """Store how many messages all epochs up to this one have published: the last report and this epoch's ``count``."""
    before = 0
    if path_exists(spark, root):
        reports = spark.read.schema("published bigint, epoch int").parquet(root).where(F.col("epoch") < epoch)
        before = reports.agg(F.max("published")).first()[0] or 0
    append_missing(spark.range(1).select(F.lit(before + count).cast("bigint").alias("published")), root, epoch, ["published"])
    log.info("sent %d messages", before + count)
