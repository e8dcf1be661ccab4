"""Publishing messages to a topic.

With a Kafka connector on the classpath, ``format="kafka"`` and its options
send the messages to brokers.  Without one (tests, offline runs) the topic is a
Parquet folder: every publication appends files, which is what a topic is.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.storage import path_exists


def publish_messages(msgs: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append unkeyed messages (``value`` plus any id columns) to the topic."""
    out = msgs.withColumn("key", F.lit(None).cast("binary"))
    if fmt == "kafka":
        out.select("key", F.col("value").cast("binary").alias("value")).write.format("kafka") \
            .options(**(options or {})).option("topic", target).save()
    else:
        out.write.mode("append").format(fmt).options(**(options or {})).save(target)


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(target)


REPORT_SCHEMA = "sent bigint, line_id bigint, file_name string, line_no int"


def reporting(msgs: DataFrame, folder: str, every: int = 10_000) -> DataFrame:
    """The same messages, which report how far sending has come as they pass.

    A task that has passed on a message whose ``seq`` is a multiple of ``every``
    stores a report in ``folder`` at once, while the job goes on.  Each report has a
    file of its own, named by the count, which a repeated task writes again.
    """

    def watched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            seq = batch.column("seq")
            due = batch.filter(pc.equal(seq, pc.multiply(pc.divide(seq, every), every)))
            if due.num_rows:
                fs, path = FileSystem.from_uri(folder)
                fs.create_dir(path)
            for i in range(due.num_rows):
                report = pa.table({"sent": due.column("seq").slice(i, 1), **{c: due.column(c).slice(i, 1) for c in ("line_id", "file_name", "line_no")}})
                pq.write_table(report, f"{path}/{report['sent'][0]}.parquet", filesystem=fs)

    return msgs.mapInArrow(watched, msgs.schema)


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The reports so far: (sent, line_id, file_name, line_no)."""
    return spark.read.schema(REPORT_SCHEMA).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], REPORT_SCHEMA)
