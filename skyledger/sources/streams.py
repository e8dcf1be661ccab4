"""Streaming readers for the flight topic, the shard stream and CSV folders.

With a connector on the classpath, ``fmt="kafka"`` (or a Kinesis format) reads
the real broker; the options are passed through unchanged.  Offline, a topic
or a shard is a folder of Parquet files with the connector's columns, read as
a file stream: every file present at start is read first, which matches
reading from the earliest offset, and new files are picked up as they land.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import SHARD_SCHEMA, TOPIC_SCHEMA
from skyledger.sources.shards import records_after, union_shards


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                      starting: str = "earliest") -> DataFrame:
    """Flight topic records as a stream, from the earliest offset by default."""
    opts = dict(options or {})
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").option("subscribe", source) \
            .option("startingOffsets", starting).options(**opts).load()
        return raw.withColumnRenamed("timestampType", "timestamp_type")
    return spark.readStream.schema(TOPIC_SCHEMA).format(fmt).options(**opts).load(source)


def read_shard_streams(spark: SparkSession, sources: list[str], fmt: str = "parquet",
                       options: dict | None = None, start=None) -> DataFrame:
    """Every shard of a byte stream read as one union of streams.

    ``start``, a timestamp, reads from the latest position at that time: only
    records arriving after it.  A connector's own starting-position option can
    be passed in ``options`` instead.
    """
    streams = [spark.readStream.schema(SHARD_SCHEMA).format(fmt).options(**(options or {})).load(s)
               for s in sources]
    shards = union_shards(streams)
    return shards if start is None else records_after(shards, start)


def read_csv_file_stream(spark: SparkSession, folder: str, options: dict | None = None) -> DataFrame:
    """New CSV files of a folder as a stream of raw lines with the reader's metadata.

    Lines end at ``\n`` only.  Line numbers need a per-batch step (Spark has
    no row ids on streams), so number each micro-batch with
    ``csv_lines.number_file_lines``; a file always lands in one micro-batch.
    """
    lines = spark.readStream.format("text").option("lineSep", "\n") \
        .option("recursiveFileLookup", "true").options(**(options or {})).load(folder)
    return lines.select("value", "_metadata")
