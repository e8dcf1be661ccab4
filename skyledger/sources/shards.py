"""Byte records of a sharded stream."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import utf8_text


def union_shards(shards: list[DataFrame]) -> DataFrame:
    """All shards as one stream or table, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), shards)


def decode_shard_payloads(records: DataFrame) -> DataFrame:
    """Each record's payload decoded as UTF-8 text, invalid bytes as U+FFFD."""
    return records.select(
        "shard_id", "sequence_number", "approximate_arrival",
        utf8_text(F.col("data")).alias("text"),
    )


def records_after(records: DataFrame, start) -> DataFrame:
    """Records arriving strictly after ``start``: reading from the latest position."""
    return records.where(F.col("approximate_arrival") > F.lit(start).cast("timestamp"))
