"""Jobs over the records of the sharded byte stream."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import java_string_hash as string_hash
from skyledger.operators import tokens as TK
from skyledger.plans.inputs import shard_payloads
from skyledger.sources.shards import records_after

DEFAULT_START = dt.datetime(2021, 7, 12, 8, 30, 0, tzinfo=dt.timezone.utc)


def decode_shard_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All shards as one table with each payload decoded as UTF-8 text."""
    return shard_payloads(spark, tables_dir)


def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comma-separated token of every payload, with its place in the record."""
    return TK.split_tokens(shard_payloads(spark, tables_dir)).drop("approximate_arrival")


def java_string_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signed 32-bit string hash of every payload text."""
    return shard_payloads(spark, tables_dir).select(
        "shard_id", "sequence_number", string_hash(F.col("text")).alias("hash"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token per two-second arrival window."""
    return TK.token_counts(TK.split_tokens(shard_payloads(spark, tables_dir)))


def token_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token, the count of its latest window as a keyed item."""
    return TK.token_items(TK.token_counts(TK.split_tokens(shard_payloads(spark, tables_dir))))


def token_count_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences of each token and the number of windows it occurs in."""
    return TK.token_count_totals(TK.token_counts(TK.split_tokens(shard_payloads(spark, tables_dir))))


def archive_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload archive keyed by the 32-bit string hash; the last write per id wins."""
    return TK.archive_payloads(shard_payloads(spark, tables_dir))


def archive_payloads_sha256(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload archive keyed by SHA-256, one row per distinct text."""
    return TK.archive_payloads_sha256(shard_payloads(spark, tables_dir))


def hash_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payload texts that share a 32-bit string hash."""
    return TK.hash_collisions(shard_payloads(spark, tables_dir))


def records_after_start(spark: SparkSession, tables_dir: str, start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Records of all shards arriving after a reader starts at the latest position."""
    return records_after(shard_payloads(spark, tables_dir), start)
