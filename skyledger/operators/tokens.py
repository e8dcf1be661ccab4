"""Token counts and the payload archive over decoded shard records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import java_split, java_string_hash


def split_tokens(payloads: DataFrame, sep: str = ",") -> DataFrame:
    """One row per token occurrence, with its 1-based place in the record.

    Splitting follows Java's rule: trailing empty tokens are dropped, the empty
    text gives one empty token.  Tokens are kept exactly (no trimming, case
    folding or Unicode normalisation).
    """
    return payloads.select(
        "shard_id", "sequence_number", "approximate_arrival",
        F.posexplode(java_split(F.col("text"), sep)).alias("pos", "token"),
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def token_counts(tokens: DataFrame, window: str = "2 seconds", time_col: str = "approximate_arrival") -> DataFrame:
    """Occurrences of each token per tumbling arrival-time window, not cumulative."""
    return (
        tokens.groupBy(F.window(time_col, window).alias("w"), "token")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "token", "count")
    )


def latest_token_counts(counts: DataFrame) -> DataFrame:
    """Per token, the count of the latest window it occurs in."""
    return counts.groupBy("token").agg(
        F.max("window_start").alias("window_start"),
        F.max_by("count", "window_start").alias("count"),
    )


def token_items(counts: DataFrame, table_name: str = "stream-items") -> DataFrame:
    """Keyed items: id = token, payload = count of its latest window as text."""
    latest = latest_token_counts(counts)
    return latest.select(
        F.lit(table_name).alias("table_name"),
        F.col("token").alias("id"),
        F.col("count").cast("string").alias("payload"),
        "window_start",
    )


def token_count_totals(counts: DataFrame) -> DataFrame:
    """Total occurrences and number of windows of every token."""
    return counts.groupBy("token").agg(
        F.sum("count").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("windows"),
    )


def with_string_hash(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("hash", java_string_hash(F.col("text")))


def archive_payloads(payloads: DataFrame, table_name: str = "stream-items") -> DataFrame:
    """One item per 32-bit string hash: the payload written last under that id.

    "Last" is the greatest arrival, then shard id, then sequence number.  Equal
    texts collapse, and of two texts sharing a hash only the later survives.
    """
    hashed = with_string_hash(payloads)
    order = F.struct("approximate_arrival", "shard_id", "sequence_number")
    return hashed.groupBy("hash").agg(F.max_by("text", order).alias("payload")).select(
        F.lit(table_name).alias("table_name"), F.col("hash").cast("string").alias("id"), "payload")


def archive_payloads_sha256(payloads: DataFrame) -> DataFrame:
    """One item per distinct text keyed by its SHA-256 digest; nothing is lost to collisions."""
    return payloads.groupBy("text").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("approximate_arrival").alias("first_arrival"),
    ).select(
        F.sha2(F.encode(F.col("text"), "UTF-8"), 256).alias("id"),
        F.col("text").alias("payload"), "copies", "first_arrival",
    )


def hash_collisions(payloads: DataFrame) -> DataFrame:
    """Distinct texts whose 32-bit string hash is shared with another distinct text."""
    texts = with_string_hash(payloads.select("text").distinct())
    shared = texts.groupBy("hash").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= 2)
    return texts.join(shared, "hash").select("hash", "text", "texts")
