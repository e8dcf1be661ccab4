"""Flight CSV lines: naming the fields and quarantining bad lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schema import CSV_FIELDS


def split_csv_lines(lines: DataFrame) -> DataFrame:
    """Name the twelve comma-separated fields of every line, in CSV order.

    One trailing carriage return is removed, then the line is split on every
    comma (quotes have no special meaning, white space is kept).  Missing fields
    are null, fields past the twelfth are ignored, empty fields stay empty
    strings.  ``field_count`` is the number of pieces (an empty line gives 1).
    """
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    parts = lines.select(
        "line_id", "file_name", "line_no", "line",
        F.split(body, ",", -1).alias("_parts"),
    )
    return parts.select(
        "line_id", "file_name", "line_no", "line",
        F.size("_parts").alias("field_count"),
        *[F.get(F.col("_parts"), i).alias(name) for i, name in enumerate(CSV_FIELDS)],
    )


def read_flight_csv(lines: DataFrame) -> DataFrame:
    """Every line with its twelve named fields; headers and bad lines stay as text."""
    return split_csv_lines(lines).drop("line")


def with_reject_reason(fields: DataFrame) -> DataFrame:
    """Add ``reason``: blank, header, short or long, first match; null if accepted."""
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    reason = (
        F.when(body.rlike(r"\A\s*\z"), F.lit("blank"))
        .when(F.col("DayOfWeek") == "DayOfWeek", F.lit("header"))
        .when(F.col("field_count") < 12, F.lit("short"))
        .when(F.col("field_count") > 12, F.lit("long"))
    )
    return fields.withColumn("reason", reason)


def csv_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot become a flight message, each with its reason."""
    return with_reject_reason(split_csv_lines(lines)).where(F.col("reason").isNotNull()) \
        .select("line_id", "file_name", "line_no", "reason", "line")


def accepted_csv_fields(lines: DataFrame) -> DataFrame:
    """Named fields of the lines that pass quarantine."""
    return with_reject_reason(split_csv_lines(lines)).where(F.col("reason").isNull()) \
        .drop("reason", "line")


def number_file_lines(raw: DataFrame) -> DataFrame:
    """Give each line of a text read its 1-based number within its file.

    ``raw`` holds the rows of a line-by-line text read (``value``) with the
    reader's ``_metadata``.  Files are split into blocks that different
    tasks read in parallel, and a block's lines arrive in file order.  Each
    line's place inside its block comes from ``monotonically_increasing_id``,
    and a block's first line number from the line counts of the blocks before
    it in the same file: one row per block, never one task per file.  The
    ids are taken straight after the scan, whose split into partitions is
    fixed by the file listing (no shuffle or adaptive coalescing comes
    first), so both uses, and any recomputation after a lost executor, see
    the same ids.
    """
    rows = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    ).withColumn("_mid", F.monotonically_increasing_id())
    blocks = rows.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = rows.join(starts, ["file_name", "_block"])
    return numbered.select(
        F.lit(None).cast("bigint").alias("line_id"), "file_name",
        (F.col("_start") + F.col("_mid") - F.col("_first") + 1).cast("int").alias("line_no"), "line")


def read_csv_files(spark, path: str) -> DataFrame:
    """Lines of CSV files as ``line_id (null), file_name, line_no, line`` (batch).

    Lines end at ``\n`` only, so a carriage return stays on its line for the
    CSV rules to strip; a final newline ends the last line.  Large files are
    read in parallel blocks; see ``number_file_lines``.
    """
    raw = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(path)
    return number_file_lines(raw.select("value", "_metadata"))
