"""Consecutive 1-based numbering in a global order, without a single-partition window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.storage import work_root

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: list, name: str = "seq") -> DataFrame:
    """Add ``name`` = 1, 2, 3... in the given total order.

    The rows are range-partitioned and sorted by Spark; each row's place inside
    its sorted partition comes from ``monotonically_increasing_id`` and each
    partition's start from the sizes of the partitions before it.  Only one row
    per partition is ever gathered, so no task sees more than its own slice.

    The sorted rows and their ids are checkpointed to the session's shared
    checkpoint folder before they are used twice (for the partition sizes and
    for the numbering), so both uses see one partitioning even if adaptive
    execution would coalesce two separate sorts differently, and a lost
    executor does not change any number.  The order should be total (end it
    with a unique column) so that the numbering is reproducible.
    """
    work_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)) \
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn(
        "_start",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_start")
    # One row per partition: a bounded broadcast.
    numbered = ordered.join(F.broadcast(starts), "_part")
    return numbered.withColumn(name, (F.col("_start") + F.col("_local") + 1).cast("bigint")) \
        .drop("_mid", "_part", "_local", "_start")


def number_lines(lines: DataFrame, name: str = "seq", block: int = 10_000) -> DataFrame:
    """Number lines 1, 2, 3... by file_name, line_no and line_id.

    A file's lines fall into blocks of line numbers.  The lines of each block are
    counted first, and the counts before a block give its first number, so nothing
    but counts is gathered or stored.  Each block is then numbered by itself; a
    long file has many.
    """
    keys = ["_file", "_block"]
    blocks = lines.withColumns({"_file": F.coalesce(F.col("file_name"), F.lit("")), "_block": F.expr(f"coalesce(line_no, 0) div {block}")})
    counts = blocks.groupBy(*keys).agg(F.count("*").alias("_n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row a file is put in order by one task, and the blocks of a file by another.
    files = counts.groupBy("_file").agg(F.sum("_n").alias("_size"))
    files = files.select("_file", F.coalesce(F.sum("_size").over(earlier.orderBy("_file")), F.lit(0)).alias("_before"))
    starts = counts.withColumn("_inside", F.coalesce(F.sum("_n").over(earlier.partitionBy("_file").orderBy("_block")), F.lit(0)))
    starts = starts.join(files, "_file").select(*keys, (F.col("_before") + F.col("_inside")).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*keys, "_start").orderBy("line_no", "line_id"))
    return blocks.join(starts, keys).withColumn(name, F.col("_start") + place).drop(*keys, "_start")
