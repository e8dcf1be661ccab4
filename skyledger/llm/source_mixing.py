"""Mixing the sources of a corpus in chosen proportions.

The documents of a source are laid end to end and packed into blocks of a fixed
number of words.  The mix is a row of slots: each source gets as many as its target
needs.  Every slot draws its output shard at random, so that the sources' counts in
the shards are a multinomial draw whose totals are the targets.  A source's slots
then run through its blocks in a pseudorandom order, a new one for each pass, so a
block is taken at most once more than any other.  Documents and slots meet in a join
on the block's index.

Nothing depends on how Spark splits the rows: reruns give the same mix.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import saved
from skyledger.operators.sequence import number_rows

BLOCK_WORDS = 64
#: Documents whose sizes one task adds up.
TASK_DOCUMENTS = 1 << 20
#: Slots that a task lays out, and those laid out from one row.
TASK_SLOTS = 1 << 17
CHUNK_SLOTS = 1 << 13


class Mix(NamedTuple):
    """``sources``: (source, source_size, weight, target, grp, ...); ``slots``: (shard, grp, slot, block); ``documents``: see ``mix_sources``."""

    sources: DataFrame
    slots: DataFrame
    documents: DataFrame


def running_totals(rows: DataFrame, order: list[Column], value: str) -> DataFrame:
    """``rows`` with place (from 1) and before, the sum of ``value`` over all rows before it in a total order.

    Totals are made inside runs of neighbouring places, then over the runs, so no task gets more than one run.
    """
    placed = number_rows(rows, order, "place").withColumn("part", F.expr(f"place div {TASK_DOCUMENTS}"))
    placed = saved(placed, "placed-rows")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row a run of a million rows.
    parts = placed.groupBy("part").agg(F.sum(value).alias("total")).select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumn("inner", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return within.join(parts, "part").withColumn("before", F.col("base") + F.col("inner")).drop("part", "base", "inner")


def share_targets(sources: DataFrame, most: int) -> DataFrame:
    """``sources`` (weight, source_size) with target: all sizes together, shared by weight.

    A target ends at ``most`` times the source's size.  What is left over is shared
    among the other sources by weight, until no target is above its end.
    """
    limit, level = F.col("source_size") * most, 0.0
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = F.col("weight") * level >= limit
        fixed, weight = sources.agg(F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or (total - fixed) / weight <= level:
            break
        level = (total - fixed) / weight
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit.cast("double")))


def turns(size: Column, key: Column) -> Column:
    """A number below ``size`` for each turn of ``permuted``, chosen by ``key``."""
    return F.transform(F.sequence(F.lit(1), F.lit(16)), lambda i: F.pmod(F.xxhash64(key, i), size))


def permuted(index: Column, size: Column, keys: Column) -> Column:
    """The place of ``index`` in a pseudorandom order of the numbers below ``size``, given its ``turns``.

    In each turn every number has one partner, and a hash of the pair decides whether the two swap.
    """

    def turn(x: Column, key: Column) -> Column:
        partner = F.pmod(key - x, size)
        return F.when(F.xxhash64(key, F.greatest(x, partner)).bitwiseAND(1) == 0, partner).otherwise(x)

    return F.aggregate(keys, index, turn)


def mix_sources(docs: DataFrame, weights: list[int], shards: int = 64, most: int = 3, seed: int = 0) -> Mix:
    """Take words of ``docs`` (doc_id, source, size) so that sources get shares by weight.

    Sources in the order of their names, null last, have ``weights`` in turn, and the
    mix is as large as all documents together.  ``documents`` returns each row with its
    source_size, the source's target, and taken: how many words the mix takes of it,
    repeats counted, ``most`` times its size at the most.  A source's taken words
    differ from its target by about a block.  Documents without words, and sources
    that have no others, give nothing.  Repeated rows count as documents of their own.
    """
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    docs = saved(docs, "mix-sizes")
    placed = saved(running_totals(docs, [F.col("source").asc_nulls_last(), F.col("doc_id"), F.col("size")], "size"), "mix-documents")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("first"))
    sources = number_rows(sources, [F.col("source").asc_nulls_last()], "grp")
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), ((F.col("grp") - 1) % len(weights)).cast("int")))
    sources = share_targets(saved(sources, "mix-sources"), most)
    blocks = F.expr(f"(source_size + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}")
    sources = sources.withColumn("blocks", blocks)
    sources = sources.withColumn("slots", F.when(F.col("blocks") > 0, F.least(F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"), F.col("blocks") * most)).otherwise(0))
    sources = saved(sources, "mix-targets")
    n_slots = sources.agg(F.sum("slots")).first()[0] or 0

    def steps(end: str, step: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(end) - 1, step))

    # Passes through a source's blocks, then chunks of a pass, then slots.
    passes = sources.where("slots > 0").select("grp", "blocks", "slots", steps("slots", F.col("blocks")).alias("passed"))
    passes = passes.select("grp", "blocks", "passed", F.least("blocks", F.col("slots") - F.col("passed")).alias("n"))
    chunks = passes.select("*", steps("n", F.lit(CHUNK_SLOTS).cast("long")).alias("from")).repartition(n_slots // TASK_SLOTS + 1, "grp", "passed", "from")
    chunks = chunks.withColumn("turns", turns(F.col("blocks"), F.xxhash64(F.lit(seed), "grp", "passed")))
    laid = chunks.select("grp", "blocks", "passed", "turns", F.explode(F.sequence("from", F.least(F.col("from") + CHUNK_SLOTS, F.col("n")) - 1)).alias("i"))
    slot = F.col("passed") + F.col("i")
    slots = laid.select(F.pmod(F.xxhash64(F.lit(seed), "grp", slot), F.lit(shards)).cast("int").alias("shard"), "grp", slot.alias("slot"), permuted(F.col("i"), F.col("blocks"), F.col("turns")).alias("block"))
    times = slots.groupBy("grp", "block").agg(F.count("*").alias("times"))
    found = placed.join(sources.select(F.col("source").alias("name"), "source_size", "target", "grp", "first"), F.col("source").eqNullSafe(F.col("name")))
    start = F.col("before") - F.col("first")
    found = found.select("place", "doc_id", "source", "size", "source_size", "target", "grp", start.alias("start"), (start + F.col("size")).alias("end"))
    spans = found.select("*", F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.expr(f"start div {BLOCK_WORDS}"), F.expr(f"(end - 1) div {BLOCK_WORDS}")))).alias("block"))
    overlap = F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - F.greatest("start", F.col("block") * BLOCK_WORDS)
    taken = spans.join(times.hint("merge"), ["grp", "block"], "left").groupBy("place", "doc_id", "source", "size", "source_size", "target").agg(
        F.coalesce(F.sum(F.col("times") * overlap), F.lit(0)).alias("taken"))
    return Mix(sources, slots, taken.drop("place"))
