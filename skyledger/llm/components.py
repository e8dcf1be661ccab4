"""Connected components of a table of links, by alternating star contractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _saved(df: DataFrame) -> DataFrame:
    """Rows written to the shared checkpoint folder, with no lineage behind them."""
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the component's smallest node.

    Each turn points every node at the smallest neighbour seen, so the number of
    turns grows with the logarithm of the longest chain.  A node's neighbours are
    never gathered: their minimum is aggregated map-side and joined back.
    """
    pairs = _saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # Larger neighbours move to the smallest neighbour; then each node and its smaller neighbours do.
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.groupBy("u").agg(F.min("v").alias("m"))
        pairs = _saved(large.join(small, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x"))
            .select("x.*").where("u <> v").distinct())
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(pairs.select("v", "v").distinct())
