"""A Merkle manifest of a dataset: one digest that vouches for every row.

Each row's digest is a leaf.  The leaves of a group stand in order, and runs of
neighbours are hashed into parents until one node is left for the group; the
groups' nodes are hashed the same way into the root.  Anyone who holds the root
can check a single row with the digests of its siblings on the way up, its proof.

Levels are built by joining the nodes of a level with themselves.  A node's index
divided by the run length leaves its slot; shifting the index of a slot-zero node
by each possible slot gives the indices of its siblings, an equijoin brings their
digests, and the slot-zero node emits the parent.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import saved
from skyledger.operators.sequence import number_rows


class Manifest(NamedTuple):
    """``rows``: the leaves with their proofs; ``root``: null if there are no rows."""

    rows: DataFrame
    root: str | None


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _level(nodes: DataFrame, run: int) -> DataFrame:
    """Parents (grp, idx, n, hash) of ``nodes`` with ``run``, their children's digests in order.

    ``n`` is the number of nodes that the group has in the level.  A group's only node
    moves up as it is, and its run is null.
    """
    slot = F.col("idx") % run
    heads = nodes.where((slot == 0) & (F.col("n") > 1))
    shifted = heads.select("grp", "n", "idx", F.explode(F.sequence("idx", F.least(F.col("idx") + run, F.col("n")) - 1)).alias("sibling"))
    siblings = nodes.select("grp", F.col("idx").alias("sibling"), "hash")
    runs = shifted.join(siblings, ["grp", "sibling"]).groupBy("grp", "idx", "n").agg(F.sort_array(F.collect_list(F.struct("sibling", "hash")))["hash"].alias("run"))
    parents = runs.select("grp", F.expr(f"idx div {run}").alias("idx"), F.expr(f"(n + {run - 1}) div {run}").alias("n"), digest(F.array_join("run", "")).alias("hash"), "run")
    return parents.unionByName(nodes.where("n = 1").select("grp", "idx", "n", "hash", F.lit(None).cast("array<string>").alias("run")))


def _tree(nodes: DataFrame, most: int, run: int) -> list[DataFrame]:
    """All levels above ``nodes``, the lowest first; ``most`` is the largest group's number of nodes."""
    levels = []
    while most > 1:
        nodes = saved(_level(nodes, run), f"manifest-level-{len(levels) + 1}")
        levels.append(nodes)
        most = -(-most // run)
    return levels


def _below(nodes: DataFrame, parents: DataFrame, run: int) -> DataFrame:
    """``nodes`` with ``path``: of each level up to the root, the digests left and right of the way, each joined.

    The group's node, ``subroot``, comes down with it once there is one.
    """
    down = [c for c in parents.columns if c == "subroot"]
    above = parents.select("grp", F.col("idx").alias("parent"), F.col("run").alias("family"), F.col("path").alias("upper"), *down)
    joined = nodes.withColumn("parent", F.expr(f"idx div {run}")).join(above, ["grp", "parent"])
    slot = (F.col("idx") % run).cast("int")
    sides = F.struct(F.array_join(F.slice("family", F.lit(1), slot), "").alias("left"), F.array_join(F.slice("family", slot + 2, F.lit(run)), "").alias("right"))
    return joined.withColumn("path", F.when(F.col("family").isNull(), F.col("upper")).otherwise(F.concat(F.array(sides), "upper"))).drop("parent", "family", "upper")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, sides: digest(sides["left"], node, sides["right"]))


def build_manifest(leaves: DataFrame, group: str, order: list[str], run: int = 16) -> Manifest:
    """Prove each of ``leaves``, whose column ``leaf`` holds the row's digest.

    Groups stand in the order of ``group``, null first, and the leaves of a group in
    that of ``order``, then of their digests.  Rows come back with all their columns and
    subroot (their group's node), root and path; see ``fold`` and ``proof_digest``.
    Repeated rows have equal leaves in neighbouring places.  A single row is its own
    root, and its path is empty.  Columns named subroot, root or path are replaced.
    """
    own = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    packed = saved(leaves.select(F.struct(*own).alias("row")), "manifest-digests")
    placed = number_rows(packed, [F.col("row")[c].asc_nulls_first() for c in [group, *order, "leaf"]], "place")
    groups = placed.groupBy(F.col("row")[group].alias("name")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    groups = saved(number_rows(groups, [F.col("name").asc_nulls_first()], "grp"), "manifest-groups")
    rows = placed.join(groups, F.col("row")[group].eqNullSafe(F.col("name")))
    rows = saved(rows.select("grp", (F.col("place") - F.col("first")).alias("idx"), "n", F.col("row")["leaf"].alias("hash"), "row"), "manifest-leaves")
    most, n_groups = groups.agg(F.max("n"), F.count("*")).first()
    levels = _tree(rows.drop("row"), most or 0, run)
    tops = (levels[-1] if levels else rows).select(F.lit(0).alias("grp"), (F.col("grp") - 1).alias("idx"), F.lit(n_groups).alias("n"), "hash")
    upper = _tree(tops, n_groups, run)
    top = (upper[-1] if upper else tops).select("hash").first()
    root = top[0] if top else None
    # Down again: a node's path is its place in its run, then its parent's path.
    nothing = F.filter(F.array(F.struct(F.lit("").alias("left"), F.lit("").alias("right"))), lambda _: F.lit(False))
    known = (upper or [tops])[-1].withColumn("path", nothing)
    for level in [*upper[-2::-1], tops] if upper else []:
        known = _below(level, known, run)
    known = known.select((F.col("idx") + 1).alias("grp"), F.lit(0).cast("long").alias("idx"), F.col("hash").alias("subroot"), "path")
    if levels:
        known = levels[-1].join(known, ["grp", "idx"])
        for level in levels[-2::-1]:
            known = _below(level, known, run)
    found = _below(rows, known, run) if levels else rows.join(known, ["grp", "idx"])
    return Manifest(found.select("row.*", "subroot", F.lit(root).alias("root"), "path"), root)


def proof_digest(path: Column) -> Column:
    """One digest of all siblings of a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
