"""Shards of documents that lie close together in several kinds of metadata.

Each kind of metadata is cut into bins of about equal numbers of documents.  The
bins are coordinates in a grid, and a Hilbert curve visits all its cells so that
neighbours on the curve are neighbours in the grid.  Documents sorted along the
curve and cut into runs give shards with a narrow range in every dimension, so a
reader that filters on any of them can skip most files.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.sequence import number_rows

#: Each dimension has 2 ** 6 bins.
BITS = 6


def text_rank(value: Column) -> Column:
    """A number that sorts as the first seven bytes of a text do."""
    head = F.substring(F.hex(F.encode(value.cast("string"), "UTF-8")), 1, 14)
    return F.conv(F.rpad(head, 14, "0"), 16, 10).cast("double")


def curve_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """The place of a grid cell on the Hilbert curve; coordinates are below ``2 ** bits``."""
    n = len(coordinates)
    start = F.array(*(c.cast("long") for c in coordinates))
    steps = F.array(*(F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(n)))

    def turn(x: Column, step: Column) -> Column:
        """Mirror or swap the lower bits, as the curve is turned in the part of the grid that this bit chooses."""
        low, own = step["bit"] - 1, F.get(x, step["i"])
        upper = own.bitwiseAND(step["bit"]) != 0
        change = F.when(upper, low).otherwise(F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low))
        return F.transform(x, lambda v, j: F.when((j == 0) | ((j == step["i"]) & ~upper), v.bitwiseXOR(change)).otherwise(v))

    def interleaved(x: Column) -> Column:
        gray = [reduce(Column.bitwiseXOR, (F.get(x, F.lit(j)) for j in range(i + 1))) for i in range(n)]
        flips = reduce(Column.bitwiseXOR, (F.when(gray[-1].bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0).cast("long") for b in range(1, bits)))
        digits = [F.shiftleft(F.shiftright(g.bitwiseXOR(flips), b).bitwiseAND(1), b * n + n - 1 - i) for b in range(bits) for i, g in enumerate(gray)]
        return reduce(Column.bitwiseOR, digits)

    return F.aggregate(steps, start, turn, interleaved)


def assign_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int, ties: list[Column]) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, a document's place in its shard from 0.

    ``dimensions`` are numbers under the names of new columns, which hold their bins.
    Numbers of documents in two shards differ by one at most.  ``ties`` order documents
    of one cell.  A null dimension is in the first bin.  With fewer documents than
    shards, some shards are empty.
    """
    cuts = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    bounds = docs.agg(*(F.percentile_approx(c, cuts, 10_000).alias(name) for name, c in dimensions.items())).first()

    def bin_of(name: str) -> Column:
        limits = F.array(*(F.lit(float(x)) for x in bounds[name] or [])).cast("array<double>")
        return F.size(F.filter(limits, lambda x: x < F.coalesce(dimensions[name], F.lit(float("-inf"))))).cast("long")

    binned = docs.withColumns({name: bin_of(name) for name in dimensions})
    binned = binned.withColumn("curve", curve_index([F.col(f"`{name}`") for name in dimensions]))
    placed = number_rows(binned, ["curve", *ties], "place")
    n = docs.count()
    shard = f"((place - 1) * {shards}) div {max(1, n)}"
    first = f"(({shard}) * {n} + {shards - 1}) div {shards}"
    return placed.withColumns({"shard": F.expr(shard).cast("int"), "slot": F.expr(f"place - 1 - {first}")}).drop("place", "curve")
