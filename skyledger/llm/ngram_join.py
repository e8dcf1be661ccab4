"""Near-duplicate documents: an exact self-join on the Jaccard similarity of word n-grams.

Every document is the set of its distinct word n-grams, ordered rare ones first.
Two sets that are similar enough must share one of their first few n-grams, so
only those prefixes are joined:

1. Counts of all n-grams, kept in a table of fixed size, give the order.  Any
   order gives the same links; a good one keeps common passages out of the prefixes.
2. Prefix n-grams are shuffled and sorted.  In each n-gram's run the document with
   the fewest rarer n-grams leads; length and position rule out leaders that can't match.
3. Each document is compared with its most promising leader, once.
4. Documents that share a prefix n-gram but not yet a component are compared in
   pairs, so no link is lost; copies of one document are never paired with each other.
   The smaller document of a pair needs a shorter prefix than the larger one.

Equal texts are compared once.  Texts without words have no n-grams and link with nothing.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.arrow_text import WHITE_SPACE, blocks, shingles, words
from skyledger.llm.components import connected_components
from skyledger.llm.storage import saved

#: Counters of n-gram frequency: 2 ** 20 of them, so what is broadcast never grows.
COUNTER_BITS = 20
#: The upper bits of an n-gram's place in the order are its frequency class, the others its hash.
CLASS_BITS = 7
_SLICES = 64
#: Bits of the filter that says which texts are to be compared: 1 MB at any scale.
WANTED_BITS = 23
#: Documents compared with one copy of a leader; a leader with more of them is copied.
FOLLOWERS = 500


def _hashes(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    found, rows, _, _ = words(batch.column("text"), WHITE_SPACE)
    return shingles(found, rows, batch.num_rows, size)


def _frequency_classes(texts: DataFrame, size: int) -> np.ndarray:
    """For each counter, four times the binary logarithm of the n-grams it has counted in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in blocks(batches):
            total += np.bincount((_hashes(batch, size)[0] >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        parts = [x.astype(np.uint32).tobytes() for x in np.split(total, _SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                new = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
                total[part] = total.get(part, 0) + new
        classes = [np.minimum(4 * np.log2(x + 1), (1 << CLASS_BITS) - 1).astype(np.uint8).tobytes() for x in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(classes, pa.binary())], ["part", "counts"])

    kind = "part int, counts binary"
    parts = texts.select("text").mapInArrow(count, kind).repartition(16, "part").mapInArrow(add, kind).collect()
    found = np.zeros(1 << COUNTER_BITS, np.uint8)
    for part, classes in parts:
        found.reshape(_SLICES, -1)[part] = np.frombuffer(classes, np.uint8)
    return found


def _sets(batch: pa.RecordBatch, size: int, classes: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted 63-bit numbers, rare ones first."""
    found, rows = _hashes(batch, size)
    rank = classes[(found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.int64)
    place = (rank << (63 - CLASS_BITS)) | (found >> np.uint64(1 + CLASS_BITS)).astype(np.int64)
    cuts = np.searchsorted(rows, np.arange(1, batch.num_rows))
    out = []
    for x in np.split(place, cuts):
        x = np.sort(x)
        out.append(x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) > 1 else x)
    return out


def _unseen(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Rows whose ``key`` no earlier row of the task has had, of the ``wanted`` texts only if given."""
    seen: set[int] = set()
    for batch in batches:
        keys = batch.column("key").to_numpy()
        keep = np.ones(len(keys), bool) if wanted is None else wanted[keys & ((1 << WANTED_BITS) - 1)]
        for i in np.flatnonzero(keep):
            keep[i] = (key := int(keys[i])) not in seen
            seen.add(key)
        yield batch.filter(pa.array(keep))


def _prefixes(texts: DataFrame, size: int, percent: int, classes) -> DataFrame:
    """(gram, at_size, key) of the first n-grams of each text."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(_unseen(batches)):
            sets = _sets(batch, size, classes.value)
            sizes = np.array([len(x) for x in sets], np.int64)
            heads = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
            at = np.arange(heads.sum()) - np.repeat(np.cumsum(heads) - heads, heads)
            grams = np.concatenate([x[:n] for x, n in zip(sets, heads.tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (grams, at << 32 | np.repeat(sizes, heads), np.repeat(batch.column("key").to_numpy(), heads))], ["gram", "at_size", "key"])

    return texts.mapInArrow(first, "gram long, at_size long, key long")


def _sizes(docs: DataFrame, size: int, classes) -> DataFrame:
    """(id, key, n) of each document: n counts its distinct n-grams."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array([len(x) for x in _sets(batch, size, classes.value)], pa.int64())], ["id", "key", "n"])

    return docs.mapInArrow(count, T.StructType([docs.schema["id"], T.StructField("key", T.LongType()), T.StructField("n", T.LongType())]))


def _led(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of n-grams that several texts share, each with its leader: the text with the fewest rarer n-grams.

    Such a text has the least of its own, so the others are likely to be near it.  The
    rows come sorted by n-gram and place.  A run may cross batches; only its first row
    is carried over.
    """
    carried = np.zeros((0, 3), np.int64)
    for batch in batches:
        new = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
        if not len(new):
            continue
        rows, skip = np.concatenate([carried, new]), len(carried)
        start = np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])
        lead = np.maximum.accumulate(np.where(start, np.arange(len(rows)), 0))
        many = np.concatenate([~start[1:], [True]]) | ~start  # the last run may go on in the next batch
        many[:skip] = False
        repeated = np.concatenate([[False], ~start[1:] & (rows[1:, 2] == rows[:-1, 2])])
        keep = np.flatnonzero(many & ~repeated)
        carried = rows[lead[-1:]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*rows[keep].T, rows[lead[keep], 1], rows[lead[keep], 2])], ["gram", "at_size", "key", "lead_at", "lead"])


def _possible(percent: int, a: str, b: str) -> str:
    """SQL: texts of these sizes, with their first shared n-gram at these places, can be similar enough.

    ``at_size`` holds the place in its upper and the size in its lower half.  What two
    texts share lies from their first shared n-gram on, so a pair that fails this at
    each of its n-grams is no link.
    """
    i, j = f"shiftright({a}, 32)", f"shiftright({b}, 32)"
    n, m = f"({a} & 4294967295)", f"({b} & 4294967295)"
    shared = f"least({n} - {i}, {m} - {j})"
    return f"100 * least({n}, {m}) >= {percent} * greatest({n}, {m}) AND ({100 + percent}) * ({shared}) >= {percent} * ({n} + {m})"


def _wanted(keys: DataFrame) -> np.ndarray:
    """A bit for each remainder of the wanted keys; a text whose bit is off is not wanted."""
    at = F.col("key").bitwiseAND((1 << WANTED_BITS) - 1)
    parts = keys.groupBy(F.shiftright(at, 15).alias("part")).agg(F.bitmap_construct_agg(at.bitwiseAND(32767)).alias("bits")).collect()
    bits = np.zeros((1 << (WANTED_BITS - 15), 4096), np.uint8)
    for part, found in parts:
        bits[part] = np.frombuffer(found, np.uint8)
    return np.unpackbits(bits.reshape(-1), bitorder="little").astype(bool)


def _linked(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by leader, the leader itself first; gives the pairs that are similar enough."""
        lead, ours, pivots, counts = None, np.zeros(0, np.int64), None, None
        for batch in batches:
            pairs = []
            for a, leads, key, grams in zip(batch.column("a").to_pylist(), batch.column("leads").to_pylist(), batch.column("key").to_pylist(), batch.column("grams"), strict=True):
                theirs = np.frombuffer(grams.as_buffer(), np.int64)
                if leads:
                    lead, ours = a, theirs
                    pivots = ours[:: max(1, len(ours) // 16)][1:]
                    counts = np.diff(np.searchsorted(ours, pivots), prepend=0, append=len(ours))
                    continue
                assert a == lead, "a leader's n-grams are missing"
                total = len(ours) + len(theirs)
                # Between the same n-grams of the order, similar sets have similar counts.
                apart = np.abs(np.diff(np.searchsorted(theirs, pivots), prepend=0, append=len(theirs)) - counts).sum()
                if (100 + percent) * (total - apart) < 2 * percent * total:
                    continue
                at = np.searchsorted(ours, theirs)
                both = int((ours[np.minimum(at, len(ours) - 1)] == theirs).sum())
                if 100 * both >= percent * (total - both):
                    pairs.append((a, key))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    return compare


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int, classes) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) of text keys whose n-gram sets are similar enough."""
    copies = F.pmod(F.xxhash64("b"), F.ceil(F.col("followers") / FOLLOWERS))
    dealt = pairs.join(pairs.groupBy("a").agg(F.count("*").alias("followers")), "a").select("a", "b", copies.alias("copy"))
    rows = dealt.select(F.col("b").alias("key"), "a", "copy", F.lit(False).alias("leads")).union(
        dealt.select(F.col("a").alias("key"), "a", "copy", F.lit(True)).distinct())
    rows = saved(rows, "ngram-compare")
    wanted = pairs.sparkSession.sparkContext.broadcast(_wanted(rows.select("key")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(_unseen(batches, wanted.value)):
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([x.tobytes() for x in _sets(batch, size, classes.value)], pa.binary())], ["key", "grams"])

    grams = texts.mapInArrow(sets, "key long, grams binary").groupBy("key").agg(F.first("grams").alias("grams"))
    return rows.join(grams, "key").repartition("a", "copy").sortWithinPartitions("a", "copy", F.desc("leads")).select("a", "leads", "key", "grams").mapInArrow(_linked(percent), "a long, b long")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``docs``.

    Two rows link when their sets of ``size``-word shingles share at least
    ``percent`` in a hundred of their union; component_id is the smallest id
    reachable over links.  Words are split at ASCII white space after A-Z are
    lower-cased.  A text of fewer words is one shingle.  Null and empty texts have
    none, and their row is its own component.  Repeated rows stay and link with
    each other; a null id counts only if its component has no other.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    texts = source.select("key", "text")
    classes = docs.sparkSession.sparkContext.broadcast(_frequency_classes(texts, size))
    # Texts are read again for their sizes, as the n-grams would take far more room than the texts' second reading takes time.
    grams = _prefixes(texts, size, percent, classes)
    shared = saved(grams.repartition("gram").sortWithinPartitions("gram", "at_size", "key").mapInArrow(_led, "gram long, at_size long, key long, lead_at long, lead long"), "ngram-shared")

    led = shared.where(f"key <> lead AND {_possible(percent, 'at_size', 'lead_at')}").groupBy("key", "lead").agg(F.count("*").alias("n"))
    first = saved(led.groupBy("key").agg(F.max(F.struct("n", "lead"))["lead"].alias("a")).select("a", F.col("key").alias("b")), "ngram-leaders")
    links = saved(_links(first, texts, size, percent, classes), "ngram-links")
    roots = connected_components(links)

    placed = saved(shared.join(roots, shared["key"] == roots["node"], "left").select("gram", "at_size", "key", F.coalesce("root", "key").alias("root")), "ngram-placed")
    split = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("gram")
    apart = placed.join(split, "gram")
    # Two texts share more than their sizes' least similarity asks of the smaller one alone, so it takes part with a
    # shorter prefix.  Texts of one template that differ too much to link seldom meet then.
    short = apart.where(f"{100 + percent} * ((at_size & 4294967295) - shiftright(at_size, 32)) >= {2 * percent} * (at_size & 4294967295)")
    smaller = "struct(x.at_size & 4294967295, x.key) < struct(y.at_size & 4294967295, y.key)"
    pairs = short.alias("x").join(apart.alias("y"), F.expr(f"x.gram = y.gram AND x.root <> y.root AND {smaller} AND {_possible(percent, 'x.at_size', 'y.at_size')}"))
    pairs = pairs.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
    tried = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = saved(_links(saved(pairs.join(tried, ["a", "b"], "left_anti"), "ngram-pairs"), texts, size, percent, classes), "ngram-links")
    roots = connected_components(links.union(more))

    rows = saved(_sizes(source, size, classes), "ngram-sizes").join(roots, F.col("key") == F.col("node"), "left")
    rows = rows.select("id", "n", F.when(F.col("n") > 0, F.coalesce("root", "key")).alias("root"))
    smallest = rows.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("smallest"))
    return rows.join(smallest, "root", "left").select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))
