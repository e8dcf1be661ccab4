"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are fitted by ball k-means.  All parts assigned to an entry form a ball
around it, whose radius is its farthest part's distance.  Another entry can only
take a part from the ball if it lies within two radii, so those entries are its
neighbours.  A part nearer to its entry than half the way to the closest neighbour
is in the stable core and stays without any comparison.  The rest lie in rings: a
part is compared with the neighbours within twice its own distance, and no others.
The result is exact, also in ties.

Spark keeps the vectors and their codes in tables between the rounds.  Only the
codebooks, whose size the settings fix, pass through the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.storage import saved

#: Components become whole numbers in steps of 1 / 256.
SCALE = 256
#: Whole components are held within these bounds, so that a long holds every squared distance.
LARGEST = 1 << 24
#: Vectors compared at once; bounds a task's memory.
BATCH = 8192


class CodedVectors(NamedTuple):
    """``rows`` are the input rows with code (binary, one byte a part) and error; ``codebooks`` has an array (part, entry, component)."""

    rows: DataFrame
    codebooks: np.ndarray


def nearest_entries(parts: np.ndarray, entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; the lower index wins a tie.

    ``own`` is the entry that each part belongs to so far.  Any entry will do, but the
    nearer it is, the fewer are compared.
    """

    def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return ((a - b) ** 2).sum(-1)

    gaps = distance(entries[:, None], entries[None])
    order = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, order, 1)
    reach = 4 * distance(parts, entries[own])
    balls = np.zeros(len(entries), np.int64)
    np.maximum.at(balls, own, reach)
    neighbours = (gaps <= balls[:, None]).sum(1)
    best, least = own.copy(), reach // 4
    ring = np.arange(len(parts))
    for k in range(int(neighbours.max(initial=0))):
        # Parts whose twofold distance ends before the k-th neighbour are settled.
        ring = ring[gaps[own[ring], k] <= reach[ring]]
        if not len(ring):
            break
        other = order[own[ring], k]
        far = distance(parts[ring], entries[other])
        better = (far < least[ring]) | ((far == least[ring]) & (other < best[ring]))
        best[ring[better]], least[ring[better]] = other[better], far[better]
    return best, least


def _whole(vectors: pa.Array, n_parts: int) -> np.ndarray:
    """Vectors of equal length as whole numbers: (vector, part, component)."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return np.clip(values, -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), n_parts, -1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            yield batch.slice(at, BATCH)


def _assign(rows: DataFrame, codebooks: np.ndarray, vector: str) -> DataFrame:
    """``rows`` with code and error by these codebooks, starting from the codes they have."""
    kind = T.StructType([*(f for f in rows.schema.fields if f.name not in ("code", "error")), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            parts = _whole(batch.column(vector), len(codebooks))
            before = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(parts), -1).astype(np.int64)
            found = [nearest_entries(parts[:, p], entries, before[:, p]) for p, entries in enumerate(codebooks)]
            codes = np.column_stack([best for best, _ in found]).astype(np.uint8)
            new = {"code": pa.array([c.tobytes() for c in codes], pa.binary()), "error": pa.array(sum(least for _, least in found))}
            yield pa.RecordBatch.from_arrays([new[name] if name in new else batch.column(name) for name in kind.names], kind.names)

    return rows.mapInArrow(coded, kind)


def _centred(rows: DataFrame, codebooks: np.ndarray, vector: str) -> np.ndarray:
    """Codebooks whose entries are the means of their parts, rounded down; an entry without parts stays."""
    n_parts, n_entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((n_parts, n_entries), np.int64)
        for batch in _slices(batches):
            parts = _whole(batch.column(vector), n_parts)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(parts), -1)
            for p in range(n_parts):
                np.add.at(sums[p], codes[:, p], parts[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=n_entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    partial = rows.select(vector, "code").mapInArrow(summed, "part long, entry long, n long, sums array<long>")
    totals = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(width))).alias("sums"))
    moved = codebooks.copy()
    for r in totals.collect():  # one row an entry at most
        moved[r.part, r.entry] = [s // r.n for s in r.sums]
    return moved


def code_vectors(rows: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", parts: int = 16, entries: int = 64, rounds: int = 2) -> CodedVectors:
    """Code each vector by the nearest entry of each part's codebook, after fitting the codebooks.

    Codebooks start as the parts of the vectors with the ``entries`` smallest ids
    (256 at most), and each round moves every entry to the mean of its parts.  Rows
    whose vector is null, or holds a null, NaN or infinite component, are left out, and
    so are those whose length isn't that of the first vector; that length must be a
    multiple of ``parts``.  Components beyond 65,536 count as that.  Null ids come
    last, repeated rows are coded alike, and columns named code or error are replaced.
    Without vectors, there are no rows and the codebooks are empty.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = rows.drop("code", "error").where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad)
    smallest = [F.col(vec_id).asc_nulls_last(), F.col(vector)]
    first = kept.orderBy(*smallest).select(F.size(vector)).first()
    length = first[0] if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size(vector) == length)
    start = pa.array([r[0] for r in kept.orderBy(*smallest).select(vector).limit(entries).collect()], pa.list_(pa.float64()))
    codebooks = _whole(start, parts).transpose(1, 0, 2) if len(start) else np.zeros((parts, 0, length // parts), np.int64)
    coded = kept.withColumn("code", F.lit(bytes(parts)))
    for turn in range(rounds + 1):
        coded = saved(_assign(coded, codebooks, vector), f"vector-codes-{turn}")
        if turn < rounds:
            codebooks = _centred(coded, codebooks, vector)
    return CodedVectors(coded, codebooks)
