"""Word and shingle hashes of Arrow text columns, computed on whole buffers.

A column's UTF-8 bytes are hashed word by word with array operations, so a task
spends a few nanoseconds a byte instead of a Python call a word.  Two words get
the same 64-bit hash when their bytes are equal after the lower-casing of A-Z.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; bounds a task's memory unless one text is longer.
BLOCK_BYTES = 2 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but digits and letters separates words.
NON_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _powers[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x)])) for x in (_BASE, _INVERSE)]
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and each text's start (one more entry than texts). Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at, done = 0, 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, to - at)
            at, done = to, int(ends[to - 1])


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each word, in order: its hash, the row of its text, its first byte and the byte after it."""
    data, starts = text_bytes(texts)
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    inside = ~separators[data]
    cut = np.zeros(n + 1, bool)
    cut[starts] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    first = np.flatnonzero(inside & (~before | cut[:-1]))
    last = np.flatnonzero(inside & (~after | cut[1:])) + 1
    power, inverse = _power_tables(n)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * power[:n])])
    row = np.searchsorted(starts, first, "right") - 1
    return mix((total[last] - total[first]) * inverse[first]), row, first - starts[row], last - starts[row]


def shingles(hashes: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their rows; a text of fewer words gives one run of all."""
    counts = np.bincount(rows, minlength=n_rows)
    firsts = np.cumsum(counts) - counts
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for j in range(size):
        out = out * _BASE + hashes[j : j + n]
    whole = rows[:n] == rows[size - 1 : size - 1 + n]
    out, at = out[whole], rows[:n][whole]
    for k in range(1, size):
        short = np.flatnonzero(counts == k)
        if len(short):
            h = np.full(len(short), k, np.uint64)
            for j in range(k):
                h = h * _BASE + hashes[firsts[short] + j]
            out, at = np.concatenate([out, h]), np.concatenate([at, short])
    order = np.argsort(at, kind="stable")
    return mix(out[order]), at[order]
