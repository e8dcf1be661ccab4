"""Licence notices in documents, also when words were changed, added or left out.

The notices' word runs are winnowed to fingerprints in an index.  A document's
runs are looked up there; each hit names a notice and a place in it, and so
where in the document the notice would lie.  There the two are aligned word by
word, within a band around that diagonal, which gives how much of the notice is
matched and the span in the text.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.arrow_text import NON_WORD, blocks, mix, words
from skyledger.llm.license_notices import NOTICES

#: Words in a fingerprinted run, and runs of which one is kept: any four shared words in a row are found.
RUN, KEPT_OF = 3, 2
#: Words by which a notice may be shifted by what was added or left out before.
BAND = 8


def _run_hashes(found: np.ndarray) -> np.ndarray:
    out = np.zeros(max(0, len(found) - RUN + 1), np.uint64)
    for j in range(RUN):
        out = mix(out + found[j : j + len(out)])
    return out


def fingerprint_index(notices: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sorted fingerprints with their notice and place in it, and each notice's word hashes."""
    hashes, rows, _, _ = words(pa.array(notices), NON_WORD)
    texts = [hashes[rows == i] for i in range(len(notices))]
    entries = set()
    for i, text in enumerate(texts):
        runs = _run_hashes(text)
        for at in range(max(1, len(runs) - KEPT_OF + 1) if len(runs) else 0):
            least = at + int(np.argmin(runs[at : at + KEPT_OF]))
            entries.add((int(runs[least]), i, least))
    prints, which, places = zip(*sorted(entries), strict=True)
    return np.array(prints, np.uint64), np.array(which), np.array(places), texts


def align(notice: Sequence[int], text: Sequence[int], start: int, band: int = BAND) -> tuple[int, int, int]:
    """(matched, first, last): the best local alignment of a notice to the text around ``text[start:]``.

    A matched word counts 2, a changed, added or missing one -1; only cells within
    ``band`` words of the diagonal are filled.  Places are of the text's matched words.
    """
    best, above = (0, 0, 0, 0), {}
    for i, word in enumerate(notice):
        row = {}
        for j in range(max(0, start + i - band), min(len(text), start + i + band + 1)):
            score, matched, first, last = above.get(j - 1, (0, 0, -1, -1))
            if text[j] == word:
                cell = score + 2, matched + 1, first if matched else j, j
            else:
                cell = max((score - 1, matched, first, last), *((s[0] - 1, *s[1:]) for s in (above.get(j), row.get(j - 1)) if s), (0, 0, -1, -1))
            if cell[0] > 0:
                row[j] = cell
                best = max(best, cell)
        above = row
    return best[1], best[2], best[3]


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, license, coverage, start, end) of each notice found in ``docs``.

    ``coverage`` is the share of the notice's words that the text has in order, at
    least ``least``; start and end are code points.  Of overlapping finds the one with
    the most matched words stays, ties go to the higher coverage and then the earlier notice.  Letters' case,
    punctuation and white space don't matter.  Null and empty texts have no notices;
    repeated rows give repeated finds.
    """
    names = [name for name, _ in notices]
    index = fingerprint_index([notice for _, notice in notices])
    known = np.zeros(1 << 16, bool)
    known[(np.concatenate(index[3]) & np.uint64(0xFFFF)).astype(np.int64)] = True
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = T.StructType([T.StructField(doc_id, source.schema["id"].dataType), T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])

    def finds(hashes: np.ndarray, hits: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(matched, notice, first word, last word) of one text, from its rows (notice, start)."""
        found, tried = [], {}
        for notice, start in np.unique(hits, axis=0).tolist():
            if start - tried.get(notice, -BAND) < BAND // 2 and notice in tried:
                continue
            tried[notice] = start
            own = index[3][notice]
            low = max(0, start - BAND)
            matched, first, last = align(own.tolist(), hashes[low : start + len(own) + BAND].tolist(), start - low)
            if matched >= least * len(own):
                found.append((matched, notice, low + first, low + last))
        kept: list[tuple[int, int, int, int]] = []
        for x in sorted(found, key=lambda x: (-x[0], len(index[3][x[1]]), x[1], x[2])):
            if all(x[3] < k[2] or x[2] > k[3] for k in kept):
                kept.append(x)
        return sorted(kept, key=lambda x: x[2])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, which, places, texts = index
        for batch in blocks(batches):
            hashes, rows, starts, ends = words(batch.column("text"), NON_WORD)
            maybe = known[(hashes & np.uint64(0xFFFF)).astype(np.int64)]
            at = np.flatnonzero(maybe[: len(maybe) - 2] & maybe[1:-1] & maybe[2:]) if len(maybe) > 2 else np.zeros(0, np.int64)
            at = at[rows[at] == rows[at + RUN - 1]]
            run = np.zeros(len(at), np.uint64)
            for j in range(RUN):
                run = mix(run + hashes[at + j])
            low, high = (np.searchsorted(prints, run, side) for side in ("left", "right"))
            own = np.repeat(np.arange(len(at)), high - low)
            entry = np.arange(len(own)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[own]
            firsts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            row = rows[at[own]]
            out = []
            for r in np.unique(row).tolist():
                mine = row == r
                hits = np.column_stack([which[entry[mine]], at[own[mine]] - firsts[r] - places[entry[mine]]])
                data = None
                for matched, notice, first, last in finds(hashes[firsts[r] : firsts[r + 1]], hits):
                    data = data or batch.column("text")[r].as_py().encode()
                    a, b = (len(data[: int(x)].decode()) for x in (starts[firsts[r] + first], ends[firsts[r] + last]))
                    out.append((r, names[notice], matched / len(texts[notice]), a, b))
            columns = [pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(columns[0]), *columns[1:]], kind.names)

    return source.mapInArrow(scan, kind)
