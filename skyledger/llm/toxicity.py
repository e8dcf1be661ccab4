"""Toxic documents, told by two language models of word spelling.

One Kneser-Ney model learns how words continue in toxic documents, the other how
they do in ordinary ones.  Both fall back to the same shorter contexts, counted
over all documents, so a rare expression costs both models the same and doesn't
decide.  A document's score is the difference of the two log-likelihoods per
word, made a probability by labelled documents that neither model has seen.

Spelling contexts catch a word's inflected and misspelled forms.  A context is
the up to five bytes before a letter, back to the word's start.  So a word's
likelihoods depend on its spelling alone: each distinct word is valued once, from
a table of all contexts, and texts are joined to the words that speak for toxicity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrow_text import NON_WORD, blocks, text_bytes, words
from skyledger.llm.storage import saved

#: Bytes of a letter and its context, packed in one number.
ORDER = 6
#: The filter that spares the join most words has 64 * 2 ** 17 bits, 1 MB; words that it lets through wrongly find no value.
FILTER_BITS = 17
#: Distinct words that a task remembers; words met again after that are only sent twice.
_REMEMBERED = 2_000_000
#: Labelled documents used at most: 9 MB of broadcast keys.
MAX_LABELS = 1_000_000
#: Counts that a task holds before it sends them on, 12 bytes each.
_BUFFERED = 1_000_000
#: Bytes of text spelled or looked up at once; each takes some 50 bytes of memory.
_SPELLED = 1 << 19
#: The table of limits has at most so many entries of one byte, in steps of 1 / 16.
_LIMITS, _STEPS = 1 << 22, 16
DISCOUNT = 0.5
#: A word counts by how far its difference is above this; most words differ a little by chance.
MARGIN = 2.0
_BREAK = 1
_CODES = np.arange(256, dtype=np.uint8)
_CODES[65:91] += 32
_CODES[NON_WORD] = _BREAK


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each letter and word end with its context, as a number, and its text's row."""
    data, starts = text_bytes(texts)
    lengths = np.diff(starts)
    # A break after each text ends its last word and starts the next text's first.
    codes = np.insert(_CODES[data], starts[1:], _BREAK) if len(data) else np.full(len(texts), _BREAK, np.uint8)
    codes = np.concatenate([np.full(1, _BREAK, np.uint8), codes])
    grams = codes.astype(np.uint64)
    alive = np.ones(len(codes), bool)
    for j in range(1, ORDER):
        before = np.zeros(len(codes), np.uint8)
        before[j:] = codes[:-j]
        before *= alive
        grams |= before.astype(np.uint64) << np.uint64(8 * j)
        alive &= before > _BREAK
    keep = (codes != _BREAK) | np.concatenate([[False], codes[:-1] != _BREAK])
    rows = np.repeat(np.arange(len(texts)), lengths + 1)
    return grams[1:][keep[1:]], rows[keep[1:]]


def _summed(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Distinct grams and their three counts, from parts (which count, distinct grams, their number)."""
    grams = np.unique(np.concatenate([found for _, found, _ in parts]))
    total = np.zeros((3, len(grams)), np.int64)
    for kind, found, n in parts:
        total[kind, np.searchsorted(grams, found)] += n
    return [grams, *total]


@dataclass(frozen=True)
class ToxicityModel:
    """``differences``: (gram, difference) of each letter in context, a table as long as the texts need; a score's slope and offset."""

    differences: DataFrame
    slope: float
    offset: float


def _key(doc_id: str) -> F.Column:
    return F.xxhash64(F.col(doc_id).cast("string"))


def _gram_counts(batches: Iterator[pa.RecordBatch], keys: np.ndarray, classes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(gram, n, toxic, ordinary) of a task's texts; the labelled ones' ``keys`` are sorted."""

    def sent(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        total = _summed(parts)
        for i in range(0, len(total[0]), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[i : i + 100_000]) for x in total], ["gram", "n", "toxic", "ordinary"])

    parts, size = [(0, np.zeros(0, np.int64), np.zeros(0, np.int32))], 0
    for batch in blocks(batches, limit=_SPELLED):
        grams, rows = _grams(batch.column("text"))
        own = batch.column("key").to_numpy()
        at = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
        kind = np.where(keys[at] == own, classes[at], -1) if len(keys) else np.full(len(own), -1)
        for chosen, column in ((kind == 1, 1), (kind == 0, 2), (None, 0)):
            found, n = np.unique(grams if chosen is None else grams[chosen[rows]], return_counts=True)
            parts.append((column, found.view(np.int64), n.astype(np.int32)))
            size += len(found)
        if size > _BUFFERED:
            yield from sent(parts)
            parts, size = parts[:1], 0
    yield from sent(parts)


def _count(docs: DataFrame, labels) -> DataFrame:
    """(gram, n, toxic, ordinary): counts over all texts and over those of each class."""
    found = docs.mapInArrow(lambda batches: _gram_counts(batches, *labels.value), "gram long, n long, toxic long, ordinary long")
    return found.groupBy("gram").agg(*(F.sum(c).alias(c) for c in ("n", "toxic", "ordinary")))


def _differences(counts: DataFrame) -> DataFrame:
    """(gram, difference): how much likelier the letter is after its context in toxic than in ordinary texts."""
    shorter = F.col("gram").bitwiseAND((1 << 8 * (ORDER - 1)) - 1)
    rows = counts.withColumns({"context": F.shiftright("gram", 8), "short": shorter, "short_context": F.shiftright(shorter, 8)})
    by = {c: Window.partitionBy(c) for c in ("context", "short", "short_context")}
    # How many longer contexts a letter follows, of all those of its shorter context.
    rows = rows.withColumns({"follows": F.count("*").over(by["short"])})
    rows = rows.withColumns({"all_follow": F.count("*").over(by["short_context"]), "letters": F.sum(1 / F.col("follows")).over(by["short_context"])})
    shared = (F.col("follows") - DISCOUNT + DISCOUNT * F.col("letters") / 64) / F.col("all_follow")

    def likelihood(n: str) -> F.Column:
        total = F.sum(n).over(by["context"])
        spared = DISCOUNT * F.sum(F.when(F.col(n) > 0, 1).otherwise(0)).over(by["context"])
        return F.when(total > 0, (F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) + spared * F.col("shared")) / total).otherwise(F.col("shared"))

    return rows.withColumn("shared", shared).select("gram", F.log(likelihood("toxic") / likelihood("ordinary")).alias("difference"))


def _limits(differences: DataFrame) -> np.ndarray:
    """For each remainder of a gram: no gram that has it speaks more for toxicity than this.

    A word whose limits don't add up to the margin has no value.  Limits are rounded up
    and 0 at least, and those beyond a byte are endless, so no word is lost.
    """
    found = differences.where("difference > 0")
    size = min(_LIMITS, max(1 << 16, 8 * found.count())) - 1
    limit = F.least(F.ceil(F.col("difference") * _STEPS), F.lit(255)).cast("int")
    rows = found.groupBy((F.col("gram") % size).cast("int").alias("slot")).agg(F.max(limit).alias("limit")).toArrow()
    table = np.zeros(size, np.uint8)
    table[rows.column("slot").to_numpy()] = rows.column("limit").to_numpy()
    return table


def _word_values(texts: DataFrame, differences: DataFrame) -> DataFrame:
    """(word, value) of each distinct word that is clearly likelier in toxic texts; its value is by how much."""
    limits = texts.sparkSession.sparkContext.broadcast(_limits(differences))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in blocks(batches, limit=_SPELLED):
            grams, _ = _grams(batch.column("text"))
            ends = np.flatnonzero((grams & np.uint64(255)) == _BREAK) + 1
            found, first = np.unique(words(batch.column("text"), NON_WORD)[0].view(np.int64), return_index=True)
            most = limits.value[grams % np.uint64(len(limits.value))].astype(np.int64)
            most = np.diff(np.concatenate([[0], np.cumsum(np.where(most == 255, 1 << 20, most))[ends - 1]]))
            likely = most[first] > MARGIN * _STEPS
            found, first = found[likely], first[likely]
            new = ~np.isin(found, seen)
            seen = np.concatenate([seen if len(seen) < _REMEMBERED else seen[:0], found[new]])
            spelled = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(grams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(found[new]), spelled.take(pa.array(first[new]))], ["word", "grams"])

    known = texts.select("text").mapInArrow(spell, "word long, grams array<long>").groupBy("word").agg(F.first("grams").alias("grams"))
    summed = known.select("word", F.explode("grams").alias("gram")).join(differences, "gram").groupBy("word").agg(F.round(F.sum("difference") - MARGIN, 6).alias("value"))
    return saved(summed.where("value > 0"), "toxicity-words")


def _means(texts: DataFrame, differences: DataFrame) -> DataFrame:
    """(of_text, mean) of each distinct text of ``texts`` (of_text, text): its words' values per word. Texts without such words are left out."""
    values = _word_values(texts, differences)
    slot, bit = F.col("word").bitwiseAND((1 << FILTER_BITS) - 1), F.shiftright("word", FILTER_BITS).bitwiseAND(63)
    bits = values.groupBy(slot.alias("slot")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))).alias("bits")).toArrow()
    table = np.zeros(1 << FILTER_BITS, np.int64)
    table[bits.column("slot").to_numpy()] = bits.column("bits").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=_SPELLED):
            found, rows, _, _ = words(batch.column("text"), NON_WORD)
            found, total = found.view(np.int64), np.bincount(rows, minlength=batch.num_rows)
            maybe = (shared.value[found & ((1 << FILTER_BITS) - 1)] >> ((found >> FILTER_BITS) & 63)) & 1 == 1
            found, rows = found[maybe], rows[maybe]
            order = np.lexsort((found, rows))
            found, rows = found[order], rows[order]
            first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])])) if len(found) else np.zeros(0, np.int64)
            share = np.diff(np.append(first, len(found))) / total[rows[first]]
            yield pa.RecordBatch.from_arrays([batch.column("of_text").take(pa.array(rows[first])), pa.array(found[first]), pa.array(share)], ["of_text", "word", "share"])

    # Copies of a text have equal shares and count once.
    found = texts.mapInArrow(find, "of_text long, word long, share double").groupBy("of_text", "word").agg(F.max("share").alias("share"))
    return found.join(values, "word").groupBy("of_text").agg(F.round(F.sum(F.col("share") * F.col("value")), 9).alias("mean"))


def _calibrated(docs: DataFrame, labels: DataFrame, differences: DataFrame) -> tuple[float, float]:
    """Slope and offset of the logistic curve from differences to probabilities, on documents the models haven't seen."""
    own = docs.join(F.broadcast(labels), "key").select(F.xxhash64("text").alias("of_text"), "text", "toxic")
    means = _means(own.select("of_text", "text"), differences)
    rows = own.select("of_text", "toxic").join(means, "of_text", "left").groupBy(F.round(F.coalesce("mean", F.lit(0.0)), 4).alias("mean"), "toxic").count().orderBy("mean", "toxic").collect()
    if len({r.toxic for r in rows}) < 2:
        return 0.0, -3.0
    x, y, n = (np.array(v, float) for v in zip(*rows, strict=True))
    scale = max(1e-6, float(np.sqrt(np.average((x - np.average(x, weights=n)) ** 2, weights=n))))
    x, w = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (n * (y - p)) - 0.01 * w)
    return float(w[0]) / scale, float(w[1])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and all texts of ``docs``.

    A quarter of the labelled documents only sets the probabilities.  Labels
    that are null or repeated with another value are left out; of more than
    ``MAX_LABELS`` labels a fixed part is used.  Without labels of both classes
    every document is taken for ordinary.
    """
    spark = docs.sparkSession
    known = labels.where("toxic IN (0, 1)").groupBy(_key(doc_id).alias("key")).agg(F.min("toxic").cast("long").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other").drop("other")
    share = min(1.0, 0.98 * MAX_LABELS / max(1, labels.count()))
    known = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000)).toArrow().sort_by("key")
    keys, classes = (known.column(i).to_numpy() for i in range(2))
    last = keys % 4 == 0
    texts = docs.select(_key(doc_id).alias("key"), F.col(text).alias("text"))
    learn = spark.sparkContext.broadcast((keys[~last], classes[~last]))
    tune = spark.createDataFrame(pa.table({"key": pa.array(keys[last], pa.int64()), "toxic": pa.array(classes[last], pa.int64())}))
    differences = saved(_differences(saved(_count(texts, learn), "toxicity-counts")), "toxicity-differences")
    return ToxicityModel(differences, *_calibrated(texts, tune, differences))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, with ``toxicity`` from 0 to 1. Null and empty texts get the score of a text that speaks for neither class."""
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "toxicity"]
    key = F.xxhash64(text)
    means = saved(_means(docs.select(key.alias("of_text"), F.col(text).alias("text")), model.differences), "toxicity-means")
    rows = docs.select(key.alias("of_text"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row")).join(means, "of_text", "left")
    odds = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), model.slope * F.coalesce("mean", F.lit(0.0)) + model.offset))
    return rows.select("row.*", (1 / (1 + F.exp(-odds))).alias("toxicity"))
