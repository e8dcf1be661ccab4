"""Token ids of documents in compact files of byte planes.

Documents are sorted by id and written as chunks of whole documents.  A chunk's
ids are cut into blocks of fixed size; each block is transposed, so that all
lowest bytes lie together, then all second bytes and so on, and each such plane
is compressed by itself.  Upper bytes hardly vary and shrink to almost nothing.

A store is a folder of two tables.  ``chunks`` has one row a chunk: its shard and
number, its documents and their lengths, and its planes.  ``index`` has one row
a shard: the ids and documents before it, so that a reader finds any document's
place without reading earlier shards.  Both are Parquet, which any file system
that Spark knows can hold and whose commits survive lost executors.
"""

import os
import re
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence
from tokenizers.pre_tokenizers import WhitespaceSplit

from skyledger.llm.arrow_text import blocks

#: Ids in a block, whose planes are compressed one by one.
BLOCK_IDS = 1 << 16
#: A chunk ends with the document that brings it to so many ids.
CHUNK_IDS = 1 << 19
#: Encoded words kept by a task, at about 200 bytes each.
CACHED_WORDS = 800_000
#: Stands between words that are encoded in one call.
MARK = "\x01"
_RUNS = re.compile("[a-z]+|[^a-z]+")
_SIGNS = string.punctuation


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of each block of unsigned 32-bit ids, lowest bytes first."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(plane.tobytes()) for i in range(0, len(ids), BLOCK_IDS) for plane in ids[i : i + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` has stored."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks_of = [np.column_stack([np.frombuffer(unpack(p), np.uint8) for p in planes[i : i + 4]]) for i in range(0, len(planes), 4)]
    return np.concatenate([np.ascontiguousarray(b).view("<u4").reshape(-1) for b in blocks_of]) if blocks_of else np.zeros(0, "<u4")


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case, never joins words over a space and keeps a run of letters whole; each distinct word once."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer, self.letters = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        for tokenizer in (self.tokenizer, self.letters):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        # Runs of a-z need no normalising, and no splitting but at spaces.
        self.letters.normalizer = Sequence([])
        self.letters.pre_tokenizer = WhitespaceSplit()
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, without special tokens, as little-endian 32-bit numbers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        every = set().union(*split)
        missing = every.difference(self.words)
        if len(missing) + len(self.words) > CACHED_WORDS:
            self.words = {w: self.words[w] for w in every - missing}
        known, plain = self.words, {w: w.lower() for w in missing if w.isascii() and w.isalpha()}
        parts = {w: _parts(w) for w in missing.difference(plain)}
        letters, others, marked = [], [], []
        for p in set(plain.values()).union(*parts.values()).difference(known):
            (marked if MARK in p else letters if p.isascii() and p.isalpha() and p.islower() else others).append(p)
        self._add(letters, self.letters, ",")
        self._add(others, self.tokenizer, MARK)
        for p in marked:
            known[p] = np.array(self.tokenizer.encode(p, add_special_tokens=False).ids, "<u4").tobytes()
        known.update(zip(plain, map(known.__getitem__, plain.values()), strict=True))
        known.update({w: known[x[0]] + known[x[1]] if len(x) == 2 else b"".join([known[p] for p in x]) for w, x in parts.items()})
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _add(self, words: list[str], tokenizer: Tokenizer, mark: str) -> None:
        """Encode words without ``mark``, many in one call with a mark between them: a call costs more than a word."""
        (end_id,) = tokenizer.encode(mark, add_special_tokens=False).ids
        for i in range(0, len(words), 10_000):
            part = words[i : i + 10_000]
            ids: list[int] = []
            for x in tokenizer.encode_batch_fast([f" {mark} ".join(part[j : j + 100]) for j in range(0, len(part), 100)], add_special_tokens=False):
                ids += x.ids
                ids.append(end_id)
            found = np.array(ids, "<u4")
            data, start = found.tobytes(), 0
            for w, end in zip(part, (4 * np.flatnonzero(found == end_id)).tolist(), strict=True):
                self.words[w] = data[start:end]
                start = end + 4


def _parts(word: str) -> list[str]:
    """Parts of a word that are encoded by themselves.

    They are the runs of letters and of other characters in an ASCII word, in lower
    case, and the signs after the last letter of any other word.  Words with an
    apostrophe or with what may be a special token stay whole.
    """
    if "<" in word or "'" in word:
        return [word]
    if word.isascii():
        return _RUNS.findall(word.lower())
    core = word.rstrip(_SIGNS)
    return [core, word[len(core) :]] if len(core) < len(word) and core[-1].isascii() and core[-1].isalpha() else [word]


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    if hash(definition) not in _encoders:
        _encoders.clear()
        _encoders[hash(definition)] = WordEncoder(definition)
    return _encoders[hash(definition)]


def write_token_store(docs: DataFrame, path: str, definition: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode all texts and store their ids under the new folder ``path``, in ascending order of ``doc_id``.

    ``definition`` is a tokenizer's JSON text; its pre-tokenizer must drop white
    space.  Each document ends with ``end_id``, so a null or empty text has that id
    alone.  A null doc_id comes first; rows with one doc_id stay together.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = struct.pack("<I", end_id)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    id_type = source.schema["doc_id"].dataType
    kind = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("chunk", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("n_ids", T.LongType()),
                         T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("planes", T.ArrayType(T.BinaryType()))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(shared.value), TaskContext.get().partitionId()
        ids, names, size, chunk, start = [], [], 0, 0, 0

        def full() -> pa.RecordBatch:
            planes = to_planes(np.frombuffer(b"".join(ids), "<u4"))
            lengths = [len(x) // 4 for x in ids]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((shard, chunk, start, size, names, lengths, planes), types, strict=True)], kind.names)

        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), None, pa.list_(pa.int64()), pa.list_(pa.binary())]
        for batch in blocks(batches):
            types[4] = pa.list_(batch.column("doc_id").type)
            doc_ids = batch.column("doc_id").to_pylist()
            for i, x in enumerate(encoder.encode([t or "" for t in batch.column("text").to_pylist()])):
                ids.append(x + end)
                names.append(doc_ids[i])
                size += len(ids[-1]) // 4
                if size >= CHUNK_IDS:
                    yield full()
                    ids, names, size, chunk, start = [], [], 0, chunk + 1, start + size
        if ids:
            yield full()

    source.mapInArrow(write, kind).write.parquet(f"{path}/chunks")
    # One row a shard: few enough to be put in order by one task.
    shards = docs.sparkSession.read.parquet(f"{path}/chunks").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"), F.sum(F.size("lengths")).cast("long").alias("n_docs"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards.select("shard", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n_ids", "n_docs"))).write.parquet(f"{path}/index")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids) of each stored document.

    ``start`` counts the ids of all documents before it; ``token_ids`` are
    little-endian unsigned 32-bit numbers.
    """
    chunks = spark.read.parquet(f"{path}/chunks").join(spark.read.parquet(f"{path}/index"), "shard")
    chunks = chunks.select((F.col("start") + F.col("n_ids_before")).alias("start"), "doc_ids", "lengths", "planes")
    kind = T.StructType([T.StructField("doc_id", chunks.schema["doc_ids"].dataType.elementType), *(T.StructField(c, T.LongType()) for c in ("start", "n_tokens")), T.StructField("token_ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = from_planes(batch.column("planes")[i].as_py()).tobytes()
                lengths = batch.column("lengths")[i].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)], pa.binary())
                first = batch.column("start")[i].as_py()
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[i].values, pa.array(first + ends - lengths), pa.array(lengths), ids], kind.names)

    return chunks.mapInArrow(read, kind)
