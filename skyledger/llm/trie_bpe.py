"""Byte-level BPE with words encoded over a shared trie, and its decoding.

The encoding of a word's beginning ends in one certain token, and that token
with the one before it decides whether the next one fits.  So the last token of
every beginning is enough to encode a word, and words that begin alike share the
work.  Distinct words are visited in sorted order, which is the depth-first
order of their trie: going from one word to the next keeps the last tokens of
the beginning they share.
"""

import hashlib
import json
import struct
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from skyledger.llm.arrow_text import blocks

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: White space whose split depends on more than the words beside it.
_WIDE_SPACE = regex.compile(rf"[{_SPACE}]{{3}}|[{_SPACE}]{{2}}\Z")
#: Encoded words kept by a task, at about 200 bytes each.
CACHED_WORDS = 500_000
#: Pairs of tokens judged so far that a worker process keeps from one task to the next, with all that was learnt beside them.
KEPT_PAIRS = 100_000
_TAIL = 4
#: Before a known chunk of text that has no space before it.
_ALONE = "\0"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable bytes stand for themselves, others follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieTokenizer:
    """Encodes and decodes with the vocabulary and merges of a byte-level BPE tokenizer file (its JSON text)."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        letters, model = _byte_letters(), parsed["model"]
        ids = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
        self.specials = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.bytes_of = {i: b for b, i in ids.items()} | {i: s.encode() for s, i in self.specials.items()}
        self.ids = ids
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = (bytes(letters[c] for c in part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            self.merges[ids[a], ids[b]] = rank, ids[a + b]
        self.made_of = {token: (rank, pair) for pair, (rank, token) in self.merges.items()}
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        #: Lengths of the tokens of over ``_TAIL`` bytes that end in a given tail, longest first.
        self.long_tokens: dict[bytes, list[int]] = {}
        for n, tail in sorted({(len(token), token[-_TAIL:]) for token in ids if len(token) > _TAIL}, reverse=True):
            self.long_tokens.setdefault(tail, []).append(n)
        #: Of each tail met so far: those lengths, and the (length, id) of the tokens within the tail.
        self.tails: dict[bytes, tuple[list[int], list[tuple[int, int]]]] = {}
        self.fits: dict[int, bool] = {}
        self.encoded: dict[str, bytes] = {}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None

    def _merged(self, data: bytes) -> list[int]:
        """Plain BPE of a few bytes: merge the first pair of the best rank until none is left."""
        tokens = [self.byte_ids[b] for b in data]
        while True:
            known = [(self.merges[p][0], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in self.merges]
            if not known:
                return tokens
            at = min(known)[1]
            tokens[at : at + 2] = [self.merges[tokens[at], tokens[at + 1]][1]]

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at the left (0) or right (1) edge of ``token`` while it is merged, and the rank that ends each."""
        if (token, side) not in self.edges:
            rank, parts = self.made_of.get(token, (0.0, None))
            self.edges[token, side] = [*([(t, min(r, rank)) for t, r in self._edge(parts[side], side)] if parts else []), (token, float("inf"))]
        return self.edges[token, side]

    def _fit(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: nothing) in an encoding.

        It can't if, while both are merged, the tokens at their border have a merge
        that comes before the next one inside either. Of one rank, the left comes first.
        """
        fits = True
        if before < 0:
            fits = self._merged(self.bytes_of[token]) == [token]
        else:
            left, right, i, j = self._edge(before, 1), self._edge(token, 0), 0, 0
            while True:
                (a, a_ends), (b, b_ends) = left[i], right[j]
                rank = self.merges.get((a, b), (None,))[0]
                if rank is not None and rank < a_ends and rank <= b_ends:
                    fits = False
                    break
                if a_ends == b_ends == float("inf"):
                    break
                i, j = (i + 1, j) if a_ends <= b_ends else (i, j + 1)
        if len(self.fits) > 2 * CACHED_WORDS:
            self.fits.clear()
        self.fits[before << 32 | token] = fits
        return fits

    def _tail(self, tail: bytes) -> tuple[list[int], list[tuple[int, int]]]:
        within = [(n, self.ids[tail[-n:]]) for n in range(len(tail), 0, -1) if tail[-n:] in self.ids]
        if len(self.tails) > CACHED_WORDS:
            self.tails.clear()
        self.tails[tail] = found = self.long_tokens.get(tail, []), within
        return found

    def _last(self, word: bytes, end: int, last: list[int]) -> int:
        """The last token of the encoding of ``word[:end]``, given those of all shorter beginnings."""
        tail = word[end - _TAIL : end] if end > _TAIL else word[:end]
        longer, within = self.tails.get(tail) or self._tail(tail)
        for n in longer:
            if n <= end and (token := self.ids.get(word[end - n : end])) is not None:
                fits = self.fits.get(last[end - n] << 32 | token)
                if fits or fits is None and self._fit(last[end - n], token):
                    return token
        for n, token in within:
            fits = self.fits.get(last[end - n] << 32 | token)
            if fits or fits is None and self._fit(last[end - n], token):
                return token
        raise ValueError("the merges don't fit the vocabulary")

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Token ids of each distinct word."""
        out, path, last, size = {}, b"", [-1], self.bytes_of
        for word in sorted(words):
            shared = len(commonprefix((path, word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                last.append(self._last(word, end, last))
            path, end, tokens = word, len(word), []
            while end:
                tokens.append(last[end])
                end -= len(size[last[end]])
            out[word] = tokens[::-1]
        return out

    def _add(self, chunks: Iterable[str]) -> None:
        """Encode chunks of text that aren't known yet, and the words in them."""
        known = self.encoded
        pieces = {c: _PIECES.findall(c[1:] if c[0] == _ALONE else " " + c) if c else [" "] for c in chunks}
        # A word with a space before it is known without that space, any other with a mark.
        keys = {p: p[1:] if p[0] == " " and p[1:2] != _ALONE else _ALONE + p for x in pieces.values() for p in x}
        new = {p.encode(): key for p, key in keys.items() if key not in known}
        known.update((new[w], struct.pack(f"<{len(x)}I", *x)) for w, x in self.encode_words(new).items())
        known.update((c, b"".join([known[keys[p]] for p in x])) for c, x in pieces.items() if len(x) > 1 or keys[x[0]] != c)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers."""
        chunked = []
        for text in texts:
            chunks: list[str] = []
            for part in self.special_pattern.split(text) if any(s in text for s in self.specials) else [text]:
                if part in self.specials:
                    chunks.append(_ALONE + part)
                elif _ALONE in part or _WIDE_SPACE.search(part):
                    chunks += [_ALONE + p for p in _PIECES.findall(part)]
                elif part:
                    # A word goes with the space before it; no piece reaches over the next one.
                    first, *others = part.split(" ")
                    chunks += [_ALONE + first, *others] if first else others
            chunked.append(chunks)
        known, every = self.encoded, set().union(*chunked)
        missing = [c for c in every if c not in known]
        if len(missing) + len(known) > CACHED_WORDS:
            known.clear()
            missing = every
        known.update((_ALONE + s, struct.pack("<I", i)) for s, i in self.specials.items())
        self._add([c for c in missing if c not in known])
        return [b"".join(map(known.__getitem__, chunks)) for chunks in chunked]

    def forget(self) -> None:
        """Free encoded words and, once it is much, all else that was learnt from texts; it is learnt anew when needed.

        What stays is scattered among the words, so the memory of many words is only free when all of it goes.
        """
        self.encoded.clear()
        if len(self.fits) > KEPT_PAIRS:
            for learnt in (self.fits, self.tails, self.edges):
                learnt.clear()

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_loaded: dict[str, TrieTokenizer] = {}


def _tokenizer(definition: str) -> TrieTokenizer:
    """One tokenizer for all tasks of a worker process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = TrieTokenizer(definition)
    return _loaded[key]


def encode_texts(docs: DataFrame, definition: str, text: str = "text", keep: list[str] | None = None, with_text: bool = False) -> DataFrame:
    """``docs``, or its columns ``keep``, with ``token_ids`` and what they decode to.

    ``token_ids`` holds little-endian 32-bit ids, ``n_tokens`` their number,
    ``ids_sha256`` their digest and ``decoded_sha256`` that of the decoded text,
    or ``decoded`` the text itself with ``with_text``.  Strings of special tokens
    in a text become those tokens.  Null and empty texts have no ids.
    ``definition`` is the JSON text of a byte-level BPE tokenizer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    last = "decoded" if with_text else "decoded_sha256"
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField(last, T.StringType())]
    fields += [T.StructField("token_ids", T.BinaryType())] * with_text
    names = {f.name for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    kind = T.StructType([docs.schema[c] for c in kept] + fields)

    def encoded(batches: Iterator[pa.RecordBatch], tokenizer: TrieTokenizer) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            ids = tokenizer.encode([t or "" for t in batch.column(text).to_pylist()])
            decoded = [tokenizer.decode(x) for x in ids]
            new = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string())]
            new += [pa.array(decoded, pa.string()), pa.array(ids, pa.binary())] if with_text else [pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded], pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], kind.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        yield from encoded(batches, tokenizer)
        # The worker process goes on to other tasks, which need the memory.
        tokenizer.forget()
        pa.default_memory_pool().release_unused()

    return docs.select(*dict.fromkeys(f"`{c}`" for c in [*kept, text])).mapInArrow(run, kind)
