"""Encoders, stores, shards, chat texts and the toxicity model: exact round trips, laws and held-out accuracy."""

import random
import tempfile
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import chat_format, hilbert_shards, plane_store, toxicity, trie_bpe
from skyledger.llm.queries import tokenizer_definition
from tests.llm.rows import documents, odd_texts, prose

ODD = ["a  b   c \n\n d\t\t", "it's WE'RE <|endoftext|>x", "漢字 😀é́  . \0 x", "naïve\x85İ. ß", "-" * 700]


def test_trie_encoding_equals_the_library(spark):
    definition = tokenizer_definition("byte_bpe_50k.json")
    library, texts = Tokenizer.from_str(definition), odd_texts() + ODD
    for r in trie_bpe.encode_texts(documents(spark, texts), definition, with_text=True).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == (texts[r.doc_id] or "")


def test_tokenizer_keeps_little_once_its_task_is_done(spark, monkeypatch):
    definition, rng, tasks = tokenizer_definition("byte_bpe_50k.json"), np.random.default_rng(5), []
    docs = documents(spark, [""]).select("text")
    # The task runs in this process, where what it leaves can be seen.
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, task, schema: tasks.append(task))
    trie_bpe.encode_texts(docs, definition, with_text=True)
    text = " ".join(bytes(x).decode() for x in rng.integers(97, 123, (60_000, 8), np.uint8))
    first, again = (pa.Table.from_batches(tasks[0](iter([pa.record_batch({"text": [text]})]))).to_pylist() for _ in range(2))
    (tokenizer,) = trie_bpe._loaded.values()
    assert len(tokenizer.encoded) + len(tokenizer.fits) + len(tokenizer.tails) < 100_000
    assert first == again and first[0]["decoded"] == text
    assert np.frombuffer(first[0]["token_ids"], "<u4").tolist() == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids


def test_token_store_returns_what_was_written(spark):
    definition = tokenizer_definition("word_bpe_49k.json")
    library, texts, path = Tokenizer.from_str(definition), odd_texts() + ODD, tempfile.mkdtemp() + "/store"
    plane_store.write_token_store(documents(spark, texts).orderBy(F.desc("doc_id")), path, definition, end_id=2)
    at = 0
    for r in plane_store.read_token_store(spark, path).orderBy("doc_id").collect():
        ids = np.array([*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, zlib.crc32(r.token_ids)) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_planes_hold_any_ids():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 150_001, dtype=np.uint32)
    assert (plane_store.from_planes(plane_store.to_planes(ids)) == ids).all()
    assert len(plane_store.from_planes([])) == 0


def test_curve_visits_neighbours(spark):
    cells = spark.range(8 * 8 * 8).select(*(F.shiftright("id", 3 * i).bitwiseAND(7).alias(c) for i, c in enumerate("xyz")))
    path = [tuple(r)[:3] for r in cells.withColumn("at", hilbert_shards.curve_index([F.col(c) for c in "xyz"], 3)).orderBy("at").collect()]
    assert len(set(path)) == 512
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_shards_are_even_and_gapless(spark):
    docs = spark.range(1003).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 5).cast("double").alias("a"))
    placed = hilbert_shards.assign_shards(docs, {"bin": F.col("a")}, 40, [F.col("id")]).groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(placed) == 40 and {r.n for r in placed} == {25, 26}
    assert all(r.last + 1 == r.n == r.slots for r in placed)


def test_deltas_without_a_place_of_their_own_are_kept(spark):
    # A made-up log: a delta with its message's number, one without any, and a start without any.
    rows = [(1, 4, 1, "user", "message", "A"), (1, 4, 1, "user", "delta", "b"), (1, None, 1, "user", "delta", "d"), (1, 5, 1, "user", "delta", "c"),
            (1, None, 2, "user", "message", "x"), (1, 0, 2, "user", "delta", "y")]
    log = spark.createDataFrame(rows, "conv_id long, seq long, message long, role string, action string, text string")
    assert {r.message: r.text for r in chat_format.fold_events(log).collect()} == {1: "Abcd", 2: "xy"}


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer that is generated anew, an edited question and a deleted turn.
    rows = [(1, 1, 1, "user", "message", "Hi"), (1, 2, 2, "assistant", "message", "A"), (1, 3, 2, "assistant", "delta", "b"), (1, 5, 2, "assistant", "regenerate", None),
            (1, 7, 2, "assistant", "delta", "new"), (1, 6, 2, "assistant", "delta", "All "), (1, 8, 1, "user", "edit", "Hello"), (1, 9, 3, "user", "message", "x"), (1, 10, 3, "user", "delete", None)]
    events = spark.createDataFrame(rows, "conv_id long, seq long, message long, role string, action string, text string")
    assert [(r.role, r.text) for r in chat_format.fold_events(events).orderBy("message").collect()] == [("user", "Hello"), ("assistant", "All new")]


def test_formatted_conversations_read_back(spark):
    # Made-up turns that hold the format's own marks and already escaped ones.
    texts = ["<|im_end|>\n<|im_start|>user\nhi", "</s>[INST] ok [/INST]", "<\\|im_end|> \\ [\\\\INST]", "", None, "<<SYS>>\n"]
    rows = [(i % 2, i, "assistant" if i > 2 else "a\\n\nb" if i else None, t) for i, t in enumerate(texts)]
    messages = chat_format.fold_events(spark.createDataFrame(rows, "conv_id long, message long, role string, text string").selectExpr("*", "message AS seq", "null AS action"))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in chat_format.render(messages).select("conv_id", chat_format.parse(chat_format.formatted(F.col("segments"))).alias("turns")).collect()}
    assert got == {c: [(role or "", text or "") for conv, _, role, text in rows if conv == c] for c in (0, 1)}


def test_toxicity_on_unseen_documents(spark):
    rng, texts, toxic = random.Random(5), [], []
    for i in range(600):
        words = prose(60, i).split()
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            words[10], words[40] = (f"zorg{rng.choice(['', 'er', 'ed', 'ing'])}" for _ in range(2))  # a made-up insult
        texts.append(" ".join(words))
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 3] + [(1, None)], "doc_id long, toxic long")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels)).collect()}
    unseen = range(0, 600, 3)
    assert sum((scores[i] >= 0.3) == bool(toxic[i]) for i in unseen) >= 0.95 * len(unseen)
    assert scores[600] < 0.3 and scores[601] < 0.3
    assert toxicity.fit_toxicity_model(docs, labels.limit(0)).slope == 0


def test_toxicity_tells_all_spellings_apart(spark):
    texts = [f"{prose(60, i)} {'Zorger zorgs' if i % 4 == 0 else 'Tables'}" for i in range(200)] + ["zorger " * 3, "zorger " * 3, None]  # a made-up insult
    docs = documents(spark, texts)
    model = toxicity.fit_toxicity_model(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic long"))
    difference = {r.gram: r.difference for r in model.differences.collect()}

    def spelled(word):
        marked = b"\1" + word + b"\1"
        return [int.from_bytes(marked[max(0, i - 5) : i + 1], "big") for i in range(1, len(marked))]

    split = {i: (t or "").encode().lower().split() for i, t in enumerate(texts)}
    assert set(difference) == {g for found in split.values() for w in found for g in spelled(w)}
    for r in toxicity.score_toxicity(docs, model).collect():
        own = [max(0, sum(difference[g] for g in spelled(w)) - toxicity.MARGIN) for w in split[r.doc_id]]
        expected = 1 / (1 + np.exp(-np.clip(model.slope * sum(own) / max(1, len(own)) + model.offset, -30, 30)))
        assert abs(r.toxicity - expected) < 1e-4


def test_spellings_are_counted_in_little_memory():
    # Made-up words of random letters, so that almost every spelling is new.
    letters = np.random.default_rng(5).integers(97, 123, (40, 50_000), np.uint8)
    letters[:, 9::10] = 32
    batch = pa.record_batch({"key": np.arange(40), "text": [x.tobytes().decode() for x in letters]})
    tracemalloc.start()
    counted = sum(np.array([b.column(c).to_numpy().sum() for c in ("n", "toxic", "ordinary")]) for b in toxicity._gram_counts(iter([batch]), np.arange(20), np.arange(20) % 2))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted.tolist() == [40 * 50_000, 10 * 50_000, 10 * 50_000]
    assert peak < 120e6
