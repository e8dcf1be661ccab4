"""Token splitting, the string hash, token counts and the payload archive."""

import collections
import datetime as dt
import hashlib

import pyarrow.parquet as pq
import pytest

from skyledger.functions.text import java_string_hash
from skyledger.operators import tokens as TK
from skyledger.sources.shards import decode_shard_payloads
from skyledger.sources.tables import read_table, table_path
from tests import brute

from pyspark.sql import functions as F


def _records(path):
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        r["text"] = r["data"].decode("utf-8", "replace")
    return rows


def test_hash_and_split_edge_cases(spark):
    texts = ["abc", "Aa", "BB", "", "a,,b,,", ",a", ",,", "a,\n", "😀,é", "é"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    hashes = [r[0] for r in df.select(java_string_hash(F.col("text"))).collect()]
    assert hashes[:4] == [96354, 2112, 2112, 0]
    assert hashes == [brute.java_hash(t) for t in texts]
    payloads = df.select(F.lit("s").alias("shard_id"), F.col("text").alias("sequence_number"),
                         F.lit(None).cast("timestamp").alias("approximate_arrival"), "text")
    got = collections.defaultdict(list)
    for r in TK.split_tokens(payloads).collect():
        got[r["sequence_number"]].append((r["pos"], r["token"]))
    for t in texts:
        assert [tok for _, tok in sorted(got.get(t, []))] == brute.java_split(t), t
    assert brute.java_split("a,,b,,") == ["a", "", "b"] and brute.java_split(",,") == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tokens_and_archive_match_python(spark, tables, scale):
    recs = _records(table_path(tables[scale], "shard_records"))
    payloads = decode_shard_payloads(read_table(spark, tables[scale], "shard_records"))

    got_hash = {(r["shard_id"], r["sequence_number"]): r["h"]
                for r in payloads.select("shard_id", "sequence_number", java_string_hash(F.col("text")).alias("h")).collect()}
    assert got_hash == {(r["shard_id"], r["sequence_number"]): brute.java_hash(r["text"]) for r in recs}

    counts = collections.Counter()
    for r in recs:
        ts = r["approximate_arrival"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        start = dt.datetime.fromtimestamp((int(ts.timestamp()) // 2) * 2, dt.timezone.utc).replace(tzinfo=None)
        for tok in brute.java_split(r["text"]):
            counts[(start, tok)] += 1
    got = {(r["window_start"], r["token"]): r["count"] for r in TK.token_counts(TK.split_tokens(payloads)).collect()}
    assert got == dict(counts)

    latest = {}
    for (start, tok), n in counts.items():
        if tok not in latest or start > latest[tok][0]:
            latest[tok] = (start, n)
    items = {r["id"]: (r["window_start"], r["payload"]) for r in TK.token_items(TK.token_counts(TK.split_tokens(payloads))).collect()}
    assert items == {t: (s, str(n)) for t, (s, n) in latest.items()}

    winners = {}
    for r in recs:
        h = brute.java_hash(r["text"])
        order = (r["approximate_arrival"], r["shard_id"], r["sequence_number"])
        if h not in winners or order > winners[h][0]:
            winners[h] = (order, r["text"])
    archive = {r["id"]: r["payload"] for r in TK.archive_payloads(payloads).collect()}
    assert archive == {str(h): t for h, (_, t) in winners.items()}

    by_text = collections.defaultdict(list)
    for r in recs:
        by_text[r["text"]].append(r["approximate_arrival"])
    sha = {r["id"]: (r["payload"], r["copies"]) for r in TK.archive_payloads_sha256(payloads).collect()}
    assert sha == {hashlib.sha256(t.encode()).hexdigest(): (t, len(a)) for t, a in by_text.items()}

    groups = collections.defaultdict(set)
    for t in by_text:
        groups[brute.java_hash(t)].add(t)
    collisions = {r["text"]: (r["hash"], r["texts"]) for r in TK.hash_collisions(payloads).collect()}
    assert collisions == {t: (h, len(ts)) for h, ts in groups.items() if len(ts) > 1 for t in ts}
    assert len(by_text) - len(archive) == sum(len(ts) - 1 for ts in groups.values() if len(ts) > 1)
