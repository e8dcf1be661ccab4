"""The manifest, vector codes and the source mix against plain versions, on small made-up rows."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.merkle_manifest import build_manifest, fold, leaf_digest, proof_digest
from skyledger.llm.source_mixing import mix_sources, permuted, turns
from skyledger.llm.vector_codes import code_vectors, nearest_entries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves, run):
    """The top node of a list of leaves, and each leaf's siblings on its way up."""
    proofs, nodes, below = [""] * len(leaves), list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + run, len(nodes))) for i in range(0, len(nodes), run)]
        for r in runs:
            for node in r:
                for leaf in below[node]:
                    proofs[leaf] += "".join(nodes[j] for j in r if j != node)
        nodes, below = [sha("".join(nodes[j] for j in r)) for r in runs], [sum((below[j] for j in r), []) for r in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("run", [2, 3, 16])
def test_manifest_equals_plain_tree(spark, run):
    sizes = {None: 1, "a": 40, "é": 17, "b": 16, "c": 1, "A": 3}
    rows = [(i if i % 11 else None, name, f"text {name} {i % 9}" if i % 5 else None, "mine") for name, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, path string").repartition(5)
    leaves = docs.select("doc_id", "source", "path", leaf_digest([F.col("doc_id"), F.col("text")]).alias("leaf"))

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = {}
    for doc_id, name, text, _ in rows:
        groups.setdefault(name, []).append((doc_id is not None, doc_id or 0, sha(field(doc_id) + field(text))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {n: plain_tree([x[2] for x in sorted(groups[n])], run) for n in names}
    root, upper = plain_tree([tops[n][0] for n in names], run)
    want = sorted((x[2], tops[n][0], sha(p + u)) for n, u in zip(names, upper) for x, p in zip(sorted(groups[n]), tops[n][1]))
    proved = build_manifest(leaves, "source", ["doc_id"], run)
    got = proved.rows.select("leaf", "subroot", proof_digest(F.col("path")), fold(F.col("leaf"), F.col("path")), fold(F.lit(sha("other")), F.col("path"))).collect()
    assert proved.root == root
    assert sorted(tuple(r)[:3] for r in got) == want
    assert all(r[3] == root != r[4] for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    leaves = spark.createDataFrame([(None, None, sha("x"))], "doc_id long, source string, leaf string")
    one = build_manifest(leaves, "source", ["doc_id"])
    assert one.root == sha("x") and one.rows.first().path == []
    none = build_manifest(leaves.limit(0), "source", ["doc_id"])
    assert none.root is None and none.rows.count() == 0


def test_nearest_entries_equal_brute_force():
    rng = np.random.default_rng(3)
    for spread in (2, 40, 100_000):
        parts, entries = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (20, 3))
        entries[7] = entries[3]
        every = ((parts[:, None] - entries[None]) ** 2).sum(-1)
        for own in (np.zeros(500, np.int64), rng.integers(0, 20, 500), every.argmin(1)):
            best, least = nearest_entries(parts, entries, own)
            assert (best == every.argmin(1)).all() and (least == every.min(1)).all()


def plain_codes(vectors, n_parts, n_entries, rounds):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int).reshape(len(vectors), n_parts, -1)
    books = x[:n_entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        far = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        codes = far.argmin(2)
        for p in range(n_parts) if turn < rounds else []:
            for e in set(codes[:, p]):
                mine = x[codes[:, p] == e, p]
                books[p, e] = mine.sum(0) // len(mine)
    return codes, far.min(2).sum(1), books


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.3, (300, 8)).astype(np.float32).tolist()
    vectors[5] = vectors[4]
    odd = [(900, None, 1, "mine"), (-5, [1.0] * 7 + [None], 1, None), (-6, [1.0] * 7 + [math.nan], None, None), (-7, [math.inf] * 8, 2, None), (901, [1.0], 2, None), (902, [], 2, None)]
    rows = [(i, v, i % 3, "mine") for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(4)
    codes, errors, books = plain_codes(vectors, 4, 10, 2)
    coded = code_vectors(table, parts=4, entries=10)
    assert (coded.codebooks == books).all()
    got = {r.vec_id: (list(r.code), r.error) for r in coded.rows.collect()}
    assert got == {i: (codes[i].tolist(), errors[i]) for i in range(len(vectors))}


def test_codes_of_few_vectors_and_of_none(spark):
    schema = "vec_id long, embedding array<float>"
    few = code_vectors(spark.createDataFrame([(None, [0.5, -0.5]), (3, [0.5, -0.5])], schema), parts=2, entries=10)
    assert [bytes(r.code) for r in few.rows.collect()] == [b"\0\0"] * 2 and few.codebooks.shape == (2, 2, 1)
    none = code_vectors(spark.createDataFrame([(1, None)], schema))
    assert none.rows.count() == 0 and none.codebooks.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        code_vectors(spark.createDataFrame([(1, [0.5] * 3)], schema), parts=2)


def test_permutations_visit_every_number(spark):
    sizes = [1, 2, 3, 10, 257]
    rows = spark.createDataFrame([(n, i, k) for n in sizes for i in range(n) for k in (1, 2)], "n long, i long, k long")
    got = rows.groupBy("n", "k").agg(F.sort_array(F.collect_list(permuted(F.col("i"), F.col("n"), turns(F.col("n"), F.col("k"))))).alias("x")).collect()
    assert all(r.x == list(range(r.n)) for r in got) and len(got) == 2 * len(sizes)


def plain_targets(sizes, weights, most):
    total, full = sum(sizes), set()
    while True:
        rest = total - sum(most * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [most * s if i in full else rest * w / weight for i, (s, w) in enumerate(zip(sizes, weights))]
        more = {i for i, t in enumerate(targets) if t > most * sizes[i]} - full
        if not more:
            return targets
        full |= more


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    names, counts = ["a", "b", "c", "d", "é", None], [900, 5, 60, 80, 100, 30]
    rows = [(i % 50 if i % 9 else None, name, rng.choice([None, 0, 1, 40, 300, 5000])) for name, n in zip(names, counts) for i in range(n)]
    rows += [(7, "e", 0), (8, "e", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mix_sources(docs, [1, 2, 3], shards=8)
    got = mix.documents.collect()
    assert sorted((repr(r.doc_id), repr(r.source), r.size) for r in got) == sorted((repr(a), repr(b), c or 0) for a, b, c in rows)
    names = ["a", "b", "c", "d", "e", "é", None]
    sizes = [sum(c or 0 for _, b, c in rows if b == name) for name in names]
    want = dict(zip(names, plain_targets(sizes, [1, 2, 3, 1, 2, 3, 1], 3)))
    for name, size in zip(names, sizes):
        mine = [r for r in got if r.source == name]
        assert all(r.source_size == size and math.isclose(r.target, want[name]) and 0 <= r.taken <= 3 * r.size for r in mine)
        assert abs(sum(r.taken for r in mine) - want[name]) <= 3 * 64
    shards = [r["count"] for r in mix.slots.groupBy("shard").count().collect()]
    assert len(shards) == 8 and max(shards) < 1.2 * min(shards)
    again = mix_sources(docs.repartition(3), [1, 2, 3], shards=8).documents
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got))
    assert mix_sources(docs.limit(0), [1, 2, 3]).documents.count() == 0
