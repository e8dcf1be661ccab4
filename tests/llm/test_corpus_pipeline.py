"""Stages of the training-text pipeline on documents whose ids are null or repeated."""

import corpus_pipeline
from tests.llm.rows import SCHEMA, prose


def _rows(spark, rows):
    return spark.createDataFrame([(i, t, "en", source, None, None) for i, t, source in rows], SCHEMA)


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d, e = (prose(60, i) for i in range(5))
    docs = _rows(spark, [(None, a, "alone"), (7, b, "copy"), (7, b, "copy"), (None, c, "no id"), (3, c + " more", "id"), (None, d, "pair"), (None, d, "pair"), (7, e, "same id"), (None, None, "no text"), (None, "", "no text")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.source for r in kept.collect()) == ["alone", "copy", "id", "no text", "no text", "pair", "same id"]


def test_benchmark_copies_go_whatever_their_id(spark, tmp_path):
    item = prose(30, 9)
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _rows(spark, [(None, f"so {item}", "copy"), (None, prose(40, 1), "clean"), (4, item, "copy"), (4, prose(40, 2), "clean"), (None, None, "clean")])
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path))
    assert [r.source for r in kept.collect()] == ["clean"] * 3


def test_stages_keep_the_columns_they_are_given(spark, tmp_path):
    spark.createDataFrame([("q", prose(30, 9))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i == 1)) for i in range(8)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    own = ["row_number", "text_key", "toxicity", "document", "place"]
    texts = [prose(60, i) for i in range(8)] + [None, ""]
    docs = spark.createDataFrame([(i, t, *["mine"] * 5) for i, t in enumerate(texts)], "doc_id long, text string, " + ", ".join(f"{c} string" for c in own))
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        rows = {r.doc_id: r for r in kept.collect()}
        assert {8, 9} <= set(rows) and all(r[c] == "mine" for r in rows.values() for c in own)
        assert rows[8].text is None and rows[9].text == ""
