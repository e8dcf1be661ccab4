"""Each operator applied to its whole table, with production settings.

Every query takes (spark, tables_dir) and reads ``<tables_dir>/<table>.parquet``.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import decontamination, hilbert_shards, license_scan, line_quality, ngram_join, personal_data, plane_store, source_mixing, toxicity, trie_bpe, vector_codes
from skyledger.sources.tables import read_table
from skyledger.storage import fresh_dir


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed quarter of the documents, whose labels no model sees."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the certain spans and the list of all."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return personal_data.find_personal_data(docs, personal_data.fit_span_model(docs), keep=["doc_id"])


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in every document, with its coverage and span."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, those inside passages of benchmark items, and a digest of the items."""
    found = decontamination.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in a token store written from all documents and read back."""
    path = fresh_dir(spark, "token-store")
    plane_store.write_token_store(read_table(spark, tables_dir, "documents"), path, tokenizer_definition("word_bpe_49k.json"), end_id=2)
    return plane_store.read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded: its number of tokens and digests of the ids and of the decoded text."""
    return trie_bpe.encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), keep=["doc_id"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and whether to keep it, with common lines counted per source."""
    return line_quality.measure_quality(read_table(spark, tables_dir, "documents")).drop("clean_text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, by models that never saw a held-out label."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity_model(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of five-word shingles and its group of near duplicates."""
    return ngram_join.similar_groups(read_table(spark, tables_dir, "documents"))


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards that each cover few sources, languages and lengths."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        hilbert_shards.text_rank(F.col("source")).alias("of_source"), hilbert_shards.text_rank(F.col("lang")).alias("of_lang"))
    dimensions = {"source_bin": F.col("of_source"), "lang_bin": F.col("of_lang"), "size_bin": F.col("size").cast("double")}
    placed = hilbert_shards.assign_shards(docs, dimensions, 40, [F.col("size"), F.col("text_crc32"), F.col("doc_id")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), *dimensions)


def vector_part_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's 16-part code, how far it is from the vector, and the sum of that over the vectors of its label."""
    coded, codebooks = vector_codes.code_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    found = coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", words.alias("size"))
    return source_mixing.mix_sources(docs, [1, 2, 3]).documents.select("doc_id", "size", "source_size", "target", "taken")
