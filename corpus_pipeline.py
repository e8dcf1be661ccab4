"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, as
the next stage's input; the last one returns them encoded.  ``run`` applies all
stages to the documents table and keeps each result in the shared work folder,
so a failed run has lost one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import find_contamination
from skyledger.llm.ngram_join import similar_groups
from skyledger.llm.personal_data import fit_span_model, mask_personal_data
from skyledger.llm.queries import held_out, tokenizer_definition
from skyledger.llm.storage import saved
from skyledger.llm.toxicity import fit_toxicity_model, score_toxicity
from skyledger.llm.trie_bpe import encode_texts
from skyledger.sources.tables import read_table

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity models don't reject; those without text stay."""
    model = fit_toxicity_model(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    rows = docs.select(F.struct("*").alias("document"), "text")
    empty = F.coalesce("document.text", F.lit("")) == ""
    return score_toxicity(rows, model, keep=["document"]).where(empty | (F.col("toxicity") < TOXIC)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Ids may be null or repeated, so each row gets a number; it is stored with the row, as a second reading could number rows anew.
    """
    rows = saved(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row_number")), "numbered-documents")
    # Null ids come last, and of equal ids one row is the smallest.
    doc_id = F.col("document.doc_id")
    place = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), "row_number")
    groups = similar_groups(rows.select(place.alias("place"), F.col("document.text").alias("text")), doc_id="place")
    first = groups.select(F.col("component_id")["row_number"].alias("row_number")).distinct()
    return rows.join(first, "row_number", "left_semi").select("document.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; equal texts are judged alike, whatever their ids."""
    keyed = docs.select(F.struct("*").alias("document"), "text", F.xxhash64("text").alias("text_key"))
    found = find_contamination(keyed.select("text", "text_key"), read_table(spark, tables_dir, "benchmark"), doc_id="text_key")
    return keyed.join(found.where("contaminated").select("text_key").distinct(), "text_key", "left_anti").select("document.*")


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; null and empty texts stay as they are."""
    masked = mask_personal_data(docs, fit_span_model(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids_sha256, decoded, token_ids) of each document; null and empty texts have no ids."""
    return encode_texts(docs, tokenizer_definition("byte_bpe_50k.json"), keep=["doc_id", "lang", "source"], with_text=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", mask_people),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
