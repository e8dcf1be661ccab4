"""Documents that repeat passages of benchmark items, found by winnowing.

A passage to look for is a window of ``WINDOW`` item words, or a shorter item as
a whole.  Of the short word runs inside a window, the one with the least hash is
its fingerprint.  A document that holds the window holds that run too, and it is
the least one of the same words there, so comparing the least hashes of sliding
windows misses no shared window.  Only documents that share a fingerprint are
read again, where each hit is extended to the whole window and compared.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.expressions import ascii_lower, hashed, joined, let, split_words
from skyledger.llm.storage import saved

WINDOW = 10
#: ASCII characters that are no letter in lower case and no digit.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def _word_hashes(text: Column) -> Column:
    return F.transform(split_words(ascii_lower(text), _SEPARATORS), lambda w: F.xxhash64(w))


def _fingerprints(words: Column, window: int) -> Column:
    """The least run hash in each window of ``window`` words."""
    size = (window + 1) // 2
    return let(hashed(words, size), lambda hashes: joined(hashes, window - size + 1, F.least))


def _item_windows(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item, size, fingerprint, window) of each item's windows; window is a hash of all its words."""
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), _word_hashes(F.col(text)).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("size", F.least(F.size("words"), F.lit(WINDOW)))

    def of(size: int) -> Column:
        return F.arrays_zip(_fingerprints(F.col("words"), size).alias("fingerprint"), hashed(F.col("words"), size).alias("window"))

    by_size = reduce(lambda c, size: c.when(F.col("size") == size, of(size)), range(1, WINDOW), F.when(F.col("size") == WINDOW, of(WINDOW)))
    return items.select("item", "size", F.explode(by_size).alias("w")).select("item", "size", F.col("w")["fingerprint"].alias("fingerprint"), F.col("w")["window"].alias("window")).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items, contaminated) of each row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    ``n_hit`` counts the words inside any occurrence of an item's window, ``items``
    lists the ids of the items hit as sorted strings.  Null and empty texts have no
    words; items without words are never hit.  Repeated rows each get their result.
    """
    windows = saved(_item_windows(benchmark, item_id, item_text), "benchmark-windows")
    sizes = [r[0] for r in windows.select("size").distinct().orderBy("size").collect()]  # ten at most
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("key"), _word_hashes(F.col(text)).alias("words"))
    every = F.array_distinct(F.concat(F.array().cast("array<bigint>"), *(_fingerprints(F.col("words"), n) for n in sizes)))
    prints = source.select("row", "id", "key", F.size("words").cast("long").alias("n_words"), F.explode_outer(every).alias("fingerprint"))
    known = saved(windows.select("fingerprint", F.lit(True).alias("hit")).distinct(), "benchmark-fingerprints")
    rows = prints.join(known, "fingerprint", "left").groupBy("row").agg(*(F.first(c).alias(c) for c in ("id", "key", "n_words")), F.max("hit").alias("hit"))
    rows = saved(rows.drop("row"), "document-fingerprints")

    hit = saved(rows.where("hit").select("key").distinct(), "documents-hit")
    texts = docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text")).join(hit, "key", "left_semi").dropDuplicates(["key"])
    texts = texts.select("key", _word_hashes(F.col("text")).alias("words"))

    def places_of(size: int) -> Column:
        return F.transform(hashed(F.col("words"), size), lambda w, i: F.struct(F.lit(size).alias("size"), i.alias("at"), w.alias("window")))

    at = F.flatten(F.array(*map(places_of, sizes)))
    if not sizes:
        at = F.array(F.struct(F.lit(0).alias("size"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("window")))
    places = texts.select("key", F.inline(at))
    found = saved(places.join(saved(windows.select("size", "window").distinct(), "benchmark-distinct"), ["size", "window"]), "benchmark-hits")
    covered = F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("at", "size")), lambda w: F.sequence(w["at"], w["at"] + w["size"] - 1))))
    words = found.groupBy("key").agg(F.size(covered).cast("long").alias("n_hit"))
    items = found.select("key", "size", "window").distinct().join(windows, ["size", "window"]).groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("items"))
    out = rows.join(words.join(items, "key"), "key", "left")
    n_hit, named = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return out.select(F.col("id").alias(doc_id), "n_words", n_hit.alias("n_hit"), F.size(named).cast("long").alias("n_items"), named.alias("items"), (n_hit > 0).alias("contaminated"))
