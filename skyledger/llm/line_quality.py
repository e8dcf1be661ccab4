"""Quality rules for documents, led by how common their lines are on their host.

A line that many different documents of one host share is boilerplate, such as a
menu or a notice.  Those lines are removed, and a document that has little else,
or whose rest is too short or mostly repeats itself, is rejected.  The same
measures are taken of each whole text first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.expressions import hashed, split_words
from skyledger.llm.storage import saved

_SPACE = r"\x20\x09-\x0D"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is boilerplate in more than so many of its host's documents, however many the host has.
LINE_LIMIT = 6
#: A document needs this share of its characters outside boilerplate lines.
LEAST_LEFT = 0.5


def _repeated_words(rows: DataFrame) -> DataFrame:
    """``rows`` with n_repeat_words: how many of ``words`` lie in a run of three that occurs twice or more in the text.

    The runs' hashes are sorted with their places in the lower bits, so that equal
    runs become neighbours; those are then compared by their whole hashes.
    """
    rows = rows.withColumn("runs", hashed(F.transform("words", lambda w: F.xxhash64(w)), 3))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size("runs")))) - 1
    rows = rows.withColumns({"low": low, "upper": F.bitwise_not(low)})
    rows = rows.withColumn("placed", F.sort_array(F.transform("runs", lambda h, i: h.bitwiseAND(F.col("upper")).bitwiseOR(i.cast("long")))))

    def place(v: Column) -> Column:
        return v.bitwiseAND(F.col("low")).cast("int")

    def equal(v: Column, after: Column) -> Column:
        near = v.bitwiseXOR(after).bitwiseAND(F.col("upper")) == 0
        return F.when(near & (F.get("runs", place(v)) == F.get("runs", place(after))), F.array(place(v), place(after)))

    pairs = F.filter(F.zip_with("placed", F.slice("placed", 2, 1 << 30), equal), lambda x: x.isNotNull())
    rows = rows.withColumn("again", F.sort_array(F.array_distinct(F.flatten(pairs))))
    # Each place covers three words, less those that the next place covers.
    own = F.zip_with("again", F.slice("again", 2, 1 << 30), lambda at, after: F.least(F.lit(3), after - at))
    return rows.withColumn("n_repeat_words", F.aggregate(own, F.lit(0).cast("long"), lambda n, x: n + x)).drop("runs", "low", "upper", "placed", "again")


def _failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def _without(lines: Column, places: Column) -> Column:
    """``lines`` but for those at ``places``, which ascend: the runs between them."""
    before = F.concat(F.array(F.lit(-1)), places)
    after = F.concat(places, F.array(F.size(lines)))
    return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def measure_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, common_share, clean_text, kept) of each row.

    Words are split at ASCII white space.  ``n_dup_lines`` counts lines with a word
    that equal an earlier one; ``common_share`` is the share of a text's line
    characters that lie in its host's boilerplate, and ``clean_text`` is the text
    without those lines.  A document is kept if neither its text nor its clean text
    fails the base rules and at least half of it is left.  Exact copies of a text
    count as one document for its lines.  Null texts have no words, a null clean
    text, and aren't kept; rows without a host form a host of their own.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(host).cast("string").alias("host"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("key"), F.col(text).alias("given"))
    whole = F.coalesce("given", F.lit(""))
    has_word = f"[^{_SPACE}]"
    placed = F.filter(F.transform(F.split(whole, "\n"), lambda x, i: F.struct(x.alias("of"), i.alias("at"))), lambda x: x["of"].rlike(has_word))
    plain = F.transform(placed, lambda x: F.struct(F.xxhash64(F.lower(F.regexp_replace(x["of"], r"[\s\d\p{Punct}]+", " "))).alias("line"), x["at"].alias("at"), F.char_length(x["of"]).alias("chars")))
    own = saved(source.select("host", "key", plain.alias("lines")), "text-lines").select("host", "key", F.inline("lines"))
    shared = own.select("host", "line", "key").distinct().groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > LINE_LIMIT)
    common = saved(shared.select(F.col("host").alias("of"), F.col("line").alias("common")), "common-lines")
    marked = own.join(common, F.col("line").eqNullSafe(F.col("common")) & F.col("host").eqNullSafe(F.col("of")))
    removed = marked.groupBy(F.col("host").alias("of"), F.col("key").alias("of_key")).agg(F.sort_array(F.collect_set(F.struct("at", "chars"))).alias("removed"))

    # Removed lines grow with the documents, so they are never broadcast: each text is shuffled once, at any size.
    found = source.join(removed.hint("merge"), F.col("key").eqNullSafe(F.col("of_key")) & F.col("host").eqNullSafe(F.col("of")), "left")
    found = found.withColumn("text", whole)
    words, lines = F.col("words"), F.col("lines")
    found = _repeated_words(found.select(
        "id", "given", "text", "removed", split_words(F.col("text"), _SPACE).alias("words"), F.filter(F.split("text", "\n"), lambda x: x.rlike(has_word)).alias("lines"),
        F.when(F.col("removed").isNotNull(), F.array_join(_without(F.split("text", "\n"), F.col("removed")["at"]), "\n")).alias("rest")))
    found = found.select(
        "id", "given", "rest", F.size(words).cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"), F.col("n_repeat_words").alias("n_repeated"),
        F.coalesce(F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["chars"]) / F.char_length(F.array_join(lines, "")), F.lit(0.0)).alias("common_share"),
        split_words(F.col("rest"), _SPACE).alias("words"))
    # Only texts that have lost a line have words left to measure here.
    found = _repeated_words(found)
    failed = _failed(F.col("n_words"), F.col("n_repeated"))
    depleted = F.col("rest").isNotNull() & ((1 - F.col("common_share") < LEAST_LEFT) | _failed(F.size("words"), F.col("n_repeat_words")))
    return found.select(
        F.col("id").alias(doc_id), "n_words", "word_chars", "n_symbols", "n_dup_lines", F.col("n_repeated").alias("n_repeat_words"), failed.alias("base_failed"),
        "common_share", F.coalesce("rest", "given").alias("clean_text"), (~failed & ~depleted).alias("kept"))
