"""Flight messages on a topic: decoding, quarantine and encoding."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.text import is_valid_utf8, utf8_text
from skyledger.schema import CSV_FIELDS, JSON_OPTIONS, MESSAGE_FIELDS, MESSAGE_SCHEMA

_CORRUPT, _END = "_malformed", "_end"
_PARSE_SCHEMA = T.ArrayType(T.StructType(MESSAGE_SCHEMA.fields + [T.StructField(_END, T.StringType(), True)]))


# Everything up to the next number outside strings, then that number.  Starting at the
# end of the last match keeps digits inside strings out of reach.
_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][-+.0-9eE]*+)'


def _whole_object(text: Column) -> Column:
    """The members of a text that is one whole JSON object; otherwise null.

    Spark's parser stops after the first value, so the text is read as an array
    whose last element follows it: anything after the object breaks the array or
    adds to it.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]')), _PARSE_SCHEMA, JSON_OPTIONS)

    def whole(found: Column) -> Column:
        ended = (F.size(found) == 2) & (F.get(found, F.lit(1))[_END] == "1")
        return F.when(ended & F.ltrim(text, F.lit(" \t\n\r")).startswith("{"), F.get(found, F.lit(0)))

    return F.transform(F.array(parsed), whole)[0]


def parse_message_text(text: Column) -> Column:
    """Parse message text into an array of one struct: the twelve fields and a malformed marker.

    Fields match member names exactly, case included; JSON strings give their
    text and other JSON values their JSON text.  Text that is not one whole
    JSON object gives null fields and a true ``_malformed``.

    The parser would write numbers anew (5.00 as 5.0), so a text with numbers
    is parsed a second time with every number as a string.
    """
    def fields(m: Column, value: Callable[[str], Column]) -> Column:
        return F.struct(*[value(f).alias(f) for f in MESSAGE_FIELDS], m.isNull().alias(_CORRUPT))

    def with_exact_numbers(m: Column) -> Column:
        exact = F.array(_whole_object(F.regexp_replace(text, F.lit(_NUMBER), F.lit('$1"$2"'))))
        # Objects and arrays keep their own numbers.
        return F.transform(exact, lambda e: fields(m, lambda f: F.when(m[f].rlike(r"\A[{\[]"), m[f]).otherwise(e[f])))[0]

    numbers = text.rlike(r":[ \t\n\r]*+[-0-9]")
    return F.transform(F.array(_whole_object(text)), lambda m: F.when(m.isNotNull() & numbers, with_exact_numbers(m)).otherwise(fields(m, lambda f: m[f])))


def _with_parsed(msgs: DataFrame) -> DataFrame:
    """Messages with their text and the parsed fields as plain columns.

    The parse sits in a generator (``inline`` of the parser's one-element array), so it
    runs once per message even when later filters and projections read many
    of its fields; a plain projection would be inlined into each of them.
    """
    base = msgs.select("partition", "offset", "value", utf8_text(F.col("value")).alias("value_text"))
    return base.select("partition", "offset", "value", "value_text",
                       F.inline(parse_message_text(F.col("value_text"))))


def decode_messages(msgs: DataFrame) -> DataFrame:
    """Every non-null message as the twelve nullable string fields.

    Re-sent messages stay; ``partition`` and ``offset`` identify each one.
    """
    parsed = _with_parsed(msgs.where(F.col("value").isNotNull()))
    return parsed.select("partition", "offset", *MESSAGE_FIELDS)


def _reason(value: Column) -> Column:
    missing = F.lit(False)
    for f in MESSAGE_FIELDS:
        missing = missing | F.col(f).isNull()
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~is_valid_utf8(value), F.lit("bad_utf8"))
        .when(F.col(_CORRUPT), F.lit("bad_json"))
        .when(missing, F.lit("missing_field"))
    )


def classify_messages(msgs: DataFrame) -> DataFrame:
    """Decoded messages with a ``reason`` column, null for usable flights.

    Reasons, first match wins: null_value, bad_utf8, bad_json (not a JSON
    object) and missing_field (one of the twelve names absent or null).
    """
    parsed = _with_parsed(msgs)
    return parsed.select(
        "partition", "offset", "value_text",
        _reason(F.col("value")).alias("reason"),
        *MESSAGE_FIELDS,
    )


def message_rejects(msgs: DataFrame) -> DataFrame:
    """Messages that give no usable flight, with the first reason that applies."""
    return classify_messages(msgs).where(F.col("reason").isNotNull()) \
        .select("partition", "offset", "reason", "value_text")


def accepted_messages(msgs: DataFrame) -> DataFrame:
    """Decoded messages that carry all twelve fields."""
    return classify_messages(msgs).where(F.col("reason").isNull()) \
        .select("partition", "offset", *MESSAGE_FIELDS)


def message_value(fields: DataFrame) -> Column:
    """JSON text of the twelve flight fields in CSV order, each as a JSON string."""
    return F.to_json(F.struct(*[F.col(f).cast("string").alias(f) for f in CSV_FIELDS]))
