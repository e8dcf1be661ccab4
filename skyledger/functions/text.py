"""Text helpers: byte decoding, the Java string hash and Java-style splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, turning each invalid byte sequence into U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def is_valid_utf8(data: Column) -> Column:
    """True when the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(data.cast("string"))


def java_string_hash(text: Column) -> Column:
    """Signed 32-bit ``String.hashCode`` of the text.

    The text is read as UTF-16 code units u1..un and folded as
    h = (31 * h + u) mod 2^32, then taken as a signed integer.  The fold runs
    over the text's code points; a character outside the basic plane
    contributes its two surrogate units.  The empty text gives 0.
    """
    def step(h, cp):
        off = cp - 0x10000
        high = F.shiftright(off, 10) + 0xD800
        low = off.bitwiseAND(F.lit(0x3FF)) + 0xDC00
        one = (h * 31 + cp) % 4294967296
        two = (((h * 31 + high) % 4294967296) * 31 + low) % 4294967296
        return F.when(cp < 0x10000, one).otherwise(two)

    points = F.transform(F.split(text, ""), lambda c: F.ascii(c).cast("bigint"))
    unsigned = F.when(text == "", F.lit(0).cast("bigint")) \
        .otherwise(F.aggregate(points, F.lit(0).cast("bigint"), step))
    return F.when(unsigned >= F.lit(2147483648), unsigned - F.lit(4294967296)).otherwise(unsigned).cast("int")


def java_split(text: Column, sep: str = ",") -> Column:
    """Split like Java's ``String.split(sep)``: trailing empty tokens are dropped.

    The empty text gives one empty token; a text of only separators gives none.
    ``sep`` is a literal separator, not a pattern.
    """
    quoted = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    stripped = F.regexp_replace(text, f"({quoted})+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )
