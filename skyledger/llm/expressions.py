"""Column expressions that several text operators share."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column, separators: str) -> Column:
    """The runs of characters outside the character class ``separators``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), "")


def joined(values: Column, size: int, join: Callable[[Column, Column], Column]) -> Column:
    """One value for each run of ``size`` neighbours in an array; none if there are fewer.

    Runs are made of two shorter ones that may overlap, so ``join`` sees each value a
    few times, and a run of ten takes four joins rather than nine.
    """

    def grown(x: Column, have: int) -> Column:
        step = min(have, size - have)
        return x if not step else let(x, lambda v: grown(F.zip_with(v, F.slice(v, step + 1, 1 << 30), lambda a, b: join(a, b)), have + step))

    return F.slice(grown(values, 1), 1, F.greatest(F.size(values) - (size - 1), F.lit(0)))


def hashed(values: Column, size: int) -> Column:
    """A hash of each run of ``size`` neighbours."""
    return joined(values, size, F.xxhash64)
