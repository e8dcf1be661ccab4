"""Number parsing and rendering."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits with an optional fraction, optional
# exponent; surrounding white space is allowed.  NA, NaN and infinities are not.
_DECIMAL = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_INTEGER = r"\A\s*[+-]?\d+\s*\z"


def decimal_number(text: Column) -> Column:
    """Text read as a double when it is a decimal number in range, else null."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def integer_number(text: Column) -> Column:
    """Text read as a 32-bit integer when it is a whole number in range, else null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def _shortest_text_udf():
    # Built in a closure so the function travels to executors by value and
    # workers need no copy of this package.
    def render_all(values):
        import math
        from decimal import Decimal

        def render(x):
            if x is None or math.isnan(x):
                return None
            plain = format(Decimal(repr(float(x))), "f")
            return plain if "." in plain else plain + ".0"

        return values.map(render)

    return F.pandas_udf(render_all, T.StringType())


_shortest_text = _shortest_text_udf()


def shortest_decimal_text(value: Column, null_text: str | None = None) -> Column:
    """Render a double as the shortest plain decimal that reads back to it.

    No exponent is used and at least one fractional digit is kept, so 27.25
    stays '27.25', -7 becomes '-7.0' and 1.5e-4 becomes '0.00015'.  The JVM's
    own double-to-text conversion is not always the shortest on Java 17, so the
    digits come from Python's round-tripping ``repr`` in an Arrow-batched UDF.
    Nulls render as ``null_text``.
    """
    rendered = F.when(value.isNotNull(), _shortest_text(value.cast("double")))
    return rendered if null_text is None else F.coalesce(rendered, F.lit(null_text))
