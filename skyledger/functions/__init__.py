"""Column expressions used by the queries; all but number rendering run in the JVM."""

from skyledger.functions.numbers import decimal_number, integer_number, shortest_decimal_text
from skyledger.functions.text import java_string_hash, java_split, utf8_text, is_valid_utf8
from skyledger.functions.times import hhmm_on_date, depart_text, minute_of_day

__all__ = [
    "decimal_number", "integer_number", "shortest_decimal_text",
    "java_string_hash", "java_split", "utf8_text", "is_valid_utf8",
    "hhmm_on_date", "depart_text", "minute_of_day",
]
