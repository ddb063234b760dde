"""Parse raw strings into typed values. Unparseable values become null.

These expressions run on every raw value and dominate the cost of most jobs. Each therefore has a
fast path that detects the common format with cheap string checks, and falls back to Unicode
stripping, the date formatter and regular expressions only for the few values that need them.
"""

import re
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Date formats used in source files and in exports.
MONTH_FIRST_FORMAT = "M/d/yyyy"
DATE_FORMATS = (MONTH_FIRST_FORMAT, "yyyy-MM-dd")
DAY_FIRST_FORMAT = "dd/MM/yyyy"

_DATE_FIELD_PATTERNS = {
    "d": r"\d\d?",
    "dd": r"\d\d",
    "M": r"\d\d?",
    "MM": r"\d\d",
    "yyyy": r"\d{4}",
}
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean_text(text: Column) -> Column:
    """Strip leading and trailing whitespace and convert empty strings to null."""
    trimmed = F.trim(text)
    cleaned = F.when(
        _first_and_last_char_between(trimmed, "!", "~"), trimmed
    ).otherwise(strip(text))
    # Testing the value twice makes Spark codegen extract it into a separate method. If inlined for
    # every column, the code would exceed the JVM's JIT size limit and run ten times slower.
    return F.when(cleaned.isNotNull() & (cleaned != ""), cleaned)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, ignoring commas."""
    digits = F.replace(text, F.lit(","))
    # If a string starts and ends with a digit, hex is the only non-decimal form a cast accepts.
    is_plain = (
        _first_and_last_char_between(digits, "0", "9")
        & ~digits.contains("x")
        & ~digits.contains("X")
    )
    stripped = F.replace(strip(text), F.lit(","))
    number = (
        F.when(is_plain, digits)
        .when(stripped.rlike(_DECIMAL_PATTERN), stripped)
        .try_cast("double")
    )
    return _null_outside_range(
        number, F.lit(-sys.float_info.max), F.lit(sys.float_info.max)
    )


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first matching format; null outside the years 1 to 9999."""
    candidates = [_parse_date_strict(strip(text), pattern) for pattern in formats]
    if formats[0] == MONTH_FIRST_FORMAT:
        candidates.insert(0, _parse_unpadded_month_first(text))
    return _null_outside_range(
        F.coalesce(*candidates),
        F.expr("DATE '0001-01-01'"),
        F.expr("DATE '9999-12-31'"),
    )


def _parse_date_strict(text: Column, pattern: str) -> Column:
    # Check with a regex first: the formatter accepts signs and extra zeros, and throws a costly
    # exception internally for every value it fails to parse.
    regex = re.sub(
        r"([A-Za-z])\1*",
        lambda match: _DATE_FIELD_PATTERNS.get(match[0], ".+"),
        re.escape(pattern),
    )
    return F.when(text.rlike(rf"\A{regex}\z"), F.try_to_date(text, pattern))


def _parse_unpadded_month_first(text: Column) -> Column:
    """Parse dates such as 3/17/2027 with a cast; null if the text has any extra characters."""
    month = F.substring_index(text, "/", 1)
    year = F.substring_index(text, "/", -1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    parsed = F.concat_ws("-", year, month, day).try_cast("date")
    n_two_digit_fields = (F.month(parsed) > 9).cast("int") + (
        F.dayofmonth(parsed) > 9
    ).cast("int")
    return F.when(
        F.octet_length(text) == len(MONTH_FIRST_FORMAT) + n_two_digit_fields, parsed
    )


def _first_and_last_char_between(text: Column, low: str, high: str) -> Column:
    """Return whether the first and last characters are both between ``low`` and ``high``."""
    last_char = F.substring(text, -1, 1)
    upper_bound = chr(ord(high) + 1)
    return (
        (text >= low)
        & (text < upper_bound)
        & (last_char >= low)
        & (last_char < upper_bound)
    )


def _null_outside_range(value: Column, low: Column, high: Column) -> Column:
    return F.when((value >= low) & (value <= high), value)
