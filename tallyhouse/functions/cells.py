"""Expressions that turn raw sheet cells (text) into typed values.

Cells are text as read from a workbook.  Names are stripped of Unicode white
space, measures are rounded the way a spreadsheet loader stores a Python float,
and times are parsed into UTC instants independently of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import MISSING_VALUE_WORDS, MONEY, WHITESPACE_CHARS

# An optional minus sign, digits with an optional fractional part, at least one digit.
NUMERIC_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# yyyy-MM-dd, optionally followed by [ T]HH:mm:ss[.f{1,6}][Z|+HH:MM|-HH:MM].
TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Python's ``str.strip``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def is_missing_cell(c: Column | str) -> Column:
    """True when a cell is null or exactly a missing-value word (before stripping)."""
    c = _col(c)
    return c.isNull() | c.isin(MISSING_VALUE_WORDS)


def clean_name(c: Column | str) -> Column:
    """Stripped name text; null for missing cells and for white space only."""
    c = _col(c)
    stripped = strip_ws(c)
    return F.when(is_missing_cell(c) | (stripped == F.lit("")), F.lit(None)).otherwise(stripped)


def is_numeric_cell(c: Column | str) -> Column:
    """True when the stripped cell is plain decimal text such as ``-12.50``."""
    return F.coalesce(strip_ws(c).rlike(NUMERIC_PATTERN), F.lit(False))


def quantize_cell(c: Column | str) -> Column:
    """Round numeric text to cents as the loader stores it, else null.

    The text is read as the nearest binary double and rounded from that
    double's exact value with ties to even (2.675 -> 2.67, 0.125 -> 0.12).
    Java's DecimalFormat does exactly this, so ``format_number`` with a
    pattern gives the stored digits.  Values needing more than ten integer
    digits do not fit ``decimal(12,2)`` and become null.
    """
    as_double = strip_ws(c).try_cast("double")
    digits = F.call_function("format_number", as_double, F.lit("0.00"))
    rounded = digits.try_cast(MONEY)
    return F.when(is_numeric_cell(c), rounded).cast(MONEY)


def parse_time_cell(c: Column | str) -> Column:
    """Parse a time cell to a UTC instant; null when it does not match the layout.

    Text without an offset is UTC; a bare date is midnight UTC.  The parsed
    text always carries an explicit offset, so the session time zone plays no
    part.  Impossible dates or times (Feb 30, hour 24) give null.
    """
    s = strip_ws(c)
    # The layout is checked once by TIME_PATTERN; given that, every part sits
    # at a fixed position, so plain substrings cut it apart.
    n = F.length(s)
    date_part = F.substring(s, 1, 10)
    time_part = F.when(n >= 19, F.substring(s, 12, 8)).otherwise(F.lit("00:00:00"))
    rest = F.when(n > 19, s.substr(F.lit(20), n)).otherwise(F.lit(""))
    has_zone = F.substring(rest, -6, 1).isin("+", "-") | rest.endswith("Z")
    zone_len = F.when(rest.endswith("Z"), F.lit(1)).when(has_zone, F.lit(6)).otherwise(F.lit(0))
    frac_end = F.length(rest) - zone_len
    frac_part = F.when(F.substring(rest, 1, 1) == ".", rest.substr(F.lit(2), frac_end - 1)) \
        .otherwise(F.lit(""))
    zone_part = F.when(zone_len == 6, F.substring(rest, -6, 6)).otherwise(F.lit("+00:00"))
    normalized = F.concat(
        date_part, F.lit("T"), time_part, F.lit("."), F.rpad(frac_part, 6, "0"), zone_part)
    parsed = F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(F.coalesce(s.rlike(TIME_PATTERN), F.lit(False)), parsed)
