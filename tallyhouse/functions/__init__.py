"""Column expressions: cell cleaning, time parsing, money and calendar helpers.

Everything here builds native Spark expressions, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from tallyhouse.functions.calendar import month_start, utc_date, week_start
from tallyhouse.functions.cells import (
    clean_name,
    is_missing_cell,
    is_numeric_cell,
    parse_time_cell,
    quantize_cell,
    strip_ws,
)

__all__ = [
    "clean_name",
    "is_missing_cell",
    "is_numeric_cell",
    "month_start",
    "parse_time_cell",
    "quantize_cell",
    "strip_ws",
    "utc_date",
    "week_start",
]
