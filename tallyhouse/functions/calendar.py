"""Calendar expressions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date (a Monday maps to itself)."""
    return F.trunc(_col(d), "week")


def month_start(d: Column | str) -> Column:
    """The first day of a date's calendar month."""
    return F.trunc(_col(d), "month")


def utc_iso_text(ts: Column | str) -> Column:
    """ISO-8601 text of an instant in UTC: ``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00``.

    The fraction appears only when the microseconds are not zero.  Built from
    epoch microseconds, so the session zone plays no part.
    """
    us = F.unix_micros(_col(ts))
    day = F.floor(us / F.lit(MICROS_PER_DAY))
    tod = us - day * F.lit(MICROS_PER_DAY)
    secs = F.floor(tod / F.lit(1_000_000))
    micros = tod - secs * F.lit(1_000_000)
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(secs / 3600).cast("int"),
        F.floor((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )
    frac = F.when(micros != 0, F.format_string(".%06d", micros.cast("int"))).otherwise(F.lit(""))
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    return F.concat(date_text, F.lit("T"), clock, frac, F.lit("+00:00"))
