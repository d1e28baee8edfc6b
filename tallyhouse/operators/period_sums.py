"""Sales per name for many periods at once.

Periods overlap, so adding up every period's lines by joins costs periods times
lines.  Here the names are dealt to groups of bounded size.  A group keeps running
totals per name and day, and a period's sums are the difference of two columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import SUM_MONEY

# Names in a group: fewer where a period returns all of them.
NAMES_PER_GROUP, NAMES_PER_FULL_GROUP = 4000, 250
SUMS = ["_rev", "_units", "_n", "_n_rev", "_n_units"]


def daily_sums(fact: DataFrame, *keys: str) -> DataFrame:
    """Cents, hundredths of units and lines per day and key, and how many lines have an amount and units."""
    return fact.groupBy("sale_date", *keys).agg(
        (F.sum("line_total") * 100).cast("bigint").alias("_rev"), (F.sum("units") * 100).cast("bigint").alias("_units"),
        F.count(F.lit(1)).alias("_n"), F.count("line_total").alias("_n_rev"), F.count("units").alias("_n_units"))


def _sum_group(limit: int | None):
    """Sums of a group's names for all periods; with a limit only each period's best-selling names."""
    def run(daily: pa.Table, periods: pa.Table) -> pa.Table:
        names = pc.unique(daily["name"])
        names = names.take(pc.sort_indices(names))
        row = pc.index_in(daily["name"], names).to_numpy()
        days, column = np.unique(daily["day"].to_numpy(), return_inverse=True)
        running = np.zeros((len(SUMS), len(names), len(days) + 1), np.int64)
        for i, c in enumerate(SUMS):
            running[i, row, column + 1] = daily[c].to_numpy()
        np.cumsum(running, axis=2, out=running)
        running = np.ascontiguousarray(running.transpose(2, 0, 1))
        first, last = (periods[c].to_numpy() for c in ("first", "last"))
        found, places, sums = [], [], []
        for p, (a, b) in enumerate(zip(np.searchsorted(days, first), np.searchsorted(days, last, "right"))):
            if a >= b:
                continue
            total = running[b] - running[a]
            sold = np.flatnonzero(total[2])
            if limit is not None and len(sold) > limit:
                # Names are in order, so a stable sort leaves the first of equal ones in front.
                amount = np.where(total[3, sold] > 0, -total[0, sold], np.iinfo(np.int64).max)
                near = np.flatnonzero(amount <= np.partition(amount, limit - 1)[limit - 1])
                sold = sold[near[np.argsort(amount[near], kind="stable")[:limit]]]
            found.append(np.full(len(sold), p))
            places.append(sold)
            sums.append(total[:, sold])
        p, place = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (found, places))
        total = np.concatenate([np.zeros((len(SUMS), 0), np.int64), *sums], axis=1)
        return pa.table({"first": first[p], "last": last[p], "name": names.take(pa.array(place)),
                         **dict(zip(SUMS, total))})
    return run


def period_sums(daily: DataFrame, periods: DataFrame, names: int, limit: int | None = None) -> DataFrame:
    """``revenue``, ``units`` and ``line_count`` per period and name with sales.

    ``daily`` has the columns of :func:`daily_sums` and a ``name``, ``periods`` a
    ``start_date`` and ``end_date``.  ``names`` is about how many names there are.
    With a ``limit``, at least each period's best-selling names up to it come back,
    the first by name where revenues are equal.
    """
    groups = 1 + names // (NAMES_PER_FULL_GROUP if limit is None else NAMES_PER_GROUP)
    per_name = (daily.where("sale_date is not null and name is not null")
                .groupBy("name", F.unix_date("sale_date").alias("day"))
                .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS))
                .withColumn("group", F.pmod(F.xxhash64("name"), F.lit(groups)).cast("int")))
    asked = (periods.where("start_date <= end_date")
             .select(F.unix_date("start_date").alias("first"), F.unix_date("end_date").alias("last")).distinct()
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    summed = per_name.groupBy("group").cogroup(asked.groupBy("group")).applyInArrow(
        _sum_group(limit), "first int, last int, name string, " + ", ".join(f"{c} long" for c in SUMS))

    def amount(c: str):
        return F.when(F.col(f"_n{c}") > 0, (F.col(c).cast("decimal(20,0)") / 100).cast(SUM_MONEY))

    return summed.select(
        F.date_from_unix_date("first").alias("start_date"), F.date_from_unix_date("last").alias("end_date"), "name",
        amount("_rev").alias("revenue"), amount("_units").alias("units"), F.col("_n").alias("line_count"))
