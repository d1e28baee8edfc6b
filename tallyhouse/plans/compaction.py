"""Fewer, larger files for months of the fact that many small loads have written to."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.store import VERSION_PREFIX, WarehouseStore, add_note, file_system, next_version, notes
from tallyhouse.schemas import FACT, SUM_MONEY

FACT_TABLE = "fact_sales_line"
FILE_BYTES = 128 * 2**20
MONTH_PREFIX = "sale_month="
MONTH = re.compile(r"\d{4}-\d{2}-\d{2}")


def month_files(store: WarehouseStore) -> dict[str, list[int]]:
    """Sizes of the files that a reader of each month opens."""
    out = defaultdict(list)
    for version, replaced in store.layers(FACT_TABLE):
        fs, folder = file_system(store.spark, f"{store.path(FACT_TABLE)}/{VERSION_PREFIX}{version}")
        for month in fs.listStatus(folder):
            name = month.getPath().getName().removeprefix(MONTH_PREFIX)
            if MONTH.fullmatch(name) and name not in replaced:
                out[name] += [
                    f.getLen() for f in fs.listStatus(month.getPath()) if f.getPath().getName()[0] not in "_."]
    return {month: sizes for month, sizes in out.items() if sizes}


def _compacted(store: WarehouseStore) -> dict[str, int]:
    """Months rewritten before, and the files that they were allowed."""
    out = {}
    for version, replaced in store.layers(FACT_TABLE):
        for note in notes(store.spark, f"{store.path(FACT_TABLE)}/{VERSION_PREFIX}{version}", "month"):
            month, _, files = note.partition("_")
            if month not in replaced:
                out[month] = int(files)
    return out


def _rewrite(store: WarehouseStore, files: dict[str, int]) -> None:
    """Store the lines of some months anew in so many files, laid over the months' earlier files.

    Readers see the new files only once all of them are written, and then no
    longer see those that they replace.
    """
    path, newest = store.path(FACT_TABLE), store.layers(FACT_TABLE)[0][0]
    folder = f"{path}/{VERSION_PREFIX}{next_version(store.spark, path)}"
    lines = store.appended(FACT_TABLE).where(F.col("sale_month").isin([dt.date.fromisoformat(m) for m in files]))
    parts = store.spark.createDataFrame(
        [(dt.date.fromisoformat(m), n) for m, n in files.items()], "sale_month date, parts int")
    add_note(store.spark, folder, f"over-{newest}")
    for month, count in files.items():
        add_note(store.spark, folder, f"month-{month}_{count}")
    # Parts of a month follow its days, so that a reader of a few days can pass over files.
    day = F.dayofmonth("sale_date") - 1
    part = F.least(F.floor(day * F.col("parts") / 31), F.col("parts") - 1)
    (lines.join(F.broadcast(parts), "sale_month").withColumn("part", part)
     .repartition(sum(files.values()), "sale_month", "part").sortWithinPartitions("sale_month", "sale_date", "line_id")
     .select(*FACT.fieldNames(), "sale_month").write.mode("append").partitionBy("sale_month").parquet(folder))


def compact_fact(store: WarehouseStore, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the months that lie in more files than their size needs; returns every month of the fact.

    ``month`` (yyyy-MM), ``line_count`` and ``revenue`` as stored afterwards, and
    the files that a reader of the month opens: ``files_before``, ``files_after``.
    Rows stay as they are.  A reader sees every line once at any time, also after
    the job was stopped; nothing is deleted.  Tables that the store only extends
    and lines without a date are left alone.
    """
    before, done = month_files(store), _compacted(store)
    needed = {month: -(-sum(sizes) // file_bytes) or 1 for month, sizes in before.items()}
    crowded = {month: needed[month] for month, sizes in before.items()
               if len(sizes) > max(needed[month], done.get(month, 0))}
    if crowded:
        _rewrite(store, crowded)
    after = month_files(store)
    counts = store.spark.createDataFrame(
        [(dt.date.fromisoformat(m), len(before[m]), len(after[m])) for m in before],
        "sale_month date, files_before long, files_after long")
    return store.appended(FACT_TABLE).groupBy("sale_month").agg(
        F.count("*").alias("line_count"), F.sum("line_total").cast(SUM_MONEY).alias("revenue"),
    ).join(counts, "sale_month").select(
        F.date_format("sale_month", "yyyy-MM").alias("month"), "line_count", "revenue", "files_before", "files_after")
