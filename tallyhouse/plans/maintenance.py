"""Warehouse maintenance: reset, rebuild from the landing tables, monthly backfill.

None of these deletes a file: emptying a table starts a new, empty version
of it (see :mod:`tallyhouse.plans.store`).  Progress of a backfill is kept
in a small dataset beside the tables, so a stopped backfill resumes at the
first month it had not committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.staging import file_month_col, stage_sheet_rows
from tallyhouse.plans import load
from tallyhouse.plans.store import (
    WarehouseStore, list_versions, materialize, next_version, open_version, read_latest, write_version,
)
from tallyhouse.schemas import DIMENSIONS

RESET_ORDER = ["fact_sales_line", "dim_product", "dim_seller", "dim_shipping_company"]
ID_COLUMNS = {
    "fact_sales_line": "line_id",
    "dim_product": "product_id",
    "dim_seller": "seller_id",
    "dim_shipping_company": "shipping_company_id",
}


def reset_warehouse(store: WarehouseStore) -> DataFrame:
    """Empty the fact, then the three dimensions; schemas stay and ids restart at 1.

    Returns table_name, rows_before and rows_after (0) per table.
    """
    rows = []
    for name in RESET_ORDER:
        before = store.row_count(name)
        store.truncate(name)
        rows.append((name, before, store.row_count(name)))
    return store.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")


def table_summary(store: WarehouseStore) -> DataFrame:
    """table_name, row_count, min_id and max_id of each warehouse table, as one small frame."""
    parts = []
    for name in RESET_ORDER:
        id_col = ID_COLUMNS[name]
        parts.append(store.read(name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.min(id_col).alias("min_id"), F.max(id_col).alias("max_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_warehouse(sheet_rows: DataFrame, sheet_files: DataFrame, store: WarehouseStore,
                      at: dt.datetime | None = None) -> DataFrame:
    """Reset the warehouse and reload every landed workbook from scratch (ids from 1)."""
    reset_warehouse(store).collect()
    load.load_batch(sheet_rows, sheet_files, store, at)
    return table_summary(store)


BACKFILL_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("workbooks_loaded", T.LongType()),
    T.StructField("workbooks_rejected", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("skipped", T.LongType()),
    T.StructField("fact_rows_after", T.LongType()),
])
PROGRESS_SCHEMA = T.StructType(
    list(BACKFILL_SCHEMA.fields) + [T.StructField("committed", T.BooleanType()),
                                    T.StructField("fact_version", T.IntegerType())])


def _workbook_months(sheet_rows: DataFrame, sheet_files: DataFrame) -> DataFrame:
    paths = (
        sheet_files.select("source_path", "source_file")
        .unionByName(sheet_rows.select("source_path", "source_file"))
        .distinct()
    )
    return paths.select(
        "source_path", F.date_format(file_month_col(), "yyyy-MM").alias("month")
    ).where(F.col("month").isNotNull())


def _progress(spark, path: str) -> dict[str, dict]:
    """Months recorded by the last run: their counts and whether their writes finished.

    The run itself is recorded under the month ``None`` once it has ended.
    """
    if not list_versions(spark, path):
        return {}
    out: dict[str, dict] = {}
    for r in read_latest(spark, path, PROGRESS_SCHEMA).collect():
        rec = out.setdefault(r["month"], r.asDict())
        rec["committed"] = rec["committed"] or r["committed"]
    return out


def backfill_by_month(sheet_rows: DataFrame, sheet_files: DataFrame, store: WarehouseStore,
                      at: dt.datetime | None = None) -> DataFrame:
    """Load the landed workbooks one month (of their base name) at a time, in month order.

    Each month is a separate batch import over what earlier months left.  Its
    counts are recorded from the plan before any write, and the month is
    marked committed once its writes finish.  After a stop, the next call
    continues the same run: it skips committed months and completes a month
    whose writes were cut short (appending only what is missing, keeping the
    recorded counts).  A run that has ended, or one from before the fact was
    emptied, is over: the next call goes through all months again, so workbooks
    that landed late load too.  The landed rows are staged once and stored by
    month, so that a month reads only its own.
    """
    spark = store.spark
    progress_path = f"{store.root}/backfill_progress.parquet"
    months = _workbook_months(sheet_rows, sheet_files).cache()
    month_list = sorted(r["month"] for r in months.select("month").distinct().collect())
    progress = _progress(spark, progress_path)
    fact_version = store.index_keys().current_version("fact_sales_line")
    if not progress or None in progress or any(
            r["fact_version"] != fact_version for r in progress.values()):
        progress, run = {}, next_version(spark, progress_path)
    else:
        run = open_version(spark, progress_path)
    open_months = [m for m in month_list if not progress.get(m, {}).get("committed")]
    staged = materialize(
        stage_sheet_rows(sheet_rows).join(
            months.where(F.col("month").isin(open_months)).distinct(), "source_path"),
        "staged", "month")
    for month in open_months:
        paths = months.where(F.col("month") == month).select("source_path")
        files = sheet_files.join(paths, "source_path", "left_semi")
        rows = staged.where(F.col("month") == month).drop("month")
        plan = load.plan_load(rows, files, store.load_snapshot(), at)
        if month not in progress:
            counts = plan.outcome.agg(
                F.count_if(F.col("status") == "loaded").alias("loaded"),
                F.count_if(F.col("status") == "rejected").alias("rejected"),
                F.coalesce(F.sum("inserted"), F.lit(0)).alias("inserted"),
                F.coalesce(F.sum("skipped"), F.lit(0)).alias("skipped"),
            ).collect()[0]
            after = store.row_count("fact_sales_line") + int(counts["inserted"])
            record = (month, int(counts["loaded"]), int(counts["rejected"]),
                      int(counts["inserted"]), int(counts["skipped"]), after)
            started = record + (False, fact_version)
            write_version(spark.createDataFrame([started], PROGRESS_SCHEMA), progress_path, run)
            progress[month] = dict(zip(PROGRESS_SCHEMA.fieldNames(), started))
        load.write_plan(plan, store)
        done = tuple(progress[month][f] for f in BACKFILL_SCHEMA.fieldNames())
        write_version(spark.createDataFrame([done + (True, fact_version)], PROGRESS_SCHEMA),
                      progress_path, run)
    months.unpersist()
    ended = (None,) * len(BACKFILL_SCHEMA) + (True, fact_version)
    write_version(spark.createDataFrame([ended], PROGRESS_SCHEMA), progress_path, run)
    rows = [tuple(progress[m][f] for f in BACKFILL_SCHEMA.fieldNames()) for m in sorted(progress)]
    return spark.createDataFrame(rows, BACKFILL_SCHEMA)


def resume_report(kept: DataFrame, loaded: DataFrame, fact_before: DataFrame,
                  fact_after: DataFrame) -> DataFrame:
    """Per loaded workbook: its kept keys present in the fact and lines written beyond one per key.

    ``kept`` is the kept rows of the loaded workbooks (source_path and source
    key) and ``loaded`` their paths; lines present before the load began are
    not counted as extra.
    """
    keys = ["source_file", "source_row_number"]
    old = fact_before.groupBy(*keys).agg(F.count(F.lit(1)).alias("_old"))
    now = fact_after.groupBy(*keys).agg(F.count(F.lit(1)).alias("_now"))
    per_key = (
        kept.select("source_path", *keys).distinct()
        .join(now, keys, "left").join(old, keys, "left")
        .select(
            "source_path",
            F.coalesce("_now", F.lit(0)).alias("_now"),
            F.coalesce("_old", F.lit(0)).alias("_old"),
        )
    )
    written = F.col("_now") - F.col("_old")
    per_book = per_key.groupBy("source_path").agg(
        F.count_if(F.col("_now") > 0).alias("keys_in_fact"),
        F.sum(F.when(F.col("_old") > 0, written).otherwise(
            F.greatest(written - F.lit(1), F.lit(0)))).alias("extra_lines"),
    )
    return loaded.select("source_path").distinct().join(per_book, "source_path", "left").select(
        "source_path",
        F.coalesce("keys_in_fact", F.lit(0)).cast("bigint").alias("keys_in_fact"),
        F.coalesce("extra_lines", F.lit(0)).cast("bigint").alias("extra_lines"),
    )


def dimension_names_twice(store: WarehouseStore) -> DataFrame:
    """Names held more than once by a dimension after a load."""
    parts = []
    for dimension, (table, _, name_col, _) in DIMENSIONS.items():
        parts.append(store.read(table).groupBy(F.col(name_col).alias("name")).count()
                     .where("count > 1").select(F.lit(dimension).alias("dimension"), "name"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Expected-result SQL (DuckDB dialect) for the test-suite.

RESET_WAREHOUSE_SQL = """
SELECT 'fact_sales_line' AS table_name, COUNT(*) AS rows_before, CAST(0 AS BIGINT) AS rows_after
FROM fact_sales_line
UNION ALL SELECT 'dim_product', COUNT(*), 0 FROM dim_product
UNION ALL SELECT 'dim_seller', COUNT(*), 0 FROM dim_seller
UNION ALL SELECT 'dim_shipping_company', COUNT(*), 0 FROM dim_shipping_company
"""


def _empty_warehouse_cte() -> str:
    import re

    return re.sub(
        r"FROM (dim_product|dim_seller|dim_shipping_company|fact_sales_line)\b",
        r"FROM (SELECT * FROM \1 WHERE false)", load.LOAD_PLAN_CTE)


REBUILD_WAREHOUSE_SQL = f"""
WITH {_empty_warehouse_cte()}
SELECT 'fact_sales_line' AS table_name, COUNT(*) AS row_count, MIN(line_id) AS min_id,
  MAX(line_id) AS max_id FROM new_lines
UNION ALL SELECT 'dim_product', COUNT(*), MIN(product_id), MAX(product_id) FROM new_product
UNION ALL SELECT 'dim_seller', COUNT(*), MIN(seller_id), MAX(seller_id) FROM new_seller
UNION ALL SELECT 'dim_shipping_company', COUNT(*), MIN(shipping_company_id),
  MAX(shipping_company_id) FROM new_carrier
"""


BACKFILL_BY_MONTH_SQL = f"""
WITH {load.LOAD_PLAN_CTE},
months AS (
  SELECT source_path, substr(source_file, 7, 7) AS month FROM wb
  WHERE regexp_matches(source_file, '^sales_[0-9]{{4}}-[0-9]{{2}}_')
    AND TRY_CAST(substr(source_file, 7, 7) || '-01' AS DATE) IS NOT NULL),
k AS (
  SELECT s.source_path, m.month,
    row_number() OVER (PARTITION BY s.source_file, s.source_row_number
                       ORDER BY m.month, w.modified_at, s.source_path) = 1 AS first_of_key,
    EXISTS (SELECT 1 FROM fact_sales_line f WHERE f.source_file = s.source_file
            AND f.source_row_number = s.source_row_number) AS in_fact
  FROM staged s JOIN wb w ON s.source_path = w.source_path
  JOIN months m ON s.source_path = m.source_path
  WHERE s.issue IS NULL AND w.reason IS NULL),
per_month AS (
  SELECT m.month, COUNT(*) FILTER (WHERE w.reason IS NULL) AS workbooks_loaded,
    COUNT(*) FILTER (WHERE w.reason IS NOT NULL) AS workbooks_rejected
  FROM months m JOIN wb w ON m.source_path = w.source_path GROUP BY m.month),
ins AS (
  SELECT month, COUNT(*) FILTER (WHERE first_of_key AND NOT in_fact) AS inserted,
    COUNT(*) FILTER (WHERE NOT (first_of_key AND NOT in_fact)) AS skipped
  FROM k GROUP BY month)
SELECT p.month, p.workbooks_loaded, p.workbooks_rejected, coalesce(i.inserted, 0) AS inserted,
  coalesce(i.skipped, 0) AS skipped,
  CAST((SELECT COUNT(*) FROM fact_sales_line)
    + SUM(coalesce(i.inserted, 0)) OVER (ORDER BY p.month) AS BIGINT) AS fact_rows_after
FROM per_month p LEFT JOIN ins i ON p.month = i.month
"""
