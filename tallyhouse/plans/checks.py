"""A lasting record of the warehouse's rule checks, kept up to date month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.calendar import month_start
from tallyhouse.operators.quality import constraint_violations, orphan_facts
from tallyhouse.plans import load
from tallyhouse.plans.store import (
    WarehouseStore, list_versions, materialize, next_version, read_latest, write_version,
)
from tallyhouse.schemas import FACT

COUNTS = {"line": "line_count", "broken": "broken_lines", "orphan": "orphan_lines", "repeated": "repeated_lines"}
# A row per month with its counts, and one for every id that lines of the month name in vain.
RECORD = T.StructType([
    T.StructField("month", T.DateType()), *(T.StructField(c, T.LongType()) for c in COUNTS.values()),
    T.StructField("key_name", T.StringType()), T.StructField("key_value", T.LongType()),
    T.StructField("last_line", T.LongType()), T.StructField("fact_version", T.IntegerType()),
])


def check_months(store: WarehouseStore, months: list[dt.date] | None = None) -> DataFrame:
    """The findings of some months, or of all, as rows of the record.

    Only lines of these months are read, and the keys of the workbooks they
    came from, as a key can be repeated in any month.
    """
    wh = store.load_snapshot()
    lines = wh.fact if months is None else wh.fact.where(F.col("sale_month").isin(months))
    lines = materialize(lines.select(*FACT.fieldNames()).withColumn("month", month_start("sale_date")), "month-lines")
    orphans = materialize(orphan_facts(lines, wh.dim_product, wh.dim_seller, wh.dim_shipping_company), "orphans")
    first = wh.keys.of_files(lines).groupBy(*load.SOURCE_KEY).agg(F.min("line_id").alias("first_id"))
    repeated = lines.join(first, load.SOURCE_KEY).where("line_id > first_id")
    month_of = lines.select("line_id", "month")
    found = lines.select("month", F.lit("line").alias("finding"))
    for finding, ids in (("broken", constraint_violations(lines)), ("orphan", orphans), ("repeated", repeated)):
        found = found.unionByName(month_of.join(ids.select("line_id"), "line_id", "left_semi").select(
            "month", F.lit(finding).alias("finding")))
    counts = found.groupBy("month").agg(
        *(F.count_if(F.col("finding") == finding).alias(name) for finding, name in COUNTS.items()))
    keys = orphans.join(month_of, "line_id").select("month", "key_name", "key_value").distinct()
    return counts.unionByName(keys, allowMissingColumns=True)


def _months_to_check(store: WarehouseStore, record: DataFrame) -> list[dt.date]:
    """Months with lines that the record doesn't count, or whose missing members exist by now."""
    wh = store.snapshot()
    last = record.agg(F.max("last_line")).first()[0] or 0
    changed = wh.fact.where(F.col("line_id") > last).select(month_start("sale_date").alias("month"))
    for key, dim in (("product_id", wh.dim_product), ("seller_id", wh.dim_seller),
                     ("shipping_company_id", wh.dim_shipping_company)):
        changed = changed.unionByName(record.where(F.col("key_name") == key).join(
            dim.select(F.col(key).alias("key_value")), "key_value", "left_semi").select("month"))
    return [r.month for r in changed.where("month is not null").distinct().collect()]


def _keep(store: WarehouseStore, path: str, record: DataFrame) -> DataFrame:
    last = store.keys.read().last_id
    rows = record.withColumns({"last_line": F.lit(last), "fact_version": F.lit(
        store.current_version("fact_sales_line"))})
    write_version(rows.select(*RECORD.fieldNames()).coalesce(1), path, next_version(store.spark, path))
    return read_latest(store.spark, path, RECORD)


def check_after_load(sheet_rows: DataFrame, sheet_files: DataFrame, store: WarehouseStore,
                     at: dt.datetime | None = None) -> DataFrame:
    """Load landed workbooks, check the months they may have changed, and return the whole record.

    One row per month with lines: ``month`` (yyyy-MM), ``line_count``,
    ``new_lines`` of this load, and how many lines break a value rule, name an
    unknown member, or repeat the source key of an earlier line.  A warehouse
    without a record is checked whole before the load, as is one whose fact was
    replaced since.  Lines of an earlier load that was never checked are checked now.
    """
    path = f"{store.root}/checked_months.parquet"
    version = store.index_keys().current_version("fact_sales_line")
    record = read_latest(store.spark, path, RECORD) if list_versions(store.spark, path) else None
    if record is None or record.where(F.col("fact_version") == version).isEmpty():
        record = _keep(store, path, check_months(store))
    loaded = store.keys.read().last_id
    load.load_batch(sheet_rows, sheet_files, store, at)
    months = _months_to_check(store, record)
    if months:
        record = _keep(store, path, record.where(~F.coalesce(F.col("month").isin(months), F.lit(False)))
                       .select(*RECORD.fieldNames()[:-2]).unionByName(
                           check_months(store, months), allowMissingColumns=True))
    new = store.read("fact_sales_line").where(F.col("line_id") > loaded).groupBy(
        month_start("sale_date").alias("month")).agg(F.count("*").alias("new_lines"))
    return record.where("key_name is null").join(new, "month", "left").select(
        F.date_format("month", "yyyy-MM").alias("month"), "line_count",
        F.coalesce("new_lines", F.lit(0)).cast("bigint").alias("new_lines"),
        "broken_lines", "orphan_lines", "repeated_lines")


# Expected-result SQL (DuckDB dialect) for the test-suite.

CHECK_AFTER_LOAD_SQL = f"""
WITH {load.LOAD_PLAN_CTE},
lines AS (
  SELECT *, false AS added FROM fact_sales_line
  UNION ALL SELECT line_id, sale_time, sale_date, product_id, seller_id, shipping_company_id, unit_price,
    units, line_total, source_file, source_row_number, ingested_at, true FROM new_lines),
judged AS (
  SELECT strftime(sale_date, '%Y-%m') AS month, added,
    unit_price < 0 OR units <= 0 OR line_total < 0 OR sale_time IS NULL OR sale_date IS NULL
      OR product_id IS NULL OR seller_id IS NULL OR unit_price IS NULL OR units IS NULL
      OR line_total IS NULL OR source_file IS NULL OR source_row_number IS NULL
      OR ingested_at IS NULL AS broken,
    product_id NOT IN (SELECT product_id FROM dim_product UNION ALL SELECT product_id FROM new_product)
      OR seller_id NOT IN (SELECT seller_id FROM dim_seller UNION ALL SELECT seller_id FROM new_seller)
      OR shipping_company_id NOT IN (SELECT shipping_company_id FROM dim_shipping_company
        UNION ALL SELECT shipping_company_id FROM new_carrier) AS orphan,
    line_id > MIN(line_id) OVER (PARTITION BY source_file, source_row_number) AS repeated
  FROM lines)
SELECT month, COUNT(*) AS line_count, COUNT(*) FILTER (WHERE added) AS new_lines,
  COUNT(*) FILTER (WHERE broken) AS broken_lines, COUNT(*) FILTER (WHERE orphan) AS orphan_lines,
  COUNT(*) FILTER (WHERE repeated) AS repeated_lines
FROM judged GROUP BY month
"""
