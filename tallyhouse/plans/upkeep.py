"""Keeping a filled warehouse right: stored totals, corrected workbooks, repairs.

Each job writes a table's new content as a new version, which readers see only
once its write has finished, so a stopped run leaves the last good state and
the next run completes the work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.calendar import week_start
from tallyhouse.operators.quality import constraint_violations, orphan_facts
from tallyhouse.plans import load
from tallyhouse.plans.ids import number_in_order
from tallyhouse.plans.store import (
    WarehouseStore, list_versions, materialize, next_version, open_version, read_latest,
    write_version,
)
from tallyhouse.schemas import DIMENSIONS, FACT, SUM_MONEY

# ------------------------------------------------------------------ stored totals


TOTALS = T.StructType([
    T.StructField("period_start", T.DateType()),
    T.StructField("revenue", SUM_MONEY),
    T.StructField("units", SUM_MONEY),
    T.StructField("line_count", T.LongType()),
    T.StructField("last_line", T.LongType()),      # largest line id of the fact that is counted
    T.StructField("fact_version", T.IntegerType()),
    T.StructField("period", T.StringType()),
])


def _totals(lines: DataFrame) -> DataFrame:
    """Totals per day and per week, the weeks added up from the days."""
    def summed(rows: DataFrame, start: str, *keys: str) -> DataFrame:
        return rows.groupBy(F.col(start).alias("period_start"), *keys).agg(
            F.sum("revenue").cast(SUM_MONEY).alias("revenue"), F.sum("units").cast(SUM_MONEY).alias("units"),
            F.sum("line_count").cast("bigint").alias("line_count"), F.max("last_line").alias("last_line"))

    days = summed(lines.select("sale_date", F.col("line_total").alias("revenue"), "units",
                               F.lit(1).alias("line_count"), F.col("line_id").alias("last_line")), "sale_date")
    periods = F.array(F.struct(F.lit("day").alias("period"), F.col("period_start").alias("start")),
                      F.struct(F.lit("week").alias("period"), week_start("period_start").alias("start")))
    return summed(days.select(F.explode(periods).alias("p"), "revenue", "units", "line_count", "last_line")
                  .select("p.*", "revenue", "units", "line_count", "last_line"), "start", "period")


def _totals_path(store: WarehouseStore) -> str:
    return f"{store.root}/sales_totals.parquet"


def _store_totals(store: WarehouseStore, totals: DataFrame) -> None:
    """Days and weeks are one dataset, so that they always stem from the same lines."""
    path = _totals_path(store)
    version = F.lit(store.current_version("fact_sales_line"))
    rows = totals.withColumn("fact_version", version).select(*TOTALS.fieldNames())
    write_version(rows.coalesce(1), path, next_version(store.spark, path), ["period"])


def _current_totals(store: WarehouseStore) -> DataFrame:
    """The stored totals; those of the whole fact first if there are none or it was replaced since."""
    if list_versions(store.spark, _totals_path(store)):
        stored = read_latest(store.spark, _totals_path(store), TOTALS)
        if not stored.where(F.col("fact_version") == store.current_version("fact_sales_line")).isEmpty():
            return stored
    _store_totals(store, _totals(store.read("fact_sales_line")))
    return read_latest(store.spark, _totals_path(store), TOTALS)


def stored_totals(store: WarehouseStore, name: str) -> DataFrame:
    """The warehouse's stored ``daily_sales`` or ``weekly_sales``."""
    period, key = {"daily_sales": ("day", "sale_date"), "weekly_sales": ("week", "week_start_monday")}[name]
    return read_latest(store.spark, _totals_path(store), TOTALS).where(F.col("period") == period).select(
        F.col("period_start").alias(key), "revenue", "units", "line_count")


def uncounted_lines(store: WarehouseStore, totals: DataFrame) -> DataFrame:
    """Lines added to the fact since the totals were stored.

    Ids grow with every load, so the files of earlier loads are passed over by
    their statistics.
    """
    last = totals.agg(F.max("last_line")).first()[0] or 0
    return store.read("fact_sales_line").where(F.col("line_id") > last)


def refresh_sales_totals(sheet_rows: DataFrame, sheet_files: DataFrame, store: WarehouseStore,
                         at: dt.datetime | None = None) -> DataFrame:
    """Load landed workbooks, bring the stored totals up to date, and list the periods that grew.

    Returns ``period`` (day or week), ``period_start`` and the figures before
    and after.  A warehouse without stored totals gets those of its fact first.
    After that only new lines are read, which are all those that the totals
    don't count yet; so lines of a load that stopped before the totals were
    written are reported by the next run.
    """
    before = _current_totals(store)
    load.load_batch(sheet_rows, sheet_files, store, at)
    new = _totals(uncounted_lines(store, before))
    money = lambda c, side: F.coalesce(F.col(f"{side}.{c}"), F.lit(0).cast(SUM_MONEY))
    both = lambda c: (money(c, "old") + money(c, "new")).cast(SUM_MONEY).alias(c)
    old_lines = F.coalesce("old.line_count", F.lit(0)).cast("bigint")
    after = materialize(
        before.alias("old").join(new.alias("new"), ["period", "period_start"], "full").select(
            "period", "period_start", money("revenue", "old").alias("previous_revenue"),
            old_lines.alias("previous_lines"), both("revenue"), both("units"),
            (old_lines + F.coalesce("new.line_count", F.lit(0))).alias("line_count"),
            F.coalesce("new.last_line", "old.last_line").alias("last_line")), "totals")
    grown = after.where("line_count > previous_lines")
    if not grown.isEmpty():
        _store_totals(store, after)
    return grown.select("period", "period_start", "previous_revenue", "previous_lines", "revenue", "line_count")


# ------------------------------------------------------------------ corrected workbooks

def reload_corrected_workbooks(sheet_rows: DataFrame, sheet_files: DataFrame,
                               store: WarehouseStore, at: dt.datetime | None = None) -> DataFrame:
    """Replace the loaded lines of workbooks that landed again by their newest good version.

    An ordinary load keeps the first write of a line.  Here the last landed
    workbook of a base name that passes the load's checks and holds a line is
    valid, and takes the place of all the fact's lines of that name.  Names the
    fact doesn't hold are not loaded.  Returns line counts and revenue before
    and after per base name.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    wh = store.snapshot()
    staged = load.staged_rows(sheet_rows)
    good = load.workbook_verdicts(load.workbooks(sheet_files, staged)).where("status = 'loaded'")
    kept = load.kept_rows(staged, good)
    held = wh.fact.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines_before"),
        F.sum("line_total").cast(SUM_MONEY).alias("revenue_before"))
    valid = materialize(
        kept.groupBy("source_file")
        .agg(F.max(F.struct(*load.WORKBOOK_ORDER)).alias("last"))
        .select("source_file", "last.source_path").join(held, "source_file"), "valid")
    lines = materialize(
        kept.join(valid.select("source_file", "source_path"), ["source_file", "source_path"],
                  "left_semi"), "lines")
    staged.unpersist()

    lines, members, max_ids = load.resolve_members(lines, wh, at)
    new = materialize(load.fact_lines(lines, max_ids["line"], at), "new-lines")
    load.write_members(members, store)
    store.replace("fact_sales_line", wh.fact.select(*FACT.fieldNames()).join(
        valid.select("source_file"), "source_file", "left_anti").unionByName(new))
    written = new.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines_after"),
        F.sum("line_total").cast(SUM_MONEY).alias("revenue_after"))
    return valid.join(written, "source_file").select(
        "source_file", "source_path", "lines_before", "lines_after", "revenue_before",
        "revenue_after")


# ------------------------------------------------------------------ repair

def repair_warehouse(store: WarehouseStore) -> DataFrame:
    """Bring the stored warehouse back within its own rules; returns every affected row.

    Members of a dimension with the same name merge into the smallest id, and
    lines follow.  Lines that break a value rule or name an unknown member are
    moved to the ``set_aside_lines`` dataset with their reason.  Of the lines
    left with one source key the smallest id stays.  ``action`` is ``merged``,
    ``constraint``, ``orphan``, ``repeat`` or ``repointed``, and ``kept_id`` the
    id that stays in a merged or repeated row's place.

    The fact is written before the dimensions, so after a stop in between no
    line names a member that is gone.
    """
    wh = store.snapshot()
    fact = wh.fact.select(*FACT.fieldNames())
    merged, moved = {}, F.lit(False)
    for dimension, (_, id_col, name_col, _) in DIMENSIONS.items():
        same = Window.partitionBy(name_col)
        merged[dimension] = materialize(
            wh.dim(dimension).where(F.col(name_col).isNotNull())
            .select(F.col(id_col).alias("row_id"), F.min(id_col).over(same).alias("kept_id"))
            .where("row_id > kept_id"), "merged")
        fact = fact.join(merged[dimension].select(F.col("row_id").alias(id_col), "kept_id"),
                         id_col, "left")
        moved = moved | F.col("kept_id").isNotNull()
        fact = fact.withColumn("_moved", moved).withColumn(
            id_col, F.coalesce("kept_id", id_col)).drop("kept_id")
        moved = F.col("_moved")
    broken = (
        constraint_violations(fact).select("line_id", F.lit("constraint").alias("reason"))
        .unionByName(orphan_facts(fact, wh.dim_product, wh.dim_seller, wh.dim_shipping_company)
                     .select("line_id", F.lit("orphan").alias("reason")))
        # "constraint" comes first in the alphabet as well as in the order of the checks.
        .groupBy("line_id").agg(F.min("reason").alias("reason")))
    same_key = Window.partitionBy(*load.SOURCE_KEY, F.col("reason").isNull())
    judged = materialize(
        fact.join(broken, "line_id", "left")
        .withColumn("first_id", F.min("line_id").over(same_key))
        .withColumn("action", F.coalesce(
            "reason", F.when(F.col("line_id") > F.col("first_id"), "repeat"),
            F.when(F.col("_moved"), "repointed"))), "judged")

    _set_aside(store, judged.where("reason is not null").select(*FACT.fieldNames(), "reason"))
    gone = F.coalesce(F.col("action"), F.lit("")).isin("constraint", "orphan", "repeat")
    if not judged.where("action is not null").isEmpty():
        store.replace("fact_sales_line", judged.where(~gone))
    report = judged.where("action is not null").select(
        F.lit("fact_sales_line").alias("table_name"), F.col("line_id").alias("row_id"), "action",
        F.when(F.col("action") == "repeat", F.col("first_id")).alias("kept_id"))
    for dimension, (table, id_col, _, _) in DIMENSIONS.items():
        if not merged[dimension].isEmpty():
            store.replace(table, wh.dim(dimension).join(
                merged[dimension].select(F.col("row_id").alias(id_col)), id_col, "left_anti"))
        report = report.unionByName(merged[dimension].select(
            F.lit(table).alias("table_name"), "row_id", F.lit("merged").alias("action"), "kept_id"))
    return report


def _set_aside(store: WarehouseStore, lines: DataFrame) -> None:
    """Append lines to ``set_aside_lines``, except those that a stopped run put there."""
    path = f"{store.root}/set_aside_lines.parquet"
    if list_versions(store.spark, path):
        lines = lines.subtract(read_latest(store.spark, path, lines.schema))
    write_version(lines, path, open_version(store.spark, path))


# Expected-result SQL (DuckDB dialect) for the test-suite.

REFRESH_SALES_TOTALS_SQL = f"""
WITH {load.LOAD_PLAN_CTE},
lines AS (
  SELECT sale_date, line_total, false AS added FROM fact_sales_line
  UNION ALL SELECT sale_date, line_total, true FROM new_lines),
periods AS (
  SELECT 'day' AS period, sale_date AS period_start, line_total, added FROM lines
  UNION ALL SELECT 'week', CAST(date_trunc('week', sale_date) AS DATE), line_total, added FROM lines)
SELECT period, period_start,
  CAST(coalesce(SUM(line_total) FILTER (WHERE NOT added), 0) AS DECIMAL(22,2)) AS previous_revenue,
  COUNT(*) FILTER (WHERE NOT added) AS previous_lines,
  CAST(SUM(line_total) AS DECIMAL(22,2)) AS revenue, COUNT(*) AS line_count
FROM periods GROUP BY period, period_start HAVING bool_or(added)
"""

RELOAD_CORRECTED_WORKBOOKS_SQL = f"""
WITH {load.LOAD_PLAN_CTE},
versions AS (
  SELECT source_file, source_path, COUNT(*) AS lines_after,
    CAST(SUM(line_total) AS DECIMAL(22,2)) AS revenue_after,
    row_number() OVER (PARTITION BY source_file ORDER BY modified_at DESC, source_path DESC) AS rn
  FROM kept GROUP BY source_file, source_path, modified_at),
held AS (
  SELECT source_file, COUNT(*) AS lines_before,
    CAST(SUM(line_total) AS DECIMAL(22,2)) AS revenue_before
  FROM fact_sales_line GROUP BY source_file)
SELECT v.source_file, v.source_path, h.lines_before, v.lines_after, h.revenue_before,
  v.revenue_after
FROM versions v JOIN held h ON v.source_file = h.source_file WHERE v.rn = 1
"""

REPAIR_WAREHOUSE_SQL = """
WITH products AS (
  SELECT product_id AS id, MIN(product_id) OVER (PARTITION BY product_code) AS kept
  FROM dim_product WHERE product_code IS NOT NULL),
sellers AS (
  SELECT seller_id AS id, MIN(seller_id) OVER (PARTITION BY seller_name) AS kept
  FROM dim_seller WHERE seller_name IS NOT NULL),
carriers AS (
  SELECT shipping_company_id AS id, MIN(shipping_company_id) OVER (PARTITION BY company_name) AS kept
  FROM dim_shipping_company WHERE company_name IS NOT NULL),
lines AS (
  SELECT f.line_id, f.source_file, f.source_row_number,
    coalesce(p.id <> p.kept, false) OR coalesce(s.id <> s.kept, false)
      OR coalesce(c.id <> c.kept, false) AS moved,
    CASE WHEN unit_price < 0 OR units <= 0 OR line_total < 0 OR sale_time IS NULL
           OR sale_date IS NULL OR product_id IS NULL OR seller_id IS NULL OR unit_price IS NULL
           OR units IS NULL OR line_total IS NULL OR source_file IS NULL
           OR source_row_number IS NULL OR ingested_at IS NULL THEN 'constraint'
         WHEN product_id NOT IN (SELECT product_id FROM dim_product)
           OR seller_id NOT IN (SELECT seller_id FROM dim_seller)
           OR shipping_company_id NOT IN (SELECT shipping_company_id FROM dim_shipping_company)
         THEN 'orphan' END AS reason
  FROM fact_sales_line f LEFT JOIN products p ON f.product_id = p.id
  LEFT JOIN sellers s ON f.seller_id = s.id LEFT JOIN carriers c ON f.shipping_company_id = c.id),
judged AS (
  SELECT *, MIN(line_id) OVER (PARTITION BY source_file, source_row_number, reason IS NULL) AS first_id
  FROM lines),
actions AS (
  SELECT line_id, first_id, coalesce(reason, CASE WHEN line_id > first_id THEN 'repeat'
                                                  WHEN moved THEN 'repointed' END) AS action
  FROM judged)
SELECT 'fact_sales_line' AS table_name, line_id AS row_id, action,
  CASE WHEN action = 'repeat' THEN first_id END AS kept_id FROM actions WHERE action IS NOT NULL
UNION ALL SELECT 'dim_product', id, 'merged', kept FROM products WHERE id <> kept
UNION ALL SELECT 'dim_seller', id, 'merged', kept FROM sellers WHERE id <> kept
UNION ALL SELECT 'dim_shipping_company', id, 'merged', kept FROM carriers WHERE id <> kept
"""
