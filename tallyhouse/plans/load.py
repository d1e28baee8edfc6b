"""Loading landed workbooks into the warehouse.

A batch load works in two phases.  First it *plans*, as pure DataFrames over
the landed tables and one snapshot of the warehouse: each workbook's verdict,
the kept rows, the new dimension members with their ids, and the new fact
lines with their ids.  Its intermediate results are written as tables under
the checkpoint folder, which cuts their lineage so that nothing the load
writes can change the plan.  Then it *writes*: dimensions first,
then facts.  Every write appends only what is absent (names not in a
dimension, source keys not in the fact), so re-running a stopped load
completes it without duplicating anything.

Load order is the workbook's modification time, then its path, then the
sheet row number.  Identity of a fact line is its source key
(``source_file``, ``source_row_number``): the first write wins.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import utc_date
from tallyhouse.operators.staging import RAW_CELLS, ROW_KEY, distinct_rows, header_check, stage_rows
from tallyhouse.plans.ids import number_in_order
from tallyhouse.plans.store import WarehouseStore, materialize
from tallyhouse.schemas import DIMENSIONS
from tallyhouse.sources.tables import Warehouse

SOURCE_KEY = ["source_file", "source_row_number"]
WORKBOOK_ORDER = ["modified_at", "source_path"]
LOAD_ORDER = ["modified_at", "source_path", "source_row_number"]
NAME_COLUMNS = {"product": "product_code", "seller": "seller_name",
                "shipping_company": "company_name"}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# ------------------------------------------------------------------ verdicts

def workbooks(sheet_files: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per workbook (paths of sheet_files and sheet_rows) with row counts.

    Columns: source_path, source_file, modified_at, header_ok, rows_read,
    dropped and the number of rows with each blocking issue.
    """
    files = header_check(sheet_files).join(
        sheet_files.select("source_path", "modified_at"), "source_path"
    ).select(
        "source_path", F.col("source_file").alias("_file_name"), "modified_at",
        (F.size("missing") == 0).alias("header_ok"),
    )
    issue = F.col("issue")
    rows = staged.groupBy("source_path").agg(
        F.first("source_file").alias("_row_file"),
        F.max("file_modified_at").alias("_row_modified"),
        F.count_distinct("source_row_number").alias("rows_read"),
        F.count_if(issue == "incomplete").alias("dropped"),
        F.count_if(issue == "bad_time").alias("_bad_time"),
        F.count_if(issue == "bad_number").alias("_bad_number"),
        F.count_if(issue == "constraint").alias("_constraint"),
    )
    return files.join(rows, "source_path", "full").select(
        "source_path",
        F.coalesce("_file_name", "_row_file").alias("source_file"),
        F.coalesce("modified_at", "_row_modified").alias("modified_at"),
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
        F.coalesce("_bad_time", F.lit(0)).alias("_bad_time"),
        F.coalesce("_bad_number", F.lit(0)).alias("_bad_number"),
        F.coalesce("_constraint", F.lit(0)).alias("_constraint"),
    )


def workbook_verdicts(wbs: DataFrame) -> DataFrame:
    """Add ``status`` and the first failing ``reason`` of each workbook."""
    reason = (
        F.when(~F.col("header_ok"), F.lit("missing_header"))
        .when(F.col("_bad_time") > 0, F.lit("bad_time"))
        .when(F.col("_bad_number") > 0, F.lit("bad_number"))
        .when(F.col("_constraint") > 0, F.lit("constraint"))
    )
    return wbs.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")))


def judged_workbooks(sheet_files: DataFrame, staged: DataFrame) -> DataFrame:
    """All workbooks with their verdicts, as a written table.

    Spark then knows its size, and joins few workbooks to their rows without a shuffle of the rows.
    """
    return materialize(workbook_verdicts(workbooks(sheet_files, staged)), "workbooks")


# ------------------------------------------------------------------ planning

@dataclass
class LoadPlan:
    """What one load will write, and the per-workbook outcome it reports."""

    outcome: DataFrame          # one row per workbook
    kept: DataFrame             # kept rows with load order, ids and flags
    new_members: dict           # dimension -> DataFrame(id, name, created_at)
    new_lines: DataFrame        # fact-shaped rows to append
    staged: DataFrame | None = None

    def release(self) -> "LoadPlan":
        """Write the outcome as a table and drop the cached staged rows."""
        self.outcome = materialize(self.outcome, "outcome")
        if self.staged is not None:
            self.staged.unpersist()
        return self


def _first_in_load_order(kept: DataFrame) -> DataFrame:
    """Flag the first kept row, in load order, of each source key."""
    w = Window.partitionBy(*SOURCE_KEY).orderBy(*WORKBOOK_ORDER)
    return kept.withColumn("_first", F.row_number().over(w) == 1)


def fact_lines_of_files(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Fact rows whose base name occurs in ``batch`` (never restricted by date).

    An edited re-landed row may have a new date, so only the base name can
    narrow the fact.
    """
    return fact.join(batch.select("source_file").distinct(), "source_file", "left_semi")


def _existing_keys(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Distinct fact source keys whose base name occurs in the batch."""
    keys = wh.keys.of_files(batch) if wh.keys else wh.fact
    return (
        fact_lines_of_files(keys.select(*SOURCE_KEY), batch)
        .distinct()
        .withColumn("_in_fact", F.lit(True))
    )


def _max_ids(wh: Warehouse, lines: bool) -> dict[str, int]:
    """Largest id of each dimension and, for ``lines``, of the fact (0 when empty), in one job."""
    parts = [wh.dim(dimension).agg(F.lit(dimension).alias("t"), F.max(id_col).alias("m"))
             for dimension, (_, id_col, _, _) in DIMENSIONS.items()]
    if lines and not wh.keys:
        parts.append(wh.fact.agg(F.lit("line").alias("t"), F.max("line_id").alias("m")))
    found = {r["t"]: int(r["m"] or 0) for r in reduce(DataFrame.unionByName, parts).collect()}
    return found | ({"line": wh.keys.last_id} if wh.keys else {})


def new_dimension_members(kept: DataFrame, wh: Warehouse, created_at: dt.datetime,
                          max_ids: dict[str, int]) -> dict[str, DataFrame]:
    """Names of kept rows absent from their dimension, with ids in first-appearance order.

    The three dimensions are numbered in one pass: candidates are stacked
    with a dimension tag, and numbering restarts per dimension after its
    largest existing id.
    """
    candidates = None
    for dimension in ("product", "seller", "shipping_company"):
        _, _, name_col, _ = DIMENSIONS[dimension]
        src = NAME_COLUMNS[dimension]
        first = (
            kept.where(F.col(src).isNotNull())
            .groupBy(F.col(src).alias("name"))
            .agg(F.min(F.struct(*LOAD_ORDER)).alias("_first"))
            .join(wh.dim(dimension).select(F.col(name_col).alias("name"))
                  .where(F.col("name").isNotNull()), "name", "left_anti")
            .select(F.lit(dimension).alias("dimension"), "name",
                    *[F.col(f"_first.{c}").alias(c) for c in LOAD_ORDER])
        )
        candidates = first if candidates is None else candidates.unionByName(first)
    # Written, so that Spark knows how few they are and need not shuffle all rows to join them.
    numbered = materialize(
        number_in_order(candidates, LOAD_ORDER, "_id", max_ids, group_col="dimension"), "members")
    out = {}
    for dimension in ("product", "seller", "shipping_company"):
        _, id_col, name_col, _ = DIMENSIONS[dimension]
        out[dimension] = numbered.where(F.col("dimension") == dimension).select(
            F.col("_id").alias(id_col), F.col("name").alias(name_col),
            F.lit(created_at).alias("created_at"))
    return out


def _resolve(kept: DataFrame, dim: DataFrame, new: DataFrame, dimension: str) -> DataFrame:
    _, id_col, name_col, _ = DIMENSIONS[dimension]
    src = NAME_COLUMNS[dimension]
    names = (
        dim.select(id_col, name_col).unionByName(new.select(id_col, name_col))
        .where(F.col(name_col).isNotNull())
        .groupBy(name_col).agg(F.min(id_col).alias(id_col))
        .withColumnRenamed(name_col, src)
    )
    return kept.join(names, src, "left")


def kept_rows(staged: DataFrame, wbs: DataFrame) -> DataFrame:
    """The good rows of the given workbooks, with the workbook's base name and time."""
    return (
        staged.where(F.col("issue").isNull())
        .drop("source_file")
        .join(wbs.select("source_path", "source_file", "modified_at"), "source_path")
    )


def resolve_members(kept: DataFrame, wh: Warehouse, at: dt.datetime, lines: bool = True
                    ) -> tuple[DataFrame, dict[str, DataFrame], dict[str, int]]:
    """Kept rows with their dimension ids, the members those need, and the largest ids so far."""
    max_ids = _max_ids(wh, lines)
    members = new_dimension_members(kept, wh, at, max_ids)
    for dimension in ("product", "seller", "shipping_company"):
        kept = _resolve(kept, wh.dim(dimension), members[dimension], dimension)
    return kept, members, max_ids


def fact_lines(rows: DataFrame, last_id: int, at: dt.datetime) -> DataFrame:
    """Resolved rows as lines of the fact, numbered in load order after ``last_id``."""
    # Names and verdicts are left behind: numbering shuffles and stores whole rows.
    lines = rows.select(*LOAD_ORDER, "source_file", "sale_time", "product_id", "seller_id",
                        "shipping_company_id", "unit_price", "units", "line_total")
    return number_in_order(lines, LOAD_ORDER, "line_id", last_id).select(
        "line_id", "sale_time", utc_date("sale_time").alias("sale_date"),
        "product_id", "seller_id", "shipping_company_id", "unit_price", "units", "line_total",
        "source_file", "source_row_number", F.lit(at).alias("ingested_at"),
    )


def plan_load(staged: DataFrame, sheet_files: DataFrame, wh: Warehouse,
              at: dt.datetime | None = None, per_row: bool = False) -> LoadPlan:
    """Plan a load of staged rows over a warehouse snapshot.

    ``per_row=False`` judges whole workbooks (a rejected workbook writes
    nothing); ``per_row=True`` quarantines bad rows and loads the rest.
    """
    at = at or _now()
    wbs = judged_workbooks(sheet_files, staged)
    if per_row:
        eligible = wbs.where("header_ok")
    else:
        eligible = wbs.where(F.col("status") == "loaded")
    kept = _first_in_load_order(kept_rows(staged, eligible))
    kept = kept.join(_existing_keys(wh, staged), SOURCE_KEY, "left").withColumn(
        "_new", F.col("_first") & F.col("_in_fact").isNull())
    kept = materialize(kept, "kept")
    counts = kept.groupBy("source_path").agg(
        F.count_if("_new").alias("_inserted"),
        F.count_if(~F.col("_new")).alias("_skipped"),
    )

    kept, members, max_ids = resolve_members(kept, wh, at)
    new_lines = fact_lines(kept.where("_new"), max_ids["line"], at)
    if per_row:
        outcome = wbs.join(counts, "source_path", "left").select(
            "source_path", "source_file", "modified_at", "header_ok", "rows_read", "dropped",
            F.coalesce("_inserted", F.lit(0)).cast("bigint").alias("inserted"),
            F.coalesce("_skipped", F.lit(0)).cast("bigint").alias("skipped"),
        )
    else:
        loaded = F.col("status") == "loaded"
        outcome = wbs.join(counts, "source_path", "left").select(
            "source_path", "source_file", "status", "reason", "rows_read",
            F.when(loaded, F.col("dropped")).alias("dropped"),
            F.when(loaded, F.coalesce("_inserted", F.lit(0))).cast("bigint").alias("inserted"),
            F.when(loaded, F.coalesce("_skipped", F.lit(0))).cast("bigint").alias("skipped"),
            "modified_at",
        )
    return LoadPlan(outcome=outcome, kept=kept, new_members=members, new_lines=new_lines,
                    staged=staged)


def write_members(members: dict[str, DataFrame], store: WarehouseStore) -> None:
    """Append new dimension members whose names their table doesn't hold yet."""
    for dimension in ("product", "seller", "shipping_company"):
        table, _, name_col, _ = DIMENSIONS[dimension]
        current = store.read(table).select(name_col)
        store.append(table, members[dimension].join(current, name_col, "left_anti"))


def write_plan(plan: LoadPlan, store: WarehouseStore) -> None:
    """Append the planned dimension members, then the fact lines.

    Dimension members are re-checked against the table at write time (a cheap
    anti-join on names), so a plan applied twice never adds a name twice.  Fact
    lines were planned against the same snapshot and carry their ids; the
    single-writer load appends them as planned.
    """
    write_members(plan.new_members, store)
    store.append("fact_sales_line", plan.new_lines)


BATCH_COLUMNS = ["source_path", "source_file", "status", "reason", "rows_read", "dropped",
                 "inserted", "skipped"]


def load_batch(sheet_rows: DataFrame, sheet_files: DataFrame, store: WarehouseStore,
               at: dt.datetime | None = None) -> LoadPlan:
    """Plan, checkpoint and write a workbook-level load; returns the applied plan."""
    plan = plan_batch_rows(sheet_rows, sheet_files, store, at)
    write_plan(plan, store)
    return plan.release()


def import_sales_batch(sheet_rows: DataFrame, sheet_files: DataFrame, store: WarehouseStore,
                       at: dt.datetime | None = None) -> DataFrame:
    """Load landed workbooks, all-or-nothing per workbook; returns each workbook's outcome.

    Headers of every workbook are checked before anything is written.  A
    workbook is rejected, writing nothing, for the first failing reason:
    ``missing_header``, ``bad_time``, ``bad_number`` or ``constraint``.
    Loaded workbooks add unseen dimension members and unseen fact lines; a
    second run over the same input inserts nothing.
    """
    plan = load_batch(sheet_rows, sheet_files, store, at)
    return plan.outcome.orderBy(*WORKBOOK_ORDER).select(*BATCH_COLUMNS)


def plan_batch(sheet_rows: DataFrame, sheet_files: DataFrame, wh: Warehouse,
               at: dt.datetime | None = None) -> LoadPlan:
    """The plan of import_sales_batch without writing it."""
    return plan_load(distinct_rows(stage_rows(sheet_rows)), sheet_files, wh, at)


def plan_members(sheet_rows: DataFrame, sheet_files: DataFrame, wh: Warehouse,
                 at: dt.datetime | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Kept rows of a workbook-level load with their dimension ids, and the members it adds.

    The same as in the load's whole plan, but the fact isn't read and no line is numbered.
    """
    staged = staged_rows(sheet_rows)
    good = judged_workbooks(sheet_files, staged).where(F.col("status") == "loaded")
    kept = materialize(kept_rows(staged, good), "kept")
    staged.unpersist()
    return resolve_members(kept, wh, at or _now(), lines=False)[:2]


# ------------------------------------------------------------------ quarantine

QUARANTINE_COLUMNS = ["source_path", "source_file", "source_row_number", "reason", *RAW_CELLS]


def quarantine_rows(sheet_rows: DataFrame, sheet_files: DataFrame) -> DataFrame:
    """Distinct landed rows a per-row load sets aside, with the first failing reason.

    Good rows are left out before repeats collapse, so only rows set aside are shuffled for that.
    """
    headers = header_check(sheet_files).select(
        "source_path", (F.size("missing") == 0).alias("_header_ok"))
    reason = (
        F.when(~F.coalesce("_header_ok", F.lit(False)), F.lit("missing_header"))
        .when(F.col("issue").isin("bad_time", "bad_number", "constraint"), F.col("issue"))
    )
    return (
        stage_rows(sheet_rows, *RAW_CELLS).join(headers, "source_path", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS, "file_modified_at").distinct()
    )


def staged_rows(sheet_rows: DataFrame) -> DataFrame:
    """Staged landed rows, kept in executor memory (spilling to disk) for the load's passes.

    Staging reads only the landed tables, which a load never writes, so a
    lost cached block is simply recomputed from them.
    """
    return distinct_rows(stage_rows(sheet_rows)).persist(StorageLevel.MEMORY_AND_DISK)


def plan_batch_rows(sheet_rows: DataFrame, sheet_files: DataFrame, store: WarehouseStore,
                    at: dt.datetime | None = None) -> LoadPlan:
    """Stage the rows and plan a workbook-level load, writing nothing."""
    return plan_load(staged_rows(sheet_rows), sheet_files, store.load_snapshot(), at)


def plan_quarantine_rows(sheet_rows: DataFrame, sheet_files: DataFrame, store: WarehouseStore,
                         at: dt.datetime | None = None) -> tuple[LoadPlan, DataFrame]:
    """Plan a per-row load and its quarantined rows, writing nothing to the warehouse."""
    staged = staged_rows(sheet_rows)
    plan = plan_load(staged, sheet_files, store.load_snapshot(), at, per_row=True)
    quarantined = materialize(quarantine_rows(sheet_rows, sheet_files), "quarantine")
    return plan, quarantined


def write_quarantine_plan(plan: LoadPlan, quarantined: DataFrame, store: WarehouseStore) -> None:
    """Append the quarantined rows (once each), then the plan's members and lines."""
    _append_quarantine(store, quarantined)
    write_plan(plan, store)


def import_sales_quarantine(sheet_rows: DataFrame, sheet_files: DataFrame, store: WarehouseStore,
                            at: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Load every good row and set aside each bad row with its reason.

    Returns (quarantined rows, per-workbook accounting).  Quarantined rows are
    also appended to the warehouse's ``quarantine`` dataset, once per row.
    """
    plan, quarantined = plan_quarantine_rows(sheet_rows, sheet_files, store, at)
    write_quarantine_plan(plan, quarantined, store)
    q_counts = quarantined.groupBy("source_path").agg(F.count(F.lit(1)).alias("_q"))
    accounting = (
        plan.release().outcome.join(q_counts, "source_path", "left")
        .select(
            "source_path", "rows_read",
            F.coalesce("_q", F.lit(0)).cast("bigint").alias("quarantined"),
            F.when(F.col("header_ok"), F.col("dropped")).otherwise(F.lit(0)).alias("dropped"),
            "inserted", "skipped",
        )
        .withColumn("balanced", F.col("rows_read") == F.col("quarantined") + F.col("dropped")
                    + F.col("inserted") + F.col("skipped"))
    )
    return quarantined.select(*QUARANTINE_COLUMNS), accounting


def quarantine_summary(sheet_rows: DataFrame, sheet_files: DataFrame) -> DataFrame:
    """Per workbook and reason: how many rows a per-row load sets aside, and where.

    One row per (source_path, reason) with rows, first_row and last_row (the
    smallest and largest sheet row numbers), to triage a quarantine without
    reading every set-aside row.
    """
    return quarantine_rows(sheet_rows, sheet_files).groupBy("source_path", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("source_row_number").alias("first_row"),
        F.max("source_row_number").alias("last_row"),
    )


def _append_quarantine(store: WarehouseStore, quarantined: DataFrame) -> None:
    from tallyhouse.plans.store import list_versions, open_version, read_latest, write_version

    path = f"{store.root}/quarantine.parquet"
    versions = list_versions(store.spark, path)
    cols = [*QUARANTINE_COLUMNS, "file_modified_at"]
    if versions:
        existing = read_latest(store.spark, path, quarantined.select(*cols).schema)
        quarantined = quarantined.join(existing.select(*ROW_KEY), ROW_KEY, "left_anti")
    write_version(quarantined.select(*cols), path, open_version(store.spark, path))


# ------------------------------------------------------------------ reports on a load

def load_stats(sheet_rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Per base name: good staged keys not yet in the fact (inserted) and already there (skipped)."""
    keys = (
        distinct_rows(stage_rows(sheet_rows)).where(F.col("issue").isNull())
        .select(*SOURCE_KEY).distinct()
    )
    flagged = keys.join(_existing_keys(wh, keys), SOURCE_KEY, "left")
    return flagged.groupBy("source_file").agg(
        F.count_if(F.col("_in_fact").isNull()).alias("inserted"),
        F.count_if(F.col("_in_fact")).alias("skipped"),
    )


def new_members_by_file(kept: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """Which workbook introduces each new product, seller and carrier name."""
    parts = []
    for dimension in ("product", "seller", "shipping_company"):
        _, id_col, name_col, _ = DIMENSIONS[dimension]
        src = NAME_COLUMNS[dimension]
        new = members[dimension].select(F.col(name_col).alias("name"))
        per_file = (
            kept.where(F.col(src).isNotNull())
            .groupBy("source_path", F.col(src).alias("name"))
            .agg(F.min("source_row_number").alias("first_row"),
                 F.count(F.lit(1)).alias("rows_in_file"),
                 F.first("modified_at").alias("modified_at"))
        )
        w = Window.partitionBy("name").orderBy("modified_at", "source_path")
        parts.append(
            per_file.join(new, "name", "left_semi")
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("source_path", F.lit(dimension).alias("dimension"), "name", "first_row",
                    F.col("rows_in_file").cast("bigint"))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def resolve_keys(kept: DataFrame) -> DataFrame:
    """Dimension ids of every kept row of the loaded workbooks."""
    return kept.select("source_path", "source_row_number", "product_id", "seller_id",
                            "shipping_company_id")


def assigned_line_ids(plan: LoadPlan) -> DataFrame:
    return plan.new_lines.select("source_file", "source_row_number", "line_id")


# Expected-result SQL (DuckDB dialect) for the test-suite.  It restates the load
# rules over the landed tables and the warehouse as it was before the load;
# $load_time is the load's timestamp.

def _load_cte() -> str:
    from tallyhouse.operators.staging import STAGED_ROWS_CTE

    return STAGED_ROWS_CTE + """,
files AS (
  SELECT source_path, source_file, modified_at,
    len(list_filter(['Time', 'Product', 'Seller', 'Unit Price', 'Units', 'Total Price',
                     'Shipping Company'], lambda h: NOT list_contains(headers, h))) = 0
      AS header_ok
  FROM sheet_files),
row_stats AS (
  SELECT source_path, any_value(source_file) AS source_file,
    max(file_modified_at) AS modified_at, COUNT(DISTINCT source_row_number) AS rows_read,
    COUNT(*) FILTER (WHERE issue = 'incomplete') AS dropped,
    COUNT(*) FILTER (WHERE issue = 'bad_time') AS bad_time,
    COUNT(*) FILTER (WHERE issue = 'bad_number') AS bad_number,
    COUNT(*) FILTER (WHERE issue = 'constraint') AS bad_rule
  FROM staged GROUP BY source_path),
wb AS (
  SELECT coalesce(f.source_path, r.source_path) AS source_path,
    coalesce(f.source_file, r.source_file) AS source_file,
    coalesce(f.modified_at, r.modified_at) AS modified_at,
    coalesce(f.header_ok, false) AS header_ok,
    coalesce(r.rows_read, 0) AS rows_read, coalesce(r.dropped, 0) AS dropped,
    CASE WHEN NOT coalesce(f.header_ok, false) THEN 'missing_header'
         WHEN coalesce(r.bad_time, 0) > 0 THEN 'bad_time'
         WHEN coalesce(r.bad_number, 0) > 0 THEN 'bad_number'
         WHEN coalesce(r.bad_rule, 0) > 0 THEN 'constraint' END AS reason
  FROM files f FULL JOIN row_stats r ON f.source_path = r.source_path),
kept AS (
  SELECT s.source_path, s.source_file, s.source_row_number, w.modified_at, s.sale_time,
    s.product_code, s.seller_name, s.company_name, s.unit_price, s.units, s.line_total,
    row_number() OVER (PARTITION BY s.source_file, s.source_row_number
                       ORDER BY w.modified_at, s.source_path) = 1 AS first_of_key,
    EXISTS (SELECT 1 FROM fact_sales_line f WHERE f.source_file = s.source_file
            AND f.source_row_number = s.source_row_number) AS in_fact
  FROM staged s JOIN wb w ON s.source_path = w.source_path
  WHERE s.issue IS NULL AND w.reason IS NULL),
product_first AS (
  SELECT product_code AS name, modified_at, source_path, source_row_number FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code
                                 ORDER BY modified_at, source_path, source_row_number) AS rn
    FROM kept WHERE product_code IS NOT NULL) WHERE rn = 1),
seller_first AS (
  SELECT seller_name AS name, modified_at, source_path, source_row_number FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_name
                                 ORDER BY modified_at, source_path, source_row_number) AS rn
    FROM kept WHERE seller_name IS NOT NULL) WHERE rn = 1),
carrier_first AS (
  SELECT company_name AS name, modified_at, source_path, source_row_number FROM (
    SELECT *, row_number() OVER (PARTITION BY company_name
                                 ORDER BY modified_at, source_path, source_row_number) AS rn
    FROM kept WHERE company_name IS NOT NULL) WHERE rn = 1),
new_product AS (
  SELECT (SELECT coalesce(max(product_id), 0) FROM dim_product)
           + row_number() OVER (ORDER BY modified_at, source_path, source_row_number)
           AS product_id, name AS product_code, modified_at, source_path, source_row_number
  FROM product_first
  WHERE name NOT IN (SELECT product_code FROM dim_product WHERE product_code IS NOT NULL)),
new_seller AS (
  SELECT (SELECT coalesce(max(seller_id), 0) FROM dim_seller)
           + row_number() OVER (ORDER BY modified_at, source_path, source_row_number)
           AS seller_id, name AS seller_name, modified_at, source_path, source_row_number
  FROM seller_first
  WHERE name NOT IN (SELECT seller_name FROM dim_seller WHERE seller_name IS NOT NULL)),
new_carrier AS (
  SELECT (SELECT coalesce(max(shipping_company_id), 0) FROM dim_shipping_company)
           + row_number() OVER (ORDER BY modified_at, source_path, source_row_number)
           AS shipping_company_id, name AS company_name, modified_at, source_path,
           source_row_number
  FROM carrier_first
  WHERE name NOT IN (SELECT company_name FROM dim_shipping_company
                     WHERE company_name IS NOT NULL)),
all_product AS (
  SELECT product_code, min(product_id) AS product_id FROM (
    SELECT product_id, product_code FROM dim_product
    UNION ALL SELECT product_id, product_code FROM new_product) GROUP BY product_code),
all_seller AS (
  SELECT seller_name, min(seller_id) AS seller_id FROM (
    SELECT seller_id, seller_name FROM dim_seller
    UNION ALL SELECT seller_id, seller_name FROM new_seller) GROUP BY seller_name),
all_carrier AS (
  SELECT company_name, min(shipping_company_id) AS shipping_company_id FROM (
    SELECT shipping_company_id, company_name FROM dim_shipping_company
    UNION ALL SELECT shipping_company_id, company_name FROM new_carrier)
  GROUP BY company_name),
resolved AS (
  SELECT k.*, p.product_id, s.seller_id, c.shipping_company_id
  FROM kept k
  LEFT JOIN all_product p ON k.product_code = p.product_code
  LEFT JOIN all_seller s ON k.seller_name = s.seller_name
  LEFT JOIN all_carrier c ON k.company_name = c.company_name),
new_lines AS (
  SELECT (SELECT coalesce(max(line_id), 0) FROM fact_sales_line)
           + row_number() OVER (ORDER BY modified_at, source_path, source_row_number)
           AS line_id,
    sale_time, CAST(timezone('UTC', sale_time) AS DATE) AS sale_date, product_id, seller_id,
    shipping_company_id, unit_price, units, line_total, source_file, source_row_number,
    TIMESTAMPTZ '$load_time' AS ingested_at, source_path
  FROM resolved WHERE first_of_key AND NOT in_fact)"""


LOAD_PLAN_CTE = _load_cte()

IMPORT_SALES_BATCH_SQL = f"""
WITH {LOAD_PLAN_CTE},
counts AS (
  SELECT source_path, COUNT(*) FILTER (WHERE first_of_key AND NOT in_fact) AS inserted,
         COUNT(*) FILTER (WHERE NOT (first_of_key AND NOT in_fact)) AS skipped
  FROM kept GROUP BY source_path)
SELECT w.source_path, w.source_file,
  CASE WHEN w.reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status, w.reason,
  w.rows_read, CASE WHEN w.reason IS NULL THEN w.dropped END AS dropped,
  CASE WHEN w.reason IS NULL THEN coalesce(c.inserted, 0) END AS inserted,
  CASE WHEN w.reason IS NULL THEN coalesce(c.skipped, 0) END AS skipped
FROM wb w LEFT JOIN counts c ON w.source_path = c.source_path
"""

UPSERT_DIM_PRODUCT_SQL = f"""
WITH {LOAD_PLAN_CTE}
SELECT product_id, product_code, created_at FROM dim_product
UNION ALL
SELECT product_id, product_code, TIMESTAMPTZ '$load_time' FROM new_product
"""

UPSERT_DIM_SELLER_SQL = f"""
WITH {LOAD_PLAN_CTE}
SELECT seller_id, seller_name, created_at FROM dim_seller
UNION ALL
SELECT seller_id, seller_name, TIMESTAMPTZ '$load_time' FROM new_seller
"""

UPSERT_DIM_SHIPPING_SQL = f"""
WITH {LOAD_PLAN_CTE}
SELECT shipping_company_id, company_name, created_at FROM dim_shipping_company
UNION ALL
SELECT shipping_company_id, company_name, TIMESTAMPTZ '$load_time' FROM new_carrier
"""

RESOLVE_KEYS_SQL = f"""
WITH {LOAD_PLAN_CTE}
SELECT source_path, source_row_number, product_id, seller_id, shipping_company_id
FROM resolved
"""

ASSIGN_LINE_IDS_SQL = f"""
WITH {LOAD_PLAN_CTE}
SELECT source_file, source_row_number, line_id FROM new_lines
"""

APPEND_NEW_LINES_SQL = f"""
WITH {LOAD_PLAN_CTE}
SELECT line_id, sale_time, sale_date, product_id, seller_id, shipping_company_id, unit_price,
  units, line_total, source_file, source_row_number, ingested_at
FROM new_lines
"""

NEW_MEMBERS_BY_FILE_SQL = f"""
WITH {LOAD_PLAN_CTE},
intro AS (
  SELECT 'product' AS dimension, product_code AS name, source_path FROM new_product
  UNION ALL SELECT 'seller', seller_name, source_path FROM new_seller
  UNION ALL SELECT 'shipping_company', company_name, source_path FROM new_carrier),
named AS (
  SELECT 'product' AS dimension, product_code AS name, source_path, source_row_number FROM kept
  UNION ALL SELECT 'seller', seller_name, source_path, source_row_number FROM kept
  UNION ALL SELECT 'shipping_company', company_name, source_path, source_row_number FROM kept)
SELECT i.source_path, i.dimension, i.name, min(n.source_row_number) AS first_row,
  COUNT(*) AS rows_in_file
FROM intro i JOIN named n
  ON i.dimension = n.dimension AND i.name = n.name AND i.source_path = n.source_path
GROUP BY ALL
"""

LOAD_STATS_SQL = """
WITH {staged},
keys AS (SELECT DISTINCT source_file, source_row_number FROM staged WHERE issue IS NULL)
SELECT source_file,
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fact_sales_line f
    WHERE f.source_file = k.source_file AND f.source_row_number = k.source_row_number))
    AS inserted,
  COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM fact_sales_line f
    WHERE f.source_file = k.source_file AND f.source_row_number = k.source_row_number))
    AS skipped
FROM keys k GROUP BY source_file
"""
LOAD_STATS_SQL = LOAD_STATS_SQL.replace("{staged}", _load_cte().split(",\nfiles AS")[0])

_QUARANTINE_CTE = _load_cte().split(",\nrow_stats AS")[0] + """,
judged AS (
  SELECT s.*, d.time_raw, d.product_raw, d.seller_raw, d.unit_price_raw, d.units_raw,
    d.total_raw, d.shipping_raw,
    CASE WHEN NOT coalesce(f.header_ok, false) THEN 'missing_header'
         WHEN s.issue IN ('bad_time', 'bad_number', 'constraint') THEN s.issue END AS reason,
    coalesce(f.header_ok, false) AS header_ok
  FROM staged s
  JOIN distinct_rows d ON s.source_path = d.source_path
    AND s.source_row_number = d.source_row_number AND s.file_modified_at = d.file_modified_at
  LEFT JOIN files f ON s.source_path = f.source_path),
good AS (
  SELECT j.source_path, j.source_file, j.source_row_number,
    coalesce(f.modified_at, j.file_modified_at) AS modified_at,
    row_number() OVER (PARTITION BY j.source_file, j.source_row_number
                       ORDER BY coalesce(f.modified_at, j.file_modified_at), j.source_path) = 1
      AS first_of_key,
    EXISTS (SELECT 1 FROM fact_sales_line x WHERE x.source_file = j.source_file
            AND x.source_row_number = j.source_row_number) AS in_fact
  FROM judged j LEFT JOIN files f ON j.source_path = f.source_path
  WHERE j.header_ok AND j.issue IS NULL)"""

IMPORT_SALES_QUARANTINE_SQL = f"""
WITH {_QUARANTINE_CTE}
SELECT source_path, source_file, source_row_number, reason, time_raw, product_raw, seller_raw,
  unit_price_raw, units_raw, total_raw, shipping_raw
FROM judged WHERE reason IS NOT NULL
"""

LOAD_ACCOUNTING_SQL = f"""
WITH {_QUARANTINE_CTE},
per_path AS (
  SELECT source_path, COUNT(DISTINCT source_row_number) AS rows_read,
    COUNT(*) FILTER (WHERE reason IS NOT NULL) AS quarantined,
    COUNT(*) FILTER (WHERE reason IS NULL AND issue = 'incomplete') AS dropped
  FROM judged GROUP BY source_path),
loads AS (
  SELECT source_path, COUNT(*) FILTER (WHERE first_of_key AND NOT in_fact) AS inserted,
    COUNT(*) FILTER (WHERE NOT (first_of_key AND NOT in_fact)) AS skipped
  FROM good GROUP BY source_path)
SELECT p.source_path, p.rows_read, p.quarantined, p.dropped,
  coalesce(l.inserted, 0) AS inserted, coalesce(l.skipped, 0) AS skipped,
  p.rows_read = p.quarantined + p.dropped + coalesce(l.inserted, 0) + coalesce(l.skipped, 0)
    AS balanced
FROM per_path p LEFT JOIN loads l ON p.source_path = l.source_path
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH {_QUARANTINE_CTE}
SELECT source_path, reason, COUNT(*) AS rows, MIN(source_row_number) AS first_row,
  MAX(source_row_number) AS last_row
FROM judged WHERE reason IS NOT NULL GROUP BY source_path, reason
"""
