"""Reset, rebuild and monthly backfill on working copies of the warehouse."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import load, maintenance
from tallyhouse.plans.store import WarehouseStore
from tallyhouse.schemas import REQUIRED_HEADERS, SHEET_FILES, SHEET_ROWS

from tests.helpers import data_dir


def test_reset_keeps_schema_and_empties(spark, workdir):
    d = data_dir("sf0.001")
    store = WarehouseStore.copy_of(spark, d, workdir + "/wh")
    schema_before = store.read("fact_sales_line").schema
    out = {r.table_name: r for r in maintenance.reset_warehouse(store).collect()}
    assert out["fact_sales_line"].rows_before == jobs.read_table(spark, d, "fact_sales_line").count()
    assert all(r.rows_after == 0 for r in out.values())
    assert store.read("fact_sales_line").schema == schema_before
    rows, files = jobs._landing(spark, d)
    load.import_sales_batch(rows, files, store).collect()
    assert store.read("dim_seller").agg(F.min("seller_id")).collect()[0][0] == 1


def test_rebuild_ids_start_at_one(spark, workdir):
    d = data_dir("odd")
    store = WarehouseStore.copy_of(spark, d, workdir + "/wh")
    rows, files = jobs._landing(spark, d)
    summary = {r.table_name: r for r in maintenance.rebuild_warehouse(rows, files, store).collect()}
    empty = WarehouseStore(spark, workdir + "/empty").create()
    inserted = sum(r.inserted or 0 for r in load.import_sales_batch(rows, files, empty).collect())
    assert summary["fact_sales_line"].row_count == inserted
    for r in summary.values():
        if r.row_count:
            assert r.min_id == 1 and r.max_id == r.row_count


def test_backfill_resumes_and_is_idempotent(spark, workdir):
    d = data_dir("sf0.01")
    store = WarehouseStore.copy_of(spark, d, workdir + "/wh")
    rows, files = jobs._landing(spark, d)
    first = maintenance.backfill_by_month(rows, files, store).collect()
    start = jobs.read_table(spark, d, "fact_sales_line").count()
    running = start
    for r in first:
        running += r.inserted
        assert r.fact_rows_after == running
    again = maintenance.backfill_by_month(rows, files, store).collect()
    assert [r.month for r in again] == [r.month for r in first]
    assert sum(r.inserted for r in again) == 0 and sum(r.skipped for r in again) > 0
    assert {r.fact_rows_after for r in again} == {running}
    fresh = WarehouseStore(spark, store.root)
    batch = load.import_sales_batch(rows, files, fresh).collect()
    assert sum(r.inserted or 0 for r in batch) == 0


def test_backfill_loads_late_workbooks_and_after_a_reset(spark, workdir):
    d = data_dir("sf0.001")
    store = WarehouseStore(spark, workdir + "/wh").create()
    rows, files = jobs._landing(spark, d)
    late = files.agg(F.min("source_path")).first()[0]
    maintenance.backfill_by_month(rows.where(F.col("source_path") != late),
                                  files.where(F.col("source_path") != late), store).collect()
    early = store.row_count("fact_sales_line")
    second = maintenance.backfill_by_month(rows, files, store).collect()
    whole = store.row_count("fact_sales_line")
    assert whole == early + sum(r.inserted for r in second)
    maintenance.reset_warehouse(store).collect()
    again = maintenance.backfill_by_month(rows, files, store).collect()
    assert sum(r.inserted for r in again) == store.row_count("fact_sales_line") == whole > 0


def test_an_unfinished_version_is_never_read(spark, workdir):
    import os

    from tallyhouse.plans.store import list_versions, next_version, open_version, write_version

    path = workdir + "/table"
    write_version(spark.range(3), path, 1)
    os.makedirs(path + "/version=2")
    assert list_versions(spark, path) == [1]
    assert open_version(spark, path) == 1 and next_version(spark, path) == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reset_and_rebuild_match_sql(spark, folder):
    from string import Template
    from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

    d = data_dir(folder)
    for job, sql in ((jobs.reset_warehouse_job, maintenance.RESET_WAREHOUSE_SQL),
                     (jobs.rebuild_warehouse_job, maintenance.REBUILD_WAREHOUSE_SQL)):
        got = spark_rows(job(spark, d))
        want = duck_rows(duck(d), Template(sql).substitute(jobs.DEFAULTS))
        assert_same_rows(got, want)


def test_backfill_completes_a_month_cut_short(spark, workdir):
    from tallyhouse.plans.store import write_version

    d = data_dir("sf0.001")
    rows, files = jobs._landing(spark, d)
    whole = WarehouseStore.copy_of(spark, d, workdir + "/whole")
    want = [tuple(r) for r in maintenance.backfill_by_month(rows, files, whole).collect()]
    store = WarehouseStore.copy_of(spark, d, workdir + "/cut")
    months = sorted(r.month for r in maintenance._workbook_months(rows, files)
                    .select("month").distinct().collect())
    first = months[0]
    paths = maintenance._workbook_months(rows, files).where(F.col("month") == first)
    plan = load.plan_batch_rows(rows.join(paths, "source_path", "left_semi"),
                                files.join(paths, "source_path", "left_semi"), store)
    counts = plan.outcome.agg(F.count_if(F.col("status") == "loaded"),
                              F.count_if(F.col("status") == "rejected"),
                              F.coalesce(F.sum("inserted"), F.lit(0)),
                              F.coalesce(F.sum("skipped"), F.lit(0))).collect()[0]
    before = store.row_count("fact_sales_line")
    record = (first, counts[0], counts[1], counts[2], counts[3], before + counts[2], False,
              store.current_version("fact_sales_line"))
    write_version(spark.createDataFrame([record], maintenance.PROGRESS_SCHEMA),
                  f"{store.root}/backfill_progress.parquet", 1)
    store.append("fact_sales_line", plan.new_lines.where(F.col("line_id") % 2 == 0))
    got = [tuple(r) for r in maintenance.backfill_by_month(rows, files, store).collect()]
    assert got == want
    assert store.row_count("fact_sales_line") == whole.row_count("fact_sales_line")


def test_backfill_reads_the_landed_rows_once_for_all_months(spark, workdir):
    """Once to list the workbooks and once to stage their rows, however many months there are."""
    at = dt.datetime(2026, 4, 1)
    books = [f"sales_2026-0{month}_a.xlsx" for month in (1, 2, 3)]
    landed = spark.createDataFrame(
        [(f"in/{b}", b, n, at, "2026-01-05 10:00:00", f"P{n}", "Ann", "2.00", "3", "6.00", "Post")
         for b in books for n in range(2, 12)], SHEET_ROWS)
    values = {"modified_at": at, "byte_size": 1, "sheet_names": ["Sheet1"], "headers": REQUIRED_HEADERS}
    files = spark.createDataFrame(
        [tuple((values | {"source_path": f"in/{b}", "source_file": b}).get(f) for f in SHEET_FILES.names)
         for b in books], SHEET_FILES)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    store = WarehouseStore(spark, workdir + "/wh").create()
    got = maintenance.backfill_by_month(landed.mapInArrow(count, SHEET_ROWS), files, store).collect()
    assert [(r.month, r.inserted) for r in got] == [("2026-01", 10), ("2026-02", 10), ("2026-03", 10)]
    assert read.value <= 2 * 30
