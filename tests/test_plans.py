"""Physical plans: date filters reach the scan, months are pruned, reports stay in the JVM."""

import pytest

from tallyhouse import jobs
from tallyhouse.operators import reports, staging
from tallyhouse.plans import load
from tallyhouse.plans.store import WarehouseStore
from tallyhouse.sources import scan_warehouse

from tests.helpers import data_dir


@pytest.fixture(autouse=True)
def _full_plan_text(spark):
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "10000")
    yield
    spark.conf.set(key, old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_bounds_are_pushed_to_the_scan(spark):
    fact = jobs.read_table(spark, data_dir("sf0.001"), "fact_sales_line")
    plan = _plan(reports.period_summary(fact, "2026-01-05", "2026-01-11"))
    assert "GreaterThanOrEqual(sale_date,2026-01-05)" in plan
    assert "LessThanOrEqual(sale_date,2026-01-11)" in plan


def test_stored_fact_prunes_months(spark, workdir):
    d = data_dir("sf0.001")
    store = WarehouseStore.copy_of(spark, d, workdir + "/wh")
    wh = store.snapshot()
    df = reports.seller_ranking(wh.fact, wh.dim_seller, "2026-01-26", "2026-02-01")
    plan = _plan(df)
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "sale_month" in partition_filters and "2026-01-01" in partition_filters
    assert "2026-02-01" in partition_filters
    want = reports.seller_ranking(jobs.read_table(spark, d, "fact_sales_line"),
                                  wh.dim_seller, "2026-01-26", "2026-02-01").collect()
    assert df.collect() == want


@pytest.mark.parametrize("name", ["period_summary", "seller_ranking", "top_products",
                                  "shipping_breakdown", "daily_sales", "weekly_sales",
                                  "dq_summary", "dq_samples", "stage_sheet_rows"])
def test_reports_run_without_python_workers(spark, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_all_views_of_a_period_come_from_one_scan_of_the_fact(spark):
    plan = _plan(jobs.reconcile_period_totals_job(spark, data_dir("sf0.001")))
    assert plan.count("fact_sales_line.parquet") == 1


def test_repeats_collapse_without_a_hash_table_of_all_rows(spark):
    rows = jobs.read_table(spark, data_dir("sf0.001"), "sheet_rows")
    staged = staging.stage_sheet_rows(rows.unionByName(rows))
    assert "HashAggregate" not in _plan(staged)
    assert staged.count() == staging.stage_sheet_rows(rows).count() == rows.distinct().count()


def test_a_load_does_not_shuffle_its_rows_to_find_their_members(spark):
    d = data_dir("sf0.001")
    plan = load.plan_batch(jobs.read_table(spark, d, "sheet_rows"),
                           jobs.read_table(spark, d, "sheet_files"), scan_warehouse(spark, d))
    assert "SortMergeJoin" not in _plan(plan.kept)


def test_landed_cells_are_parsed_before_they_are_shuffled(spark):
    rows = jobs.read_table(spark, data_dir("sf0.001"), "sheet_rows")
    above, shuffle, below = _plan(staging.stage_sheet_rows(rows)).partition("Exchange")
    assert shuffle and "time_raw" in below and "time_raw" not in above
