"""Stored totals, corrected workbooks and repairs, checked by their laws on working copies."""

from string import Template

import pytest

from tallyhouse import jobs
from tallyhouse.operators import reports
from tallyhouse.plans import load, upkeep
from tallyhouse.plans.store import WarehouseStore

from tests.helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def case(request, spark, workdir):
    d = data_dir(request.param)
    return d, WarehouseStore.copy_of(spark, d, workdir + "/wh"), *jobs._landing(spark, d)


def test_totals_follow_a_load(spark, workdir, case):
    d, store, rows, files = case
    expected = load.import_sales_batch(
        rows, files, WarehouseStore.copy_of(spark, d, workdir + "/other")).collect()
    changed = upkeep.refresh_sales_totals(rows, files, store).collect()
    inserted = sum(r.inserted or 0 for r in expected)
    assert inserted or d.endswith("odd")  # every workbook of the odd tables is rejected
    for period in ("day", "week"):
        assert inserted == sum(r.line_count - r.previous_lines for r in changed
                               if r.period == period)
    fact = store.read("fact_sales_line")
    assert_same_rows(spark_rows(upkeep.stored_totals(store, "daily_sales")),
                     spark_rows(reports.daily_sales(fact)))
    assert_same_rows(spark_rows(upkeep.stored_totals(store, "weekly_sales")),
                     spark_rows(reports.weekly_sales(fact)))
    assert not upkeep.refresh_sales_totals(rows, files, store).collect()


def test_totals_read_new_lines_only_and_catch_up_after_a_stop(spark, workdir):
    d = data_dir("sf0.001")
    store = WarehouseStore.copy_of(spark, d, workdir + "/wh")
    rows, files = jobs._landing(spark, d)
    upkeep.refresh_sales_totals(rows.limit(0), files.limit(0), store)
    before = store.row_count("fact_sales_line")
    totals = upkeep.read_latest(spark, upkeep._totals_path(store), upkeep.TOTALS)
    load.import_sales_batch(rows, files, store).collect()  # stopped before its totals
    inserted = store.row_count("fact_sales_line") - before
    new = upkeep.uncounted_lines(store, totals)
    assert new.count() == inserted > 0
    assert "GreaterThan(line_id," in new._jdf.queryExecution().executedPlan().toString()
    grown = upkeep.refresh_sales_totals(rows, files, store).where("period = 'day'").collect()
    assert sum(r.line_count - r.previous_lines for r in grown) == inserted
    # Totals of a fact that was replaced start anew.
    store.replace("fact_sales_line", store.read("fact_sales_line").where("sale_date < '2026-01-01'"))
    upkeep.refresh_sales_totals(rows.limit(0), files.limit(0), store)
    assert_same_rows(spark_rows(upkeep.stored_totals(store, "daily_sales")),
                     spark_rows(reports.daily_sales(store.read("fact_sales_line"))))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.refresh_sales_totals_job, upkeep.REFRESH_SALES_TOTALS_SQL),
    (jobs.reload_corrected_workbooks_job, upkeep.RELOAD_CORRECTED_WORKBOOKS_SQL),
])
def test_reports_match_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, d)),
                     duck_rows(duck(d), Template(sql).substitute(jobs.DEFAULTS)))
