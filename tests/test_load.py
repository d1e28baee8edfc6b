"""Batch loads compared with expected-result SQL, plus the load's laws."""

from string import Template

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import load
from tallyhouse.plans.store import WarehouseStore

from tests.helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = {
    "import_sales_batch": (jobs.import_sales_batch_job, load.IMPORT_SALES_BATCH_SQL),
    "upsert_dim_product": (jobs.upsert_dim_product_job, load.UPSERT_DIM_PRODUCT_SQL),
    "upsert_dim_seller": (jobs.upsert_dim_seller_job, load.UPSERT_DIM_SELLER_SQL),
    "upsert_dim_shipping": (jobs.upsert_dim_shipping_job, load.UPSERT_DIM_SHIPPING_SQL),
    "resolve_keys": (jobs.resolve_keys_job, load.RESOLVE_KEYS_SQL),
    "assign_line_ids": (jobs.assign_line_ids_job, load.ASSIGN_LINE_IDS_SQL),
    "append_new_lines": (jobs.append_new_lines_job, load.APPEND_NEW_LINES_SQL),
    "new_members_by_file": (jobs.new_members_by_file_job, load.NEW_MEMBERS_BY_FILE_SQL),
    "load_stats": (jobs.load_stats_job, load.LOAD_STATS_SQL),
    "import_sales_quarantine": (jobs.import_sales_quarantine_job,
                                load.IMPORT_SALES_QUARANTINE_SQL),
    "load_accounting": (jobs.load_accounting_job, load.LOAD_ACCOUNTING_SQL),
    "quarantine_summary": (jobs.quarantine_summary_job, load.QUARANTINE_SUMMARY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_load_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    d = data_dir(folder)
    got = spark_rows(job(spark, d))
    want = duck_rows(duck(d), Template(sql).substitute(jobs.DEFAULTS))
    assert_same_rows(got, want)


def test_second_run_inserts_nothing(spark, workdir):
    d = data_dir("sf0.001")
    rows, files = jobs._landing(spark, d)
    store = WarehouseStore.copy_of(spark, d, workdir + "/wh")
    first = load.import_sales_batch(rows, files, store).collect()
    before = store.row_count("fact_sales_line")
    second = load.import_sales_batch(rows, files, store).collect()
    assert store.row_count("fact_sales_line") == before
    assert sum(r.inserted or 0 for r in second) == 0
    assert sum(r.inserted or 0 for r in first) + jobs.read_table(
        spark, d, "fact_sales_line").count() == before
    dims = store.snapshot()
    for dim, col in ((dims.dim_seller, "seller_name"), (dims.dim_product, "product_code")):
        assert dim.groupBy(col).count().where("count > 1").count() <= 1


def test_ids_do_not_depend_on_partitioning(spark, workdir):
    d = data_dir("sf0.001")
    rows, files = jobs._landing(spark, d)
    wh = jobs._wh(spark, d)
    a = load.plan_batch(rows, files, wh).new_lines.select("source_file", "source_row_number",
                                                          "line_id")
    b = load.plan_batch(rows.repartition(7, "seller_raw"), files, wh).new_lines.select(
        "source_file", "source_row_number", "line_id")
    assert sorted(a.collect()) == sorted(b.collect())
    ids = sorted(r.line_id for r in a.collect())
    top = jobs.read_table(spark, d, "fact_sales_line").agg(F.max("line_id")).collect()[0][0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_only_rows_set_aside_are_shuffled_to_collapse_repeats(spark):
    rows, files = jobs._landing(spark, data_dir("sf0.001"))
    plan = load.quarantine_rows(rows, files)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("Filter")


def test_numbering_carries_only_columns_of_the_fact(spark, monkeypatch):
    wh = jobs._wh(spark, data_dir("sf0.001"))
    rows = wh.fact.withColumns({c: F.lit("x") for c in ("source_path", "product_code", "issue")}).withColumn(
        "modified_at", F.col("sale_time"))
    numbered = []
    number = load.number_in_order
    monkeypatch.setattr(load, "number_in_order", lambda df, *a: numbered.extend(df.columns) or number(df, *a))
    assert load.fact_lines(rows, 7, jobs.LOAD_TIME).agg(F.min("line_id")).first()[0] == 8
    assert set(numbered) - set(wh.fact.columns) == {"modified_at", "source_path"}
