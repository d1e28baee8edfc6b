"""Loads that look their lines up in the key table do the same as loads that read the fact."""

import os

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import load
from tallyhouse.plans.store import KEY_BUCKETS, WarehouseStore

from tests.helpers import data_dir

KEYS = ["source_file", "source_row_number"]


def _keys(store):
    return sorted(store.keys.read().table.select(*KEYS).collect())


def _fact_keys(store):
    return sorted(store.read("fact_sales_line").select(*KEYS).collect())


@pytest.fixture
def store(spark, workdir):
    return WarehouseStore(spark, workdir + "/own", extends=data_dir("sf0.001")).create().index_keys()


def test_load_equals_one_without_keys(spark, workdir, store):
    rows, files = jobs._landing(spark, data_dir("sf0.001"))
    plain = WarehouseStore(spark, workdir + "/plain", extends=data_dir("sf0.001")).create()
    outcomes = [sorted(load.import_sales_batch(rows, files, s, jobs.LOAD_TIME).collect(), key=str)
                for s in (store, plain)]
    assert outcomes[0] == outcomes[1] and sum(r.inserted or 0 for r in outcomes[0])
    lines = [sorted(s.appended("fact_sales_line").drop("product_id", "seller_id").collect(), key=str)
             for s in (store, plain)]
    assert lines[0] == lines[1]
    assert _keys(store) == _fact_keys(store)
    assert store.keys.read().last_id == store.read("fact_sales_line").agg(F.max("line_id")).first()[0]
    again = load.import_sales_batch(rows, files, store, jobs.LOAD_TIME).collect()
    assert not sum(r.inserted or 0 for r in again)


def test_one_workbook_reads_the_partition_of_its_name_only(spark, store):
    name = store.read("fact_sales_line").first().source_file
    found = store.keys.read().of_files(spark.createDataFrame([(name,)], "source_file string"))
    read = {os.path.dirname(r[0]) for r in found.select(F.input_file_name()).distinct().collect()}
    assert len(read) == 1 < KEY_BUCKETS
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert found.where(F.col("source_file") == name).count() == store.read("fact_sales_line").where(
        F.col("source_file") == name).count()


@pytest.mark.parametrize("fact_written", [False, True])
def test_stopped_append_is_noticed(spark, store, fact_written):
    given = store.read("fact_sales_line").drop("sale_month")
    new = given.limit(5).withColumn("source_file", F.lit("sales_2026-12_new.xlsx")).withColumn(
        "line_id", F.col("line_id") + 10**9)
    with pytest.raises(InterruptedError), store.keys.appending(new):
        if fact_written:
            store._write("fact_sales_line", new, store.current_version("fact_sales_line"))
        raise InterruptedError
    assert not store.keys.covers(store.current_version("fact_sales_line"))
    store.load_snapshot()
    assert _keys(store) == _fact_keys(store)


def test_emptied_and_replaced_facts_get_keys_of_their_own(spark, store):
    given = store.read("fact_sales_line").drop("sale_month")
    store.replace("fact_sales_line", given.where("source_row_number < 9"))
    store.load_snapshot()
    assert _keys(store) == _fact_keys(store)
    store.truncate("fact_sales_line")
    assert store.load_snapshot().keys.last_id == 0 and not _keys(store)
