"""Compaction changes how the fact is stored and nothing else."""

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import compaction
from tallyhouse.plans.store import WarehouseStore

from tests.helpers import data_dir


def _rows(store):
    return sorted(store.read("fact_sales_line").drop("sale_month").collect(), key=str)


def test_months_in_many_files_are_rewritten_once(spark, workdir, monkeypatch):
    given = jobs.read_table(spark, data_dir("sf0.001"), "fact_sales_line")
    given = given.unionByName(given.limit(3)).cache()
    store = WarehouseStore(spark, f"{workdir}/wh").create().index_keys()
    for i in range(3):
        store.append("fact_sales_line", given.where(F.col("line_id") % 3 == i))
    want = sorted(given.collect(), key=str)
    assert _rows(store) == want

    with monkeypatch.context() as m, pytest.raises(Exception):
        m.setattr(compaction, "FACT", None)  # stops the job after its notes, before any data
        compaction.compact_fact(store)
    assert _rows(store) == want

    reader = store.read("fact_sales_line")
    first = {r.month: r for r in compaction.compact_fact(store).collect()}
    assert sum(r.line_count for r in first.values()) == len(want)
    assert all(r.files_after == 1 < r.files_before for r in first.values())
    assert _rows(store) == want and reader.count() == len(want)
    again = compaction.compact_fact(store).collect()
    assert all(r.files_after == r.files_before == 1 for r in again)

    # Later appends join the compacted months, and only theirs are rewritten the next time.
    month = given.agg(F.min("sale_date")).first()[0].replace(day=1)
    late = given.where(F.trunc("sale_date", "month") == F.lit(month)).withColumn("line_id", F.col("line_id") + 10**9)
    store.append("fact_sales_line", late)
    assert store.keys.covers(store.current_version("fact_sales_line"))
    grown = {r.month: r for r in compaction.compact_fact(store).collect()}
    assert [m for m, r in grown.items() if r.files_before > 1] == [f"{month:%Y-%m}"]
    assert _rows(store) == sorted([*want, *late.collect()], key=str)
    small = compaction.compact_fact(store, file_bytes=2000).collect()
    assert all(r.files_after == r.files_before for r in small)

    store.truncate("fact_sales_line")
    assert not _rows(store) and not compaction.compact_fact(store).collect()


def test_large_months_get_several_files(spark, workdir):
    given = jobs.read_table(spark, data_dir("sf0.001"), "fact_sales_line")
    store = WarehouseStore(spark, f"{workdir}/wh").create()
    for i in range(8):
        store.append("fact_sales_line", given.where(F.col("line_id") % 8 == i))
    first = compaction.compact_fact(store, file_bytes=20_000).collect()
    assert all(r.files_after <= r.files_before for r in first) and max(r.files_after for r in first) > 1
    again = compaction.compact_fact(store, file_bytes=20_000).collect()
    assert {(r.month, r.files_after) for r in first} == {(r.month, r.files_before) for r in again}
    assert all(r.files_after == r.files_before for r in again)
