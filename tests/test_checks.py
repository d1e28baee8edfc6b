"""The record of checked months equals a check of the whole warehouse."""

from string import Template

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import checks
from tallyhouse.plans.store import WarehouseStore

from tests.helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_record_matches_sql(spark, folder):
    d = data_dir(folder)
    want = duck_rows(duck(d), Template(checks.CHECK_AFTER_LOAD_SQL).substitute(jobs.DEFAULTS))
    assert_same_rows(spark_rows(jobs.check_after_load_job(spark, d)), want)


def test_only_changed_months_are_checked_again(spark, workdir, monkeypatch):
    d = data_dir("sf0.001")
    store = WarehouseStore(spark, f"{workdir}/wh", extends=d).create()
    rows, files = jobs._landing(spark, d)
    checked, check = [], checks.check_months
    monkeypatch.setattr(checks, "check_months", lambda s, m=None: checked.append(m) or check(s, m))
    orphan = store.read("fact_sales_line").join(store.read("dim_product"), "product_id", "left_anti").first()
    path = files.join(rows, "source_path").groupBy("source_path").count().orderBy("count").first().source_path
    one = [t.where(F.col("source_path") == path) for t in (rows, files)]
    first = checks.check_after_load(*one, store).collect()
    months = [len(m) for m in checked[1:]]
    assert checked[0] is None and sum(months) < len(first)
    # A member that lines named in vain appears: only the months of these lines change.
    store.append("dim_product", spark.createDataFrame(
        [(orphan.product_id, "made up for the test", None)], "product_id long, product_code string, created_at timestamp"))
    del checked[:]
    again = {r.month: r for r in checks.check_after_load(*one, store).collect()}
    assert orphan.sale_date.replace(day=1) in checked[0] and len(checked) == 1
    before = {r.month: r for r in first}
    assert again[f"{orphan.sale_date:%Y-%m}"].orphan_lines < before[f"{orphan.sale_date:%Y-%m}"].orphan_lines
    assert not sum(r.new_lines for r in again.values())
    whole = check(store).where("key_name is null").select(F.date_format("month", "yyyy-MM"), *checks.COUNTS.values())
    assert sorted(map(tuple, whole.collect())) == sorted(
        (r.month, *(r[c] for c in checks.COUNTS.values())) for r in again.values())
