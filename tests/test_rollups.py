"""Rollups, diagnostics and one-row summaries compared with expected-result SQL or brute force."""

from string import Template

import pytest

from tallyhouse import jobs
from tallyhouse.operators import diagnostics, reports, rollups

from tests.helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = {
    "seller_weekly_sales": (jobs.seller_weekly_sales_job, rollups.SELLER_WEEKLY_SALES_SQL),
    "product_daily_sales": (jobs.product_daily_sales_job, rollups.PRODUCT_DAILY_SALES_SQL),
    "shipping_weekly_share": (jobs.shipping_weekly_share_job, rollups.SHIPPING_WEEKLY_SHARE_SQL),
    "top_seller_per_week": (jobs.top_seller_per_week_job, rollups.TOP_SELLER_PER_WEEK_SQL),
    "seller_week_over_week": (jobs.seller_week_over_week_job,
                              rollups.SELLER_WEEK_OVER_WEEK_SQL),
    "product_price_spread": (jobs.product_price_spread_job, rollups.PRODUCT_PRICE_SPREAD_SQL),
    "seller_product_counts": (jobs.seller_product_counts_job, rollups.SELLER_PRODUCT_COUNTS_SQL),
    "duplicate_content_lines": (jobs.duplicate_content_lines_job,
                                rollups.DUPLICATE_CONTENT_LINES_SQL),
    "changed_rows_on_reload": (jobs.changed_rows_on_reload_job,
                               diagnostics.CHANGED_ROWS_ON_RELOAD_SQL),
    "dq_summary_staged": (jobs.dq_summary_staged_job, diagnostics.DQ_SUMMARY_STAGED_SQL),
    "reconcile_period_totals": (jobs.reconcile_period_totals_job,
                                reports.RECONCILE_PERIOD_TOTALS_SQL),
}


def _sql(text):
    params = dict(jobs.DEFAULTS)
    params["start"], params["end"] = params["staged_start"], params["staged_end"]
    return Template(text).substitute(params)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_rollup_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    d = data_dir(folder)
    got = spark_rows(job(spark, d))
    if name == "dq_summary_staged":
        text = _sql(sql)
    else:
        text = Template(sql).substitute(jobs.DEFAULTS)
    want = duck_rows(duck(d), text)
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_digest_matches_sql(spark, folder):
    d = data_dir(folder)
    got = jobs.weekly_sales_digest_job(spark, d)
    row = got.collect()[0]
    assert row.message.startswith("Sales ") and f"lines {row.line_count}" in row.message
    want = duck_rows(duck(d), Template(reports.WEEKLY_SALES_DIGEST_SQL).substitute(jobs.DEFAULTS))
    assert_same_rows(spark_rows(got.drop("message")), want)


def test_digest_rounds_units_half_even(spark):
    from decimal import Decimal
    import datetime as dt

    fact = spark.createDataFrame(
        [(1, dt.date(2026, 1, 5), 1, 1, Decimal("1.00"), Decimal("2.50"))],
        "line_id long, sale_date date, product_id long, seller_id long, "
        "line_total decimal(12,2), units decimal(12,2)")
    dims_p = spark.createDataFrame([(1, "A")], "product_id long, product_code string")
    dims_s = spark.createDataFrame([(1, "S")], "seller_id long, seller_name string")
    row = reports.weekly_sales_digest(fact, dims_p, dims_s, "2026-01-05", "2026-01-11").collect()[0]
    assert row.units_text == "2" and row.top_seller == "S"
    empty = reports.weekly_sales_digest(fact, dims_p, dims_s, "2020-01-01", "2020-01-02").collect()[0]
    assert empty.top_seller is None and empty.line_count == 0 and empty.units_text == "0"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_name_case_variants_brute_force(spark, folder):
    import pandas as pd

    d = data_dir(folder)
    got = {(r.dimension, r.canonical): (tuple(r.variants), r.lines)
           for r in jobs.name_case_variants_job(spark, d).collect()}
    rows = pd.read_parquet(f"{d}/sheet_rows.parquet").drop_duplicates(
        ["source_path", "source_row_number", "file_modified_at"])
    from tallyhouse.schemas import MISSING_VALUE_WORDS

    def clean(v):
        if v is None or v in MISSING_VALUE_WORDS or v.strip() == "":
            return None
        return v.strip()

    want = {}
    for dim, raw, table, col in (("product", "product_raw", "dim_product", "product_code"),
                                 ("seller", "seller_raw", "dim_seller", "seller_name"),
                                 ("shipping_company", "shipping_raw", "dim_shipping_company",
                                  "company_name")):
        names = [clean(v) for v in rows[raw]]
        counts = pd.Series([n for n in names if n is not None]).value_counts().to_dict()
        all_names = set(counts) | set(pd.read_parquet(f"{d}/{table}.parquet")[col].dropna())
        groups = {}
        for n in all_names:
            groups.setdefault(diagnostics.canonical_name(n), set()).add(n)
        for canon, members in groups.items():
            if len(members) >= 2:
                want[(dim, canon)] = (tuple(sorted(members)),
                                      sum(counts.get(m, 0) for m in members))
    assert got == want
