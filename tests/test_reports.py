"""Reports and rollups compared with expected-result SQL on the small and odd table sets."""

from string import Template

import pytest

from tallyhouse import jobs
from tallyhouse.operators import reports

from tests.helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = {
    "scan_fact_table": (jobs.scan_fact_table_job, reports.SCAN_FACT_TABLE_SQL, False),
    "lines_in_date_range": (jobs.lines_in_date_range_job, reports.LINES_IN_DATE_RANGE_SQL, False),
    "period_summary": (jobs.period_summary_job, reports.PERIOD_SUMMARY_SQL, False),
    "trailing_days": (jobs.trailing_days_job, reports.TRAILING_DAYS_SQL, False),
    "seller_ranking": (jobs.seller_ranking_job, reports.SELLER_RANKING_SQL, True),
    "top_products": (jobs.top_products_job, reports.TOP_PRODUCTS_SQL, True),
    "shipping_breakdown": (jobs.shipping_breakdown_job, reports.SHIPPING_BREAKDOWN_SQL, True),
    "daily_sales": (jobs.daily_sales_job, reports.DAILY_SALES_SQL, True),
    "weekly_sales": (jobs.weekly_sales_job, reports.WEEKLY_SALES_SQL, True),
    "monthly_sales": (jobs.monthly_sales_job, reports.MONTHLY_SALES_SQL, True),
    "sale_date_utc": (jobs.sale_date_utc_job, reports.SALE_DATE_UTC_SQL, False),
    "sales_detail": (jobs.sales_detail_job, reports.SALES_DETAIL_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, folder, name):
    job, sql, ordered = CASES[name]
    d = data_dir(folder)
    got = spark_rows(job(spark, d))
    want = duck_rows(duck(d), Template(sql).substitute(jobs.DEFAULTS))
    assert_same_rows(got, want, ordered=ordered)
