"""Ready-to-run jobs over a folder of tables, one per report or check.

Each job takes a SparkSession and a folder holding the landed tables
(``sheet_rows``, ``sheet_files``, ``report_requests``) and the warehouse
tables (``fact_sales_line`` and the three dimensions) as
``<folder>/<table>.parquet``, and returns the result DataFrame with the
default parameters below.  Jobs that write (loads, resets, exports) read the
warehouse in place and keep what they add under the session's checkpoint
folder, so the source tables are neither changed nor copied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import quality, reports, staging
from tallyhouse.sources.tables import read_table, scan_fact_table, scan_warehouse

# Default report period: the first quarter of 2026, both ends inclusive.
PERIOD_START = dt.date(2026, 1, 1)
PERIOD_END = dt.date(2026, 3, 31)
TRAILING_AS_OF = dt.date(2026, 3, 31)
TRAILING_DAYS = 7
TOP_LIMIT = 12
SAMPLE_LIMIT = 20
TOL = "0.05"
PRICE_TOL = 0.05

DEFAULTS = {
    "start": PERIOD_START.isoformat(),
    "end": PERIOD_END.isoformat(),
    "as_of": TRAILING_AS_OF.isoformat(),
    "days": TRAILING_DAYS,
    "limit": TOP_LIMIT,
    "sample_limit": SAMPLE_LIMIT,
    "tol": TOL,
    "price_tol": PRICE_TOL,
    "load_time": "2027-01-10 00:00:00+00",
}


def _wh(spark: SparkSession, folder: str):
    return scan_warehouse(spark, folder)


# ---------------------------------------------------------------- reports

def scan_fact_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_fact_table(spark, folder)


def lines_in_date_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lines_in_date_range(read_table(spark, folder, "fact_sales_line"),
                                       PERIOD_START, PERIOD_END)


def period_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_summary(read_table(spark, folder, "fact_sales_line"),
                                  PERIOD_START, PERIOD_END)


def trailing_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trailing_days(read_table(spark, folder, "fact_sales_line"),
                                 TRAILING_AS_OF, TRAILING_DAYS)


def seller_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.seller_ranking(wh.fact, wh.dim_seller, PERIOD_START, PERIOD_END)


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.top_products(wh.fact, wh.dim_product, PERIOD_START, PERIOD_END, TOP_LIMIT)


def shipping_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.shipping_breakdown(wh.fact, wh.dim_shipping_company, PERIOD_START, PERIOD_END)


def daily_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_sales(read_table(spark, folder, "fact_sales_line"))


def weekly_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_sales(read_table(spark, folder, "fact_sales_line"))


def monthly_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales(read_table(spark, folder, "fact_sales_line"))


def sale_date_utc_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sale_date_utc(read_table(spark, folder, "fact_sales_line"))


def sales_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.sales_detail(wh.fact, wh.dim_product, wh.dim_seller, wh.dim_shipping_company)


# ---------------------------------------------------------------- quality

def expected_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.expected_totals(read_table(spark, folder, "fact_sales_line"))


def anomalous_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.anomalous_lines(read_table(spark, folder, "fact_sales_line"), TOL)


def dq_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_summary(read_table(spark, folder, "fact_sales_line"),
                              PERIOD_START, PERIOD_END, TOL)


def dq_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_status(dq_summary_job(spark, folder))


def dq_weekly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_weekly_trend(read_table(spark, folder, "fact_sales_line"), TOL)


def dq_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.dq_samples(wh.fact, wh.dim_product, wh.dim_seller, wh.dim_shipping_company,
                              PERIOD_START, PERIOD_END, TOL, SAMPLE_LIMIT)


def dq_sample_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_sample_records(dq_samples_job(spark, folder))


def constraint_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_violations(read_table(spark, folder, "fact_sales_line"))


def duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.duplicate_keys(wh.fact, wh.dim_product, wh.dim_seller, wh.dim_shipping_company)


def orphan_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.orphan_facts(wh.fact, wh.dim_product, wh.dim_seller, wh.dim_shipping_company)


def seller_dq_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.seller_dq_scorecard(wh.fact, wh.dim_seller, TOL)


# ---------------------------------------------------------------- staging

def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows")


def parse_sale_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging.parse_sale_time(_landed(spark, folder))


def normalize_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging.normalize_text(_landed(spark, folder))


def quantize_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging.quantize_measures(_landed(spark, folder))


def stage_sheet_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_sheet_rows(_landed(spark, folder))


def drop_incomplete_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging.drop_incomplete(_landed(spark, folder))


def price_warnings_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging.price_warnings(_landed(spark, folder), PRICE_TOL)


def unparsable_times_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging.unparsable_times(_landed(spark, folder))


def check_sheet_headers_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging.check_sheet_headers(read_table(spark, folder, "sheet_files"))


def late_arriving_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging.late_arriving_lines(_landed(spark, folder))


def source_path_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging.source_path_collisions(read_table(spark, folder, "sheet_files"),
                                          _landed(spark, folder))


# ---------------------------------------------------------------- loads

# Load time stamped on rows a job writes (created_at, ingested_at), fixed so
# that job results are reproducible.
LOAD_TIME = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)


def _landing(spark: SparkSession, folder: str):
    return read_table(spark, folder, "sheet_rows"), read_table(spark, folder, "sheet_files")


def _writable_warehouse(spark: SparkSession, folder: str):
    from tallyhouse.plans.store import WarehouseStore, new_scratch_folder

    return WarehouseStore(spark, new_scratch_folder(spark, "warehouse"), extends=folder).create()


def import_sales_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import load

    rows, files = _landing(spark, folder)
    return load.import_sales_batch(rows, files, _writable_warehouse(spark, folder), LOAD_TIME)


def _batch_plan(spark: SparkSession, folder: str):
    """The landed batch planned over a warehouse to which nothing is written yet."""
    from tallyhouse.plans import load

    store = _writable_warehouse(spark, folder)
    return load.plan_batch_rows(*_landing(spark, folder), store, LOAD_TIME), store


def _member_plan(spark: SparkSession, folder: str):
    """Kept rows of the landed batch with their dimension ids, and the members it adds."""
    from tallyhouse.plans import load

    return load.plan_members(*_landing(spark, folder), _wh(spark, folder), LOAD_TIME)


def _dimension_after_load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    from tallyhouse.plans import load

    store = _writable_warehouse(spark, folder)
    load.write_members(_member_plan(spark, folder)[1], store)
    return store.read(name)


def upsert_dim_product_job(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_after_load(spark, folder, "dim_product")


def upsert_dim_seller_job(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_after_load(spark, folder, "dim_seller")


def upsert_dim_shipping_job(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_after_load(spark, folder, "dim_shipping_company")


def resolve_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import load

    return load.resolve_keys(_member_plan(spark, folder)[0])


def assign_line_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import load

    return load.assigned_line_ids(_batch_plan(spark, folder)[0])


def append_new_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import load

    plan, store = _batch_plan(spark, folder)
    load.write_plan(plan, store)
    return store.appended("fact_sales_line").drop("sale_month")


def new_members_by_file_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import load

    return load.new_members_by_file(*_member_plan(spark, folder))


def load_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import load

    return load.load_stats(read_table(spark, folder, "sheet_rows"), _wh(spark, folder))


def import_sales_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import load

    rows, files = _landing(spark, folder)
    quarantined, _ = load.import_sales_quarantine(rows, files, _writable_warehouse(spark, folder),
                                                  LOAD_TIME)
    return quarantined


def load_accounting_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import load

    rows, files = _landing(spark, folder)
    _, accounting = load.import_sales_quarantine(rows, files, _writable_warehouse(spark, folder),
                                                 LOAD_TIME)
    return accounting.join(rows.select("source_path").distinct(), "source_path", "left_semi")


# ---------------------------------------------------------------- rollups and diagnostics

# Landed rows are recent; staged-row reports default to the last quarter of 2026.
STAGED_START = dt.date(2026, 10, 1)
STAGED_END = dt.date(2026, 12, 31)
DEFAULTS.update({"staged_start": STAGED_START.isoformat(), "staged_end": STAGED_END.isoformat()})


def seller_weekly_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import rollups

    wh = _wh(spark, folder)
    return rollups.seller_weekly_sales(wh.fact, wh.dim_seller)


def product_daily_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import rollups

    wh = _wh(spark, folder)
    return rollups.product_daily_sales(wh.fact, wh.dim_product)


def shipping_weekly_share_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import rollups

    wh = _wh(spark, folder)
    return rollups.shipping_weekly_share(wh.fact, wh.dim_shipping_company)


def top_seller_per_week_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import rollups

    wh = _wh(spark, folder)
    return rollups.top_seller_per_week(wh.fact, wh.dim_seller)


def seller_week_over_week_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import rollups

    wh = _wh(spark, folder)
    return rollups.seller_week_over_week(wh.fact, wh.dim_seller)


def product_price_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import rollups

    wh = _wh(spark, folder)
    return rollups.product_price_spread(wh.fact, wh.dim_product)


def seller_product_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import rollups

    wh = _wh(spark, folder)
    return rollups.seller_product_counts(wh.fact, wh.dim_seller, wh.dim_product)


def duplicate_content_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import rollups

    return rollups.duplicate_content_lines(read_table(spark, folder, "fact_sales_line"))


def name_case_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import diagnostics

    return diagnostics.name_case_variants(_landed(spark, folder), _wh(spark, folder))


def changed_rows_on_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import diagnostics

    return diagnostics.changed_rows_on_reload(_landed(spark, folder), _wh(spark, folder))


def dq_summary_staged_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import diagnostics

    return diagnostics.dq_summary_staged(_landed(spark, folder), STAGED_START, STAGED_END, TOL)


def reconcile_period_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.reconcile_period_totals(wh.fact, wh.dim_product, wh.dim_seller,
                                           wh.dim_shipping_company, PERIOD_START, PERIOD_END)


def weekly_sales_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.weekly_sales_digest(wh.fact, wh.dim_product, wh.dim_seller,
                                       PERIOD_START, PERIOD_END)


# ---------------------------------------------------------------- logged report calls

def validate_report_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import requests

    return requests.validate_report_requests(read_table(spark, folder, "report_requests"))


def answer_summary_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import requests

    return requests.answer_summary_requests(read_table(spark, folder, "report_requests"),
                                            read_table(spark, folder, "fact_sales_line"))


def answer_report_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import requests

    wh = _wh(spark, folder)
    return requests.answer_report_requests(read_table(spark, folder, "report_requests"),
                                           wh.fact, wh.dim_product, wh.dim_seller,
                                           wh.dim_shipping_company)


# ---------------------------------------------------------------- maintenance

def reset_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import maintenance

    return maintenance.reset_warehouse(_writable_warehouse(spark, folder))


def rebuild_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import maintenance

    rows, files = _landing(spark, folder)
    return maintenance.rebuild_warehouse(rows, files, _writable_warehouse(spark, folder), LOAD_TIME)


def backfill_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import maintenance

    rows, files = _landing(spark, folder)
    return maintenance.backfill_by_month(rows, files, _writable_warehouse(spark, folder), LOAD_TIME)


# ---------------------------------------------------------------- estimates and forecasts

def approx_distinct_products_weekly_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import approx

    return approx.approx_distinct_products_weekly(read_table(spark, folder, "fact_sales_line"))


def approx_price_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import approx

    wh = _wh(spark, folder)
    return approx.approx_price_quantiles(wh.fact, wh.dim_product)


def approx_frequent_products_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import approx

    return approx.approx_frequent_products(read_table(spark, folder, "fact_sales_line"))


def forecast_weekly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import forecast

    wh = _wh(spark, folder)
    return forecast.forecast_weekly_revenue(wh.fact, wh.dim_seller)


def dq_report_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.dq_report(wh.fact, wh.dim_product, wh.dim_seller, wh.dim_shipping_company,
                             PERIOD_START, PERIOD_END, TOL)


# ---------------------------------------------------------------- bundles

def export_weekly_report_bundle_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import bundle
    from tallyhouse.plans.store import new_scratch_folder

    return bundle.export_weekly_report_bundle(_wh(spark, folder), PERIOD_START, PERIOD_END,
                                              new_scratch_folder(spark, "reports"))


def reissue_weekly_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed batch and publish anew the reports of the weeks it changes."""
    from tallyhouse.plans import bundle
    from tallyhouse.plans.store import new_scratch_folder

    return bundle.reissue_weekly_reports(*_landing(spark, folder), _writable_warehouse(spark, folder),
                                         new_scratch_folder(spark, "reports"), LOAD_TIME)


def dashboard_report_pack_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import bundle

    return bundle.dashboard_report_pack(_wh(spark, folder), PERIOD_START, PERIOD_END,
                                        TOP_LIMIT, TOL)


def late_landing_workbooks_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging.late_landing_workbooks(read_table(spark, folder, "sheet_files"),
                                          _landed(spark, folder))


def quarantine_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import load

    rows, files = _landing(spark, folder)
    return load.quarantine_summary(rows, files)


# ---------------------------------------------------------------- history

def check_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import history

    rows, files = _landing(spark, folder)
    return history.check_row_counts(read_table(spark, folder, "sheet_manifest"), files, rows)


def load_history_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import history

    return history.load_history(read_table(spark, folder, "load_log"),
                                read_table(spark, folder, "fact_sales_line"))


def outdated_report_answers_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.operators import history

    return history.outdated_report_answers(read_table(spark, folder, "report_requests"),
                                           read_table(spark, folder, "fact_sales_line"))


# ---------------------------------------------------------------- upkeep

def refresh_sales_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import upkeep

    rows, files = _landing(spark, folder)
    return upkeep.refresh_sales_totals(rows, files, _writable_warehouse(spark, folder), LOAD_TIME)


def reload_corrected_workbooks_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import upkeep

    rows, files = _landing(spark, folder)
    return upkeep.reload_corrected_workbooks(rows, files, _writable_warehouse(spark, folder), LOAD_TIME)


def repair_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    from tallyhouse.plans import upkeep

    return upkeep.repair_warehouse(_writable_warehouse(spark, folder))


def check_after_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rule checks per month after the landed batch, with only the changed months checked anew."""
    from tallyhouse.plans import checks

    return checks.check_after_load(*_landing(spark, folder), _writable_warehouse(spark, folder), LOAD_TIME)
