"""A small workbook with results worked out by hand, from the file to the reports."""

import os

import pytest

from tallyhouse.operators import reports
from tallyhouse.plans import load
from tallyhouse.plans.store import WarehouseStore
from tallyhouse.schemas import REQUIRED_HEADERS
from tallyhouse.sources.workbooks import read_sales_workbooks, read_workbooks

from tests.xlsx_writer import write_xlsx

WEEK = ("2026-01-12", "2026-01-18")
# Made-up sales lines: padded names, a missing carrier, a dropped row, half cents and repeated content.
LINES = {
    2: ["2026-01-12 00:00:00", "A-1", "Ana", 10.0, 2, 20.0, "Swift"],
    3: ["2026-01-13 09:30:00", "  A-1\t", " Ana ", 10.0, 1, 10.05, "Swift "],
    4: ["2026-01-14 10:00:00", "B-2", "Bo", 5.0, 3, 15.06, None],
    5: ["2026-01-14 11:00:00", None, "Cy", 1.0, 1, 1.0, "Swift"],
    6: ["2026-01-15 12:00:00", "a-1", "Bo", 2.675, 100, 267.5, "UNKNOWN"],
    7: ["2026-01-16 08:00:00", "B-2", "Ana", 1.25, 0.5, 0.63, "Orbit"],
    8: ["2026-01-18 23:59:59", "C-3", "Di", 0, 1, 0, "Orbit"],
    9: ["2026-01-19 00:00:00", "A-1", "Ana", 10.0, 2, 20.0, "Swift"],
    10: ["2026-01-12 00:00:00", "A-1", "Ana", 10.0, 2, 20.0, "Swift"],
}
# One changed cell each (row, column, value), and why the whole workbook is refused.
REFUSED = {
    "time.xlsx": (5, 0, None, "bad_time"),
    "price.xlsx": (2, 3, "abc", "bad_number"),
    "no units.xlsx": (2, 4, 0, "constraint"),
    "negative units.xlsx": (2, 4, -1, "constraint"),
    "rounded units.xlsx": (2, 4, 0.004, "constraint"),
    "header.xlsx": (1, 4, "units", "missing_header"),
}


def _write(folder, name, *change):
    rows = {1: list(REQUIRED_HEADERS)} | {n: list(cells) for n, cells in LINES.items()}
    if change:
        row, column, value = change
        rows[row][column] = value
    write_xlsx(os.path.join(folder, name), rows)


def _load(spark, folder, store):
    outcome = load.import_sales_batch(*read_workbooks(spark, folder), store)
    return {r.source_file: r for r in outcome.collect()}


def _texts(frame, *columns):
    return [tuple(str(r[c]) for c in columns) for r in frame.select(*columns).collect()]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("worked")
    folder = str(base / "landing")
    os.makedirs(folder)
    _write(folder, "edge.xlsx")
    for name, (*change, _) in REFUSED.items():
        _write(folder, name, *change)
    store = WarehouseStore(spark, str(base / "warehouse")).create()
    return folder, store, store.snapshot, _load(spark, folder, store)


def test_outcomes_and_members(loaded):
    _, store, snapshot, outcome = loaded
    assert (outcome["edge.xlsx"].inserted, outcome["edge.xlsx"].skipped) == (8, 0)
    assert {n: r.reason for n, r in outcome.items() if n != "edge.xlsx"} == {
        n: why for n, (*_, why) in REFUSED.items()}
    wh = snapshot()
    assert wh.fact.count() == 8
    names = lambda dim, key, name: [r[0] for r in dim.orderBy(key).select(name).collect()]
    assert names(wh.dim_product, "product_id", "product_code") == ["A-1", "B-2", "a-1", "C-3"]
    assert names(wh.dim_seller, "seller_id", "seller_name") == ["Ana", "Bo", "Di"]
    assert names(wh.dim_shipping_company, "shipping_company_id", "company_name") == [
        "Swift", "UNKNOWN", "Orbit"]


def test_reports(loaded):
    wh = loaded[2]()
    assert _texts(reports.period_summary(wh.fact, *WEEK), "revenue", "units", "line_count") == [
        ("333.24", "109.50", "7")]
    assert _texts(reports.seller_ranking(wh.fact, wh.dim_seller, *WEEK),
                  "seller_name", "revenue", "units", "line_count") == [
        ("Bo", "282.56", "103.00", "2"), ("Ana", "50.68", "5.50", "4"), ("Di", "0.00", "1.00", "1")]
    assert _texts(reports.top_products(wh.fact, wh.dim_product, *WEEK),
                  "product_code", "revenue", "units") == [
        ("a-1", "267.50", "100.00"), ("A-1", "50.05", "5.00"), ("B-2", "15.69", "3.50"),
        ("C-3", "0.00", "1.00")]
    carriers = reports.shipping_breakdown(wh.fact, wh.dim_shipping_company, *WEEK)
    assert _texts(carriers, carriers.columns[0], "revenue", "line_count") == [
        ("UNKNOWN", "282.56", "2"), ("Swift", "50.05", "3"), ("Orbit", "0.63", "2")]
    weeks = reports.weekly_sales(wh.fact)
    assert _texts(weeks, weeks.columns[0], "revenue", "units", "line_count") == [
        ("2026-01-12", "333.24", "109.50", "7"), ("2026-01-19", "20.00", "2.00", "1")]
    reversed_week = reports.period_summary(wh.fact, *WEEK[::-1])
    assert _texts(reversed_week, "revenue", "line_count") == [("0.00", "0")]


def test_second_load_adds_only_what_is_new(spark, loaded):
    folder, store, snapshot, _ = loaded
    _write(folder, "edge.xlsx", 2, 2, "Ed")
    _write(folder, "other name.xlsx")
    before = snapshot().fact.where("source_file = 'edge.xlsx'").drop("sale_month")
    kept = sorted(before.collect())
    outcome = _load(spark, folder, store)
    assert (outcome["edge.xlsx"].inserted, outcome["edge.xlsx"].skipped) == (0, 8)
    assert outcome["other name.xlsx"].inserted == 8
    after = snapshot()
    assert sorted(after.fact.where("source_file = 'edge.xlsx'").drop("sale_month").collect()) == kept
    assert after.dim_seller.where("seller_name = 'Ed'").count() == 1
