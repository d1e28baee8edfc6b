"""Estimates checked against exact brute-force answers within their stated errors."""

import math

import pandas as pd
import pytest

from tallyhouse import jobs

from tests.helpers import data_dir


def _fact(folder):
    return pd.read_parquet(f"{data_dir(folder)}/fact_sales_line.parquet")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_products_within_five_percent(spark, folder):
    f = _fact(folder)
    f["week"] = pd.to_datetime(f["sale_date"]) - pd.to_timedelta(
        pd.to_datetime(f["sale_date"]).dt.weekday, unit="D")
    exact = f.groupby(f["week"].dt.date).agg(n=("line_id", "size"), p=("product_id", "nunique"))
    got = {r.week_start_monday: r for r in jobs.approx_distinct_products_weekly_job(
        spark, data_dir(folder)).collect()}
    assert set(got) == set(exact.index)
    for week, row in exact.iterrows():
        assert got[week].line_count == row.n
        assert abs(got[week].approx_products - row.p) <= 0.05 * row.p


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_within_rank_error(spark, folder):
    f = _fact(folder)
    dim = pd.read_parquet(f"{data_dir(folder)}/dim_product.parquet")
    lines = f.merge(dim[["product_id", "product_code"]], on="product_id")
    got = {r.product_code: r for r in jobs.approx_price_quantiles_job(
        spark, data_dir(folder)).collect()}
    groups = dict(tuple(lines.groupby("product_code")))
    assert set(got) == set(groups)
    for code, g in groups.items():
        prices = sorted(float(p) for p in g["unit_price"])
        n = len(prices)
        assert got[code].line_count == n
        for q, v in ((0.5, got[code].p50), (0.9, got[code].p90)):
            v = float(v)
            assert v in prices
            at_or_below = sum(1 for p in prices if p <= v)
            below = sum(1 for p in prices if p < v)
            assert at_or_below >= q * n - 0.01 * n - 1e-9
            assert below <= q * n + 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_products(spark, folder):
    f = _fact(folder)
    n = len(f)
    counts = f.groupby("product_id").size()
    got = {r.product_id: r.approx_lines for r in jobs.approx_frequent_products_job(
        spark, data_dir(folder)).collect()}
    for pid, c in counts.items():
        if c > 0.01 * n:
            assert pid in got and math.isclose(got[pid], c, rel_tol=0.01)
        if c < 0.009 * n:
            assert pid not in got


def test_forecast_follows_a_linear_trend(spark):
    import datetime as dt
    from decimal import Decimal
    from tallyhouse.operators.forecast import OVERALL, forecast_weekly_revenue

    monday = dt.date(2026, 1, 5)
    rows = [(i, monday + dt.timedelta(days=7 * i + 6), 1, Decimal(100 + 10 * i)) for i in range(12)]
    # The week that has begun has only a small part of its revenue and isn't fitted.
    rows.append((12, monday + dt.timedelta(days=7 * 12 + 2), 1, Decimal(5)))
    fact = spark.createDataFrame(rows, "line_id long, sale_date date, seller_id long, "
                                       "line_total decimal(12,2)")
    dim = spark.createDataFrame([(1, "S")], "seller_id long, seller_name string")
    out = forecast_weekly_revenue(fact, dim, history_weeks=12, horizon=2).collect()
    assert {(r.series, r.overall) for r in out} == {(OVERALL, True), ("S", False)}
    got = {(r.series, r.week_start_monday): float(r.forecast_revenue) for r in out}
    last = monday + dt.timedelta(days=77)
    assert got[(OVERALL, last + dt.timedelta(days=7))] == pytest.approx(220.0)
    assert got[("S", last + dt.timedelta(days=14))] == pytest.approx(230.0)
