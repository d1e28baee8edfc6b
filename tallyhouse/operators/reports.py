"""Period reports and all-history rollups over the fact.

Revenue is always the sum of the recorded ``line_total``, never price x units.
Reports that show a dimension's name aggregate by the dimension id first
(a map-side partial aggregate, so a hot seller or product never lands whole
in one task), join the small per-id result to the dimension, and regroup by
name, because a name may be held under two ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import month_start, utc_date, week_start
from tallyhouse.schemas import FACT_COLUMNS, SUM_MONEY, UNKNOWN_CARRIER

MAX_TOP_PRODUCTS = 50


def as_date(value) -> dt.date:
    """A calendar date from a ``date`` or ``yyyy-MM-dd`` text; anything else is an error."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    raise ValueError(f"not a date: {value!r}")


def in_date_range(fact: DataFrame, start, end) -> DataFrame:
    """Fact lines with ``start <= sale_date <= end``; a reversed range is empty.

    The bounds are typed literals, so they reach the Parquet scan as pushed
    filters; on a month-partitioned fact the matching ``sale_month`` bounds
    prune whole partitions as well.
    """
    s, e = as_date(start), as_date(end)
    cond = F.col("sale_date").between(F.lit(s), F.lit(e))
    if "sale_month" in fact.columns:
        cond = cond & F.col("sale_month").between(F.lit(s.replace(day=1)), F.lit(e))
    return fact.where(cond)


def lines_in_date_range(fact: DataFrame, start, end) -> DataFrame:
    """The twelve fact columns of lines whose sale date lies in the inclusive range."""
    return in_date_range(fact, start, end).select(*FACT_COLUMNS)


def _totals(*extra: Column) -> list[Column]:
    return [
        F.sum("line_total").cast(SUM_MONEY).alias("revenue"),
        F.sum("units").cast(SUM_MONEY).alias("units"),
        F.count(F.lit(1)).alias("line_count"),
        *extra,
    ]


def period_summary(fact: DataFrame, start, end) -> DataFrame:
    """Always one row: start_date, end_date, revenue, units, line_count (zeros when empty)."""
    s, e = as_date(start), as_date(end)
    zero = F.lit(0).cast(SUM_MONEY)
    return in_date_range(fact, s, e).agg(
        F.coalesce(F.sum("line_total").cast(SUM_MONEY), zero).alias("revenue"),
        F.coalesce(F.sum("units").cast(SUM_MONEY), zero).alias("units"),
        F.count(F.lit(1)).alias("line_count"),
    ).select(
        F.lit(s).alias("start_date"), F.lit(e).alias("end_date"), "revenue", "units", "line_count",
    )


def trailing_days(fact: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """period_summary over the ``days`` UTC days ending on ``as_of`` (default: today in UTC)."""
    if int(days) < 1:
        raise ValueError("days must be at least 1")
    end = as_date(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc).date()
    start = end - dt.timedelta(days=int(days) - 1)
    return period_summary(fact, start, end)


def _by_id_then_name(lines: DataFrame, dim: DataFrame, id_col: str, name_col: str,
                     how: str = "inner") -> DataFrame:
    """Per-id partial totals joined to a dimension (name kept, null when unmatched)."""
    per_id = lines.groupBy(id_col).agg(
        F.sum("line_total").alias("_rev"),
        F.sum("units").alias("_units"),
        F.count(F.lit(1)).alias("_n"),
    )
    names = dim.select(id_col, name_col)
    return per_id.join(names, id_col, how)


def _regroup(per_id: DataFrame, name_col: str) -> DataFrame:
    return per_id.groupBy(name_col).agg(
        F.sum("_rev").cast(SUM_MONEY).alias("revenue"),
        F.sum("_units").cast(SUM_MONEY).alias("units"),
        F.sum("_n").cast("bigint").alias("line_count"),
    )


def seller_ranking(fact: DataFrame, dim_seller: DataFrame, start, end) -> DataFrame:
    """Sellers by revenue descending (ties by name): seller_name, revenue, units, line_count.

    Lines with an orphan seller id are left out; sellers without sales are absent.
    """
    lines = in_date_range(fact, start, end)
    per_id = _by_id_then_name(lines, dim_seller, "seller_id", "seller_name")
    return _regroup(per_id, "seller_name").orderBy(F.desc("revenue"), F.asc("seller_name"))


def product_revenue(fact: DataFrame, dim_product: DataFrame, start, end) -> DataFrame:
    """product_code, revenue, units over the range, orphans left out, no limit."""
    lines = in_date_range(fact, start, end)
    per_id = _by_id_then_name(lines, dim_product, "product_id", "product_code")
    return _regroup(per_id, "product_code").select("product_code", "revenue", "units")


def top_products(fact: DataFrame, dim_product: DataFrame, start, end, limit: int = 12) -> DataFrame:
    """The first ``limit`` (1-50) product codes by revenue descending, ties by code."""
    if isinstance(limit, bool) or not isinstance(limit, int) or not 1 <= limit <= MAX_TOP_PRODUCTS:
        raise ValueError(f"limit must be an integer from 1 to {MAX_TOP_PRODUCTS}, got {limit!r}")
    return (
        product_revenue(fact, dim_product, start, end)
        .orderBy(F.desc("revenue"), F.asc("product_code"))
        .limit(limit)
    )


def carrier_label(name: Column | str = "company_name") -> Column:
    """The carrier's name, or UNKNOWN when the line has no (matching) carrier."""
    c = F.col(name) if isinstance(name, str) else name
    return F.coalesce(c, F.lit(UNKNOWN_CARRIER))


def shipping_breakdown(fact: DataFrame, dim_shipping: DataFrame, start, end) -> DataFrame:
    """Revenue and line count per carrier label, revenue descending, ties by label.

    Missing or unmatched carriers are grouped under UNKNOWN, together with a
    carrier really named UNKNOWN.
    """
    lines = in_date_range(fact, start, end)
    per_id = _by_id_then_name(lines, dim_shipping, "shipping_company_id", "company_name", "left")
    return (
        per_id.groupBy(carrier_label().alias("shipping_company"))
        .agg(
            F.sum("_rev").cast(SUM_MONEY).alias("revenue"),
            F.sum("_n").cast("bigint").alias("line_count"),
        )
        .orderBy(F.desc("revenue"), F.asc("shipping_company"))
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """sale_date, revenue, units, line_count over all history, by date."""
    return fact.groupBy("sale_date").agg(*_totals()).orderBy("sale_date")


def weekly_sales(fact: DataFrame) -> DataFrame:
    """week_start_monday, revenue, units, line_count over all history, by week."""
    return (
        fact.groupBy(week_start("sale_date").alias("week_start_monday"))
        .agg(*_totals())
        .orderBy("week_start_monday")
    )


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Per calendar month: revenue, units, lines and distinct sellers and products."""
    return (
        fact.groupBy(month_start("sale_date").alias("month_start"))
        .agg(*_totals(
            F.count_distinct("seller_id").alias("sellers"),
            F.count_distinct("product_id").alias("products"),
        ))
        .orderBy("month_start")
    )


def sale_date_utc(fact: DataFrame) -> DataFrame:
    """line_id, sale_time and the UTC calendar day of sale_time (stored sale_date ignored)."""
    return fact.select("line_id", "sale_time", utc_date("sale_time").alias("sale_date_utc"))


def sales_detail(fact: DataFrame, dim_product: DataFrame, dim_seller: DataFrame,
                 dim_shipping: DataFrame) -> DataFrame:
    """One readable row per fact line: product code, seller name and carrier label.

    Lines with an orphan product or seller are left out; a missing or
    unmatched carrier reads UNKNOWN.
    """
    return (
        fact.join(dim_product.select("product_id", "product_code"), "product_id", "inner")
        .join(dim_seller.select("seller_id", "seller_name"), "seller_id", "inner")
        .join(dim_shipping.select("shipping_company_id", "company_name"),
              "shipping_company_id", "left")
        .select(
            "line_id", "sale_time", "sale_date", "product_code", "seller_name",
            carrier_label().alias("shipping_company"),
            "unit_price", "units", "line_total", "source_file", "source_row_number",
        )
    )



def one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row frames with disjoint columns into one row.

    The frames are stacked (each filling only its own columns) and reduced
    by one global aggregate, so no join or cartesian product is planned.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols += f.columns
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def reconcile_period_totals(fact: DataFrame, dim_product: DataFrame, dim_seller: DataFrame,
                            dim_shipping: DataFrame, start, end) -> DataFrame:
    """A period's revenue from each view, the orphan revenue between them, and a balance flag.

    Grouping sets add up the lines by day, seller, product and carrier in one
    pass; the few sums per id are then looked up in the dimensions.
    """
    s, e = as_date(start), as_date(end)
    views = {"summary": [], "daily": ["sale_date"], "seller": ["seller_id"], "product": ["product_id"],
             "shipping": ["shipping_company_id"]}
    keys = [key for columns in views.values() for key in columns]
    sums = in_date_range(fact, s, e).groupingSets(list(views.values()), *keys).agg(
        F.grouping_id().alias("_view"), F.sum("line_total").alias("_revenue"))
    # A grouping id has a bit for every key that a set leaves out, the first key's being the highest.
    number = {view: sum(1 << (len(keys) - 1 - i) for i, key in enumerate(keys) if key not in columns)
              for view, columns in views.items()}
    for dim, key, known in ((dim_seller, "seller_id", "_seller"), (dim_product, "product_id", "_product"),
                            (dim_shipping, "shipping_company_id", "_carrier")):
        sums = sums.join(dim.where(F.col(key).isNotNull()).select(key, F.lit(True).alias(known)), key, "left")

    def total(view: str, name: str, which: Column | None = None) -> Column:
        mine = F.col("_view") == number[view]
        revenue = F.when(mine if which is None else mine & which, F.col("_revenue"))
        return F.coalesce(F.sum(revenue), F.lit(0)).cast(SUM_MONEY).alias(name)

    row = sums.agg(
        total("summary", "revenue"),
        total("seller", "seller_revenue", F.col("_seller").isNotNull()),
        total("product", "product_revenue", F.col("_product").isNotNull()),
        total("shipping", "shipping_revenue"), total("daily", "daily_revenue"),
        total("seller", "orphan_seller_revenue", F.col("_seller").isNull()),
        total("product", "orphan_product_revenue", F.col("_product").isNull()),
    ).select(F.lit(s).alias("start_date"), F.lit(e).alias("end_date"), "*")
    r = F.col("revenue")
    return row.withColumn(
        "balanced",
        (F.col("shipping_revenue") == r) & (F.col("daily_revenue") == r)
        & (F.col("seller_revenue") + F.col("orphan_seller_revenue") == r)
        & (F.col("product_revenue") + F.col("orphan_product_revenue") == r),
    )


def weekly_sales_digest(fact: DataFrame, dim_product: DataFrame, dim_seller: DataFrame,
                        start, end) -> DataFrame:
    """One-row digest: totals, top seller, top product, whole units as text and a message."""
    s, e = as_date(start), as_date(end)
    summary = period_summary(fact, s, e)
    top_seller = seller_ranking(fact, dim_seller, s, e).limit(1).select(
        F.col("seller_name").alias("top_seller"), F.col("revenue").alias("top_seller_revenue"))
    top_product = top_products(fact, dim_product, s, e, 1).select(
        F.col("product_code").alias("top_product"),
        F.col("revenue").alias("top_product_revenue"),
        F.col("units").alias("top_product_units"))
    row = one_row(summary, top_seller, top_product)
    units_text = F.bround("units", 0).cast("decimal(22,0)").cast("string")
    message = F.concat_ws(
        "; ",
        F.format_string("Sales %s to %s: revenue %s, units %s, lines %d",
                        F.col("start_date").cast("string"), F.col("end_date").cast("string"),
                        F.col("revenue").cast("string"), units_text, F.col("line_count")),
        F.when(F.col("top_seller").isNotNull(),
               F.format_string("top seller %s (%s)", F.col("top_seller"),
                               F.col("top_seller_revenue").cast("string"))),
        F.when(F.col("top_product").isNotNull(),
               F.format_string("top product %s (%s)", F.col("top_product"),
                               F.col("top_product_revenue").cast("string"))),
    )
    return row.select(
        "start_date", "end_date", "revenue", "units", "line_count", "top_seller",
        "top_seller_revenue", "top_product", "top_product_revenue", "top_product_units",
        units_text.alias("units_text"), message.alias("message"),
    )


# Expected-result SQL (DuckDB dialect) stating what the reports return, used by the
# test-suite as an independent check.  $start and $end are ISO dates; the
# tables are views named after the warehouse tables.

PERIOD_SUMMARY_SQL = """
SELECT DATE '$start' AS start_date, DATE '$end' AS end_date,
       CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(COALESCE(SUM(units), 0) AS DECIMAL(22,2)) AS units,
       COUNT(*) AS line_count
FROM fact_sales_line WHERE sale_date BETWEEN DATE '$start' AND DATE '$end'
"""

LINES_IN_DATE_RANGE_SQL = """
SELECT * FROM fact_sales_line WHERE sale_date BETWEEN DATE '$start' AND DATE '$end'
"""

SCAN_FACT_TABLE_SQL = "SELECT * FROM fact_sales_line"

SELLER_RANKING_SQL = """
SELECT s.seller_name, CAST(SUM(f.line_total) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(f.units) AS DECIMAL(22,2)) AS units, COUNT(*) AS line_count
FROM fact_sales_line f JOIN dim_seller s ON f.seller_id = s.seller_id
WHERE f.sale_date BETWEEN DATE '$start' AND DATE '$end'
GROUP BY s.seller_name ORDER BY revenue DESC, s.seller_name
"""

TOP_PRODUCTS_SQL = """
SELECT p.product_code, CAST(SUM(f.line_total) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(f.units) AS DECIMAL(22,2)) AS units
FROM fact_sales_line f JOIN dim_product p ON f.product_id = p.product_id
WHERE f.sale_date BETWEEN DATE '$start' AND DATE '$end'
GROUP BY p.product_code ORDER BY revenue DESC, p.product_code LIMIT $limit
"""

SHIPPING_BREAKDOWN_SQL = """
SELECT COALESCE(c.company_name, 'UNKNOWN') AS shipping_company,
       CAST(SUM(f.line_total) AS DECIMAL(22,2)) AS revenue, COUNT(*) AS line_count
FROM fact_sales_line f LEFT JOIN dim_shipping_company c
  ON f.shipping_company_id = c.shipping_company_id
WHERE f.sale_date BETWEEN DATE '$start' AND DATE '$end'
GROUP BY 1 ORDER BY revenue DESC, shipping_company
"""

DAILY_SALES_SQL = """
SELECT sale_date, CAST(SUM(line_total) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(units) AS DECIMAL(22,2)) AS units, COUNT(*) AS line_count
FROM fact_sales_line GROUP BY sale_date ORDER BY sale_date
"""

WEEKLY_SALES_SQL = """
SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week_start_monday,
       CAST(SUM(line_total) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(units) AS DECIMAL(22,2)) AS units, COUNT(*) AS line_count
FROM fact_sales_line GROUP BY 1 ORDER BY 1
"""

MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
       CAST(SUM(line_total) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(units) AS DECIMAL(22,2)) AS units, COUNT(*) AS line_count,
       COUNT(DISTINCT seller_id) AS sellers, COUNT(DISTINCT product_id) AS products
FROM fact_sales_line GROUP BY 1 ORDER BY 1
"""

TRAILING_DAYS_SQL = """
SELECT DATE '$end' - ($days - 1) AS start_date, DATE '$end' AS end_date,
       CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(COALESCE(SUM(units), 0) AS DECIMAL(22,2)) AS units,
       COUNT(*) AS line_count
FROM fact_sales_line WHERE sale_date BETWEEN DATE '$end' - ($days - 1) AND DATE '$end'
"""

SALE_DATE_UTC_SQL = """
SELECT line_id, sale_time, CAST(timezone('UTC', sale_time) AS DATE) AS sale_date_utc
FROM fact_sales_line
"""

SALES_DETAIL_SQL = """
SELECT f.line_id, f.sale_time, f.sale_date, p.product_code, s.seller_name,
       COALESCE(c.company_name, 'UNKNOWN') AS shipping_company,
       f.unit_price, f.units, f.line_total, f.source_file, f.source_row_number
FROM fact_sales_line f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_seller s ON f.seller_id = s.seller_id
LEFT JOIN dim_shipping_company c ON f.shipping_company_id = c.shipping_company_id
"""


RECONCILE_PERIOD_TOTALS_SQL = """
WITH l AS (SELECT * FROM fact_sales_line WHERE sale_date BETWEEN DATE '$start' AND DATE '$end'),
t AS (
  SELECT CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(22,2)) AS revenue,
    CAST(COALESCE(SUM(line_total) FILTER (WHERE seller_id IN (SELECT seller_id FROM dim_seller)), 0)
      AS DECIMAL(22,2)) AS seller_revenue,
    CAST(COALESCE(SUM(line_total) FILTER (WHERE product_id IN (SELECT product_id FROM dim_product)), 0)
      AS DECIMAL(22,2)) AS product_revenue,
    CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(22,2)) AS shipping_revenue,
    CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(22,2)) AS daily_revenue,
    CAST(COALESCE(SUM(line_total) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM dim_seller)), 0)
      AS DECIMAL(22,2)) AS orphan_seller_revenue,
    CAST(COALESCE(SUM(line_total) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dim_product)), 0)
      AS DECIMAL(22,2)) AS orphan_product_revenue
  FROM l)
SELECT DATE '$start' AS start_date, DATE '$end' AS end_date, *,
  shipping_revenue = revenue AND daily_revenue = revenue
  AND seller_revenue + orphan_seller_revenue = revenue
  AND product_revenue + orphan_product_revenue = revenue AS balanced
FROM t
"""

WEEKLY_SALES_DIGEST_SQL = f"""
WITH s AS ({PERIOD_SUMMARY_SQL}),
ts AS (SELECT * FROM ({SELLER_RANKING_SQL}) LIMIT 1),
tp AS (SELECT * FROM ({TOP_PRODUCTS_SQL.replace("$limit", "1")}) LIMIT 1)
SELECT s.start_date, s.end_date, s.revenue, s.units, s.line_count,
  ts.seller_name AS top_seller, ts.revenue AS top_seller_revenue,
  tp.product_code AS top_product, tp.revenue AS top_product_revenue,
  tp.units AS top_product_units,
  CAST(CAST(round_even(s.units, 0) AS DECIMAL(22,0)) AS VARCHAR) AS units_text
FROM s LEFT JOIN ts ON true LEFT JOIN tp ON true
"""
