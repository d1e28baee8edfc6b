"""All-history rollups by seller, product, carrier and week.

Each rollup aggregates the fact by dimension id (and period) first, so the
map-side partial aggregate absorbs hot sellers and products before any
shuffle; the much smaller per-id result is then joined to the dimension and
regrouped by name, because one name may be held under two ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import week_start
from tallyhouse.operators.reports import carrier_label
from tallyhouse.schemas import SUM_MONEY


def _partials(fact: DataFrame, *keys) -> DataFrame:
    return fact.groupBy(*keys).agg(
        F.sum("line_total").alias("_rev"),
        F.sum("units").alias("_units"),
        F.count(F.lit(1)).alias("_n"),
    )


def _finals(with_units: bool = True):
    cols = [F.sum("_rev").cast(SUM_MONEY).alias("revenue")]
    if with_units:
        cols.append(F.sum("_units").cast(SUM_MONEY).alias("units"))
    cols.append(F.sum("_n").cast("bigint").alias("line_count"))
    return cols


def seller_weekly_sales(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Revenue, units and lines per seller name and Monday-starting week (orphans left out)."""
    per_id = _partials(fact, "seller_id", week_start("sale_date").alias("week_start_monday"))
    return (
        per_id.join(dim_seller.select("seller_id", "seller_name"), "seller_id")
        .groupBy("seller_name", "week_start_monday")
        .agg(*_finals())
    )


def product_daily_sales(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, units and lines per product code and sale day (orphans left out)."""
    per_id = _partials(fact, "product_id", "sale_date")
    return (
        per_id.join(dim_product.select("product_id", "product_code"), "product_id")
        .groupBy("product_code", "sale_date")
        .agg(*_finals())
    )


def shipping_weekly_share(fact: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    """Each carrier label's revenue, lines and share of its week's revenue."""
    per_id = _partials(fact, "shipping_company_id",
                       week_start("sale_date").alias("week_start_monday"))
    labelled = (
        per_id.join(dim_shipping.select("shipping_company_id", "company_name"),
                    "shipping_company_id", "left")
        .groupBy("week_start_monday", carrier_label().alias("shipping_company"))
        .agg(*_finals(with_units=False))
    )
    week_total = F.sum("revenue").over(Window.partitionBy("week_start_monday"))
    return labelled.withColumn(
        "revenue_share",
        F.when(week_total != 0, F.col("revenue").cast("double") / week_total.cast("double")),
    )


def top_seller_per_week(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Per week, the seller with the most revenue (ties by name) and its share of the week.

    One aggregate per week picks the top seller as the minimum of
    (-revenue, name), so no week's sellers are ever gathered and sorted.
    """
    weekly = seller_weekly_sales(fact, dim_seller)
    best = weekly.groupBy("week_start_monday").agg(
        F.min(F.struct((-F.col("revenue")).alias("neg"), F.col("seller_name"),
                       F.col("revenue"))).alias("_top"),
        F.sum("revenue").alias("_week"),
    )
    return best.select(
        "week_start_monday",
        F.col("_top.seller_name").alias("seller_name"),
        F.col("_top.revenue").alias("revenue"),
        F.when(F.col("_week") != 0,
               F.col("_top.revenue").cast("double") / F.col("_week").cast("double"))
        .alias("share"),
    )


def seller_week_over_week(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Each seller's weekly revenue against the same seller's revenue seven days earlier."""
    weekly = seller_weekly_sales(fact, dim_seller).select(
        "seller_name", "week_start_monday", "revenue")
    previous = weekly.select(
        "seller_name",
        F.date_add("week_start_monday", 7).alias("week_start_monday"),
        F.col("revenue").alias("_prev"),
    )
    return (
        weekly.join(previous, ["seller_name", "week_start_monday"], "left")
        .select(
            "seller_name", "week_start_monday", "revenue",
            F.coalesce("_prev", F.lit(0).cast(SUM_MONEY)).alias("previous_revenue"),
        )
        .withColumn("change", (F.col("revenue") - F.col("previous_revenue")).cast("decimal(23,2)"))
    )


def product_price_spread(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product code: lines, lowest and highest price, distinct prices and mean price."""
    per_price = fact.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n"))
    by_code = (
        per_price.join(dim_product.select("product_id", "product_code"), "product_id")
        .groupBy("product_code", "unit_price").agg(F.sum("_n").alias("_n"))
    )
    return by_code.groupBy("product_code").agg(
        F.sum("_n").cast("bigint").alias("line_count"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.count(F.lit(1)).alias("distinct_prices"),
        (F.sum(F.col("unit_price") * F.col("_n")).cast("double") / F.sum("_n")).alias("avg_price"),
    )


def seller_product_counts(fact: DataFrame, dim_seller: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per seller: distinct products, first and last sale day, active days and lines."""
    per_ids = fact.groupBy("seller_id", "product_id", "sale_date").agg(
        F.count(F.lit(1)).alias("_n"))
    named = (
        per_ids.join(dim_seller.select("seller_id", "seller_name"), "seller_id")
        .join(dim_product.select("product_id", "product_code"), "product_id")
    )
    return named.groupBy("seller_name").agg(
        F.count_distinct("product_code").alias("products"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count_distinct("sale_date").alias("active_days"),
        F.sum("_n").cast("bigint").alias("line_count"),
    )


CONTENT_COLUMNS = ["sale_time", "product_id", "seller_id", "shipping_company_id", "unit_price",
                   "units", "line_total"]


def duplicate_content_lines(fact: DataFrame) -> DataFrame:
    """Fact lines sharing identical sale content, with their ids and whether one key holds them."""
    key = F.struct("source_file", "source_row_number")
    return (
        fact.groupBy(*CONTENT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.array_sort(F.collect_list("line_id")).alias("line_ids"),
            F.min(key).alias("_lo"), F.max(key).alias("_hi"),
        )
        .where(F.col("line_count") > 1)
        .select(*CONTENT_COLUMNS, "line_count", "line_ids",
                F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_source_key"))
    )


# Expected-result SQL (DuckDB dialect) for the test-suite.

SELLER_WEEKLY_SALES_SQL = """
SELECT s.seller_name, CAST(date_trunc('week', f.sale_date) AS DATE) AS week_start_monday,
  CAST(SUM(f.line_total) AS DECIMAL(22,2)) AS revenue,
  CAST(SUM(f.units) AS DECIMAL(22,2)) AS units, COUNT(*) AS line_count
FROM fact_sales_line f JOIN dim_seller s ON f.seller_id = s.seller_id GROUP BY 1, 2
"""

PRODUCT_DAILY_SALES_SQL = """
SELECT p.product_code, f.sale_date, CAST(SUM(f.line_total) AS DECIMAL(22,2)) AS revenue,
  CAST(SUM(f.units) AS DECIMAL(22,2)) AS units, COUNT(*) AS line_count
FROM fact_sales_line f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2
"""

SHIPPING_WEEKLY_SHARE_SQL = """
WITH l AS (
  SELECT CAST(date_trunc('week', f.sale_date) AS DATE) AS week_start_monday,
    COALESCE(c.company_name, 'UNKNOWN') AS shipping_company,
    CAST(SUM(f.line_total) AS DECIMAL(22,2)) AS revenue, COUNT(*) AS line_count
  FROM fact_sales_line f LEFT JOIN dim_shipping_company c
    ON f.shipping_company_id = c.shipping_company_id
  GROUP BY 1, 2)
SELECT *, CASE WHEN SUM(revenue) OVER (PARTITION BY week_start_monday) <> 0
  THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY week_start_monday) AS DOUBLE)
  END AS revenue_share
FROM l
"""

TOP_SELLER_PER_WEEK_SQL = f"""
WITH w AS ({SELLER_WEEKLY_SALES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start_monday
                                   ORDER BY revenue DESC, seller_name) AS rn,
        SUM(revenue) OVER (PARTITION BY week_start_monday) AS week_total FROM w)
SELECT week_start_monday, seller_name, revenue,
  CASE WHEN week_total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(week_total AS DOUBLE) END AS share
FROM r WHERE rn = 1
"""

SELLER_WEEK_OVER_WEEK_SQL = f"""
WITH w AS ({SELLER_WEEKLY_SALES_SQL})
SELECT a.seller_name, a.week_start_monday, a.revenue,
  CAST(COALESCE(b.revenue, 0) AS DECIMAL(22,2)) AS previous_revenue,
  CAST(a.revenue - COALESCE(b.revenue, 0) AS DECIMAL(23,2)) AS change
FROM w a LEFT JOIN w b
  ON a.seller_name = b.seller_name AND b.week_start_monday = a.week_start_monday - 7
"""

PRODUCT_PRICE_SPREAD_SQL = """
SELECT p.product_code, COUNT(*) AS line_count, MIN(f.unit_price) AS min_price,
  MAX(f.unit_price) AS max_price, COUNT(DISTINCT f.unit_price) AS distinct_prices,
  CAST(SUM(f.unit_price) AS DOUBLE) / COUNT(*) AS avg_price
FROM fact_sales_line f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1
"""

SELLER_PRODUCT_COUNTS_SQL = """
SELECT s.seller_name, COUNT(DISTINCT p.product_code) AS products,
  MIN(f.sale_date) AS first_sale_date, MAX(f.sale_date) AS last_sale_date,
  COUNT(DISTINCT f.sale_date) AS active_days, COUNT(*) AS line_count
FROM fact_sales_line f JOIN dim_seller s ON f.seller_id = s.seller_id
JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1
"""

DUPLICATE_CONTENT_LINES_SQL = """
SELECT sale_time, product_id, seller_id, shipping_company_id, unit_price, units, line_total,
  COUNT(*) AS line_count, list_sort(list(line_id)) AS line_ids,
  COUNT(DISTINCT (source_file, source_row_number)) = 1 AS same_source_key
FROM fact_sales_line
GROUP BY sale_time, product_id, seller_id, shipping_company_id, unit_price, units, line_total
HAVING COUNT(*) > 1
"""
