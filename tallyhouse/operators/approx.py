"""Cheap estimates over the whole fact: distinct products, price quantiles, frequent products.

All three are single aggregations with map-side partial aggregation: HLL++
sketches for distinct counts and the Greenwald-Khanna style quantile summary
behind ``percentile_approx``; both merge across tasks, so a hot product or a
busy week never gathers its lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import week_start

# HLL++ relative standard deviation; 1% keeps every week within a 5% error.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of a product's lines.
QUANTILE_ACCURACY = 10_000
FREQUENT_SHARE = 0.01


def approx_distinct_products_weekly(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per Monday-starting week: exact line count and an estimate of distinct product ids."""
    return fact.groupBy(week_start("sale_date").alias("week_start_monday")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products"),
    )


def approx_price_quantiles(fact: DataFrame, dim_product: DataFrame,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product code: line count and estimated median and 90th-percentile unit price."""
    lines = fact.select("product_id", "unit_price").join(
        dim_product.select("product_id", "product_code"), "product_id")
    q = F.percentile_approx("unit_price", [0.5, 0.9], accuracy)
    return lines.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("line_count"), q.alias("_q")
    ).select(
        "product_code", "line_count",
        F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
    )


def approx_frequent_products(fact: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Products holding more than ``share`` of all fact lines, with their line counts.

    Counting per product with a partial aggregate is as cheap as a
    heavy-hitter sketch here and gives exact counts, which meet any stated
    error; the total is one scalar read before the filter.
    """
    total = fact.count()
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > F.lit(share * total)).select(
        "product_id", F.col("_n").cast("double").alias("approx_lines"))
