"""Weekly revenue forecasts, overall and per seller, from the weekly history.

Each series is fitted with a least-squares linear trend over its last
``history_weeks`` weeks (weeks without sales count as zero revenue) and
projected ``horizon`` weeks past the last week of data, floored at zero.
The fit needs only five sums per series, computed in one aggregation, so a
seller's weeks are never gathered in one place and missing weeks never need
to be materialised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import week_start
from tallyhouse.schemas import SUM_MONEY

OVERALL = "(all sellers)"


def forecast_weekly_revenue(fact: DataFrame, dim_seller: DataFrame, history_weeks: int = 12,
                            horizon: int = 4) -> DataFrame:
    """series, overall, week_start_monday, forecast_revenue, trend_per_week, history_weeks per future week.

    Fitted to the last complete weeks; the first week forecast is the one that
    has begun but not ended.  ``overall`` marks the series of all sellers, whose
    label a seller might have too.
    """
    if history_weeks < 2 or horizon < 1:
        raise ValueError("history_weeks must be at least 2 and horizon at least 1")
    weekly = fact.groupBy("seller_id", week_start("sale_date").alias("week")).agg(
        F.sum("line_total").alias("_rev"))
    last_day = fact.agg(F.max("sale_date")).first()[0]
    if last_day is None:
        return fact.sparkSession.createDataFrame(
            [], "series string, overall boolean, week_start_monday date, forecast_revenue decimal(22,2), "
                "trend_per_week double, history_weeks int")
    # The week of the last sale counts only if it ends on that day, a Sunday.
    last_week = last_day - dt.timedelta(days=(last_day.weekday() + 1) % 7 + 6)
    first_week = F.date_sub(F.lit(last_week), 7 * (history_weeks - 1))
    recent = weekly.where(F.col("week").between(first_week, F.lit(last_week))).withColumn(
        "x", (F.datediff("week", F.lit(last_week)) / 7).cast("double"))
    named = recent.join(dim_seller.select("seller_id", "seller_name"), "seller_id")
    per_seller = named.groupBy(F.col("seller_name").alias("series"), "x").agg(
        F.sum("_rev").alias("_rev")).withColumn("overall", F.lit(False))
    overall = recent.groupBy("x").agg(F.sum("_rev").alias("_rev")).withColumn(
        "series", F.lit(OVERALL)).withColumn("overall", F.lit(True))
    points = per_seller.unionByName(overall)
    n = float(history_weeks)
    xs = [-float(i) for i in range(history_weeks)]
    sx, sxx = sum(xs), sum(x * x for x in xs)
    fits = points.groupBy("series", "overall").agg(
        F.sum(F.col("_rev").cast("double")).alias("sy"),
        F.sum(F.col("x") * F.col("_rev").cast("double")).alias("sxy"),
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    fitted = fits.select("series", "overall", slope.alias("b"), intercept.alias("a"))
    future = fitted.select("series", "overall", "a", "b",
                           F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return future.select(
        "series", "overall",
        F.date_add(F.lit(last_week), F.col("h") * 7).alias("week_start_monday"),
        F.greatest(F.col("a") + F.col("b") * F.col("h"), F.lit(0.0)).cast(SUM_MONEY)
        .alias("forecast_revenue"),
        F.col("b").alias("trend_per_week"),
        F.lit(history_weeks).alias("history_weeks"),
    )
