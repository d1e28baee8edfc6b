"""Diagnostics of landed data against itself and against the warehouse.

These explain surprises a load would otherwise hide: names the warehouse
keeps apart only by case or spacing, re-landed rows whose edits a reload
ignores, and quality counters on staged rows before the warehouse rules
reject any.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.calendar import utc_date
from tallyhouse.operators.quality import DEFAULT_TOL, summarize_quality
from tallyhouse.operators.staging import distinct_rows, good_staged_rows, stage_sheet_rows
from tallyhouse.sources.tables import Warehouse

_WS_RUN = re.compile(r"\s+")


def canonical_name(name: str | None) -> str | None:
    """Unicode full case folding with every white-space run collapsed to one space."""
    if name is None:
        return None
    return _WS_RUN.sub(" ", name.casefold())


@F.pandas_udf(StringType())
def _canonical(names: pd.Series) -> pd.Series:
    return names.map(canonical_name)


def name_case_variants(sheet_rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Groups of names that differ only in case or inner spacing, per dimension.

    Case folding runs as a vectorized UDF over the distinct names only, never
    over every landed row; row counts are aggregated per name first and then
    summed per group.
    """
    rows = distinct_rows(sheet_rows).select(
        F.explode(F.array(
            F.struct(F.lit("product").alias("dimension"),
                     _clean("product_raw").alias("name")),
            F.struct(F.lit("seller").alias("dimension"), _clean("seller_raw").alias("name")),
            F.struct(F.lit("shipping_company").alias("dimension"),
                     _clean("shipping_raw").alias("name")),
        )).alias("_n")
    ).select("_n.dimension", "_n.name").where(F.col("name").isNotNull())
    per_name = rows.groupBy("dimension", "name").agg(F.count(F.lit(1)).alias("_rows"))
    dim_names = (
        wh.dim_product.select(F.lit("product").alias("dimension"),
                              F.col("product_code").alias("name"))
        .unionByName(wh.dim_seller.select(F.lit("seller").alias("dimension"),
                                          F.col("seller_name").alias("name")))
        .unionByName(wh.dim_shipping_company.select(
            F.lit("shipping_company").alias("dimension"), F.col("company_name").alias("name")))
        .where(F.col("name").isNotNull())
    )
    names = dim_names.unionByName(per_name.select("dimension", "name")).distinct()
    groups = (
        names.withColumn("canonical", _canonical("name"))
        .groupBy("dimension", "canonical")
        .agg(F.array_sort(F.collect_list("name")).alias("variants"))
        .where(F.size("variants") >= 2)
    )
    members = groups.select("dimension", "canonical", F.explode("variants").alias("name"))
    lines = (
        members.join(per_name, ["dimension", "name"], "left")
        .groupBy("dimension", "canonical")
        .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("lines"))
    )
    return groups.join(lines, ["dimension", "canonical"]).select(
        "dimension", "canonical", "variants", "lines")


def _clean(raw: str):
    from tallyhouse.functions.cells import clean_name

    return clean_name(raw)


CHANGE_FIELDS = ["sale_time", "product", "seller", "carrier", "unit_price", "units", "line_total"]


def changed_rows_on_reload(sheet_rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Good staged rows whose source key is loaded with different content.

    Each key's stored line is the one with the smallest line_id, chosen by a
    single aggregate over the fact lines of the landed base names.
    """
    from tallyhouse.plans.load import fact_lines_of_files

    staged = good_staged_rows(sheet_rows)
    stored = (
        fact_lines_of_files(wh.fact, staged)
        .groupBy("source_file", "source_row_number")
        .agg(F.min(F.struct("line_id", "sale_time", "product_id", "seller_id",
                            "shipping_company_id", "unit_price", "units", "line_total"))
             .alias("_line"))
        .select("source_file", "source_row_number", "_line.*")
    )
    named = (
        stored.join(wh.dim_product.groupBy("product_id").agg(F.min("product_code").alias("_code")),
                    "product_id", "left")
        .join(wh.dim_seller.groupBy("seller_id").agg(F.min("seller_name").alias("_seller")),
              "seller_id", "left")
        .join(wh.dim_shipping_company.groupBy("shipping_company_id")
              .agg(F.min("company_name").alias("_carrier")), "shipping_company_id", "left")
        .withColumnRenamed("sale_time", "_time")
        .withColumnRenamed("unit_price", "_price")
        .withColumnRenamed("units", "_units")
        .withColumnRenamed("line_total", "_total")
    )
    pairs = staged.join(named, ["source_file", "source_row_number"])
    checks = [
        ("sale_time", "sale_time", "_time"), ("product", "product_code", "_code"),
        ("seller", "seller_name", "_seller"), ("carrier", "company_name", "_carrier"),
        ("unit_price", "unit_price", "_price"), ("units", "units", "_units"),
        ("line_total", "line_total", "_total"),
    ]
    changed = F.array_compact(F.array(*[
        F.when(~F.col(a).eqNullSafe(F.col(b)), F.lit(name)) for name, a, b in checks]))
    return (
        pairs.select("source_path", "source_row_number", "line_id",
                     changed.alias("changed_fields"))
        .where(F.size("changed_fields") > 0)
    )


def dq_summary_staged(sheet_rows: DataFrame, start, end, tol=DEFAULT_TOL) -> DataFrame:
    """Period quality counters over staged rows before warehouse rules reject any."""
    from tallyhouse.operators.reports import in_date_range

    rows = (
        stage_sheet_rows(sheet_rows)
        .where((F.col("issue").isNull() | (F.col("issue") == "constraint"))
               & F.col("unit_price").isNotNull() & F.col("units").isNotNull()
               & F.col("line_total").isNotNull())
        .select(utc_date("sale_time").alias("sale_date"), "unit_price", "units", "line_total",
                "company_name")
    )
    return summarize_quality(in_date_range(rows, start, end).drop("sale_date"), start, end, tol,
                             carrier_missing=F.col("company_name").isNull())


# Expected-result SQL (DuckDB dialect) for the test-suite.

def _staged_cte() -> str:
    from tallyhouse.operators.staging import STAGED_ROWS_CTE

    return STAGED_ROWS_CTE


CHANGED_ROWS_ON_RELOAD_SQL = f"""
WITH {_staged_cte()},
stored AS (
  SELECT * FROM (
    SELECT f.*, row_number() OVER (PARTITION BY source_file, source_row_number
                                   ORDER BY line_id) AS rn
    FROM fact_sales_line f) WHERE rn = 1),
pairs AS (
  SELECT s.source_path, s.source_row_number, f.line_id,
    s.sale_time IS NOT DISTINCT FROM f.sale_time AS same_time,
    s.product_code IS NOT DISTINCT FROM p.product_code AS same_product,
    s.seller_name IS NOT DISTINCT FROM d.seller_name AS same_seller,
    s.company_name IS NOT DISTINCT FROM c.company_name AS same_carrier,
    s.unit_price IS NOT DISTINCT FROM f.unit_price AS same_price,
    s.units IS NOT DISTINCT FROM f.units AS same_units,
    s.line_total IS NOT DISTINCT FROM f.line_total AS same_total
  FROM staged s
  JOIN stored f ON s.source_file = f.source_file AND s.source_row_number = f.source_row_number
  LEFT JOIN dim_product p ON f.product_id = p.product_id
  LEFT JOIN dim_seller d ON f.seller_id = d.seller_id
  LEFT JOIN dim_shipping_company c ON f.shipping_company_id = c.shipping_company_id
  WHERE s.issue IS NULL)
SELECT source_path, source_row_number, line_id, changed_fields FROM (
  SELECT *, list_filter([
    CASE WHEN NOT same_time THEN 'sale_time' END, CASE WHEN NOT same_product THEN 'product' END,
    CASE WHEN NOT same_seller THEN 'seller' END, CASE WHEN NOT same_carrier THEN 'carrier' END,
    CASE WHEN NOT same_price THEN 'unit_price' END, CASE WHEN NOT same_units THEN 'units' END,
    CASE WHEN NOT same_total THEN 'line_total' END], lambda x: x IS NOT NULL) AS changed_fields
  FROM pairs)
WHERE len(changed_fields) > 0
"""

DQ_SUMMARY_STAGED_SQL = f"""
WITH {_staged_cte()},
r AS (
  SELECT CAST(timezone('UTC', sale_time) AS DATE) AS sale_date, unit_price, units, line_total,
    company_name,
    line_total - ROUND(CAST(unit_price AS DECIMAL(25,2)) * units, 2) AS diff
  FROM staged
  WHERE (issue IS NULL OR issue = 'constraint') AND unit_price IS NOT NULL
    AND units IS NOT NULL AND line_total IS NOT NULL)
SELECT DATE '$start' AS start_date, DATE '$end' AS end_date, COUNT(*) AS rows_in_range,
  COUNT(*) FILTER (WHERE ABS(diff) > CAST('$tol' AS DECIMAL(10,4))) AS mismatched_total_count,
  COUNT(*) FILTER (WHERE units <= 0) AS nonpositive_units_count,
  COUNT(*) FILTER (WHERE unit_price < 0 OR line_total < 0) AS negative_amount_count,
  COUNT(*) FILTER (WHERE company_name IS NULL) AS missing_shipping_company_count
FROM r WHERE sale_date BETWEEN DATE '$start' AND DATE '$end'
"""
