"""Typed readers for the landed tables and the warehouse.

Every table lives under a folder as ``<folder>/<table>.parquet`` (a file or
a directory of part files).  Reads use the fixed schemas of
:mod:`tallyhouse.schemas`, so no footer inference runs on the driver and
columns that a query does not use are pruned at the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import FACT_COLUMNS, TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its fixed schema.

    A partitioned fact (``sale_month=...`` folders) keeps its partition
    column so date filters can prune whole months.
    """
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    cols = [f.name for f in schema.fields]
    if "sale_month" in df.columns:
        cols.append("sale_month")
    return df.select(*cols)


def scan_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with its twelve columns, unchanged: nothing filtered or repaired."""
    return read_table(spark, folder, "fact_sales_line").select(*FACT_COLUMNS)


@dataclass(frozen=True)
class LineKeys:
    """Where to look up loaded lines by their workbook, and the largest line id so far."""

    table: DataFrame                       # source_file, source_row_number, line_id, bucket
    bucket: Callable[[Column], Column]     # partition of a workbook name
    last_id: int

    def of_files(self, batch: DataFrame) -> DataFrame:
        """The keys in the partitions of the batch's workbook names, the only ones that are read."""
        buckets = [r[0] for r in batch.select(self.bucket(F.col("source_file"))).distinct().collect()]
        return self.table.where(F.col("bucket").isin(buckets)).drop("bucket")


@dataclass(frozen=True)
class Warehouse:
    """The four warehouse tables as DataFrames, and the keys of the fact if they are stored."""

    fact: DataFrame
    dim_product: DataFrame
    dim_seller: DataFrame
    dim_shipping_company: DataFrame
    keys: LineKeys | None = None

    def dim(self, dimension: str) -> DataFrame:
        return {
            "product": self.dim_product,
            "seller": self.dim_seller,
            "shipping_company": self.dim_shipping_company,
        }[dimension]


def scan_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Read the fact and the three dimensions stored under ``folder``."""
    return Warehouse(
        fact=read_table(spark, folder, "fact_sales_line"),
        dim_product=read_table(spark, folder, "dim_product"),
        dim_seller=read_table(spark, folder, "dim_seller"),
        dim_shipping_company=read_table(spark, folder, "dim_shipping_company"),
    )
