"""Spark-native sales-line warehouse: landing, cleaning, loading and reporting.

Sales lines arrive as spreadsheet workbooks.  The library stages their cells,
loads them idempotently into a star schema (three dimensions and one fact) and
computes period reports, rollups and data-quality checks, all as DataFrame
jobs that Spark plans, partitions and shuffles.
"""

__version__ = "0.1.0"
