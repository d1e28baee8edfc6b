"""Readers for landed tables, warehouse tables and spreadsheet workbooks."""

from tallyhouse.sources.tables import Warehouse, read_table, scan_fact_table, scan_warehouse

__all__ = ["Warehouse", "read_table", "scan_fact_table", "scan_warehouse"]
