"""Explicit schemas and the fixed vocabularies shared across the library."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
SUM_MONEY = T.DecimalType(22, 2)

# Header names a workbook's first sheet must carry, exactly, in reporting order.
REQUIRED_HEADERS = [
    "Time",
    "Product",
    "Seller",
    "Unit Price",
    "Units",
    "Total Price",
    "Shipping Company",
]

# Cell texts read as missing values (the usual spreadsheet-reader list,
# the empty string included).
MISSING_VALUE_WORDS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Characters Python's str.strip() removes: the Unicode white-space set.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN_CARRIER = "UNKNOWN"

SHEET_ROWS = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row_number", T.IntegerType()),
    T.StructField("file_modified_at", T.TimestampType()),
    T.StructField("time_raw", T.StringType()),
    T.StructField("product_raw", T.StringType()),
    T.StructField("seller_raw", T.StringType()),
    T.StructField("unit_price_raw", T.StringType()),
    T.StructField("units_raw", T.StringType()),
    T.StructField("total_raw", T.StringType()),
    T.StructField("shipping_raw", T.StringType()),
])

SHEET_FILES = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_names", T.ArrayType(T.StringType())),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("byte_size", T.LongType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

DIM_SELLER = T.StructType([
    T.StructField("seller_id", T.LongType()),
    T.StructField("seller_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

DIM_SHIPPING = T.StructType([
    T.StructField("shipping_company_id", T.LongType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

FACT = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("sale_time", T.TimestampType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("shipping_company_id", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("units", MONEY),
    T.StructField("line_total", MONEY),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row_number", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

FACT_COLUMNS = [f.name for f in FACT.fields]

REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("tol", T.StringType()),
    T.StructField("row_limit", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SHEET_MANIFEST = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("data_rows", T.LongType()),
])

LOAD_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("skipped", T.LongType()),
])

# One dimension of the star: table name, id column, name column, schema.
DIMENSIONS = {
    "product": ("dim_product", "product_id", "product_code", DIM_PRODUCT),
    "seller": ("dim_seller", "seller_id", "seller_name", DIM_SELLER),
    "shipping_company": (
        "dim_shipping_company", "shipping_company_id", "company_name", DIM_SHIPPING,
    ),
}

TABLE_SCHEMAS = {
    "sheet_rows": SHEET_ROWS,
    "sheet_files": SHEET_FILES,
    "dim_product": DIM_PRODUCT,
    "dim_seller": DIM_SELLER,
    "dim_shipping_company": DIM_SHIPPING,
    "fact_sales_line": FACT,
    "report_requests": REPORT_REQUESTS,
    "sheet_manifest": SHEET_MANIFEST,
    "load_log": LOAD_LOG,
}

WAREHOUSE_TABLES = ["fact_sales_line", "dim_product", "dim_seller", "dim_shipping_company"]
