"""Staging of landed sheet cells: parse, clean, round and classify each row.

Landed rows are text cells with lineage (path, base name, sheet row and the
workbook's modification time).  Rows that are equal in path, row number and
modification time are copies and collapse to one.  Every expression here is
native Spark, so staging is a narrow, codegen-friendly pass followed by one
de-duplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import utc_date
from tallyhouse.functions.cells import (
    clean_name,
    is_missing_cell,
    is_numeric_cell,
    parse_time_cell,
    quantize_cell,
    strip_ws,
)
from tallyhouse.schemas import REQUIRED_HEADERS

ROW_KEY = ["source_path", "source_row_number", "file_modified_at"]
MEASURES = [("unit_price", "unit_price_raw"), ("units", "units_raw"), ("line_total", "total_raw")]
RAW_CELLS = ["time_raw", "product_raw", "seller_raw", "unit_price_raw", "units_raw", "total_raw",
             "shipping_raw"]
UNPARSABLE_SAMPLE = 20

ISSUE_ORDER = ["bad_time", "incomplete", "bad_number", "constraint"]


def distinct_rows(sheet_rows: DataFrame) -> DataFrame:
    """Landed rows with identical repeats collapsed (one per path, row and file time).

    Rows equal in path, row number and file time are whole copies.  Copies are
    few, so rows are dealt by their place before they collapse, and collapse in
    sorted order: no task holds all it reads in a hash table.  Rows may be staged
    already, and then take less room on their way than the cells they landed as.
    """
    return sheet_rows.repartition("source_path", "source_row_number").dropDuplicates(ROW_KEY)


def parse_sale_time(sheet_rows: DataFrame) -> DataFrame:
    """source_path, source_row_number, time_raw and the parsed UTC sale_time (repeats kept)."""
    return sheet_rows.select("source_path", "source_row_number", "time_raw",
                             parse_time_cell("time_raw").alias("sale_time"))


def normalize_text(sheet_rows: DataFrame) -> DataFrame:
    """Cleaned product, seller and carrier names per row (repeats kept)."""
    return sheet_rows.select(
        "source_path", "source_row_number",
        clean_name("product_raw").alias("product_code"),
        clean_name("seller_raw").alias("seller_name"),
        clean_name("shipping_raw").alias("company_name"),
    )


def _fits(c: Column) -> Column:
    return c.isNotNull()


def quantize_measures(sheet_rows: DataFrame) -> DataFrame:
    """Rows whose three measure cells are numeric and fit ``decimal(12,2)``, rounded to cents."""
    cols = {name: quantize_cell(raw) for name, raw in MEASURES}
    ok = F.lit(True)
    for c in cols.values():
        ok = ok & _fits(c)
    return sheet_rows.select(
        "source_path", "source_row_number", *[c.alias(n) for n, c in cols.items()]
    ).where(F.col("unit_price").isNotNull() & F.col("units").isNotNull()
            & F.col("line_total").isNotNull())


def missing_fields_col() -> Column:
    """Array of the missing required fields among product, seller and the three measures."""
    return F.array_compact(F.array(
        F.when(clean_name("product_raw").isNull(), F.lit("product")),
        F.when(clean_name("seller_raw").isNull(), F.lit("seller")),
        F.when(is_missing_cell("unit_price_raw"), F.lit("unit_price")),
        F.when(is_missing_cell("units_raw"), F.lit("units")),
        F.when(is_missing_cell("total_raw"), F.lit("total")),
    ))


def stage_rows(sheet_rows: DataFrame, *kept: str) -> DataFrame:
    """Typed staging columns and the first issue of each row (no de-duplication).

    The columns named by ``kept`` are passed on as they landed.
    """
    complete = F.lit(True)
    for _, raw in MEASURES:
        complete = complete & ~is_missing_cell(raw)
    numeric = F.lit(True)
    for _, raw in MEASURES:
        numeric = numeric & is_numeric_cell(raw)
    staged = sheet_rows.select(
        "source_path", "source_file", "source_row_number", "file_modified_at",
        parse_time_cell("time_raw").alias("sale_time"),
        clean_name("product_raw").alias("product_code"),
        clean_name("seller_raw").alias("seller_name"),
        clean_name("shipping_raw").alias("company_name"),
        *[quantize_cell(raw).alias(name) for name, raw in MEASURES],
        complete.alias("_complete"),
        numeric.alias("_numeric"),
        *kept,
    )
    in_rules = (
        F.col("unit_price").isNotNull() & F.col("units").isNotNull()
        & F.col("line_total").isNotNull()
        & (F.col("unit_price") >= 0) & (F.col("line_total") >= 0) & (F.col("units") > 0)
    )
    issue = (
        F.when(F.col("sale_time").isNull(), F.lit("bad_time"))
        .when(F.col("product_code").isNull() | F.col("seller_name").isNull()
              | ~F.col("_complete"), F.lit("incomplete"))
        .when(~F.col("_numeric"), F.lit("bad_number"))
        .when(~in_rules, F.lit("constraint"))
    )
    return staged.withColumn("issue", issue).drop("_complete", "_numeric")


def stage_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """One typed staging row per distinct landed row, with the first issue found.

    Issues, in order: ``bad_time`` (time missing or unparsable),
    ``incomplete`` (product, seller or a measure cell missing), ``bad_number``
    (a present measure that is not numeric), ``constraint`` (price or total
    below 0, units not above 0, or too large); null when the row is good.
    """
    return distinct_rows(stage_rows(sheet_rows))


def good_staged_rows(sheet_rows: DataFrame) -> DataFrame:
    """Staged rows without any issue."""
    return stage_sheet_rows(sheet_rows).where(F.col("issue").isNull())


def drop_incomplete(sheet_rows: DataFrame) -> DataFrame:
    """Distinct rows a load drops silently, with the missing fields in a fixed order."""
    return (
        distinct_rows(sheet_rows)
        .select("source_path", "source_row_number", missing_fields_col().alias("missing"))
        .where(F.size("missing") > 0)
    )


def price_warnings(sheet_rows: DataFrame, tol: float = 0.05) -> DataFrame:
    """Rows whose unrounded price x units differs from the total by more than ``tol``.

    The comparison is IEEE double arithmetic on the cells as read, like the
    loader's warning; such rows still load.
    """
    rows = distinct_rows(sheet_rows)
    eligible = parse_time_cell("time_raw").isNotNull() & (F.size(missing_fields_col()) == 0)
    for _, raw in MEASURES:
        eligible = eligible & is_numeric_cell(raw)
    price = strip_ws("unit_price_raw").try_cast("double")
    units = strip_ws("units_raw").try_cast("double")
    total = strip_ws("total_raw").try_cast("double")
    return (
        rows.where(eligible)
        .select("source_path", "source_row_number", (price * units).alias("computed"),
                total.alias("recorded"))
        .where(F.abs(F.col("computed") - F.col("recorded")) > F.lit(float(tol)))
    )


def unparsable_times(sheet_rows: DataFrame, limit: int = UNPARSABLE_SAMPLE) -> DataFrame:
    """Per workbook, the first ``limit`` rows whose time is missing or unparsable.

    The row-number window is limited per workbook before the shuffle (Spark's
    window group limit), and the per-workbook total is a separate partial
    aggregate, so no workbook's rows are gathered in one task.
    """
    bad = (
        distinct_rows(sheet_rows)
        .where(parse_time_cell("time_raw").isNull())
        .select("source_path", "source_row_number", "time_raw", "product_raw", "seller_raw")
    )
    w = Window.partitionBy("source_path").orderBy("source_row_number")
    first = bad.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).drop("_rn")
    totals = bad.groupBy("source_path").agg(F.count(F.lit(1)).alias("bad_in_file"))
    return first.join(totals, "source_path")


def header_check(sheet_files: DataFrame) -> DataFrame:
    """Per workbook: the required header names it lacks, in the required order."""
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    missing = F.filter(required, lambda h: ~F.coalesce(F.array_contains("headers", h),
                                                       F.lit(False)))
    return sheet_files.select("source_path", "source_file", missing.alias("missing"),
                              F.col("headers").alias("found"))


def check_sheet_headers(sheet_files: DataFrame) -> DataFrame:
    """Workbooks whose header row lacks a required name: path, name, missing and found."""
    return header_check(sheet_files).where(F.size("missing") > 0)


def file_month_col(source_file: str = "source_file") -> Column:
    """First day of the month in a ``sales_yyyy-MM_...`` base name, else null."""
    ym = F.regexp_extract(F.col(source_file), r"^sales_([0-9]{4}-[0-9]{2})_", 1)
    return F.when(ym != "", F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd"))


def late_arriving_lines(sheet_rows: DataFrame) -> DataFrame:
    """Good staged rows sold before the month their workbook's name reports."""
    staged = good_staged_rows(sheet_rows).select(
        "source_path", "source_row_number", utc_date("sale_time").alias("sale_date"),
        file_month_col().alias("file_month"), utc_date("file_modified_at").alias("_landed"))
    return staged.where(F.col("file_month").isNotNull() & (F.col("sale_date") < F.col("file_month"))).select(
        "source_path", "source_row_number", "sale_date", "file_month",
        F.datediff("file_month", "sale_date").alias("days_early"),
        F.datediff("_landed", "sale_date").alias("days_to_land"),
    )


def source_path_collisions(sheet_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Base names landed under several folders, with rows whose cells disagree across them.

    Per (base name, row number) the distinct (path, cells) pairs are reduced to
    a path count and the smallest and largest cell tuple: the row conflicts
    when it is under two or more paths and the two tuples differ.
    """
    paths = (
        sheet_files.select("source_path", "source_file")
        .unionByName(sheet_rows.select("source_path", "source_file"))
        .distinct()
    )
    colliding = (
        paths.groupBy("source_file")
        .agg(F.array_sort(F.collect_set("source_path")).alias("paths"))
        .where(F.size("paths") > 1)
    )
    cells = F.struct(*[F.col(c) for c in RAW_CELLS]).alias("_cells")
    per_row = (
        sheet_rows.join(colliding.select("source_file"), "source_file", "left_semi")
        .select("source_file", "source_row_number", "source_path", cells)
        .distinct()
        .groupBy("source_file", "source_row_number")
        .agg(F.count_distinct("source_path").alias("_paths"),
             F.min("_cells").alias("_lo"), F.max("_cells").alias("_hi"))
    )
    conflicts = (
        per_row.where((F.col("_paths") >= 2) & ~F.col("_lo").eqNullSafe(F.col("_hi")))
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("conflicting_rows"))
    )
    return (
        colliding.join(conflicts, "source_file", "left")
        .select("source_file", "paths",
                F.coalesce("conflicting_rows", F.lit(0)).cast("bigint").alias("conflicting_rows"))
    )


# Expected-result SQL (DuckDB dialect) for the test-suite, stating the staging rules
# independently of the Spark expressions above.

def _sql_strip(x: str) -> str:
    from tallyhouse.schemas import WHITESPACE_CHARS
    chars = " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)
    return f"trim({x}, {chars})"


def _sql_missing(x: str) -> str:
    from tallyhouse.schemas import MISSING_VALUE_WORDS
    words = ", ".join("'" + w.replace("'", "''") + "'" for w in MISSING_VALUE_WORDS)
    return f"({x} IS NULL OR {x} IN ({words}))"


def _sql_clean(x: str) -> str:
    return (f"CASE WHEN {_sql_missing(x)} OR {_sql_strip(x)} = '' THEN NULL "
            f"ELSE {_sql_strip(x)} END")


def _sql_numeric(x: str) -> str:
    from tallyhouse.functions.cells import NUMERIC_PATTERN
    pattern = NUMERIC_PATTERN.replace("$", "$$")
    return f"coalesce(regexp_full_match({_sql_strip(x)}, '{pattern}'), false)"


def _sql_quantize(x: str) -> str:
    return (f"CASE WHEN {_sql_numeric(x)} THEN TRY_CAST(printf('%.2f', "
            f"TRY_CAST({_sql_strip(x)} AS DOUBLE)) AS DECIMAL(12,2)) END")


def _sql_time(x: str) -> str:
    from tallyhouse.functions.cells import TIME_PATTERN
    TIME_PATTERN = TIME_PATTERN.replace("$", "$$")
    s = _sql_strip(x)

    def part(i):
        return f"regexp_extract({s}, '{TIME_PATTERN}', {i})"

    norm = (f"{part(1)} || 'T' || CASE WHEN {part(2)} = '' THEN '00:00:00' ELSE {part(2)} END"
            f" || '.' || rpad({part(3)}, 6, '0') || CASE WHEN {part(4)} IN ('', 'Z') "
            f"THEN '+00:00' ELSE {part(4)} END")
    return (f"CASE WHEN coalesce(regexp_full_match({s}, '{TIME_PATTERN}'), false) "
            f"THEN try_strptime({norm}, '%Y-%m-%dT%H:%M:%S.%f%z') END")


STAGED_ROWS_CTE = f"""
distinct_rows AS (
  SELECT DISTINCT ON (source_path, source_row_number, file_modified_at) * FROM sheet_rows),
typed AS (
  SELECT source_path, source_file, source_row_number, file_modified_at,
    {_sql_time('time_raw')} AS sale_time,
    {_sql_clean('product_raw')} AS product_code,
    {_sql_clean('seller_raw')} AS seller_name,
    {_sql_clean('shipping_raw')} AS company_name,
    {_sql_quantize('unit_price_raw')} AS unit_price,
    {_sql_quantize('units_raw')} AS units,
    {_sql_quantize('total_raw')} AS line_total,
    NOT ({_sql_missing('unit_price_raw')} OR {_sql_missing('units_raw')}
         OR {_sql_missing('total_raw')}) AS complete_,
    ({_sql_numeric('unit_price_raw')} AND {_sql_numeric('units_raw')}
     AND {_sql_numeric('total_raw')}) AS numeric_
  FROM distinct_rows),
staged AS (
  SELECT source_path, source_file, source_row_number, file_modified_at, sale_time,
    product_code, seller_name, company_name, unit_price, units, line_total,
    CASE WHEN sale_time IS NULL THEN 'bad_time'
         WHEN product_code IS NULL OR seller_name IS NULL OR NOT complete_ THEN 'incomplete'
         WHEN NOT numeric_ THEN 'bad_number'
         WHEN unit_price IS NULL OR units IS NULL OR line_total IS NULL OR unit_price < 0
              OR line_total < 0 OR units <= 0 THEN 'constraint' END AS issue
  FROM typed)"""

STAGE_SHEET_ROWS_SQL = f"WITH {STAGED_ROWS_CTE} SELECT * FROM staged"

PARSE_SALE_TIME_SQL = f"""
SELECT source_path, source_row_number, time_raw, {_sql_time('time_raw')} AS sale_time
FROM sheet_rows
"""

NORMALIZE_TEXT_SQL = f"""
SELECT source_path, source_row_number, {_sql_clean('product_raw')} AS product_code,
  {_sql_clean('seller_raw')} AS seller_name, {_sql_clean('shipping_raw')} AS company_name
FROM sheet_rows
"""

QUANTIZE_MEASURES_SQL = f"""
SELECT * FROM (
  SELECT source_path, source_row_number, {_sql_quantize('unit_price_raw')} AS unit_price,
    {_sql_quantize('units_raw')} AS units, {_sql_quantize('total_raw')} AS line_total
  FROM sheet_rows)
WHERE unit_price IS NOT NULL AND units IS NOT NULL AND line_total IS NOT NULL
"""

_SQL_MISSING_LIST = f"""list_filter([
    CASE WHEN {_sql_clean('product_raw')} IS NULL THEN 'product' END,
    CASE WHEN {_sql_clean('seller_raw')} IS NULL THEN 'seller' END,
    CASE WHEN {_sql_missing('unit_price_raw')} THEN 'unit_price' END,
    CASE WHEN {_sql_missing('units_raw')} THEN 'units' END,
    CASE WHEN {_sql_missing('total_raw')} THEN 'total' END], lambda x: x IS NOT NULL)"""

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM (
  SELECT source_path, source_row_number, {_SQL_MISSING_LIST} AS missing
  FROM (SELECT DISTINCT ON (source_path, source_row_number, file_modified_at) *
        FROM sheet_rows))
WHERE len(missing) > 0
"""

PRICE_WARNINGS_SQL = f"""
SELECT source_path, source_row_number, computed, recorded FROM (
  SELECT source_path, source_row_number,
    TRY_CAST({_sql_strip('unit_price_raw')} AS DOUBLE)
      * TRY_CAST({_sql_strip('units_raw')} AS DOUBLE) AS computed,
    TRY_CAST({_sql_strip('total_raw')} AS DOUBLE) AS recorded
  FROM (SELECT DISTINCT ON (source_path, source_row_number, file_modified_at) *
        FROM sheet_rows)
  WHERE {_sql_time('time_raw')} IS NOT NULL AND len({_SQL_MISSING_LIST}) = 0
    AND {_sql_numeric('unit_price_raw')} AND {_sql_numeric('units_raw')}
    AND {_sql_numeric('total_raw')})
WHERE abs(computed - recorded) > $price_tol
"""

UNPARSABLE_TIMES_SQL = f"""
SELECT source_path, source_row_number, time_raw, product_raw, seller_raw, bad_in_file FROM (
  SELECT *, row_number() OVER (PARTITION BY source_path ORDER BY source_row_number) AS rn,
         COUNT(*) OVER (PARTITION BY source_path) AS bad_in_file
  FROM (SELECT DISTINCT ON (source_path, source_row_number, file_modified_at) *
        FROM sheet_rows)
  WHERE {_sql_time('time_raw')} IS NULL)
WHERE rn <= 20
"""

CHECK_SHEET_HEADERS_SQL = """
SELECT source_path, source_file, missing, headers AS found FROM (
  SELECT *, list_filter(['Time', 'Product', 'Seller', 'Unit Price', 'Units', 'Total Price',
                         'Shipping Company'], lambda h: NOT list_contains(headers, h)) AS missing
  FROM sheet_files)
WHERE len(missing) > 0
"""

LATE_ARRIVING_LINES_SQL = f"""
WITH {STAGED_ROWS_CTE},
m AS (
  SELECT source_path, source_row_number, CAST(timezone('UTC', sale_time) AS DATE) AS sale_date,
    CASE WHEN regexp_matches(source_file, '^sales_[0-9]{{4}}-[0-9]{{2}}_')
         THEN TRY_CAST(substr(source_file, 7, 7) || '-01' AS DATE) END AS file_month,
    CAST(timezone('UTC', file_modified_at) AS DATE) AS landed
  FROM staged WHERE issue IS NULL)
SELECT source_path, source_row_number, sale_date, file_month,
  CAST(file_month - sale_date AS INTEGER) AS days_early,
  CAST(landed - sale_date AS INTEGER) AS days_to_land
FROM m WHERE file_month IS NOT NULL AND sale_date < file_month
"""

SOURCE_PATH_COLLISIONS_SQL = """
WITH paths AS (
  SELECT DISTINCT source_path, source_file FROM (
    SELECT source_path, source_file FROM sheet_files
    UNION ALL SELECT source_path, source_file FROM sheet_rows)),
coll AS (
  SELECT source_file, list_sort(list(source_path)) AS paths FROM paths
  GROUP BY source_file HAVING COUNT(*) > 1),
r AS (
  SELECT DISTINCT source_file, source_row_number, source_path, time_raw, product_raw,
    seller_raw, unit_price_raw, units_raw, total_raw, shipping_raw
  FROM sheet_rows WHERE source_file IN (SELECT source_file FROM coll)),
per_row AS (
  SELECT source_file, source_row_number FROM r GROUP BY ALL
  HAVING COUNT(DISTINCT source_path) >= 2
     AND COUNT(DISTINCT (time_raw, product_raw, seller_raw, unit_price_raw, units_raw,
                         total_raw, shipping_raw)) > 1)
SELECT c.source_file, c.paths,
  (SELECT COUNT(*) FROM per_row p WHERE p.source_file = c.source_file) AS conflicting_rows
FROM coll c
"""


def late_landing_workbooks(sheet_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Workbooks that landed after the month their base name reports had ended.

    One row per workbook whose ``sales_yyyy-MM_`` month is known and whose
    modification day (UTC) falls after that month's last day: source_path,
    file_month, landed_date, days_late (days after the month's end) and
    months_late (whole calendar months between the two months).
    """
    books = (
        sheet_files.select("source_path", "source_file", "modified_at")
        .unionByName(sheet_rows.select("source_path", "source_file",
                                       F.col("file_modified_at").alias("modified_at")))
        .groupBy("source_path").agg(F.first("source_file").alias("source_file"),
                                    F.max("modified_at").alias("modified_at"))
    )
    dated = books.select(
        "source_path", file_month_col().alias("file_month"),
        utc_date("modified_at").alias("landed_date"))
    month_end = F.last_day("file_month")
    return dated.where(F.col("file_month").isNotNull() & (F.col("landed_date") > month_end)).select(
        "source_path", "file_month", "landed_date",
        F.datediff("landed_date", month_end).alias("days_late"),
        (F.months_between(F.trunc("landed_date", "month"), "file_month")).cast("int")
        .alias("months_late"),
    )


LATE_LANDING_WORKBOOKS_SQL = """
WITH books AS (
  SELECT source_path, any_value(source_file) AS source_file, max(modified_at) AS modified_at
  FROM (SELECT source_path, source_file, modified_at FROM sheet_files
        UNION ALL SELECT source_path, source_file, file_modified_at FROM sheet_rows)
  GROUP BY source_path),
d AS (
  SELECT source_path,
    CASE WHEN regexp_matches(source_file, '^sales_[0-9]{4}-[0-9]{2}_')
         THEN TRY_CAST(substr(source_file, 7, 7) || '-01' AS DATE) END AS file_month,
    CAST(timezone('UTC', modified_at) AS DATE) AS landed_date
  FROM books)
SELECT source_path, file_month, landed_date,
  CAST(landed_date - last_day(file_month) AS INTEGER) AS days_late,
  CAST(datediff('month', file_month, CAST(date_trunc('month', landed_date) AS DATE)) AS INTEGER)
    AS months_late
FROM d WHERE file_month IS NOT NULL AND landed_date > last_day(file_month)
"""
