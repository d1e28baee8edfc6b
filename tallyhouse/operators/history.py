"""What happened to landed workbooks, load runs and answered report calls since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import utc_date
from tallyhouse.operators.requests import VALIDATE_REPORT_REQUESTS_SQL, validate_report_requests
from tallyhouse.schemas import SUM_MONEY


def check_row_counts(manifest: DataFrame, sheet_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Rows each workbook held when sent beside those that landed, and what that means.

    One row per path that the senders' manifest or the landing folder knows.
    Rows captured twice count once.  ``status`` tells workbooks that never
    landed (``not_landed``) or have no stated count (``unstated``) from
    ``rows_lost``, ``rows_added``, ``empty`` and ``complete`` ones.
    """
    landed = sheet_rows.groupBy("source_path").agg(
        F.count_distinct("source_row_number").alias("landed_rows"))
    none = F.lit(None).cast("bigint")
    known = (
        manifest.select("source_path", F.col("data_rows").alias("stated_rows"),
                        none.alias("landed_rows"))
        .unionByName(sheet_files.select("source_path", none.alias("stated_rows"),
                                        F.lit(0).cast("bigint").alias("landed_rows")))
        .unionByName(landed.select("source_path", none.alias("stated_rows"), "landed_rows"))
        .groupBy("source_path")
        .agg(F.max("stated_rows").alias("stated_rows"), F.max("landed_rows").alias("_landed"))
    )
    stated, rows = F.col("stated_rows"), F.col("_landed")
    return known.select(
        "source_path", "stated_rows", F.coalesce(rows, F.lit(0)).alias("landed_rows"),
        F.when(rows.isNull(), "not_landed").when(stated.isNull(), "unstated")
        .when(rows < stated, "rows_lost").when(rows > stated, "rows_added")
        .when(rows == 0, "empty").otherwise("complete").alias("status"))


def _rows_until(fact: DataFrame, times: DataFrame) -> DataFrame:
    """``at, rows``: fact lines ingested at or before each time.

    A load stamps its lines with one time, so lines are first reduced to one
    row per time.  Running counts are kept per day and added to the total of
    the days before, of which there is one row each.
    """
    marks = (
        fact.groupBy(F.col("ingested_at").alias("at")).agg(F.count(F.lit(1)).alias("n"))
        .unionByName(times.select("at", F.lit(0).cast("bigint").alias("n")))
        .groupBy("at").agg(F.sum("n").alias("n")).withColumn("day", utc_date("at"))
    )
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = marks.groupBy("day").agg(F.sum("n").alias("n")).select(
        "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return marks.join(days, "day").select(
        "at", (F.col("before") + F.sum("n").over(Window.partitionBy("day").orderBy("at")))
        .alias("rows"))


def load_history(load_log: DataFrame, fact: DataFrame) -> DataFrame:
    """Per load run: its times, workbooks loaded and rejected, lines, and the fact's size after it.

    Log entries written twice under two ids count once.  A run without a
    ``run_finished`` entry was cut off.
    """
    entries = load_log.drop("log_id").distinct()
    event = F.col("event")
    loaded = event == "workbook_loaded"
    runs = entries.groupBy("run_id").agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"),
        F.bool_or(event == "run_finished").alias("finished"),
        F.count_if(loaded).alias("workbooks_loaded"),
        F.count_if(event == "workbook_rejected").alias("workbooks_rejected"),
        *(F.coalesce(F.sum(F.when(loaded, F.col(c))), F.lit(0)).alias(c)
          for c in ("inserted", "skipped")))
    sizes = _rows_until(fact, runs.select(F.col("ended_at").alias("at")))
    return runs.join(sizes, runs["ended_at"] == sizes["at"]).select(
        *runs.columns, F.col("rows").alias("fact_rows_after"))


def outdated_report_answers(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """Valid report calls whose period gained lines after they were answered.

    ``revenue_then`` covers the lines ingested by the time of the call,
    ``revenue_now`` all lines, and ``later_lines`` counts the difference.

    A period is the days up to its end less the days before its start, and any
    number of days from the first sale on is a sum of powers of two.  So lines
    are added up in blocks of 1, 2, 4, ... days, ordered by ingestion time, and
    a call looks up a few blocks instead of every line of its period.
    """
    first, last = fact.agg(F.min("sale_date"), F.max("sale_date")).first()
    days = (last - first).days + 1 if first else 0
    levels = F.array(*(F.lit(k) for k in range(max(days, 1).bit_length())))
    start = F.lit(first).cast("date")

    sold = (
        fact.groupBy("sale_date", F.col("ingested_at").alias("at"))
        .agg(F.sum("line_total").alias("revenue"), F.count(F.lit(1)).alias("n"))
        .select("*", F.datediff("sale_date", start).alias("day"), F.explode(levels).alias("level"))
        .withColumn("block", F.expr("shiftright(day, level)"))
        .where("block % 2 = 0")
        .groupBy("level", "block", "at")
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("n").alias("n"))
    )
    calls = (
        validate_report_requests(requests).where("valid and start_date <= end_date")
        .join(requests.select("request_id", F.col("requested_at").alias("at")), "request_id")
        .select(F.struct("request_id", "endpoint", "start_date", "end_date").alias("call"), "at",
                F.explode(F.array(
                    F.struct(F.lit(1).alias("sign"), F.datediff("end_date", start).alias("upto")),
                    F.struct(F.lit(-1).alias("sign"),
                             (F.datediff("start_date", start) - 1).alias("upto")))).alias("edge"))
        .select("call", "at", "edge.sign",
                F.greatest(F.lit(0), F.least(F.lit(days), F.col("edge.upto") + 1)).alias("length"),
                F.explode(levels).alias("level"))
        .withColumn("block", F.expr("shiftright(length, level) - 1"))
        .where("block >= 0 and block % 2 = 0")
    )
    marks = sold.unionByName(calls, allowMissingColumns=True)
    block = Window.partitionBy("level", "block")
    # Lines ingested at the very time of a call count as known to it.
    known = block.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def signed(c: str):
        return F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c)))

    def total(c: str, over):
        return F.coalesce(F.sum(c).over(over), F.lit(0))

    return (
        marks.select("call", "sign", total("revenue", known).alias("then"),
                     total("revenue", block).alias("now"),
                     (total("n", block) - total("n", known)).alias("later"))
        .where("call is not null")
        .groupBy("call")
        .agg(signed("then").cast(SUM_MONEY).alias("revenue_then"),
             signed("now").cast(SUM_MONEY).alias("revenue_now"),
             signed("later").alias("later_lines"))
        .where("later_lines > 0")
        .select("call.*", "revenue_then", "revenue_now", "later_lines")
    )


# Expected-result SQL (DuckDB dialect) for the test-suite.

CHECK_ROW_COUNTS_SQL = """
WITH landed AS (
  SELECT source_path, MAX(n) AS n FROM (
    SELECT source_path, 0 AS n FROM sheet_files
    UNION ALL
    SELECT source_path, COUNT(DISTINCT source_row_number) FROM sheet_rows GROUP BY source_path)
  GROUP BY source_path),
stated AS (SELECT source_path, MAX(data_rows) AS n FROM sheet_manifest GROUP BY source_path)
SELECT coalesce(s.source_path, l.source_path) AS source_path, s.n AS stated_rows,
  coalesce(l.n, 0) AS landed_rows,
  CASE WHEN l.source_path IS NULL THEN 'not_landed' WHEN s.n IS NULL THEN 'unstated'
       WHEN l.n < s.n THEN 'rows_lost' WHEN l.n > s.n THEN 'rows_added'
       WHEN l.n = 0 THEN 'empty' ELSE 'complete' END AS status
FROM stated s FULL JOIN landed l ON s.source_path = l.source_path
"""

LOAD_HISTORY_SQL = """
WITH entries AS (SELECT DISTINCT * EXCLUDE (log_id) FROM load_log),
runs AS (
  SELECT run_id, MIN(logged_at) AS started_at, MAX(logged_at) AS ended_at,
    bool_or(event = 'run_finished') AS finished,
    COUNT(*) FILTER (WHERE event = 'workbook_loaded') AS workbooks_loaded,
    COUNT(*) FILTER (WHERE event = 'workbook_rejected') AS workbooks_rejected,
    CAST(coalesce(SUM(inserted) FILTER (WHERE event = 'workbook_loaded'), 0) AS BIGINT) AS inserted,
    CAST(coalesce(SUM(skipped) FILTER (WHERE event = 'workbook_loaded'), 0) AS BIGINT) AS skipped
  FROM entries GROUP BY run_id)
SELECT *, (SELECT COUNT(*) FROM fact_sales_line f WHERE f.ingested_at <= ended_at) AS fact_rows_after
FROM runs
"""

OUTDATED_REPORT_ANSWERS_SQL = f"""
WITH v AS ({VALIDATE_REPORT_REQUESTS_SQL})
SELECT v.request_id, v.endpoint, v.start_date, v.end_date,
  CAST(coalesce(SUM(f.line_total) FILTER (WHERE f.ingested_at <= r.requested_at), 0)
       AS DECIMAL(22,2)) AS revenue_then,
  CAST(SUM(f.line_total) AS DECIMAL(22,2)) AS revenue_now,
  COUNT(*) FILTER (WHERE f.ingested_at > r.requested_at) AS later_lines
FROM v JOIN report_requests r ON v.request_id = r.request_id
JOIN fact_sales_line f ON f.sale_date BETWEEN v.start_date AND v.end_date
WHERE v.valid
GROUP BY ALL HAVING COUNT(*) FILTER (WHERE f.ingested_at > r.requested_at) > 0
"""
