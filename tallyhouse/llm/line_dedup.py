"""Lines that many documents share, such as menus, notices and licence text.

Every line of every text is hashed; the documents of each hash are counted; and
the lines over the threshold go from all documents but one.  All of it consists
of native expressions, partial aggregates and equi-joins, so a line held by a
third of all documents is counted by every task on its own before anything is
shuffled, and the text itself is shuffled once, when the lines left are put
together again.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.store import materialize

MIN_CHARS = 40
MIN_DOCS = 5
BLANKS = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case; other letters keep their case."""
    key = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(key) == F.char_length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, ascii_uppercase, ascii_lowercase))


def shared_lines(lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Hashes found in at least ``min_docs`` documents, each with the largest id that holds it.

    ``lines`` has ``doc_id`` and ``line``, the hash of a line.
    """
    return (lines.groupBy("line").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
            .where(F.col("docs") >= min_docs).select("line", "keeper"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Every document without the lines that it shares with many others.

    Lines are compared without blanks at their ends and without regard to the
    case of A-Z.  One of at least ``min_chars`` characters that occurs in at
    least ``min_docs`` documents stays only in the document with the largest id.
    Returns one row per input row: ``doc_id, n_lines, n_dropped`` and ``kept``,
    the lines left in their order.  Null and empty texts are one empty line.
    Rows of one id count as one document; repeated rows come back repeated.
    Rows without an id count for nothing and lose nothing.  Other columns are
    ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).withColumn(
        "version", F.xxhash64("text"))
    trimmed = F.btrim("line", F.lit(BLANKS))
    lines = materialize(
        texts.where("doc_id is not null")
        .select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .where(F.char_length(trimmed) >= min_chars)
        .select("doc_id", "version", "place", F.xxhash64(line_key(F.col("line"))).alias("line")), "lines")
    # Written first, the few shared lines have a known size, and Spark can split the tasks of very common ones.
    shared = materialize(shared_lines(lines, min_docs), "shared-lines")
    dropped = (lines.join(shared, "line").where("doc_id < keeper")
               .groupBy("doc_id", "version").agg(F.collect_set("place").alias("dropped")))
    # The inner function gets the split text as a value; named twice, it would be split for every line.
    left = F.transform(F.array(F.split("text", "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")),
        lambda place: F.get(lines, place)), "\n"))[0]
    return texts.join(dropped, ["doc_id", "version"], "left").select(
        "doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left).alias("kept"))
