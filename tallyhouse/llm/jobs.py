"""Ready-to-run text jobs over a folder of tables, each a function of (spark, folder).

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``pages`` (page_id, url), ``embeddings`` (vec_id, embedding)
and ``benchmark`` (item_id, text) as Parquet tables.
"""

from __future__ import annotations

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    chat_digest, chat_format, fill_in_middle, line_dedup, mixing, packing, quality_model, quality_rules,
    secret_scan, simhash, substring_dedup, text_search, url_filter, vector_search,
)
from tallyhouse.sources.tables import table_path

URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)
MIX_SHARE = 1.5
MIX_WEIGHTS = (3, 1, 2)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def word_tokenizer() -> str:
    """Path of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_weights(sources: list) -> list[int]:
    return list(islice(cycle(MIX_WEIGHTS), len(sources)))


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the url rules for every page."""
    return url_filter.judge_urls(read(spark, folder, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every 20th embedding."""
    return vector_search.nearest_neighbours(read(spark, folder, "embeddings"), "vec_id % 20 = 0", 20)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the secrets in every document, with their places and a digest of the known forms."""
    found = secret_scan.scan_secrets(read(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of one and a half times the corpus takes of every document."""
    planned = mixing.plan_mixture(read(spark, folder, "documents"), mix_weights, MIX_SHARE, ["doc_id"])
    return planned.select("row.doc_id", "source", "size", "source_size", "target", "taken")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of every document without the passages of earlier ones."""
    left = substring_dedup.remove_repeats(read(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def digest_formatted_chats(records: DataFrame) -> DataFrame:
    """Format chat records and digest what is read back of every conversation."""
    return chat_digest.digest_chats(chat_format.format_chats(records))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(read(spark, folder, "documents"))


def pack_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Plan of training sequences of 2048 tokens for all documents."""
    return packing.pack_documents(read(spark, folder, "documents"), word_tokenizer(), with_ids=False)


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model fitted to the labels."""
    return quality_model.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the lines that it shares with many others."""
    left = line_dedup.drop_shared_lines(read(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def move_document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document rearranged for filling in its middle, and of the text read back from that."""
    moved = fill_in_middle.fill_in_middle(read(spark, folder, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def documents_like_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with every benchmark item, to find leaked test questions."""
    found = text_search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", "doc_id", "score")
