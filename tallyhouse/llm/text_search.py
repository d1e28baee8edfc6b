"""Ranked search for the words of many queries in all documents.

Documents are indexed in blocks: for every term of a block, the places of the
documents that hold it and how often each does.  A search deals the queries' terms
out to successive owners, the rarest terms to the first.  The queries travel in
bundles, one for each block.  At every owner a bundle meets the postings of that
owner's terms, adds their whole-number contributions to the scores it carries, and
leaves behind documents that can no longer be among the best of their block.
The last owner passes on the best of each block, from which the best of all are
taken.

A bundle holds one block and a bounded number of queries, whatever the size of
the corpus, and a term that every document holds is one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.text import byte_texts
from tallyhouse.plans.store import materialize

BLOCK_DOCS = 4096
BLOCK_TERMS = 2_000_000
BUNDLE_QUERIES = 128
# Terms in at most these shares of all documents belong to the first owners; the last has the rest.
OWNER_SHARES = (0.01, 0.1)

# Digits, letters and everything beyond ASCII make up terms; A-Z become a-z.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return text.translate(TERM_BYTES).split()


# ------------------------------------------------------------------ index

def _block_rows(number: int, ids: list[int], texts: list[np.ndarray], known: dict[bytes, int]) -> pa.RecordBatch:
    """One row per term of a block, and one, without a term, for its documents and their lengths."""
    lengths = np.array([len(t) for t in texts], np.int64)
    place = np.repeat(np.arange(len(ids)), lengths)
    found, times = np.unique(np.concatenate(texts) * len(ids) + place, return_counts=True)
    offsets = np.searchsorted(found, np.arange(len(known) + 1) * len(ids))
    offsets = np.append(offsets, len(found) + len(ids)).astype(np.int32)
    places = np.concatenate([found % len(ids), np.arange(len(ids))]).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(known) + 1, number)),
        pa.array([*known, None], pa.binary()),
        pa.ListArray.from_arrays(offsets, pa.array(places)),
        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([times, lengths]).astype(np.int32))),
        pa.array([None] * len(known) + [ids], pa.list_(pa.int64()))],
        ["block", "term", "places", "times", "ids"])


def _index_blocks(block_docs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        known: dict[bytes, int] = {}
        ids, texts, size = [], [], 0
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                terms = terms_of(text)
                if not terms:
                    continue
                for term in set(terms).difference(known):
                    known[term] = len(known)
                ids.append(i)
                texts.append(np.fromiter(map(known.__getitem__, terms), np.int64, len(terms)))
                size += len(terms)
                if len(ids) == block_docs or size >= BLOCK_TERMS:
                    yield _block_rows(next(numbers), ids, texts, known)
                    known, ids, texts, size = {}, [], [], 0
        if ids:
            yield _block_rows(next(numbers), ids, texts, known)
    return run


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    block_docs: int = BLOCK_DOCS) -> DataFrame:
    """An index of the terms of all documents, written to the shared checkpoint folder.

    Has one row per block and term: ``places`` and ``times`` list the documents
    of the block that hold the term and how often.  A row without a term lists
    the ``ids`` of the block's documents and their numbers of terms.  Rows
    without an id or any term are left out.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return materialize(rows.mapInArrow(
        _index_blocks(block_docs), "block long, term binary, places array<int>, times array<int>, ids array<long>"), "terms")


# ------------------------------------------------------------------ queries

def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``query_id, term, repeats`` of every query; equal rows count once, others of one id together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                terms = terms_of(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i] * len(terms), pa.int64()), pa.array(terms, pa.binary())], ["query_id", "term"])

    return (queries.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("query_id"), F.col(text_col).cast("string").alias("text"))
            .distinct().mapInArrow(run, "query_id long, term binary")
            .groupBy("query_id", "term").agg(F.count("*").alias("repeats")))


def weigh_terms(terms: DataFrame, index: DataFrame, n_docs: int) -> DataFrame:
    """Query terms that occur, with their weight, their owner and the most they can add to a score."""
    held = index.join(terms.select("term").distinct(), "term").groupBy("term").agg(
        F.sum(F.size("places")).alias("docs"), F.max(F.array_max("times")).cast("long").alias("most"))
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("docs") + 1)))
    owner = sum((F.col("docs") > share * n_docs).cast("int") for share in OWNER_SHARES)
    return terms.join(held, "term").select(
        "query_id", "term", (weight * F.col("repeats")).alias("weight"), owner.alias("owner"),
        (weight * F.col("repeats") * F.expr("1000000000 * most div (1000 * most + 900)")).alias("bound"),
    ).where("weight > 0")


# ------------------------------------------------------------------ search

BUNDLE = ("bundle int, block long, ids array<long>, norms array<long>, queries array<long>, "
          "bounds array<long>, query array<int>, place array<int>, score array<long>")
BEST = "query_id long, doc_id long, score long"


def _values(table: pa.Table, name: str) -> np.ndarray:
    """All values of a list column, one list after the other."""
    return table.column(name).combine_chunks().flatten().to_numpy()


def _meet_owner(owner: int, best: int, last: bool):
    """Add an owner's postings to a bundle's scores; keep what can still win, or at the end the best."""
    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        carried = {c: _values(bundles, c) for c in ("ids", "norms", "queries", "bounds")}
        ids, norms, queries, bounds = carried.values()
        scores = np.zeros((len(queries), len(ids)), np.int64)
        scores[_values(bundles, "query"), _values(bundles, "place")] = _values(bundles, "score")
        for places, times, asking, weights in zip(*(postings.column(c) for c in (
                "places", "times", "asking", "weights"))):
            places, times = places.values.to_numpy(), times.values.to_numpy().astype(np.int64)
            adds = 1_000_000_000 * times // (1000 * times + norms[places])
            rows = np.searchsorted(queries, asking.values.to_numpy())
            scores[rows[:, None], places] += weights.values.to_numpy()[:, None] * adds
        # The score that a document must reach to be among the best of its block.
        limit = np.ones(len(queries), np.int64)
        if len(ids) > best:
            limit = np.maximum(np.partition(scores, len(ids) - best, axis=1)[:, len(ids) - best], 1)
        if not last:
            to_come = bounds.reshape(len(queries), -1)[:, owner + 1:].sum(axis=1)
            limit = np.maximum(limit - to_come, 1)
        query, place = np.nonzero(scores >= limit[:, None])
        score = scores[query, place]
        if last:
            order = np.lexsort((ids[place], -score, query))
            query, place, score = query[order], place[order], score[order]
            top = np.arange(len(query)) - np.searchsorted(query, query) < best
            return pa.table({"query_id": queries[query[top]], "doc_id": ids[place[top]], "score": score[top]})
        carried |= {"query": query.astype(np.int32), "place": place.astype(np.int32), "score": score}
        out = bundles.select(["bundle", "block"])
        for name, values in carried.items():
            out = out.append_column(name, pa.ListArray.from_arrays(
                pa.array([0, len(values)], pa.int32()), pa.array(values)))
        return out
    return run


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = 20, query_id_col: str = "item_id",
                   query_text_col: str = "text", block_docs: int = BLOCK_DOCS,
                   bundle_queries: int = BUNDLE_QUERIES) -> DataFrame:
    """The ``best`` documents for every query by the words they share.

    Terms are runs of ASCII letters, digits and any characters beyond ASCII,
    without regard to the case of A-Z.  Rare terms weigh more; repeats in a
    document count less and less, and less in longer documents.  Scores are
    whole numbers, so they don't depend on the order of additions.  Returns
    ``query_id, rank, doc_id, score``, the highest score first and equal ones by
    document id; documents without a common term never appear.

    Every row with an id and a term counts as a document of its own, so repeated
    rows come back with ranks of their own.  Equal queries under one id count
    once; different texts under one id make up one query.  Null texts have no
    terms.  Other columns are ignored.  ``block_docs`` and ``bundle_queries`` bound
    what one task holds at once and don't change the result.
    """
    index = index_documents(docs, block_docs=block_docs)
    blocks = index.where("term is null").select("block", "ids", F.col("times").alias("lengths"))
    size = blocks.agg(F.sum(F.size("ids")), F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)"))).first()
    n_docs, n_terms = size[0] or 0, size[1] or 1
    terms = materialize(weigh_terms(query_terms(queries, query_id_col, query_text_col), index, n_docs), "weights")
    n_bundles = -(-terms.select("query_id").distinct().count() // bundle_queries) or 1
    terms = terms.withColumn("bundle", F.expr(f"pmod(xxhash64(query_id), {n_bundles})").cast("int"))
    owners = range(len(OWNER_SHARES) + 1)

    bounds = F.array(*(F.coalesce(F.sum(F.when(F.col("owner") == o, F.col("bound"))), F.lit(0)) for o in owners))
    asked = (terms.groupBy("bundle", "query_id").agg(bounds.alias("bounds"))
             .groupBy("bundle").agg(F.array_sort(F.collect_list(F.struct("query_id", "bounds"))).alias("asked")))
    none = F.array().cast("array<int>")
    norm = F.expr(f"transform(lengths, n -> 12 * (75 + 25 * n * {n_docs}L div {n_terms}L))")
    bundles = (blocks.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1))))
               .join(asked, "bundle")
               .select("bundle", "block", "ids", norm.alias("norms"), F.col("asked.query_id").alias("queries"),
                       F.flatten("asked.bounds").alias("bounds"), none.alias("query"), none.alias("place"),
                       none.cast("array<long>").alias("score")))
    asking = terms.groupBy("owner", "bundle", "term").agg(
        F.collect_list("query_id").alias("asking"), F.collect_list("weight").alias("weights"))
    for owner in owners:
        last = owner == owners[-1]
        postings = index.join(asking.where(F.col("owner") == owner), "term").select(
            "bundle", F.col("block").alias("of_block"), "places", "times", "asking", "weights")
        bundles = bundles.groupBy("bundle", "block").cogroup(postings.groupBy("bundle", "of_block")).applyInArrow(
            _meet_owner(owner, best, last), BEST if last else BUNDLE)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (bundles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("query_id", "rank", "doc_id", "score"))
