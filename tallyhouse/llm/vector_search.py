"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, each quantised by a codebook of its own; the
pair of centroids is a vector's cell, so few centroids make many cells.  For a
query both codebooks are sorted by distance and centroid pairs are visited by
their summed distance, taken from a heap, until their cells hold enough
entries.  The entries are then reranked by their original vectors.

Neighbouring cells lie together in blocks of many thousands of rows.  A query
goes once to every block that holds some of its cells, with the list of these,
so what is shuffled doesn't grow with the number of cells.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.store import materialize

# Vectors that the codebooks are fitted on at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
# Entries that a cell holds on average, and centroids of a half at most.
CELL_ROWS = 256
MOST_CENTROIDS = 256
# Share of all entries that a query's cells hold together at least before the search stops.
# Vectors without clusters need most of it for nine of ten true neighbours; clustered ones far less.
SHARE = 0.8
# Rows of a block at most, and queries that one task compares them with.
BLOCK_ROWS = 32_768
BLOCK_QUERIES = 65_536
# Results that a task holds before it merges them.
HELD_RESULTS = 500_000


@dataclass
class MultiIndex:
    """The two codebooks; distances are negative inner products, so that they add up."""

    halves: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> "MultiIndex":
        cut = sample.shape[1] // 2
        return cls(tuple(_centroids(x, centroids) for x in (sample[:, :cut], sample[:, cut:])))

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.halves[0].shape[1]
        return vectors[:, :cut], vectors[:, cut:]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = (_nearest(x, c) for x, c in zip(self.split(vectors), self.halves))
        return a * len(self.halves[1]) + b

    def visit(self, query: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
        """Cells in order of their summed distance until they hold ``enough`` entries."""
        first, second = (-(c @ x[0]) for x, c in zip(self.split(query[None]), self.halves))
        rows, columns = np.argsort(first), np.argsort(second)
        heap, seen = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}
        out, held = [], 0
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = int(rows[i] * len(columns) + columns[j])
            if sizes[cell]:
                out.append(cell)
                held += sizes[cell]
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(rows) and b < len(columns) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (first[rows[a]] + second[columns[b]], a, b))
        return out


def _nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(1) - 2 * x @ centroids.T).argmin(axis=1)


def _centroids(x: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means, started from evenly spaced rows of the sample."""
    out = x[np.linspace(0, len(x) - 1, count).astype(int)].astype(np.float64)
    for _ in range(rounds):
        owner = _nearest(x, out)
        sizes = np.bincount(owner, minlength=count)
        sums = np.zeros_like(out)
        np.add.at(sums, owner, x)
        out[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return out


def cell_blocks(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block of every cell, and the number of parts that each block's rows are dealt over.

    Consecutive cells, which mostly share a centroid, fill a block; a cell with
    more rows than a block may hold is a block of its own with several parts.
    """
    blocks, rows = np.zeros(len(sizes), np.int64), [0]
    for cell, size in enumerate(sizes.tolist()):
        if rows[-1] and rows[-1] + size > BLOCK_ROWS:
            rows.append(0)
        rows[-1] += size
        blocks[cell] = len(rows) - 1
    return blocks, -(-np.array(rows) // BLOCK_ROWS)


def _lists(values: list[np.ndarray], type_: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values), type_))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` of the rows that can be compared.

    Left out are null ids, vectors that are null or zero or hold null or
    non-finite components, and those of another length than most.  Of rows with
    one id the greatest vector counts.
    """
    vector = F.col(vector_col).cast("array<double>")
    number = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
            .where("vec_id is not null")
            .where(F.forall("vector", number) & F.exists("vector", lambda x: x != 0)))
    usual = (rows.groupBy(F.size("vector").alias("width")).count()
             .orderBy(F.desc("count"), "width").first())
    if usual is None:
        return rows
    return (rows.where(F.size("vector") == usual.width)
            .groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _ranked(scores: np.ndarray, rows: np.ndarray, query: np.ndarray, ids: np.ndarray,
            visited: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Best visited entries of one block: chosen by the fast scores, measured again one by one."""
    scores = np.where(visited, scores, -np.inf)
    limit = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
    near = np.flatnonzero((scores >= limit - 1e-9 * max(1.0, abs(limit) if np.isfinite(limit) else 0))
                          & (scores > -np.inf))
    exact = (rows[near] * query).sum(axis=1)
    order = np.lexsort((ids[near], -exact))[:count]
    return ids[near][order], exact[order]


def nearest_neighbours(vectors: DataFrame, query_ids: str, count: int, id_col: str = "vec_id",
                       vector_col: str = "embedding", share: float = SHARE) -> DataFrame:
    """The ``count`` nearest rows found for every query: ``query_id, rank, vec_id, score``.

    ``query_ids`` is a SQL condition on ``vec_id`` that names the queries; all
    other rows are their candidates.  The score is the inner product of the
    original vectors in double precision; ties go to the smaller id.  See
    :func:`usable_vectors` for rows that take no part.  Every row is indexed.  A
    block that many queries visit is compared by several tasks.
    """
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    usable = materialize(usable_vectors(vectors, id_col, vector_col), "vectors")
    total = usable.count()
    if not total:
        return spark.createDataFrame([], result)
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    centroids = min(MOST_CENTROIDS, max(1, round((total / CELL_ROWS) ** 0.5)))
    index = MultiIndex.fit(_matrix(sample["vector"].combine_chunks()), centroids)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(index.cells(_matrix(batch.column(1)))))

    coded = materialize(usable.mapInArrow(code, "vec_id long, vector array<double>, cell long"),
                        "cells")
    sizes = np.zeros(centroids ** 2, np.int64)
    for row in coded.groupBy("cell").count().collect():
        sizes[row.cell] = row["count"]

    blocks, row_parts = cell_blocks(sizes)
    enough = max(share * total, count + 1)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited, cells = [], []
            for query in _matrix(batch.column(1)):
                found = np.sort(index.visit(query, sizes, enough))
                some, first = np.unique(blocks[found], return_index=True)
                visited.append(some)
                cells += np.split(found, first[1:])
            if visited:
                ends = np.cumsum([0, *map(len, visited)])
                yield (batch.append_column("blocks", _lists(visited, pa.int64()))
                       .append_column("cells", pa.ListArray.from_arrays(
                           pa.array(ends, pa.int32()), _lists(cells, pa.int64()))))

    probes = materialize(usable.where(query_ids).mapInArrow(
        probe, "vec_id long, vector array<double>, blocks array<long>, cells array<array<long>>"), "probes")
    visits = probes.select(F.explode("blocks").alias("block")).groupBy("block").count().collect()
    if not visits:
        return spark.createDataFrame([], result)
    # At most as many rows as there are cells.
    shares = F.broadcast(spark.createDataFrame(
        [(v.block, int(row_parts[v.block]), -(-v["count"] // BLOCK_QUERIES)) for v in visits],
        "block long, row_parts long, query_parts long"))
    block_of = F.broadcast(spark.createDataFrame(
        [(cell, int(blocks[cell])) for cell in np.flatnonzero(sizes).tolist()], "cell long, block long"))
    numbers = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    rows = coded.join(block_of, "cell").join(shares, "block").select(
        "block", own("row_parts").alias("row_part"), F.explode(numbers("query_parts")).alias("query_part"),
        F.lit(False).alias("is_query"), "vec_id", "vector", F.array("cell").alias("cells"))
    queries = (probes.select("vec_id", "vector", F.explode(F.arrays_zip("blocks", "cells")).alias("visit"))
               .select("vec_id", "vector", F.col("visit.blocks").alias("block"), "visit.cells")
               .join(shares, "block")
               .select("block", F.explode(numbers("row_parts")).alias("row_part"),
                       own("query_parts").alias("query_part"), F.lit(True).alias("is_query"),
                       "vec_id", "vector", "cells"))
    place = ["block", "row_part", "query_part"]
    found = (rows.unionByName(queries).repartition(*place)
             .sortWithinPartitions(*place, "is_query", "vec_id")
             .mapInArrow(_compare(count), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def _best(found: list[tuple[np.ndarray, ...]], count: int) -> tuple[np.ndarray, ...]:
    """The best entries of every query among those found in several blocks."""
    query, near, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((near, -score, query))
    first = np.searchsorted(query[order], query[order])
    order = order[np.arange(len(order)) - first < count]
    return query[order], near[order], score[order]


def _compare(count: int):
    """Score the queries of each block against its rows, which come first.

    A task merges what a query finds in its blocks, and passes results on
    before the end only when it holds those of very many queries.
    """
    def table(found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found],
                                          ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, rows, cells, out, held = None, [], [], [], [], 0
        for batch in batches:
            place = np.stack([c.to_numpy() for c in batch.columns[:3]])
            is_query = batch.column(3).to_numpy(zero_copy_only=False)
            edge = (place[:, 1:] != place[:, :-1]).any(axis=0) | (is_query[1:] != is_query[:-1])
            cuts = [0, *(np.flatnonzero(edge) + 1).tolist(), batch.num_rows]
            vec_ids, vectors = batch.column(4).to_numpy(), _matrix(batch.column(5))
            visited = batch.column(6)
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if block != (here := tuple(place[:, a])):
                    block, ids, rows, cells = here, [], [], []
                if not is_query[a]:
                    ids.append(vec_ids[a:b])
                    rows.append(vectors[a:b])
                    cells.append(visited[a:b].flatten().to_numpy())
                    continue
                if not ids:
                    continue
                ids, rows, cells = ([np.concatenate(x)] for x in (ids, rows, cells))
                low = cells[0].min()
                wanted = np.zeros(cells[0].max() - low + 1, bool)
                for at in range(a, b, 256):
                    some = vectors[at:min(at + 256, b)]
                    for query, own, near_cells, scores in zip(
                            some, vec_ids[at:at + 256], visited[at:at + 256], some @ rows[0].T):
                        asked = near_cells.values.to_numpy() - low
                        wanted[:] = False
                        wanted[asked[(asked >= 0) & (asked < len(wanted))]] = True
                        near, exact = _ranked(scores, rows[0], query, ids[0],
                                              wanted[cells[0] - low] & (ids[0] != own), count)
                        out.append((np.full(len(near), own), near, exact))
                        held += len(near)
            if held > HELD_RESULTS:
                out = [_best(out, count)]
                held = len(out[0][0])
                if held > HELD_RESULTS // 2:
                    yield table(out[0])
                    out, held = [], 0
        if out:
            yield table(_best(out, count))
    return run
