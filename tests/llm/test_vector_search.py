import numpy as np
import pytest

from tallyhouse.llm import vector_search
from tallyhouse.llm.vector_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, cell string, rank int"


def brute_force(rows, count):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    for at in np.flatnonzero(ids % 20 == 0):
        scores = (x * x[at]).sum(axis=1)
        order = [k for k in np.lexsort((ids, -scores)) if k != at][:count]
        yield from ((int(ids[at]), n + 1, int(ids[k]), float(scores[k])) for n, k in enumerate(order))


def clustered(count, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(12, 16))[rng.integers(0, 12, count)] + 0.6 * rng.normal(size=(count, 16))
    x[: count // 3] = x[0]
    return [(i, v.tolist(), "clash", 0) for i, v in enumerate(x)]


@pytest.mark.parametrize("block", [50, 4096])
def test_exact_when_all_cells_are_visited(spark, monkeypatch, block):
    """A third of the vectors are equal, so ties have to go to the smaller ids."""
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(vector_search, "CELL_ROWS", 20)
    monkeypatch.setattr(vector_search, "HELD_RESULTS", 3 * block)
    rows = clustered(900)
    nan, inf = float("nan"), float("inf")
    odd = [(1000, None, "", 0), (1020, [], "", 0), (1040, [0.0] * 16, "", 0), (1060, [nan] * 16, "", 0),
           (1080, [inf] * 16, "", 0), (1100, [None] * 16, "", 0), (1120, [1.0] * 3, "", 0),
           (None, [1.0] * 16, "", 0), rows[20], rows[20], rows[21]]
    frame = spark.createDataFrame(rows + odd, SCHEMA)
    got = nearest_neighbours(frame, "vec_id % 20 = 0", 20, share=1.0).collect()
    assert sorted(tuple(r)[:3] for r in got) == [r[:3] for r in sorted(brute_force(rows, 20))]
    assert [r.score for r in sorted(got)] == pytest.approx([r[3] for r in sorted(brute_force(rows, 20))])


def test_finds_nine_of_ten_by_visiting_some_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 20)
    rows = clustered(3000, 1)[1000:]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(frame, "vec_id % 20 = 0", 20, share=0.3).collect()
    got = {(r.query_id, r.vec_id) for r in found}
    want = {r[::2] for r in brute_force(rows, 20)}
    assert len(got & want) >= 0.9 * len(want)


def test_default_settings_find_nine_of_ten_without_clusters(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist(), "", 0) for i, v in enumerate(rng.normal(size=(8000, 32)))]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", 20).collect()
    want = {r[::2] for r in brute_force(rows, 20)}
    assert len({(r.query_id, r.vec_id) for r in found} & want) >= 0.9 * len(want)


def test_small_share_still_gives_all_results(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 5)
    found = nearest_neighbours(spark.createDataFrame(clustered(600), SCHEMA), "vec_id % 20 = 0", 20,
                               share=0.001).collect()
    assert len(found) == 30 * 20


def test_queries_go_once_to_a_block_of_neighbouring_cells():
    sizes = np.array([10_000, 20_000, 0, 5_000, 100_000, 7, 0])
    blocks, parts = vector_search.cell_blocks(sizes)
    assert blocks.tolist() == [0, 0, 0, 1, 2, 3, 3] and parts.tolist() == [1, 1, 4, 1]


def test_few_rows(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), "vec_id % 20 = 0", 20).collect() == []
    rows = [(20, [1.0, 2.0], "", 0), (3, [1.0, 0.0], "", 0)]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", 20).collect()
    assert [tuple(r) for r in got] == [(20, 1, 3, 1.0)]
    assert nearest_neighbours(spark.createDataFrame(rows[1:], SCHEMA), "vec_id % 20 = 0", 20).collect() == []
