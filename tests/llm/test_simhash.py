import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm import components, simhash
from tallyhouse.llm.components import connected_components

SCHEMA = "doc_id long, text string, _digest string, digest int"


def slow_fingerprint(text, k=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    """Smallest id reachable over links of at most four bits, by plain search."""
    ids = sorted(prints)
    out = {}
    for start in ids:
        if start in out:
            continue
        todo = [start]
        while todo:
            one = todo.pop()
            out[one] = start
            todo += [x for x in ids if x not in out and x not in todo
                     and (prints[x] ^ prints[one]).bit_count() <= 4]
    return out


def near_texts(count, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split()
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = rng.choices(vocabulary, k=rng.randint(60, 200))
        texts.append(" ".join(words))
    return texts


def test_matches_plain_search(spark):
    texts = near_texts(300, 1) + ["", None, "one", "ONE", "a\tb c  d e", "the " * 50]
    rows = [(i * 3, t, "clash", 1) for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: slow_fingerprint(t) for i, t, *_ in rows}
    want = slow_components(prints)
    assert len(got) == len(rows)
    for r in got:
        assert r.fingerprint & (1 << 64) - 1 == prints[r.doc_id]
        assert r.component_id == want[r.doc_id]


@pytest.mark.parametrize("block", [7, 4096])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, block):
    """Dense groups, larger than a block and than what is compared pair by pair."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(60):
            prints.add(at)
            for _ in range(rng.randint(1, 5)):
                at ^= 1 << rng.randrange(64)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.near_links(frame)).collect()}
    want = slow_components(dict(zip(signed, np.array(signed).view(np.uint64).tolist())))
    groups = lambda of: {frozenset(x for x in signed if of[x] == root) for root in of.values()}
    assert groups({p: roots.get(p, p) for p in signed}) == groups(want)


def test_keys_are_not_broadcast(spark):
    """A fingerprint has dozens of keys, so a small table of fingerprints has a large one of keys."""
    frame = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.near_links(frame)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_step_broadcasts_what_grows_with_the_documents(spark, monkeypatch):
    plans = []

    def noted(frame, name, write=components.materialize):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return write(frame, name)

    monkeypatch.setattr(components, "materialize", noted)
    monkeypatch.setattr(simhash, "materialize", noted)
    texts = near_texts(1, 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for result in (simhash.near_duplicates(docs), simhash.drop_near_duplicates(docs)):
        plans.append(result._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in p for p in plans) >= 6
    assert not any("Broadcast" in p for p in plans)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (8, None), (201, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}


def test_keeps_one_document_of_each_group(spark):
    text = near_texts(1, 3)[0]
    rows = [(4, text, "x", 0), (2, text, "y", 0), (2, text, "y", 0), (None, text, "z", 0),
            (9, None, None, None), (8, " ", "w", 0)]
    got = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id or -1, r["_digest"]) for r in got.collect()) == [
        (-1, "z"), (2, "y"), (8, "w")]
    assert got.columns == ["doc_id", "text", "_digest", "digest"]


def test_different_texts_under_one_id_are_all_kept(spark):
    """Made-up texts: id 5 names a copy of text 1 and two texts that are like no other."""
    text = {k: " ".join(f"{k}{i}" for i in range(80)) for k in "abc"}
    rows = [(1, text["a"]), (5, text["a"]), (5, text["b"]), (5, text["c"]), (5, text["c"])]
    got = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, text["a"]), (5, text["b"]), (5, text["c"])]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).collect() == []
    assert simhash.drop_near_duplicates(empty).collect() == []
