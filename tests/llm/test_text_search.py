import math
import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.text_search import rank_documents

DOCS = "doc_id long, text string, term string, block int"
QUERIES = "item_id long, text string, score long"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def slow_ranks(docs, queries, best):
    """Score every document for every query."""
    terms = lambda text: [t.translate(UPPER) for t in TERM.findall(text or "")]
    held = [(i, Counter(terms(t))) for i, t, *_ in docs if i is not None and terms(t)]
    n_docs, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = {}
    for i, text in {(i, t) for i, t, *_ in queries if i is not None}:
        asked.setdefault(i, Counter()).update(terms(text))
    for query, wanted in asked.items():
        found = []
        for i, c in held:
            m = 75 + 25 * c.total() * n_docs // total
            score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, k in wanted.items() if c[t])
            found += [(-score, i)] if score else []
        yield from ((query, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:best], 1))


@pytest.mark.parametrize("seed, best, block", [(1, 20, 64), (2, 3, 50), (3, 20, 4096)])
def test_matches_scoring_every_document(spark, seed, best, block):
    rng = random.Random(seed)
    word = lambda: f"W{int(rng.paretovariate(0.5)) % 3000}"
    text = lambda n: " ".join(word() + rng.choice(["", ",", "\n", "!?"]) for _ in range(n))
    texts = [text(rng.choice([1, 5, 30, 200])) for _ in range(700)]
    texts += [texts[0]] * 90 + [None, "", "?!", "Çedilla ÇEDILLA w1_w2", text(40_000)]
    docs = [((i * 13) % 5003, t, "x", 1) for i, t in enumerate(texts)]
    docs += [docs[4], docs[4], (None, "w1 w2 w3", "", 1), (docs[5][0], "w7 w8 one id", "", 1)]
    queries = [(i, text(rng.choice([1, 8, 40])), 1) for i in range(30)]
    queries += [(50, texts[0], 1), (51, None, 1), (52, "çedilla, nowhere", 1), (None, "w1", 1), queries[0],
                (1, "w2 w2 w3", 1)]
    got = rank_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(queries, QUERIES),
                         best, block_docs=block, bundle_queries=8)
    assert sorted(map(tuple, got.collect())) == sorted(slow_ranks(docs, queries, best))


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], DOCS), spark.createDataFrame([], QUERIES)
    assert rank_documents(docs, queries).collect() == []
    assert rank_documents(spark.createDataFrame([(1, "a b", "", 0)], DOCS), queries).collect() == []
    assert rank_documents(docs, spark.createDataFrame([(1, "a b", 0)], QUERIES)).collect() == []
