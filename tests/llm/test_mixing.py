import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import mixing
from tallyhouse.llm.jobs import mix_weights

SCHEMA = "doc_id long, text string, source string, _words int, n_chars long"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=9), st.integers(0, 300))
def test_seats_go_to_the_highest_quotients(votes, seats):
    got = [0] * len(votes)
    for _ in range(seats if sum(votes) else 0):
        got[max(range(len(votes)), key=lambda i: (votes[i] / (2 * got[i] + 1), -i))] += 1
    assert mixing.sainte_lague(votes, seats) == got


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 50), st.integers(0, 60)), min_size=1, max_size=8), st.integers(0, 300))
def test_sources_win_by_highest_quotient_until_they_are_full(sources, words):
    weights, caps = (dict(enumerate(x)) for x in zip(*sources))
    words = min(words, sum(caps.values()))
    got = dict.fromkeys(weights, 0)
    for _ in range(words):
        winner = max((s for s in weights if got[s] < caps[s]), key=lambda s: (weights[s] / (2 * got[s] + 1), -s))
        got[winner] += 1
    assert mixing.source_quotas(weights, caps, words) == got


def test_targets_stop_at_the_cap():
    sizes, weights = {"a": 100, "b": 10, None: 1000, "z": 0}, {"a": 3, "b": 1, None: 2, "z": 5}
    got = mixing.capped_targets(sizes, weights, 1665.0)
    assert got == {"a": 200.0, "b": 20.0, None: 1445.0, "z": 0}


def documents(count):
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(rng.choice([0, 5, 40, 300]))),
             rng.choice(["b", "a", "ü", None, "hot", "hot", "hot"]), 1, 0) for i in range(count)]
    return [*rows, rows[9], rows[9], (None, "x y z", "a", 1, 0), (None, None, None, None, None)]


@pytest.mark.parametrize("shard_words", [10**6, 4000])
def test_sources_meet_their_targets(spark, monkeypatch, shard_words):
    monkeypatch.setattr(mixing, "SHARD_WORDS", shard_words)
    rows = documents(500)
    frame = spark.createDataFrame(rows, SCHEMA)
    plan = lambda f: f.select("row.doc_id", "source", "size", "source_size", "target", "taken").collect()
    got = plan(mixing.plan_mixture(frame, mix_weights, 1.5, ["doc_id"]))
    again = plan(mixing.plan_mixture(frame.repartition(7), mix_weights, 1.5, ["doc_id"]))
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((i, len((t or "").split())) for i, t, *_ in rows)
    taken, size = defaultdict(int), defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        size[r.source] += r["size"]
    for r in got:
        assert r.source_size == size[r.source]
        assert abs(taken[r.source] - r.target) <= 2
    assert sum(taken.values()) == pytest.approx(1.5 * sum(size.values()), abs=5)


def test_small_sources_of_a_large_corpus_meet_their_targets(spark):
    """A source is dealt by its own size, however many words the others have."""
    rows = [(i, "w " * 400, "small", 1, 0) for i in range(200)]
    rows += [(1000 + i, "w " * 9, "tiny", 1, 0) for i in range(3)]
    rows += [(2000 + i, "w " * 400_000, "large", 1, 0) for i in range(40)]
    weigh = lambda sources: [{"large": 16_000_000, "small": 80_000, "tiny": 27}[s] for s in sources]
    taken, target, cut = Counter(), {}, Counter()
    for r in mixing.plan_mixture(spark.createDataFrame(rows, SCHEMA), weigh, 0.7, ["doc_id"]).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
        cut[r.source] += 0 < r.taken < r["size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert cut["small"] <= 1 and cut["tiny"] <= 1


def test_mixture_holds_what_the_plan_takes(spark):
    frame = spark.createDataFrame(documents(300), SCHEMA)
    plan = mixing.plan_mixture(frame, mix_weights, 1.5, ["doc_id"]).select("row.doc_id", "taken").collect()
    mixed = mixing.mix_sources(frame, mix_weights, 1.5, length_col="n_chars")
    assert mixed.columns == frame.columns
    want, got = Counter(), Counter()
    for r in plan:
        want[r.doc_id] += r.taken
    texts = {(r.doc_id, r.source): r.text for r in frame.collect()}
    for r in mixed.collect():
        got[r.doc_id] += len(r.text.split())
        assert r.text and texts[r.doc_id, r.source].startswith(r.text) and r.n_chars == len(r.text)
    assert got == +want


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.plan_mixture(empty, mix_weights, 1.5, ["doc_id"]).collect() == []
    assert mixing.mix_sources(empty, mix_weights, 1.5).collect() == []
