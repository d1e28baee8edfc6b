import random
import zlib

import numpy as np

from tallyhouse.llm import quality_model

SCHEMA = "doc_id long, text string, score string, label int"


def labelled_texts(count):
    """Good prose and four kinds of junk, all invented."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("aeioustrnl", k=rng.randint(2, 9)))
    for i in range(count):
        words = [word() for _ in range(rng.randint(5, 300))]
        kind = rng.randrange(8)
        junk = {0: [w.upper() + "!!" for w in words], 1: [w + "***" for w in words],
                2: [w for w in words[:40] for _ in range(7)], 3: " | ".join(words).split(" ")}.get(kind)
        text = " ".join(junk or [w + "." * (k % 9 == 8) for k, w in enumerate(words)])
        yield i, text, int(junk is None)


def test_held_out_accuracy(spark):
    data = list(labelled_texts(1500))
    docs = [(i, t, "clash", 0) for i, t, _ in data] + [(None, "x", "", 0), (5000, None, "", 0), (5001, "", "", 0)]
    docs += [docs[3], docs[3]]
    labels = [(i, y, "x") for i, _, y in data] + [(None, 1, ""), (5000, None, ""), (7, data[7][2], "")]
    got = quality_model.score_quality(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, text string")).collect()
    assert len(got) == len(docs)
    truth = {i: y for i, _, y in data}
    tried = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(tried) > 300
    assert np.mean([r.predicted == truth[r.doc_id] for r in tried]) >= 0.97
    for r in got:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 4))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = quality_model.fit(x[:3000], y[:3000])
    assert np.mean((model.scores(x[3000:]) >= 0.5) == y[3000:]) > 0.9


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_model.score_quality(empty, labels).collect() == []
    one = spark.createDataFrame([(1, "some words", "", 0)], SCHEMA)
    assert [r.score for r in quality_model.score_quality(one, labels).collect()] == [0.5]
    assert quality_model.drop_low_quality(one, labels).collect() == one.collect()
