import random

import pytest

from tallyhouse.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, anchor string, first int"


def slow_kept(rows, width):
    """Compare every window with those of all documents with a smaller id."""
    first = {}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        for at in range(len(words) - width + 1 if i is not None else 0):
            window = tuple(words[at:at + width])
            first[window] = min(i, first.get(window, i))
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - width + 1 if i is not None else 0):
            if first[tuple(words[at:at + width])] < i:
                gone |= set(range(at, at + width))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        yield i, len(words), len(gone), kept


def overlapping_texts(seed, count=120):
    """Texts put together from shared passages, cut and edited in places."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(400)}"
    passages = [[word() for _ in range(rng.randint(10, 90))] for _ in range(12)]
    for _ in range(count):
        words = []
        for _ in range(rng.randint(1, 6)):
            part = list(rng.choice(passages))
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = word()
            words += part[rng.randrange(5):] + [word() for _ in range(rng.choice([0, 0, 3, 40]))]
        yield " ".join(words)


@pytest.mark.parametrize("width", [8, 50])
def test_matches_comparing_every_window(spark, width):
    texts = [*overlapping_texts(width), None, "", "one", "\t\n ", "same " * 200, "same " * 70, "same " * 49]
    rows = [((i * 37) % 1009, t, "clash", 0) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[5], "x", 1), (rows[7][0], texts[9], "x", 1)]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), min_words=width).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, slow_kept(rows, width)))
    assert sum(r.n_removed for r in got) > 1000


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
