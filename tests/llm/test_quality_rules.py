import random
from collections import Counter

from tallyhouse.llm.quality_rules import document_counts, group_limits, judge_quality, text_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, limit_lang int"


def slow_counts(text):
    words = [w for w in text.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    lines = [x for x in text.split("\n") if x.strip(" \t\r")]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeats = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeats))


def test_counts():
    rng = random.Random(6)
    texts = ["", " ", "a", "a b", "a b c", "a a a a", "x\n\nx\n x\nx\r\n", "é ü #| <>\n" * 3]
    texts += ["".join(rng.choices(["a ", "b ", "ç ", "d", "\n", "\t", "# ", "ee "], k=rng.randint(5, 80)))
              for _ in range(300)]
    for text in texts:
        assert text_counts(text.encode()) == slow_counts(text), text


def test_limits_follow_language_and_source(spark):
    """Code pages are full of symbols, so the limit that rejects them elsewhere leaves them alone."""
    rng = random.Random(2)
    prose = lambda: " ".join(f"w{rng.randrange(9999)}" for _ in range(rng.randint(60, 120)))
    code = lambda: " ".join(f"<w{rng.randrange(9999)}>" for _ in range(rng.randint(60, 120)))
    rows = [(i, prose(), "en", "news", None, 0) for i in range(300)]
    rows += [(1000 + i, code(), "en", "code", None, 0) for i in range(300)]
    rows += [(2000, code(), "en", "news", None, 0), (2001, "too short", "en", "news", None, 0),
             (2002, "again and again " * 40, "en", "code", None, 0), (2003, None, None, None, None, None),
             (2004, prose(), None, None, None, None), (None, prose(), "fr", None, None, None), (5, rows[5][1], "en", "news", "", 1)]
    got = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept} == {2000, 2001, 2002, 2003}
    assert {r.doc_id for r in got if r.base_failed} == {2001, 2002, 2003}


def test_faults_of_a_large_minority_are_found(spark):
    """All texts are made up: of each source, three in ten share one fault."""
    rng = random.Random(3)
    words = lambda n, form="w{}": [form.format(rng.randrange(10**6)) for _ in range(n)]
    faults = {"symbols": lambda: " ".join(words(80, "#w{}|")),
              "lines": lambda: "\n".join(words(60) + ["menu"] * 50),
              "words": lambda: " ".join(words(60) + ["see also here"] * 15),
              "loops": lambda: " ".join(words(9) + ["see also here"] * 40),
              "length": lambda: " ".join(words(80, "w{}" + "x" * 20))}
    rows = [(i, faults[source]() if i % 10 < 3 else " ".join(words(80)), "en", source, None, 0)
            for source in faults for i in range(200)]
    rows = [(k, *r[1:]) for k, r in enumerate(rows)]
    got = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in got if not r.kept} == {k for k in range(len(rows)) if k % 10 < 3}


def test_limits_lie_between_the_kinds_of_each_group(spark):
    """All texts are made up: clean ones with some symbols, faulty ones with many more."""
    rng = random.Random(4)
    text = lambda share: " ".join(f"w{rng.randrange(10**6)}" + "#" * (rng.random() < share) for _ in range(200))
    kinds = {"news": (0.0, 0.5), "forum": (0.3, 0.9), "manual": (0.1, 0.1)}
    rows = [(i, text(kinds[source][i % 5 == 0]), "en", source, None, 0) for source in kinds for i in range(250)]
    counts = document_counts(spark.createDataFrame(rows, SCHEMA))
    limits = {r.source: r.symbols_per_word_limit for r in group_limits(counts).collect()}
    assert 0.1 < limits["news"] < 0.4 < limits["forum"] < 0.8
    measured = [r.n_symbols / r.n_words for r in counts.where("source = 'manual'").collect()]
    assert limits["manual"] >= sorted(measured)[-3]


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).collect() == []
