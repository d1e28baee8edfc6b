from collections import defaultdict

from tallyhouse.llm.line_dedup import drop_shared_lines

SCHEMA = "doc_id long, text string, line string, version int, dropped int"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def slow_kept(rows, min_chars, min_docs):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(UPPER)
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)] |= {i} - {None}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        gone = [i is not None and len(key(x)) >= min_chars and len(holders[key(x)]) >= min_docs
                and i < max(holders[key(x)]) for x in lines]
        yield i, len(lines), sum(gone), "\n".join(x for x, g in zip(lines, gone) if not g)


def test_matches_counting_every_line(spark):
    menu, accents, short = "Home | News | About", "Ünder the ÉLAN  of it", "short"
    texts = [f"own {i}\n{menu}\nend {i}" for i in range(6)]
    texts += [f"\t{menu.upper()} \r\n{menu}\n\n", f"{accents}\n{menu}", f"{accents.lower()}\nx", menu, None, "", "\n"]
    texts += [f"{short}\n{accents} \n\x0b{accents}" for _ in range(3)]
    texts += ["\n".join([menu, *(f"line {i % 50} of a very long text" for i in range(20_000)), menu])]
    rows = [((i * 7) % 23, t, "clash", 1, 2) for i, t in enumerate(texts)]
    rows += [rows[2], rows[2], (rows[3][0], f"{menu}\nanother text of one id", "", 0, 0), (None, menu, "", 0, 0)]
    for min_chars, min_docs in ((10, 4), (1, 2), (40, 5)):
        got = drop_shared_lines(spark.createDataFrame(rows, SCHEMA), min_chars=min_chars, min_docs=min_docs)
        want = list(slow_kept(rows, min_chars, min_docs))
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
        assert min_chars == 40 or sum(r[2] for r in want) > 8


def test_plan_runs_no_python(spark):
    rows = [(i, "the same long line in all of the documents here") for i in range(9)]
    df = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert sum(r.n_dropped for r in df.collect()) == 8
    assert "Python" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).collect() == []
