import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.fill_in_middle import MiddleRule, WideCharacters, fill_in_middle, restored

SCHEMA = "doc_id long, text string, form string, output int"


@given(st.text(st.characters(exclude_categories=["Cs"])))
def test_places_convert_both_ways(text):
    wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    at = np.array([len(text[:i].encode()) for i in chars])
    assert (wide.to_bytes(chars) == at).all() and (wide.to_chars(at) == chars).all()


def slow_row(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    n = len(units)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or doc_id is None or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_cutting_lists_of_units(spark):
    texts = ["plain words, then 12 numbers.", "ñandú über 漢字 and 🙂🙂 faces\r\n\tend", "x", "", None, "<<P<S", "🙂",
             "a <M> of its own", "é combined", "\x00 zero", "wörter " * 30_000]
    rows = [(i, texts[i % len(texts)], "clash", 0) for i in range(330)]
    rows += [rows[1], rows[1], (None, texts[0], "", 1), (-5, texts[1], None, 1), (2**62, texts[1], None, 1)]
    got = fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str(slow_row(*r[:2])) for r in rows)
    forms = Counter(r.form for r in got.select("form").collect())
    assert min(forms[f] for f in ("plain", "psm", "spm")) > 20
    back = got.select("doc_id", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, map(tuple, back))) == sorted(str((r[0], r[1] or "")) for r in rows)


@pytest.mark.parametrize("moved, forms", [(0, {"plain"}), (100, {"spm"})])
def test_shares_are_settings(spark, moved, forms):
    docs = spark.createDataFrame([(i, "some words here") for i in range(50)], "doc_id long, text string")
    rule = MiddleRule(seed=7, moved_percent=moved, suffix_first_percent=100)
    assert {r.form for r in fill_in_middle(docs, rule=rule).collect()} == forms


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
