import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm import packing
from tallyhouse.llm.jobs import word_tokenizer

SCHEMA = "doc_id long, text string, length string, packing_group int"


def rows():
    rng = random.Random(3)
    alphabet = ["the", "The", "naïve", "straße", "don't", "12,345.6", "x y", "été", "<|endoftext|>",
                "漢字かな", "🙂!?", "a<|startoftext|>b", "́", " ", "ΑΣ", "İ"]
    texts = [rng.choice([" ", "\n", " \t "]).join(rng.choices(alphabet, k=rng.choice([1, 9, 60, 700])))
             for _ in range(250)]
    out = [(i, t, "clash", 0) for i, t in enumerate([*texts, "", None, " \n", "long " * 9000])]
    return [*out, out[4], out[4], (None, "no id", None, None)]


def test_round_trip(spark):
    data = rows()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    whole = lambda t: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
    got = packing.pack_documents(spark.createDataFrame(data, SCHEMA), word_tokenizer()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text, *_ in data:
        copies = sum(i == other for other, *_ in data)
        ids = whole(text)
        parts = sorted(pieces[i], key=lambda r: r.piece)[::copies]
        assert sum((p.ids for p in parts), []) == ids
        assert [p.start for p in parts] == list(range(0, len(ids), 2048))
        assert len(pieces[i]) == copies * -(-len(ids) // 2048)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    tokens = sum(r.length for r in got)
    assert len(sequences) <= 1.02 * tokens / 2048 + 1


def test_two_pieces_replace_the_smallest():
    """Greedy filling alone leaves 60 + 30; giving 30 back for 20 + 20 fills the sequence."""
    sequence, offset = packing.pack(np.array([60, 30, 20, 20]), 100)
    assert [sequence[0] == s for s in sequence] == [True, False, True, True]
    assert sorted(offset[[0, 2, 3]]) == [0, 60, 80]


def test_packs_all_lengths_tightly():
    lengths = np.random.default_rng(1).integers(1, 2049, 5000)
    sequence, offset = packing.pack(lengths)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 2048 and len(filled) <= 1.03 * lengths.sum() / 2048
    order = np.lexsort((offset, sequence))
    same = sequence[order][1:] == sequence[order][:-1]
    assert (np.where(same, (offset + lengths)[order][:-1], 0) == offset[order][1:]).all()


def test_equal_rows_are_dealt_to_many_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    rows = spark.range(2000).selectExpr("7L AS doc_id", "'the same words' AS text")
    got = packing.pack_documents(rows, word_tokenizer(), with_ids=False)
    groups = Counter(r.sequence_id >> 32 for r in got.select("sequence_id").collect())
    assert groups.total() == 2000 and max(groups.values()) < 200


def test_groups_are_packed_without_their_tokens(spark, monkeypatch):
    """What a Python worker gets of a group doesn't grow with the tokens of its pieces."""
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    rows = spark.range(300).selectExpr("id AS doc_id", "repeat('some words ', 1 + id % 50) AS text")
    packed = packing.pack_documents(rows, word_tokenizer())
    plan = packed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    group, = (line for line in plan if "FlatMapGroupsInArrow" in line)
    assert "length#" in group and "ids#" not in group
    for r in packed.collect():
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32


def test_words_in_use_are_not_forgotten(monkeypatch):
    """Each text brings new words; those of every text are encoded once all the same."""
    monkeypatch.setattr(packing, "CACHED_WORDS", 40)
    tokenizer = packing.WordTokenizer(word_tokenizer())
    learn, learned = tokenizer._learn, Counter()
    monkeypatch.setattr(tokenizer, "_learn", lambda words: learned.update(words) or learn(words))
    common = [f"common{i}," for i in range(10)]
    for i in range(30):
        text = " ".join([*common, *(f"w{i}x{j}" for j in range(15))])
        ids, = tokenizer.ids(pa.array([text], pa.large_string()))
        expected = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
    assert len(tokenizer.words) <= 65 and max(learned.values()) == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty, word_tokenizer(), with_ids=False).collect() == []
