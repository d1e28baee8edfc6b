import hashlib
import json

from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.chat_digest import digest_chats
from tallyhouse.llm.chat_format import CONTROLS, escape, format_chats, format_turn, read_turn

# The conversations in this file are made up.
PIECES = st.sampled_from([*CONTROLS, "\\", "<", "[", "\\\\", "|", "s>", "é", "\n", "<\\s>", "[\\INST]", "INST]"])
TEXTS = st.lists(PIECES, max_size=8).map("".join)


@given(TEXTS, TEXTS)
def test_turns_can_be_read_back(role, text):
    assert not any(c in escape(text) for c in CONTROLS)
    assert read_turn(format_turn(role, text)[0]) == (role, text)


RECORDS = [
    (1, 0, {"messages": [{"role": "user", "content": "q1"}, {"content": "a1", "role": "assistant"}]}),
    (2, 0, {"conversations": [{"from": "human", "value": "q2"}, {"from": "gpt", "value": None}]}),
    (3, 0, {"instruction": "do", "input": "this", "output": "done"}),
    (4, 1, {"output": "late </s>"}),
    (4, 0, {"system": "be kind", "instruction": "go"}),
    (5, 0, {"prompt": "p", "completion": "c"}),
    (6, 0, {"messages": []}),
    (7, 0, {"unknown": {"deep": [1]}}),
    (8, 0, [1]),
    (None, None, {"question": "q", "answer": "a"}),
]
TURNS = {1: [("user", "q1"), ("assistant", "a1")], 2: [("user", "q2"), ("assistant", "")],
         3: [("user", "do\nthis"), ("assistant", "done")],
         4: [("system", "be kind"), ("user", "go"), ("assistant", "late </s>")],
         5: [("user", "p"), ("assistant", "c")], None: [("user", "q"), ("assistant", "a")]}


def test_layouts(spark):
    rows = [(c, t, json.dumps(r), "clash") for c, t, r in RECORDS] + [(9, 0, None, ""), (10, 0, "{broken", "")]
    schema = "conv_id long, turn int, record string, item string"
    formatted = format_chats(spark.createDataFrame(rows, schema))
    assert {r.conv_id for r in formatted.collect() if r.formatted is None} == {7, 8, 9, 10}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: r for r in digest_chats(formatted).collect()}
    assert set(got) == set(TURNS)
    for conv, turns in TURNS.items():
        learned = "".join(t for role, t in turns if role == "assistant")
        assert tuple(got[conv])[1:5] == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                                         len(learned), digest(learned))
    assert digest_chats(format_chats(spark.createDataFrame([], schema))).collect() == []
