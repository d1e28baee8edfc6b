"""Chat records of many layouts, brought to one training format.

A record's layout is recognised by its fingerprint, a hash of its nested field
paths.  Each known fingerprint selects a declarative mapping that says where
the turns, their roles and their texts are.  Turns are then marked by a
template whose control strings can't occur inside texts: there they get a
backslash, which reading back removes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this template and of others in wide use.
CONTROLS = [TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
            "<|im_start|>", "<|im_end|>", "<|endoftext|>"]
ESCAPE = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
UNESCAPE = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROLS))
ASSISTANT = "assistant"
# Names that layouts give to roles, and what they are called here.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant",
              "model": "assistant"}


class Layout(NamedTuple):
    """Where a record's turns are.

    With ``items`` the turns are the objects of that list, each with a ``role``
    and a ``text`` field.  Otherwise ``fields`` lists (field, role) in order of
    the turns; neighbouring fields of one role make one turn, their texts joined
    by a line break.  ``optional`` fields may be absent.
    """

    name: str
    items: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()

    def fingerprints(self) -> Iterator[int]:
        """Fingerprints of all forms of the layout, with and without its optional fields."""
        if self.items:
            yield _digest([f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"])
            yield _digest([f"{self.items}[]"])
            return
        names = [f for f, _ in self.fields]
        for count in range(len(self.optional) + 1):
            for absent in combinations(self.optional, count):
                if present := [f for f in names if f not in absent]:
                    yield _digest(present)

    def turns(self, record: dict[str, Any]) -> list[tuple[str, str]]:
        """(role, text) of every turn."""
        if self.items:
            return [(ROLE_NAMES.get(x[self.role], x[self.role]) or "", x[self.text] or "")
                    for x in record[self.items]]
        out: list[tuple[str, str]] = []
        for field, role in self.fields:
            if field not in record:
                continue
            text = record[field] or ""
            if out and out[-1][0] == role:
                out[-1] = (role, "\n".join(filter(None, (out[-1][1], text))))
            else:
                out.append((role, text))
        return out


LAYOUTS = (
    Layout("messages", items="messages", role="role", text="content"),
    Layout("conversations", items="conversations", role="from", text="value"),
    Layout("instruction", fields=(("system", "system"), ("instruction", "user"), ("input", "user"),
                                  ("output", ASSISTANT)),
           optional=("system", "instruction", "input", "output")),
    Layout("prompt", fields=(("prompt", "user"), ("response", ASSISTANT)),
           optional=("prompt", "response")),
    Layout("completion", fields=(("prompt", "user"), ("completion", ASSISTANT))),
    Layout("question", fields=(("question", "user"), ("answer", ASSISTANT))),
)


def field_paths(value: Any, path: str = "") -> set[str]:
    """Paths of all values in a record, list places as ``[]``."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value)) or {f"{path}[]"}
    return {path}


def _digest(paths) -> int:
    return xxh64_intdigest("\n".join(sorted(paths)))


def escape(text: str) -> str:
    """The text with one more backslash behind the first character of every control string."""
    return ESCAPE.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(lambda m: m[0][0] + m[0][2:], text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where in it the text to be learned is (empty unless assistant)."""
    head = f"{TURN}{escape(role)}{TEXT}"
    body = escape(text)
    start = len(head)
    return head + body + END, start, start + len(body) * (role == ASSISTANT)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = formatted.removeprefix(TURN).removesuffix(END).partition(TEXT)
    return unescape(role), unescape(text)


def format_chats(records: DataFrame, id_col: str = "conv_id", order_col: str = "turn",
                 record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """One row per turn, formatted.

    ``records`` has JSON objects in ``record_col``; a conversation may come as
    one record or as several, ordered by ``order_col``.  Returns ``conv_id, turn,
    item`` (place within the record), ``layout, formatted, loss_start, loss_end``.
    A conversation's training text is its ``formatted`` values in order; the loss
    counts from ``loss_start`` to ``loss_end`` of each, which is the text of
    assistant turns.  Null texts and roles count as empty.  Records that are
    null, no JSON objects or of an unknown layout give one row with a null
    ``layout`` and ``formatted``, so that none is lost unseen.  Repeated rows are
    formatted as often as they occur; other columns are ignored.
    """
    known = {f: layout for layout in reversed(layouts) for f in layout.fingerprints()}
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("item", pa.int32()),
                        ("layout", pa.string()), ("formatted", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def turns(text: str | None) -> list[tuple]:
        try:
            record = json.loads(text or "null")
            layout = known[_digest(field_paths(record))] if isinstance(record, dict) else None
            found = layout.turns(record) if layout else None
        except (ValueError, KeyError, TypeError):
            found = None
        if found is None:
            return [(0, None, None, None, None)]
        return [(i, layout.name, *format_turn(role, text)) for i, (role, text) in enumerate(found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(conv, turn, *row) for conv, turn, record in zip(*(c.to_pylist() for c in batch))
                    for row in turns(record)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)

    return records.select(F.col(id_col).cast("long"), F.col(order_col).cast("long"),
                          F.col(record_col).cast("string")).mapInArrow(
        run, "conv_id long, turn long, item int, layout string, formatted string, "
             "loss_start long, loss_end long")
