"""Digests of formatted conversations, read back from the training text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.chat_format import read_turn, unescape


class _Conversation:
    """Running digests of one conversation; only one turn is held at a time."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        role, text = read_turn(formatted)
        learned = unescape(formatted[start:end])
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())
        self.n_turns += 1
        self.loss_chars += len(learned)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars)


def digest_chats(formatted: DataFrame) -> DataFrame:
    """One row per conversation, to compare a formatted corpus with its source.

    Takes the output of ``format_chats`` and parses each turn back.  Returns
    ``conv_id, n_turns, turns_sha256`` (role, line break, text, line break of every
    turn), ``loss_chars, loss_sha256`` (all text that is learned) and
    ``formatted_chars``.  Turns with equal places are ordered by their formatted
    text.  Rows without one are left out.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = _Conversation(conv_id)
                current.add(*turn)
            yield table(done)
        if current:
            yield table([current.row()])

    return (formatted.where("formatted is not null").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "item", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_end")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long"))
