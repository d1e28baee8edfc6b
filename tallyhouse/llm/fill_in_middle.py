"""Texts rearranged so that a model learns to fill in their middle.

A text is cut twice, at word ends or between other characters, and its parts are
put in another order behind marks.  Texts are read as UTF-8 bytes, while cuts
are also reported in characters.  The two differ only behind characters of more
than one byte, so a text's index holds those characters alone: their places and
the bytes they have beyond one.  A cut is converted by one binary search in that
index, and by plain arithmetic where the text is ASCII.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text import byte_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FORMS = ("plain", "psm", "spm")


class WideCharacters:
    """Where a text has characters of several bytes, and by how much they shift all later places."""

    def __init__(self, text: np.ndarray):
        self.bytes = np.flatnonzero(text >= 0xC0)
        lead = text[self.bytes]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.shift = np.concatenate([[0], np.cumsum(excess)])
        self.chars = self.bytes - self.shift[:-1]

    def to_chars(self, at):
        """Characters before the given byte places, which must lie between characters."""
        return at - self.shift[np.searchsorted(self.bytes, at)]

    def to_bytes(self, at):
        """Bytes before the given character places."""
        return at + self.shift[np.searchsorted(self.chars, at)]


def unit_starts(text: np.ndarray, wide: WideCharacters) -> np.ndarray:
    """Character place of every unit: a run of the letters A-Z and a-z, or any other character."""
    letter = ((text | 0x20) - np.uint8(ord("a"))) < 26
    inside = (text & 0xC0) == 0x80
    inside[1:] |= letter[1:] & letter[:-1]
    return wide.to_chars(np.flatnonzero(~inside))


@dataclass(frozen=True)
class MiddleRule:
    """How texts are drawn: whole percentages, and a number that changes all draws."""

    seed: int = 1
    moved_percent: int = 90
    suffix_first_percent: int = 20

    def draws(self, doc_id: int) -> list[int]:
        digest = hashlib.sha256(f"{self.seed}:{doc_id}".encode()).hexdigest()
        return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: bytes, doc_id: int | None, rule: MiddleRule) -> tuple:
    """Number of units, form, characters of prefix and middle, and the new text of one document."""
    data = np.frombuffer(text, np.uint8)
    wide = WideCharacters(data)
    starts = unit_starts(data, wide) if text else np.zeros(0, np.int64)
    n = len(starts)
    if not text or doc_id is None or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    one, other, moved, first = rule.draws(doc_id)
    if moved % 100 >= rule.moved_percent:
        return n, "plain", None, None, text
    ends = np.append(starts, wide.to_chars(len(text)))
    chars = ends[sorted((one % (n + 1), other % (n + 1)))]
    a, b = wide.to_bytes(chars)
    prefix, middle, suffix = (m.encode() + part for m, part in
                              ((PREFIX, text[:a]), (MIDDLE, text[a:b]), (SUFFIX, text[b:])))
    if first % 100 < rule.suffix_first_percent:
        return n, "spm", int(chars[0]), int(chars[1] - chars[0]), suffix + prefix + middle
    return n, "psm", int(chars[0]), int(chars[1] - chars[0]), prefix + suffix + middle


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rule: MiddleRule = MiddleRule()) -> DataFrame:
    """Every document with its middle moved to the end, or as it was.

    Returns one row per input row: ``doc_id, n`` (units), ``form``,
    ``prefix_chars, middle_chars`` and ``output``.  The form is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``, which is the
    text itself.  What is drawn depends on the id alone, so another run gives
    the same rows.  Plain stay: the share that ``rule`` leaves out, texts that
    are null or empty, texts that contain a mark, and rows without an id.
    Repeated rows come back repeated; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rearrange(text, i, rule) for i, text in
                    zip(batch.column(0).to_pylist(), byte_texts(batch.column(1)))]
            n, form, prefix, middle, output = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                 pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(output, pa.binary()).cast(pa.string())], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one.

    Texts with a mark of their own are never rearranged, so each mark occurs
    once and the parts between them are exact.
    """
    front = F.split_part(output, F.lit(MIDDLE), F.lit(1))

    def part(mark: str, other: str) -> Column:
        return F.split_part(F.split_part(front, F.lit(mark), F.lit(2)), F.lit(other), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return F.when(form == "plain", output).otherwise(
        F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, PREFIX)))
