"""Passages that repeat across documents, found by seed and extend.

Of every window of ``min_words`` consecutive words one short run of words is
the anchor: the one with the smallest hash (winnowing).  Equal windows have
equal anchors at equal places, so documents that share a passage meet at its
anchors.  The windows of one anchor form a unit.  Where a whole unit occurs in
an earlier document, the match extends over all of its windows in both
directions; where an anchor is shared but its surroundings differ, a passage
begins or ends there, and its windows are compared one by one.

No pair of documents is ever formed.  Every step is a minimum over equal keys
and an equi-join, so a passage in a million documents costs a million rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text import byte_texts, window_hashes, word_hashes
from tallyhouse.plans.store import materialize

MIN_WORDS = 50
ANCHOR_SHARE = 0.5


def text_units(words: list[bytes], min_words: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, hash of all windows, first and last window of every unit of a text."""
    hashes = word_hashes(words)
    anchor_words = max(1, int(min_words * ANCHOR_SHARE))
    anchors = window_hashes(hashes, anchor_words)
    reach = min_words - anchor_words + 1
    place = np.lib.stride_tricks.sliding_window_view(anchors, reach).argmin(axis=1)
    place = place + np.arange(len(place))
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.concatenate([first[1:] - 1, [len(place) - 1]])
    windows = window_hashes(hashes, min_words)
    whole = windows[first] * np.uint64(3) + windows[last] * np.uint64(0x9E3779B97F4A7C15)
    return anchors[place[first]], whole + (last - first).astype(np.uint64), first, last


def _units(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(byte_texts(batch.column(2))):
                words = text.split()
                if len(words) >= min_words:
                    found.append(text_units(words, min_words))
                    rows.append(np.full(len(found[-1][0]), i))
            if rows:
                anchor, whole, first, last = (np.concatenate(x) for x in zip(*found))
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at),
                     pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    ["doc_id", "version", "anchor", "whole", "first", "last"])
    return run


def _windows(min_words: int):
    """Hashes of the single windows of the units listed with each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, hashes = [], [], []
            for i, (text, units) in enumerate(zip(byte_texts(batch.column(2)), batch.column(3))):
                at = np.concatenate([np.arange(u["first"], u["last"] + 1) for u in units.as_py()])
                rows.append(np.full(len(at), i))
                starts.append(at)
                hashes.append(window_hashes(word_hashes(text.split()), min_words)[at])
            if rows:
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at),
                     pa.array(np.concatenate(hashes).view(np.int64)),
                     pa.array(np.concatenate(starts).astype(np.int32))],
                    ["doc_id", "version", "window", "first"])
    return run


def repeated_windows(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id.

    ``texts`` has ``doc_id, version, text``; the version tells apart different
    texts under one id.  Returns ``doc_id, version, first, last``: the first and
    last window of a run, by the position of their first word.
    """
    units = materialize(
        texts.where("doc_id is not null").select("doc_id", "version", "text").mapInArrow(
            _units(min_words), "doc_id long, version long, anchor long, whole long, first int, last int"),
        "units")
    earliest = units.groupBy("anchor", "whole").agg(F.min("doc_id").alias("origin"))
    # Anchors whose surroundings differ between documents: passages begin or end there.
    ends = (earliest.groupBy("anchor").agg(F.min("origin").alias("low"), F.max("origin").alias("high"))
            .where("low < high").select("anchor", F.lit(True).alias("differs")))
    known = earliest.join(ends, "anchor", "left").select("whole", "origin", "differs")
    seen = materialize(
        units.drop("anchor").join(known, "whole").where("origin < doc_id or differs")
        .select("doc_id", "version", "first", "last", (F.col("origin") < F.col("doc_id")).alias("repeats")),
        "seeds")
    open_units = (seen.where("not repeats").groupBy("doc_id", "version")
                  .agg(F.collect_list(F.struct("first", "last")).alias("units")))
    windows = materialize(
        texts.join(open_units, ["doc_id", "version"]).select("doc_id", "version", "text", "units")
        .mapInArrow(_windows(min_words), "doc_id long, version long, window long, first int"),
        "windows")
    origins = (windows.groupBy("window").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("high"))
               .where("origin < high").select("window", "origin"))
    single = (windows.join(origins, "window").where("origin < doc_id")
              .select("doc_id", "version", "first", F.col("first").alias("last")))
    return seen.where("repeats").select("doc_id", "version", "first", "last").unionByName(single)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the passages that an earlier one has already.

    A word goes if it lies in a window of ``min_words`` words whose sequence
    also starts in a document with a smaller id.  Returns one row per input row:
    ``doc_id, n_words, n_removed`` and ``kept``, the words left, joined by single
    spaces.  Null texts count as empty.  Rows without an id lose nothing and take
    nothing from others.  Repeated rows come back repeated, as they share their
    id; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.crc32(text.cast("binary")).alias("version"), text.alias("text"))
    spans = repeated_windows(texts, min_words).groupBy("doc_id", "version").agg(
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, first, last in zip(byte_texts(batch.column(1)), *batch.columns[2:]):
                words = text.split()
                counts.append(len(words))
                if first.is_valid and len(first):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, first.values.to_numpy(), 1)
                    np.subtract.at(change, last.values.to_numpy() + min_words, 1)
                    left = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                    words = [words[i] for i in left]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return (texts.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "first", "last")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string"))
