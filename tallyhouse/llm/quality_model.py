"""A quality classifier that can be read as tables: an additive model with pair interactions.

Boosting visits the features in turn, each time with a very shallow tree on
that feature alone, and adds the tree's values to the feature's lookup table;
afterwards the pairs of features that explain most of what is left get
two-dimensional tables in the same way.  A score is then a sum of table
entries, looked up for whole batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.quality_rules import text_counts
from tallyhouse.llm.text import byte_texts

# Labelled documents that the model is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 50_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
PAIR_ROUNDS = 60
RATE = 0.1
# Least number of rows in a leaf and weight of the penalty on its value.
LEAF_ROWS = 5
PENALTY = 2.0

FEATURES = ["words", "word_length", "distinct_words", "symbols", "digits", "capitals", "shouts",
            "ends", "line_length", "repeated_lines", "repeated_words", "longest_word", "bars"]
UPPER = bytes(range(65, 91))
LETTERS = UPPER + UPPER.lower()


def text_features(text: bytes) -> list[float]:
    """The inputs of the model for one text; all are 0 for a text without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    size = len(text)
    without = lambda chars: size - len(text.translate(None, chars))
    _, chars, symbols, lines, same_lines, repeats = text_counts(text)
    capitals, letters = without(UPPER), without(LETTERS)
    return [np.log1p(n), chars / n, len(set(words)) / n ** 0.9, symbols / n,
            without(b"0123456789") / n, capitals / (letters + 1), without(b"!?") / n,
            without(b".") / n, np.log1p(n / max(lines, 1)), same_lines / max(lines, 1), repeats / n,
            np.log1p(max(map(len, words))), text.count(b" | ") / n]


def _leaves(gradient: np.ndarray, hessian: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Values of a tree with up to three leaves over ordered bins."""
    def value(g, h):
        return g / (h + PENALTY)

    def gain(g, h):
        return g * g / (h + PENALTY)

    cuts = [0, len(gradient)]
    g, h, c = (np.concatenate([[0], np.cumsum(x)]) for x in (gradient, hessian, count))
    for _ in range(2):
        best, where = 1e-9, None
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            at = at[(c[at] - c[a] >= LEAF_ROWS) & (c[b] - c[at] >= LEAF_ROWS)]
            if len(at):
                more = (gain(g[at] - g[a], h[at] - h[a]) + gain(g[b] - g[at], h[b] - h[at])
                        - gain(g[b] - g[a], h[b] - h[a]))
                if more.max() > best:
                    best, where = more.max(), int(at[more.argmax()])
        if where is None:
            break
        cuts = sorted([*cuts, where])
    out = np.empty(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = value(g[b] - g[a], h[b] - h[a])
    return out


@dataclass
class QualityModel:
    """Bin edges, one lookup table per feature and one per interacting pair."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for every row of features."""
        total = np.full(len(features), self.base)
        for i, edges in enumerate(self.edges):
            total += self.tables[i][np.searchsorted(edges, features[:, i], "right")]
        coarse = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.pair_edges)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def fit(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the tables to 0/1 labels; without rows every score is one half."""
    width = features.shape[1]
    if not len(labels):
        none = [np.empty(0)] * width
        return QualityModel(0.0, none, np.zeros((width, 1)), none, [], np.empty((0, 1, 1)))
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    edges = [_edges(features[:, i], BINS) for i in range(width)]
    bins = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(edges)]
    tables = np.zeros((width, BINS))
    counts = [np.bincount(b, minlength=BINS) for b in bins]
    total = np.full(len(labels), base)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i in range(width):
            g, h = slopes()
            step = RATE * _leaves(np.bincount(bins[i], g, BINS), np.bincount(bins[i], h, BINS),
                                  counts[i])
            tables[i] += step
            total += step[bins[i]]

    pair_edges = [_edges(features[:, i], PAIR_BINS) for i in range(width)]
    coarse = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(pair_edges)]
    cells = {p: coarse[p[0]] * PAIR_BINS + coarse[p[1]] for p in combinations(range(width), 2)}
    g, h = slopes()
    area = PAIR_BINS ** 2
    left = {p: np.sum(np.bincount(c, g, area) ** 2 / (np.bincount(c, h, area) + PENALTY))
            for p, c in cells.items()}
    pairs = sorted(left, key=left.get, reverse=True)[:PAIRS]
    pair_tables = np.zeros((len(pairs), area))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(pairs):
            g, h = slopes()
            cell = cells[pair]
            step = _pair_step(np.bincount(cell, g, area), np.bincount(cell, h, area),
                              np.bincount(cell, minlength=area))
            pair_tables[k] += step
            total += step[cell]
    return QualityModel(base, edges, tables, pair_edges, pairs,
                        pair_tables.reshape(-1, PAIR_BINS, PAIR_BINS))


def _pair_step(g: np.ndarray, h: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A tree that cuts one feature of a pair once and each side once along the other."""
    grids = [x.reshape(PAIR_BINS, PAIR_BINS) for x in (g, h, count)]
    best, out = -1.0, np.zeros((PAIR_BINS, PAIR_BINS))
    for turned in (False, True):
        a, b, c = (x.T if turned else x for x in grids)
        for cut in range(1, PAIR_BINS):
            step = np.empty((PAIR_BINS, PAIR_BINS))
            for side in (slice(0, cut), slice(cut, PAIR_BINS)):
                step[side] = _leaves(a[side].sum(0), b[side].sum(0), c[side].sum(0))
            gain = float(np.sum(step * a) - 0.5 * np.sum(step ** 2 * b))
            if gain > best:
                best, out = gain, (step.T if turned else step)
    return RATE * out.ravel()


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _feature_rows(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(t) for t in byte_texts(texts)],
                    np.float64).reshape(-1, len(FEATURES))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", label_col: str = "quality",
                        rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the model to the labelled documents that aren't held out.

    At most ``rows`` of them are used, those whose ids have the smallest
    hashes; only their features reach the driver.  Null ids and labels are left
    out.  Of an id labelled twice the smaller label counts, and of an id with
    several texts one text.
    """
    known = (labels.select(F.col(id_col).cast("long").alias("doc_id"),
                           F.col(label_col).cast("int").alias("label"))
             .where("doc_id is not null and label is not null").where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("label").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _feature_rows(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(list(values), pa.list_(pa.float64()))],
                ["doc_id", "label", "features"])

    # At most ``rows`` ids and labels of a few bytes, so they go to the texts and not the other way round.
    found = (texts.join(F.broadcast(known), "doc_id").select("doc_id", "label", "text")
             .mapInArrow(run, "doc_id long, label int, features array<double>")
             .groupBy("doc_id", "label").agg(F.min("features").alias("features")).toArrow().sort_by("doc_id"))
    values = found["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit(values.reshape(-1, len(FEATURES)), found["label"].to_numpy().astype(float))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score of a text column, 0 to 1; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(_feature_rows(texts)))

    return score(text.cast("string"))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    The model is fitted first.  Only the text decides a score.  Repeated rows
    come back repeated and other columns are ignored.
    """
    model = train_quality_model(docs, labels, id_col, text_col)
    scored = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         quality_score(model, F.col(text_col)).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The documents that the model doesn't reject, with all their columns.

    Null texts are judged like empty ones; repeated rows stay or go together, and
    rows without an id are judged as well.  Without labels nothing is rejected.
    """
    model = train_quality_model(docs, labels, id_col, text_col)
    return docs.where(quality_score(model, F.col(text_col)) >= 0.5)
