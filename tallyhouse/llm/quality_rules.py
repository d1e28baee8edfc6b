"""Quality rules whose limits follow from the documents of each language and source.

Fixed cutoffs that suit one language or site reject good text of another.
Here every (language, source) group gets its own limits, read from quantile
sketches of its documents: the sketches are built where the data lies, merged
across partitions, and the few limits are joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text import byte_texts, window_hashes, word_hashes
from tallyhouse.plans.store import materialize

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
# How far documents must lie apart, from one percentile to the next, to count as two kinds.
LEAST_GAP = {"symbols_per_word": 0.1, "repeated_lines": 0.3, "repeated_words": 0.35, "word_length": 1.5}
# Documents typical for its language that count towards every group.
BORROWED = 20
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one text.

    Lines count when they hold a word; a duplicate line equals an earlier one.
    Repeat words lie in a run of three words that the text holds at least twice.
    """
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeats = 0
    if len(words) > 3:
        _, which, count = np.unique(window_hashes(word_hashes(words), 3), return_inverse=True,
                                    return_counts=True)
        again = np.zeros(len(words) + 1, np.int64)
        at = np.flatnonzero(count[which] > 1)
        again[at] += 1
        np.subtract.at(again, np.minimum(at + 3, len(words)), 1)
        repeats = int(np.count_nonzero(np.cumsum(again[:-1])))
    return (len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeats)


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``doc_id, lang, source`` and the counts of every row's whole text; null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(t) for t in byte_texts(batch.column(3))],
                            np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(rows[:, i]) for i in range(len(COUNTS)))],
                ["doc_id", "lang", "source", *COUNTS])

    return docs.select(F.col(id_col).cast("long"), F.col(lang_col).cast("string"),
                       F.col(source_col).cast("string"), F.col(text_col).cast("string")).mapInArrow(
        run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def _measures() -> dict[str, Column]:
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {"symbols_per_word": per("n_symbols", "n_words"),
            # Three more lines: one repeated line says little about a text of a few.
            "repeated_lines": F.col("n_dup_lines") / (F.col("n_lines") + 3),
            "repeated_words": per("n_repeat_words", "n_words"),
            "word_length": per("word_chars", "n_words")}


def _base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words")))


def group_limits(counts: DataFrame) -> DataFrame:
    """One row per language and source with the upper limit of each measure.

    Good and faulty documents are two kinds, with hardly any between them.  A
    group's limit is the middle of the first gap above its median, wherever its
    documents leave one; without a gap it is their highest value.  So a fault is
    found whether one document has it or nearly half of them, and what is usual in
    a group is never a fault there.

    The percentiles of a group are those that it would have with ``BORROWED`` more
    documents, which lie at the same percentile of its language, so that a few
    bad documents can't set the limits of a small group.  Documents that fail
    whatever the limits are don't count.
    """
    good = counts.where(~_base_failed())
    names = list(_measures())
    groups = good.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(m).alias(name) for name, m in _measures().items()))
    languages = groups.groupBy(F.col("lang").alias("language")).agg(
        *(F.kll_merge_agg_double(name).alias(f"all_{name}") for name in names))
    percents = F.array(*(F.lit(i / 100) for i in range(101)))
    found = groups.join(languages, F.col("lang").eqNullSafe(F.col("language"))).select(
        "lang", "source", "n", *(F.kll_sketch_get_quantile_double(F.col(c), percents).alias(c)
                                 for name in names for c in (name, f"all_{name}")))

    def smoothed(name: str) -> Column:
        """The percentiles from the median on."""
        def percentile(q: Column) -> Column:
            def own(rank: Column) -> Column:
                return F.get(F.col(name), F.round(rank).cast("int"))

            usual = F.get(F.col(f"all_{name}"), q)
            # Ranks among the group's own documents if the borrowed ones are all below or above.
            above = q * (F.col("n") + BORROWED) / F.col("n")
            below = above - 100 * BORROWED / F.col("n")
            at_least = F.when(below > 0, F.greatest(usual, own(below))).otherwise(usual)
            return F.when(above < 100, F.least(at_least, own(above))).otherwise(at_least)

        return F.transform(F.sequence(F.lit(50), F.lit(100)), percentile)

    def limit(name: str) -> Column:
        values = F.col(name)
        gap = F.get(F.filter(F.sequence(F.lit(0), F.lit(49)), lambda i: (
            F.get(values, i + 1) - F.get(values, i) >= LEAST_GAP[name])), F.lit(0))
        middle = (F.get(values, gap) + F.get(values, gap + 1)) / 2
        return F.coalesce(middle, F.get(values, F.lit(50)))

    upper = found.select("lang", "source", *(smoothed(name).alias(name) for name in names))
    return upper.select("lang", "source", *(limit(name).alias(f"{name}_limit") for name in names))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of under 50 words and for those with more
    than half of their words in repeated runs.  Other documents are kept unless
    a measure exceeds the limit of their language and source.  Documents
    without a language or source form groups of their own.  Null texts count as
    empty, repeated rows come back repeated, and other columns are ignored.
    """
    counts = materialize(document_counts(docs, id_col, text_col, lang_col, source_col), "counts")
    # Sketches draw at random: written once, the limits are the same for every task and retry.
    limits = materialize(group_limits(counts), "limits").withColumnsRenamed(
        {"lang": "limit_lang", "source": "limit_source"})
    judged = counts.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang"))
                         & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    failed = _base_failed()
    within = F.lit(True)
    for name, measure in _measures().items():
        within &= F.coalesce(measure <= F.col(f"{name}_limit"), F.lit(True))
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"),
                         (~failed & within).alias("kept"))
