"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has one bit per bit of the shingles' 64-bit hashes: 1 where more
than half of them have it.  Two documents are near duplicates when their
fingerprints differ in at most ``max_distance`` bits.

Cut a fingerprint into one more segment than that distance and close the
segments to a ring.  For any two fingerprints within the distance there is a
segment from which the differences, added up along the ring, stay within a
proportional budget at every step: none in the first segment, at most one in
the first two, at most two in the first three, and so on.  The first two steps
are an equi-join key (one segment as it is, the next with one bit blanked out);
the later steps prune the pairs that share a key before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.text import byte_texts
from tallyhouse.plans.store import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Fingerprints of one key that a task compares at once; larger keys are dealt out in pairs of parts.
BLOCK = 4096
# Up to this size all pairs of many blocks are compared together.
SMALL_BLOCK = 24
# Fingerprints whose keys one task makes.
TASK_PRINTS = 16_384
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, A-Z lower-cased; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends]
    k = min(shingle_words, len(words))
    total = len(words) - k + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        stop = min(total, at + CHUNK)
        hashes = np.fromiter(
            (xxh64_intdigest(joined[a:b - 1], HASH_SEED)
             for a, b in zip(starts[at:stop], ends[at + k - 1:stop + k - 1])),
            np.uint64, stop - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _digest(text_col: str) -> Column:
    return F.xxhash64(F.col(text_col).cast("string"))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS, with_digest: bool = False) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long with the 64 bits) for every row; null text is empty.

    ``with_digest`` adds the text's own hash as ``digest``.
    """
    digest = [_digest(text_col).alias("digest")] if with_digest else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in byte_texts(batch.column(1))),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64)), *batch.columns[2:]],
                ["doc_id", "fingerprint", *batch.schema.names[2:]])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), *digest).mapInArrow(
        run, "doc_id long, fingerprint long" + ", digest long" * with_digest)


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment; never under three, as a key of two has to fit a long."""
    count = max(max_distance, 2) + 1
    cuts = [round(i * 64 / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _ring_keys(fp: Column, max_distance: int) -> list[Column]:
    """All keys of a fingerprint; those of another one within the distance share at least one."""
    segments = _segments(max_distance)
    values = [F.shiftrightunsigned(fp, a).bitwiseAND(F.lit((1 << w) - 1)) for a, w in segments]
    keys = []
    for i in range(len(segments)):
        j = (i + 1) % len(segments)
        width = segments[j][1]
        for bit in range(width):
            tag = F.lit((i * 32 + bit) << 52)
            rest = values[j].bitwiseAND(F.lit(((1 << width) - 1) ^ (1 << bit)))
            keys.append(tag.bitwiseOR(F.shiftleft(values[i], width)).bitwiseOR(rest))
    return keys


class _Ring:
    """Compares fingerprints that share a key, by the chain that starts at the key's segment."""

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        self.segments = _segments(max_distance)
        masks = [np.uint64(((1 << w) - 1) << a) for a, w in self.segments]
        count = len(masks)
        self.chains = np.array(
            [[np.bitwise_or.reduce([masks[(i + d) % count] for d in range(step)])
              for step in range(3, count + 1)] for i in range(count)],
            np.uint64).reshape(count, -1)
        self.budgets = [step * (count - 1) // count for step in range(3, count + 1)]

    def blank_bit(self, tag: np.ndarray) -> np.ndarray:
        """The blanked bit of each key, as a mask of the fingerprint."""
        first = np.array([a for a, _ in self.segments])
        return np.uint64(1) << (first[(tag // 32 + 1) % len(first)] + tag % 32).astype(np.uint64)

    def near(self, diff: np.ndarray, tag: np.ndarray) -> np.ndarray:
        """Positions of the differences that this key has to report.

        Pairs that agree on the blanked bit share all keys of the two segments
        and are left to the first of them.
        """
        keep = np.flatnonzero(((diff & self.blank_bit(tag)) != 0) | (tag % 32 == 0))
        for step, budget in enumerate(self.budgets):
            chain = self.chains[tag[keep] // 32, step]
            keep = keep[np.bitwise_count(diff[keep] & chain) <= budget]
        return keep[np.bitwise_count(diff[keep]) <= self.max_distance]

    def small_blocks(self, block: np.ndarray, tag: np.ndarray, fp: np.ndarray):
        """Links within blocks of consecutive rows: each row against the next, the next but one, ..."""
        at = np.arange(len(fp))
        for step in range(1, len(fp)):
            at = at[at + step < len(fp)]
            at = at[block[at] == block[at + step]]
            if not len(at):
                return
            found = at[self.near(fp[at] ^ fp[at + step], tag[at])]
            yield fp[found], fp[found + step]

    def large_block(self, tag: int, fp: np.ndarray):
        """Links that hold a block's groups together: rows reached once aren't compared again."""
        rest = fp
        while len(rest) > 1:
            front, rest = [rest[0]], rest[1:]
            while front and len(rest):
                one = front.pop()
                hit = self.near(rest ^ one, np.full(len(rest), tag))
                if len(hit):
                    found = rest[hit]
                    yield np.full(len(found), one), found
                    front.extend(found)
                    rest = np.delete(rest, hit)


def _compare(max_distance: int):
    ring = _Ring(max_distance)

    def links(block: np.ndarray, key: np.ndarray, fp: np.ndarray):
        _, first, size = np.unique(block, return_index=True, return_counts=True)
        tag = key >> 52
        small = np.ones(len(fp), bool)
        for at, n in zip(first[size > SMALL_BLOCK], size[size > SMALL_BLOCK]):
            small[at:at + n] = False
            yield from ring.large_block(int(tag[at]), fp[at:at + n])
        yield from ring.small_blocks(block[small], tag[small], fp[small])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows = np.concatenate([kept, rows], axis=1)
            edge = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
            last = int(np.flatnonzero(edge)[-1]) + 1 if edge.any() else 0
            kept = rows[:, last:]
            yield from found(rows[:, :last])
        yield from found(kept)

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not rows.shape[1]:
            return
        edge = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        block = np.concatenate([[0], np.cumsum(edge)])
        pairs = list(links(block, rows[0], rows[2].view(np.uint64)))
        if pairs:
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints within the distance of each other.

    Not every near pair is returned, but every two of them are connected by
    returned links.  A key held by more than ``BLOCK`` fingerprints is dealt
    out in parts, and every pair of parts is compared in a task of its own.
    """
    keyed = prints.select("fingerprint", F.explode(
        F.array(*_ring_keys(F.col("fingerprint"), max_distance))).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / F.lit(BLOCK)).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    # Spark takes the keys for no larger than the fingerprints and would broadcast them, so it is told to merge.
    blocks = keyed.join(shared.hint("merge"), "key").select(
        "key", "fingerprint",
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), parts - 1),
                              lambda other: F.least(own, other) * parts + F.greatest(own, other)))
        .alias("part"))
    return (blocks.select("key", "part", "fingerprint").repartition("key", "part")
            .sortWithinPartitions("key", "part")
            .mapInArrow(_compare(max_distance), "a long, b long").distinct())


def _groups(rows: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """``fingerprint, first_id, root``: rows are near duplicates where their fingerprints' roots agree."""
    groups = materialize(rows.groupBy("fingerprint").agg(first.alias("first_id")), "groups")
    # A few megabytes of fingerprints become very many keys, so tasks are made by rows, not by size.
    tasks = -(-groups.count() // TASK_PRINTS) or 1
    roots = connected_components(near_links(groups.repartition(tasks, "fingerprint"), max_distance))
    return materialize(
        groups.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")),
        "groups")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id that can be reached over links between
    near duplicates, the document itself included.  Copies are compared once,
    through their common fingerprint.  Null texts count as empty; texts without
    words have fingerprint 0 and link like any other.  Repeated rows come back
    repeated.  A null id never names a component; a component of rows without
    ids has a null ``component_id``.  Other columns are ignored.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = _groups(rows, F.min("doc_id"), max_distance)
    lowest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # These tables grow with the documents, so none of them is broadcast.
    return (rows.join(groups.join(lowest.hint("merge"), "root").select("fingerprint", "component_id")
                      .hint("merge"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents with one row of each group of near duplicates: the one with the smallest id.

    All columns are kept.  Rows repeated under one id stay once; different texts
    under one id are judged each by itself.  Rows without an id can't stand for a
    group and stay as they are.
    """
    named = docs.where(F.col(id_col).isNotNull())
    rows = materialize(fingerprints(named, id_col, text_col, shingle_words, with_digest=True),
                       "fingerprints")
    first = (_groups(rows, F.min(F.struct("doc_id", "digest")), max_distance)
             .groupBy("root").agg(F.min("first_id").alias("first"))
             .select("first.*"))
    texts = named.select(F.struct(*docs.columns).alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                         _digest(text_col).alias("digest"))
    return (texts.join(first.hint("merge"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
            .select("row.*").unionByName(docs.where(F.col(id_col).isNull())))
