"""A training mixture: how much of each source to take, to the word.

Sources compete for the mixture's words by Sainte-Lague apportionment: each word
goes to the source with the highest quotient of weight and words won so far,
and a source that has won twice what it holds leaves the race.  With blocks of a
single word, small sources meet their targets in a corpus of any size.  The
documents of a source are spread over shards, as many as its size asks for, and
the shards compete for the source's words in the same way.  A shard then takes
its documents in a seeded order, from the start again when the quota exceeds
what it holds, until the quota is full.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.text import WORD_PATTERN, word_count

WORD = re.compile(WORD_PATTERN)
MAX_REPEATS = 2.0
SEED = 17
# One shard for about so many words of a source, up to the greatest number, which has to be a
# power of two.  Each shard cuts one document at most, so it should hold many.
SHARD_WORDS = 250_000
MOST_SHARDS = 1024
# Rows of quotas, each of about a hundred bytes, that are sent to every task instead of joined.
BROADCAST_QUOTAS = 100_000


def capped_targets(sizes: Mapping, weights: Mapping, total: float,
                   max_repeats: float = MAX_REPEATS) -> dict:
    """Split a total by weight; no share exceeds ``max_repeats`` times its size.

    What a capped source can't take goes to the others by weight, until none is
    above its cap.
    """
    targets, open_sources, left = {}, set(sizes), total
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources
                if left * weights[s] >= max_repeats * sizes[s] * weight}
        if not full:
            targets |= {s: left * weights[s] / weight for s in open_sources}
            break
        targets |= {s: max_repeats * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def sainte_lague(votes: Sequence[float], seats: int) -> list[int]:
    """Seats by highest quotients votes / (2 x seats + 1); ties go to the earlier entry.

    Starts from what every entry gets for sure, so the cost depends on the
    number of entries and not on that of seats.
    """
    total = sum(votes)
    if total <= 0:
        return [0] * len(votes)
    # Rounding moves the divisor by at most half a seat per entry, so these seats are certain.
    sure = max(0.0, seats - len(votes) / 2) / total
    out = [max(0, int(sure * v - 0.5)) for v in votes]
    queue = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, out))]
    heapq.heapify(queue)
    for _ in range(seats - sum(out)):
        _, i = queue[0]
        out[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * out[i] + 1), i))
    return out


def source_quotas(weights: Mapping, caps: Mapping, words: int) -> dict:
    """Words that every source wins; one that reaches its cap leaves the race.

    Quotients of different sources don't depend on each other, so those that
    stay win what they'd win without the others.
    """
    won, racing = {}, list(weights)
    while racing:
        found = dict(zip(racing, sainte_lague([weights[s] for s in racing], words)))
        full = {s: caps[s] for s in racing if found[s] >= caps[s]}
        won |= full or found
        words -= sum(full.values())
        racing = [s for s in racing if s not in full] if full else []
    return won


def cell_quotas(cells: Mapping[tuple, int], quotas: Mapping) -> dict:
    """Words to take from every (source, shard) cell; those of a source add up to its quota."""
    shards = defaultdict(list)
    for source, shard in sorted(cells, key=lambda c: c[1]):
        shards[source].append(shard)
    out = {}
    for source, words in quotas.items():
        votes = [cells[source, shard] for shard in shards[source]]
        for shard, quota in zip(shards[source], sainte_lague(votes, words)):
            out[source, shard] = quota
    return out


def plan_mixture(docs: DataFrame, weigh: Callable[[Sequence], Sequence[float]], share: float,
                 carry: Sequence[str], source_col: str = "source", text_col: str = "text",
                 id_col: str = "doc_id", max_repeats: float = MAX_REPEATS,
                 seed: int = SEED) -> DataFrame:
    """Every document with the words that the mixture takes of it.

    ``weigh`` gives the positive weights of the sources, which it gets ordered
    by code point with null last.  The mixture has ``share`` times the words of
    all documents.  Returns ``row`` (a struct of the ``carry`` columns), ``size``
    and ``source_size`` in words, the source's ``target`` and ``taken``.

    Repeats count: of a document taken once and a half, ``taken`` is 1.5 times
    its size.  Its order depends on the seed, the id and the size only, so
    reruns agree.  Null texts and texts without words have size 0 and nothing
    is taken of them.  The driver holds a few numbers for each source and part;
    sources are the named parts of a corpus.
    """
    id_text = F.col(id_col).cast("string")
    sized = docs.select(
        F.struct(*carry).alias("row"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col).cast("string")).alias("size"), id_text.alias("id"))
    sized = sized.select("row", "source", "size",
                         F.xxhash64("id", "size", F.lit(seed)).alias("place"))
    part = F.pmod("place", F.lit(MOST_SHARDS))
    found = sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("size")).collect()

    sources = sorted({r.source for r in found}, key=lambda s: (s is None, s or ""))
    words = sum(r["size"] for r in found)
    sizes = dict.fromkeys(sources, 0)
    for r in found:
        sizes[r.source] += r["size"]
    shards = dict.fromkeys(sources, 1)
    for source in sources:
        while shards[source] < MOST_SHARDS and shards[source] * SHARD_WORDS < sizes[source]:
            shards[source] *= 2
    cells = defaultdict(int)
    for r in found:
        cells[r.source, r.part % shards[r.source]] += r["size"]
    weights = dict(zip(sources, weigh(sources)))
    targets = capped_targets(sizes, weights, share * words, max_repeats)
    caps = {s: int(max_repeats * sizes[s]) for s in sources}
    quotas = cell_quotas(cells, source_quotas(weights, caps, round(share * words)))
    table = []
    for r in found:
        cell = r.source, r.part % shards[r.source]
        passes, rest = divmod(quotas[cell], cells[cell]) if cells[cell] else (0, 0)
        table.append((r.source, r.part, cell[1], sizes[r.source], float(targets[r.source]), passes, rest))
    table = docs.sparkSession.createDataFrame(
        table, "of string, of_part long, shard long, source_size long, target double, passes long, "
               "rest long")
    # With few sources the quotas go to every task, and the texts are shuffled only to be ordered.
    if len(found) <= BROADCAST_QUOTAS:
        table = F.broadcast(table)

    order = Window.partitionBy("source", "shard").orderBy("place", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = F.sum("size").over(order) - F.col("size")
    part_taken = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - before))
    return (sized.withColumn("part", part.cast("long"))
            .join(table, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
            .select("row", "source", "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + part_taken).cast("long").alias("taken")))


def mix_sources(docs: DataFrame, weigh: Callable[[Sequence], Sequence[float]], share: float,
                source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                length_col: str | None = None, seed: int = SEED) -> DataFrame:
    """The mixture itself: documents in the columns of the input, repeated as often as taken.

    The last document that a shard takes in part is cut behind its last word
    taken.  Documents of which nothing is taken are left out.  ``length_col``
    names a column with the text's length, to be brought up to date.
    """

    # Only texts that are cut leave Arrow.
    @F.arrow_udf("string")
    def cut(texts: pa.Array, counts: pa.Array) -> pa.Array:
        partial = pc.greater_equal(counts, 0)
        parts = [text[:next(islice(WORD.finditer(text), count - 1, None)).end()]
                 for text, count in zip(texts.filter(partial).to_pylist(),
                                        counts.filter(partial).to_pylist())]
        return pc.replace_with_mask(texts, partial, pa.array(parts, texts.type))

    planned = plan_mixture(docs, weigh, share, docs.columns, source_col, text_col, id_col, seed=seed)
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0)
    part = F.when(F.col("taken") > whole * F.col("size"),
                  F.array((F.col("taken") - whole * F.col("size")).cast("long")))
    copies = planned.select("row", F.explode(F.concat(
        F.array_repeat(F.lit(-1).cast("long"), whole.cast("int")),
        F.coalesce(part, F.array().cast("array<long>")))).alias("words"))
    clean = copies.select("row", cut(F.col("row")[text_col].cast("string"), "words").alias("text"))
    new = {text_col: F.col("text")}
    if length_col and length_col in docs.columns:
        new[length_col] = F.length("text").cast(docs.schema[length_col].dataType)
    return clean.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
