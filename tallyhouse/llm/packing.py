"""Packing tokenised documents into training sequences of a fixed length.

Documents become token ids; only those longer than a sequence are cut.  Pieces
are dealt over packing groups by a hash of their id, and each group is packed
on its own: a sequence is first filled greedily with the longest pieces that
fit, then its smallest piece is given back for two unpacked ones that fill the
widened gap more tightly.  Packing needs only the lengths of pieces, so their
tokens stay out of the groups.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.plans.store import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Pieces that one task packs; the last sequence of a group may stay unfilled.
GROUP_PIECES = 20_000
# Tasks that groups are spread over at most; each packs its groups one after another.
MOST_TASKS = 20_000
# Words whose ids a task remembers.
CACHED_WORDS = 500_000
# New words encoded at once, and bytes of text whose words are looked up together.
LEARNED_WORDS = 2000
TEXT_BYTES = 4 << 20


class WordTokenizer:
    """Ids of whole texts for a tokenizer that never joins words across white space.

    Words repeat, so their ids are remembered and only new words are encoded,
    most of them many at a time: a run of letters gets exactly one token that
    ends a word, and so does punctuation behind it, which tells where the next
    word's ids begin.  Words and ids are held as Arrow columns, which take a
    fraction of the memory of as many Python objects.
    """

    def __init__(self, path: str):
        # One thread: Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words = pa.array([], pa.large_string())
        self.tokens = pa.array([], pa.large_list(pa.uint32()))
        self.met_again = np.zeros(0, bool)

    def ids(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        places = self._places(words.dictionary)[words.indices.to_numpy()]
        ids = self.tokens.take(pa.array(places))
        ends = ids.offsets.to_numpy()[split.offsets.to_numpy()].tolist()
        data = ids.flatten().to_numpy().astype("<u4", copy=False)
        for start, stop in zip(ends, ends[1:]):
            yield data[start:stop].tobytes()

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each of some distinct words is remembered; new ones are learned."""
        if len(self.words) > CACHED_WORDS:
            # Words met again since the last time stay, at most half as many as fit.
            keep = pa.array(np.flatnonzero(self.met_again)[-(CACHED_WORDS // 2):])
            self.words, self.tokens = self.words.take(keep), self.tokens.take(keep)
            self.met_again = np.zeros(len(keep), bool)
        places = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)
        self.met_again[places[places >= 0]] = True
        new = np.flatnonzero(places < 0)
        places[new] = len(self.words) + np.arange(len(new))
        learned = words.take(pa.array(new))
        ids = [one for at in range(0, len(new), LEARNED_WORDS)
               for one in self._learn(learned[at:at + LEARNED_WORDS].to_pylist())]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        tokens = pa.LargeListArray.from_arrays(
            pa.array(ends, pa.int64()), pa.array(np.frombuffer(b"".join(ids), "<u4"), pa.uint32()))
        self.words = pa.concat_arrays([self.words, learned])
        self.tokens = pa.concat_arrays([self.tokens, tokens])
        self.met_again = np.concatenate([self.met_again, np.zeros(len(new), bool)])
        return places

    def _learn(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        found: dict[str, bytes] = {}
        plain, ends, others = [], [], []
        for word in words:
            letters = word.rstrip(".,")
            if letters.lower().isalpha():
                plain.append(word)
                ends.append(1 + (len(letters) < len(word)))
            else:
                others.append(word)
        if plain:
            ids = np.array(self._encode([" ".join(plain)])[0].ids, "<u4")
            stops = np.flatnonzero(self.ends_word[ids]) + 1
            last = np.cumsum(ends) - 1
            if len(stops) == last[-1] + 1 and stops[-1] == len(ids):
                data, cuts = ids.tobytes(), (4 * stops[last]).tolist()
                for word, start, stop in zip(plain, [0, *cuts], cuts):
                    found[word] = data[start:stop]
            else:
                others += plain
        for word, one in zip(others, self._encode(others)):
            found[word] = np.array(one.ids, "<u4").tobytes()
        return [found[word] for word in words]

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file; the tasks of a Python worker share it and the words it knows."""
    return WordTokenizer(path)


def _portions(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts, together a few megabytes; null as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    part = np.cumsum(pc.binary_length(texts).to_numpy()) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        yield texts[start:stop]


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = SEQUENCE_TOKENS,
                 with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``limit`` tokens: ``doc_id, piece, start, length, ids_crc32`` and ``ids``.

    Every document ends with one more token, id 0, so a null or empty text has
    a piece of one token.  ``start`` counts the document's tokens before the
    piece; ``ids_crc32`` is that of the little-endian unsigned 32-bit ids.
    """
    size = 4 * limit
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            docs = iter(batch.column(0).to_pylist())
            for texts in _portions(batch.column(1)):
                yield pieces(zip(islice(docs, len(texts)), tokenizer.ids(texts)))
                # Otherwise each Python worker keeps what its largest portion took.
                pa.default_memory_pool().release_unused()

    def pieces(documents: Iterator[tuple[int | None, bytes]]) -> pa.RecordBatch:
        rows = []
        for doc, ids in documents:
            ids += end
            for piece, at in enumerate(range(0, len(ids), size)):
                part = ids[at:at + size]
                rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
        columns = [list(c) for c in zip(*rows)] or [[]] * 6
        arrays = [pa.array(c, t) for c, t in zip(
            columns, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        if with_ids:
            tokens = pa.array(np.frombuffer(b"".join(columns[5]), "<i4"))
            ends = np.concatenate([[0], np.cumsum(columns[3], dtype=np.int64)])
            arrays.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens))
            names.append("ids")
        return pa.RecordBatch.from_arrays(arrays, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, schema + (", ids array<int>" if with_ids else ""))


class _Lengths:
    """Unpacked pieces by length, with the lengths that are left in order."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(lengths, kind="stable")
        values, first = np.unique(lengths[order], return_index=True)
        self.rows = {int(v): part.tolist() for v, part in zip(values, np.split(order, first[1:]))}
        self.left = [int(v) for v in values]

    def take(self, length: int) -> int:
        rows = self.rows[length]
        row = rows.pop()
        if not rows:
            del self.left[bisect_left(self.left, length)]
        return row

    def give_back(self, length: int, row: int) -> None:
        if not self.rows[length]:
            insort(self.left, length)
        self.rows[length].append(row)

    def longest(self, room: int) -> int:
        """Greatest length left that fits, 0 for none."""
        at = bisect_right(self.left, room)
        return self.left[at - 1] if at else 0

    def best_two(self, room: int) -> tuple[int, int]:
        """The two lengths left that fill a gap best; (0, 0) if no two fit."""
        best, pair = 0, (0, 0)
        low, high = 0, bisect_right(self.left, room) - 1
        while low <= high:
            a, b = self.left[low], self.left[high]
            if a + b > room or low == high and len(self.rows[a]) < 2:
                high -= 1
            else:
                if a + b > best:
                    best, pair = a + b, (a, b)
                    if best == room:
                        break
                low += 1
        return pair


def pack(lengths: np.ndarray, limit: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, each of 1 to ``limit`` tokens."""
    left = _Lengths(lengths)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while left.left:
        bin_, room = [], limit
        while length := left.longest(room):
            bin_.append((length, left.take(length)))
            room -= length
        if room and len(bin_) > 1:
            smallest, row = bin_[-1]
            pair = left.best_two(room + smallest)
            if sum(pair) > smallest:
                bin_.pop()
                bin_ += [(x, left.take(x)) for x in pair]
                left.give_back(smallest, row)
        at = 0
        for length, row in bin_:
            sequence[row], offset[row] = number, at
            at += length
        number += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                   text_col: str = "text", limit: int = SEQUENCE_TOKENS,
                   with_ids: bool = True) -> DataFrame:
    """Pack all documents into as few sequences of at most ``limit`` tokens as the method can.

    One row per piece (see :func:`token_pieces`) with its ``sequence_id`` and
    its ``offset`` there; the pieces of a sequence follow each other without a
    gap.  Sequence ids are unique but not dense.  ``with_ids=False`` gives the
    plan without the tokens.  The tokenizer must never join words across white
    space, and its file must lie at the same path on every executor.  Null and
    empty texts are documents of one token; repeated rows are packed as often
    as they occur; null ids stay null; other columns are ignored.
    """
    # By place in the written table, as equal rows would all fall into one group otherwise.
    pieces = materialize(
        token_pieces(docs, tokenizer_path, id_col, text_col, limit, with_ids)
        .withColumn("place", F.monotonically_increasing_id()), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    tasks = min(2 * groups, MOST_TASKS)

    def run(group: pa.Table) -> pa.Table:
        # The texts are tokenised by now; the worker lives on and would keep the words it knows.
        word_tokenizer.cache_clear()
        pa.default_memory_pool().release_unused()
        # In a fixed order, so that a group that has to be packed again is packed the same.
        group = group.sort_by("place")
        sequence, offset = pack(group["length"].to_numpy(), limit)
        first = group["packing_group"][0].as_py() << 32
        return pa.table({"place": group["place"], "sequence_id": sequence + first, "offset": offset})

    # Only lengths go to Python; the tokens join their places in Spark, which can spill them.
    group = F.pmod(F.xxhash64("place"), F.lit(groups)).cast("long")
    places = (pieces.select("place", "length", group.alias("packing_group"))
              .repartition(tasks, "packing_group")
              .groupBy("packing_group")
              .applyInArrow(run, "place long, sequence_id long, offset long"))
    return (pieces.repartition(tasks, "place")
            .join(places.repartition(tasks, "place").hint("merge"), "place").drop("place"))
