"""Words of texts, as bytes, for the operators that read whole documents.

A word is a maximal run of characters other than the space and the five ASCII
controls from tab to carriage return.  ``bytes.split`` cuts UTF-8 at exactly
those characters, so texts are read from Arrow as bytes and never decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def byte_texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column one by one, null as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One well-mixed 64-bit number per word."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def word_count(text: Column) -> Column:
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words.

    The sum of the words' hashes times odd powers, built by doubling, so the
    cost grows with the logarithm of the length.
    """
    out, done, power = None, 0, hashes
    size, factor = 1, np.uint64(0x9E3779B97F4A7C15)
    n = len(hashes) - length + 1
    while done < length:
        if length & size:
            part = power[done:done + n]
            out = part.copy() if out is None else _mix(out * factor + part)
            done += size
        if done < length:
            power = _mix(power[:-size] * factor + power[size:])
            size *= 2
    return out


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
