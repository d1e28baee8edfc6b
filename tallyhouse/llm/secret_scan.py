"""Secrets in texts: known forms, and strings that compress to almost nothing less.

Besides assignments to credential names, access key ids and long hex strings,
a string that stands behind a sensitive word is reported when it is new to a
compressor: zstandard, primed with a dictionary of common identifiers, packs
the text around the candidate with and without it, and the bytes it adds are
compared with its length.  Names, paths and words repeat parts of their
surroundings or of the dictionary; random strings do not.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED = 8

# A candidate starts within 48 characters after a sensitive word, however long it is.
STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIN_CANDIDATE = 16
LETTER = re.compile(r"[A-Za-z]")
SENSITIVE = re.compile(
    r"passw|passphrase|secret|token|api.?key|private.?key|access.?key|credential|bearer|auth",
    re.IGNORECASE | re.ASCII)
SENSITIVE_REACH = 48
# Characters around a candidate that the compressor sees first.
SURROUNDINGS = 1024
# Added bytes per character from which a string counts as new.
NOVELTY = 0.85
# The same for strings that change between letters and digits once in five characters or more often.
# Names hardly do, and random small letters and digits can't add 0.85 bytes each.
NOVELTY_ALTERNATING = 0.6
CHANGE = re.compile(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")

# Identifiers and fragments that are common in source code and settings.
IDENTIFIERS = """
abstract access account action address admin algorithm allocate amount application argument array
assert async attribute authorization average await backend balance binary block boolean bottom
boundary branch broadcast browser buffer build button cache callback cancel category channel
character checkpoint checksum children class client close cluster collection column command comment
commit component compress compute config connection constant constructor container content context
controller convert cookie copy count counter create current cursor database datetime debug decode
default define delete dependency description destination device dictionary directory disable
document domain double download duration dynamic element email enable encode endpoint entity
environment error event example exception execute execution export expression extension factory
false field filename filter final finish float folder format forward function generate global group
handler header height hidden history host http https identifier image import include index
information initialize input insert install instance integer interface internal interval iterator
java javascript join json keep kernel key keyboard keyword kind label lambda language large last
latest layer layout leader left length level library license limit line link list listener load
local locale location lock log logger login logout long lookup loop machine main manager map mapping
margin master match matrix maximum media member memory menu merge message metadata method metric
middle minimum missing mode model modified module monitor month mount mouse move multiple mutable
name namespace native navigation nested network node normal notification null number object observer
offset online open operation operator option order organization origin output overflow override
owner package padding page panel parallel parameter parent parse parser partition password patch
path pattern payload pending percent performance permission person phone pipeline platform player
plugin pointer policy pool popup port position prefix prepare preview previous primary print
priority private process processor product profile program progress project promise property
protected protocol provider proxy public publish query queue quit random range read ready receive
record recursive redirect reference refresh region register registry relation release reload remote
remove render replace reply repository request required reset resize resolve resource response
result resume retry return revision right role root route router row rule runtime sample save scale
schedule schema scope screen script scroll search second secret section security segment select
sender sequence serialize server service session setting setup shape shared shell show shutdown
signal simple single size snapshot socket software sort source space spec split stack standard start
state static statistics status step stop storage store stream string struct style submit success
suffix summary support switch symbol sync system table tag target task team template temporary
terminal test text theme thread threshold throw time timeout timestamp title toggle token tool total
track traffic transaction transfer transform transport tree trigger true type undefined unique unit
unknown unlock update upgrade upload user username utility valid validate value variable vector
vendor version vertical video view virtual visible visitor volume wait warning watch web weight
widget width window word worker workflow workspace wrapper write xml yaml year yield zip zone
""".split()
# Stands before the surroundings: in a short text, names would look new too.
KNOWN = " ".join(reversed(IDENTIFIERS))[:2048]


def _compressor() -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(
        " ".join([*IDENTIFIERS, *(w.capitalize() for w in IDENTIFIERS), "0123456789",
                  "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]).encode(),
        dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=primed)


def novelty(text: str, start: int, end: int, compressor: zstandard.ZstdCompressor) -> float:
    """Bytes that a string adds to its compressed surroundings, per character."""
    around = (KNOWN + text[max(0, start - SURROUNDINGS):start] + text[end:end + SURROUNDINGS]).encode()
    more = len(compressor.compress(around + text[start:end].encode()))
    return (more - len(compressor.compress(around))) / (end - start)


def find_secrets(text: str, compressor: zstandard.ZstdCompressor) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret itself) of every secret, in order of position."""
    spans = [("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        spans += [(kind, *m.span(), m.start()) for m in pattern.finditer(text)]
    starts = sorted(a for _, a, _, _ in spans)
    # Furthest end of the known forms up to each start.
    reach = list(accumulate((b for _, b in sorted((a, b) for _, a, b, _ in spans)), max))
    # Candidates run to the end of their string, so two of them overlap where they share it.
    reported = set()
    words = [m.end() for m in SENSITIVE.finditer(text)]
    strings = [m.span() for m in STRING.finditer(text)] if words else []
    ends = [end for _, end in strings]
    # Bytes that the longest candidate of a string adds; a shorter one hardly adds more.
    added = {}
    for word in words:
        for first, end in (strings[i] for i in range(bisect_right(ends, word), len(strings))):
            start = max(first, word)
            if start > word + SENSITIVE_REACH:
                break
            size = end - start
            before = bisect_left(starts, end)
            if (size < MIN_CANDIDATE or end in reported or (before and reach[before - 1] > start)
                    or added.get(end, size) + MIN_CANDIDATE < NOVELTY_ALTERNATING * size
                    or not LETTER.search(text, start, end)):
                continue
            new = novelty(text, start, end, compressor)
            added.setdefault(end, new * size)
            alternating = 5 * len(CHANGE.findall(text, start, end)) >= size
            if new >= (NOVELTY_ALTERNATING if alternating else NOVELTY):
                spans.append(("novel", start, end, start))
                reported.add(end)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("secret_start", T.LongType())]))


def secret_spans(text: Column) -> Column:
    """The secrets of a text column as an array of ``kind, start, end, secret_start``.

    Positions are code points, ends exclusive.  Null texts count as empty.
    """

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        compressor = _compressor()
        return texts.map(lambda t: [dict(zip(SPANS.elementType.names, s))
                                    for s in find_secrets(t or "", compressor)])

    return spans(text.cast("string"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, secrets`` for every row: the spans found in its whole text, perhaps none.

    Repeated rows come back repeated, null ids stay null, and other columns are ignored.
    """
    return docs.select(F.col(id_col).alias("doc_id"), secret_spans(F.col(text_col)).alias("secrets"))


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = None,
                   mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by a mark; no row and no column is dropped.

    Of an assignment only the value goes.  Overlapping secrets become one mark.
    A null text stays null.  ``length_col`` names a column that holds the
    text's length and is brought up to date where a text changed.
    """

    # Texts are read from Arrow one by one, and those without secrets stay there.
    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        compressor = _compressor()
        changed, found = [], []
        for value in texts:
            text = value.as_py() or ""
            out, done = [], 0
            for _, _, end, start in sorted(find_secrets(text, compressor), key=lambda s: s[3]):
                if start >= done:
                    out += [text[done:start], mark]
                done = max(done, end)
            changed.append(bool(out))
            if out:
                found.append("".join(out) + text[done:])
        return pc.replace_with_mask(texts, pa.array(changed, pa.bool_()), pa.array(found, texts.type))

    clean = docs.withColumn(text_col, redacted(F.col(text_col).cast("string")))
    if length_col and length_col in docs.columns:
        kind = docs.schema[length_col].dataType
        clean = clean.withColumn(length_col, F.length(text_col).cast(kind))
    return clean
