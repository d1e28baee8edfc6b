"""Allow and block lists over urls, probed in a memory-mapped array of sorted digests.

The rules are written once, as one binary file in the shared checkpoint folder:
sorted 64-bit xxhash keys of hosts and of whole rules, with the strings behind
them.  Spark hands the file to every executor, where tasks map it into memory,
find keys by vectorised binary search and confirm each hit against the stored
string, so two strings with one digest are never mixed up.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.text import byte_texts
from tallyhouse.plans.store import new_scratch_folder

COPY_BYTES = 8 << 20


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains, where the url's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class _Digests:
    """Sorted keys with the strings they stand for and one number for each."""

    def __init__(self, keys, ends, values, strings):
        self.keys, self.ends, self.values, self.strings = keys, ends, values, strings

    @classmethod
    def build(cls, values: dict[bytes, int]) -> "_Digests":
        order = sorted((xxh64_intdigest(s), s) for s in values)
        return cls(np.array([k for k, _ in order], np.uint64),
                   np.cumsum([len(s) for _, s in order], dtype=np.int64),
                   np.array([values[s] for _, s in order], np.int64),
                   np.frombuffer(b"".join(s for _, s in order), np.uint8))

    def arrays(self) -> list[np.ndarray]:
        return [self.keys, self.ends, self.values, self.strings]

    def string(self, at: int) -> bytes:
        return self.strings[self.ends[at - 1] if at else 0:self.ends[at]].tobytes()

    def find(self, strings: list[bytes]) -> np.ndarray:
        """Row of each string, -1 where it isn't listed."""
        wanted = np.fromiter(map(xxh64_intdigest, strings), np.uint64, len(strings))
        at = np.searchsorted(self.keys, wanted)
        out = np.full(len(strings), -1, np.int64)
        same = np.flatnonzero(at < len(self.keys))
        for i in same[self.keys[at[same]] == wanted[same]]:
            row = at[i]
            while row < len(self.keys) and self.keys[row] == wanted[i]:
                if self.string(row) == strings[i]:
                    out[i] = row
                    break
                row += 1
        return out


class RuleIndex:
    """The digests of all rules, of their hosts, and the path lengths listed for each host."""

    def __init__(self, hosts: _Digests, rules: _Digests, lengths: np.ndarray):
        self.hosts, self.rules, self.lengths = hosts, rules, lengths

    @classmethod
    def build(cls, rules: Iterable[UrlRule], verdicts: list[str]) -> "RuleIndex":
        listed, by_host = {}, defaultdict(set)
        for rule in rules:
            host, path = rule.host.encode().lower(), rule.path.encode()
            listed[host + b"\n" + path] = verdicts.index(rule.verdict)
            by_host[host].add(len(path))
        spans, lengths = {}, []
        for host, found in by_host.items():
            spans[host] = len(lengths) << 20 | len(found)
            lengths += sorted(found)
        return cls(_Digests.build(spans), _Digests.build(listed), np.array(lengths, np.int64))

    def write(self, spark: SparkSession) -> str:
        """Write the file to the shared folder and name it to the executors; returns that name."""
        arrays = [*self.hosts.arrays(), *self.rules.arrays(), self.lengths]
        head = np.array([a.nbytes for a in arrays], np.int64)
        name = f"url-rules-{uuid.uuid4().hex}"
        folder = new_scratch_folder(spark, "url-rules")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        for part in [head, *arrays]:
            view = memoryview(part.view(np.uint8))
            for at in range(0, len(view), COPY_BYTES):
                out.write(bytearray(view[at:at + COPY_BYTES]))
            pad = -part.nbytes % 8
            if pad:
                out.write(bytearray(pad))
        out.close()
        spark.sparkContext.addFile(path.toString())
        return name

    @classmethod
    def open(cls, name: str) -> "RuleIndex":
        """Map the executor's copy of the file."""
        data = np.memmap(SparkFiles.get(name), np.uint8, "r")
        sizes, at, parts = data[:72].view(np.int64), 72, []
        kinds = [np.uint64, np.int64, np.int64, np.uint8] * 2 + [np.int64]
        for size, kind in zip(sizes, kinds):
            parts.append(data[at:at + size].view(kind))
            at += size + -size % 8
        return cls(_Digests(*parts[:4]), _Digests(*parts[4:8]), parts[8])

    def judge(self, hosts: list[bytes], paths: list[bytes]) -> np.ndarray:
        """Row of the longest rule that fits each url, -1 for none."""
        distinct = {h: i for i, h in enumerate(dict.fromkeys(hosts))}
        owner, parents = [], []
        for host, i in distinct.items():
            at = 0
            while True:
                owner.append(i)
                parents.append(host[at:])
                at = host.find(b".", at) + 1
                if not at:
                    break
        listed = defaultdict(list)
        for k in np.flatnonzero((rows := self.hosts.find(parents)) >= 0):
            start, count = divmod(int(self.hosts.values[rows[k]]), 1 << 20)
            for length in self.lengths[start:start + count]:
                listed[owner[k]].append((parents[k], int(length)))
        tries = [(len(parent) + length, len(parent), i, parent + b"\n" + paths[i][:length])
                 for i, host in enumerate(hosts)
                 for parent, length in listed.get(distinct[host], ())
                 if len(paths[i]) >= length]
        tries.sort(key=lambda t: t[:3])
        out = np.full(len(hosts), -1, np.int64)
        found = self.rules.find([t[3] for t in tries])
        for (_, _, i, _), row in zip(tries, found):
            if row >= 0:
                out[i] = row
        return out


def split_url(url: bytes) -> tuple[bytes, bytes]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    rest = url.partition(b"://")[2].partition(b"#")[0].partition(b"?")[0]
    host, slash, path = rest.partition(b"/")
    return host.lower(), slash + path


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per input row: id, ``host, path, rule, verdict``.

    The longest fitting rule decides, of rules equally long the one with the
    longer host; a url that no rule fits gets ``default``.  Of a rule listed
    twice the last one holds.  Null and empty urls and those without ``://``
    have an empty host and path.  Repeated rows come back repeated and other
    columns are ignored.  The rules are settings that the caller holds: about
    100 bytes each, mapped into memory page by page where tasks need them.
    """
    spark = pages.sparkSession
    rules = [UrlRule(*r) for r in rules]
    verdicts = sorted({r.verdict for r in rules})
    name = RuleIndex.build(rules, verdicts).write(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex.open(name)
        for batch in batches:
            split = [split_url(u) for u in byte_texts(batch.column(1))]
            hosts, paths = [h for h, _ in split], [p for _, p in split]
            rows = index.judge(hosts, paths)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([h.decode() for h in hosts], pa.string()),
                pa.array([p.decode() for p in paths], pa.string()),
                pa.array([index.rules.string(r).decode().replace("\n", "", 1) if r >= 0 else None
                          for r in rows], pa.string()),
                pa.array([verdicts[index.rules.values[r]] if r >= 0 else default for r in rows],
                         pa.string())], [id_col, "host", "path", "rule", "verdict"])

    return pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string")).mapInArrow(
        run, f"`{id_col}` long, host string, path string, rule string, verdict string")
