"""Allow and block rules for URLs, looked up in a sorted array of 64-bit digests.

A rule names a host and the start of a path, such as ``example.org/blog/``.  It
fits that host and its subdomains; the longest rule that fits decides, and the
default verdict holds where none fits.  The rules become one file of sorted
xxhash digests with the full strings behind it.  Spark hands the file to every
executor, whose Python workers map it into memory together, probe it for a whole
batch by binary search, and compare the stored strings, so a digest collision
never gives a verdict.

A null URL, or one without ``://``, has an empty host and path and gets the
default verdict.  Ids, repeated rows and other columns don't matter, and an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.store import shared_file

ENTRY = np.dtype([("digest", "<u8"), ("at", "<u8"), ("length", "<u4"), ("path", "<u4"), ("blocks", "<u4"), ("spare", "<u4")])
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path without query and fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def rule_array(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """Rules ``(verdict, host, path)`` as a file: their number, the entries by digest, then all strings.

    Of rules for the same host and path, the last counts.
    """
    by_key = {(host + path).encode(): (len(path.encode()), verdict == "block") for verdict, host, path in rules}
    entries, texts = np.zeros(len(by_key), ENTRY), b"".join(by_key)
    at = 0
    for i, (key, (path, blocks)) in enumerate(by_key.items()):
        entries[i] = (xxhash.xxh64_intdigest(key), at, len(key), path, blocks, 0)
        at += len(key)
    return np.uint64(len(entries)).tobytes() + np.sort(entries, order="digest").tobytes() + texts


class RuleLookup:
    """The mapped file: probes many URLs at once."""

    def __init__(self, path: str):
        held = np.memmap(path, dtype=np.uint8, mode="r")
        ends = 8 + int(held[:8].view("<u8")[0]) * ENTRY.itemsize
        self.entries, self.texts = held[8:ends].view(ENTRY), held[ends:]
        self.path_lengths = np.unique(self.entries["path"]).tolist()

    def longest(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[bool]]:
        """The longest rule that fits each URL, or None, and whether it blocks."""
        keys: list[bytes] = []
        rows: list[int] = []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            start, path_bytes = host.encode(), path.encode()
            starts = [path_bytes[:n] for n in self.path_lengths if n <= len(path_bytes)]
            while start:
                keys += [start + p for p in starts]
                rows += [row] * len(starts)
                start = start.partition(b".")[2]
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self.entries["digest"], digests)
        found: list[str | None] = [None] * len(hosts)
        blocks = [False] * len(hosts)
        most = [-1] * len(hosts)
        within = np.flatnonzero(at < len(self.entries))
        for i in within[self.entries["digest"][at[within]] == digests[within]].tolist():
            key, row, place = keys[i], rows[i], int(at[i])
            while place < len(self.entries) and self.entries["digest"][place] == digests[i]:
                entry = self.entries[place]
                begin = int(entry["at"])
                if len(key) > most[row] and self.texts[begin : begin + int(entry["length"])].tobytes() == key:
                    found[row], blocks[row], most[row] = key.decode(errors="replace"), bool(entry["blocks"]), len(key)
                place += 1
        return found, blocks


def judge(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``)."""
    spark = pages.sparkSession
    file = shared_file(spark, "url-rules", rule_array(rules))
    spark.sparkContext.addFile(file)
    name = PurePosixPath(file).name

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = RuleLookup(SparkFiles.get(name))
        for batch in batches:
            found, blocks = lookup.longest(batch["host"].to_pylist(), batch["path"].to_pylist())
            verdicts = [default if rule is None else "block" if b else "allow" for rule, b in zip(found, blocks)]
            columns = [batch["page_id"], batch["host"], batch["path"], pa.array(found, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col("url"))
    return pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path")).mapInArrow(
        decide, "page_id long, host string, path string, rule string, verdict string"
    )
