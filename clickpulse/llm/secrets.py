"""Secrets in texts, also inside URL, Unicode, base64 and compressed layers.

Each text is scanned for credentials, access keys and long hex keys.  What looks
encoded is then unwrapped into a new layer, which is scanned and unwrapped in
turn until nothing new comes up; a layer seen before at its place ends there.
Every character of a layer knows the part of the original text that it comes
from, so each finding has a span in the original.

Null texts count as empty and have no findings.  Repeated rows give repeated
results, other columns don't matter, and an empty table gives an empty result.
Memory follows the longest text and what it unpacks to.
"""

from __future__ import annotations

import binascii
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}")  # may be wrapped into lines
BASE64_STARTS = re.compile(r"(?<=[+/_\r\n-])[A-Za-z0-9]")  # where a name or path in front may end
PACKED_STARTS = re.compile(r"(?<![A-Za-z0-9])(?:H4s|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r])")  # COMPRESSED in base64
READABLE = re.compile(rb"(?:[\t\n\r\x20-\x7e]|[\xc3-\xdf][\x80-\xbf]|[\xe1-\xec][\x80-\xbf]{2}){12,}")
COMPRESSED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")

Span = tuple[int, int, int]  # start, kind, end: in the order in which spans are listed


def scan(text: str) -> list[Span]:
    """The findings of one layer, in its own positions."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


class Layer:
    """A decoded text; ``starts`` and ``ends`` give each character's source in the original text."""

    def __init__(self, text: str, starts: np.ndarray, ends: np.ndarray):
        self.text, self.starts, self.ends = text, starts, ends

    def spans(self) -> Iterator[Span]:
        for start, kind, end in scan(self.text):
            yield int(self.starts[start]), kind, int(self.ends[end - 1])

    def inner(self) -> Iterator[Layer]:
        """The layers that this one wraps."""
        if "%" in self.text:
            yield from self._unescaped(URL_ESCAPES, lambda run: bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace"))
        if "\\u" in self.text:
            yield from self._unescaped(UNICODE_ESCAPES, lambda run: bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace"))
        for match in BASE64.finditer(self.text):
            yield from self._unpacked(match)

    def _unescaped(self, pattern: re.Pattern, decode) -> Iterator[Layer]:
        """The whole text with its escapes replaced; the characters of a run of escapes share its span."""
        texts, starts, ends, at = [], [], [], 0
        for match in pattern.finditer(self.text):
            plain = decode(match.group())
            texts += [self.text[at : match.start()], plain]
            starts += [self.starts[at : match.start()], _places(self.starts[match.start() : match.end()], len(plain))]
            ends += [self.ends[at : match.start()], _places(self.ends[match.start() : match.end()], len(plain), last=True)]
            at = match.end()
        if texts:
            yield Layer("".join([*texts, self.text[at:]]), np.concatenate([*starts, self.starts[at:]]), np.concatenate([*ends, self.ends[at:]]))

    def _unpacked(self, match: re.Match) -> Iterator[Layer]:
        """The run decoded as a whole, or else what is readable from each place where base64 may start in it."""
        run = match.group()
        places = match.start() + np.array([i for i, c in enumerate(run) if c not in "\r\n"]) if "\n" in run else np.arange(*match.span())
        starts, ends = self.starts[places], self.ends[places]
        raw = _decoded(run)
        if not raw.startswith(COMPRESSED):
            try:
                plain = raw.decode("utf-8")
                yield Layer(plain, _places(starts, len(plain)), _places(ends, len(plain), last=True))
                return
            except UnicodeDecodeError:
                pass
        for begin in PACKED_STARTS.finditer(run):
            try:
                plain = zlib.decompressobj(wbits=47).decompress(_decoded(run[begin.start() :])).decode("utf-8", "replace")
            except zlib.error:
                continue
            if plain:
                first = int(np.searchsorted(places, match.start() + begin.start()))
                yield Layer(plain, np.full(len(plain), starts[first]), np.full(len(plain), ends[-1]))
        tried = set()
        for at in (0, *(m.start() for m in BASE64_STARTS.finditer(run))):
            first = int(np.searchsorted(places, match.start() + at))
            if first % 4 in tried:  # read along with an earlier start
                continue
            tried.add(first % 4)
            for part in READABLE.finditer(_decoded(run[at:])):
                plain = part.group().decode("utf-8", "replace")
                source = slice(first + part.start() * 4 // 3, first - (-part.end() * 4 // 3))
                yield Layer(plain, _places(starts[source], len(plain)), _places(ends[source], len(plain), last=True))
            if len(tried) == 4:
                break


def _decoded(run: str) -> bytes:
    """The bytes of a run of base64 in either alphabet, without line breaks; a last character that is no whole byte is left out."""
    packed = run.translate(_PLAIN_BASE64)
    packed = packed[: len(packed) - (len(packed) % 4 == 1)]
    return binascii.a2b_base64(packed + "=" * (-len(packed) % 4))


_PLAIN_BASE64 = str.maketrans("-_", "+/", "\r\n=")


def _places(source: np.ndarray, count: int, last: bool = False) -> np.ndarray:
    """The first (or last) source position of each of ``count`` characters spread evenly over ``source``."""
    edges = np.arange(count + 1) * len(source)
    return source[np.minimum(-(-edges[1:] // count), len(source)) - 1] if last else source[edges[:-1] // count]


def find(text: str) -> tuple[list[Span], list[Span]]:
    """The findings in the text itself, and all findings, layers included, without repeats."""
    base = sorted(scan(text))
    every, seen = set(base), {text}
    work = []
    if "%" in text or "\\u" in text or BASE64.search(text):
        places = np.arange(len(text) + 1)
        work = list(Layer(text, places[:-1], places[1:]).inner())
    while work:
        layer = work.pop()
        if (key := (int(layer.starts[0]), layer.text)) in seen or layer.text == text:
            continue
        seen.add(key)
        every.update(layer.spans())
        work += layer.inner()
    return base, sorted(every)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Findings of every row of ``docs`` (``doc_id, text``), positions in characters.

    ``base`` and ``spans`` list ``kind:start:end`` of the findings in the text
    itself and of all findings; ``n_assign, n_access, n_hex`` count the former.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, every = [], [], []
            for text in batch["text"]:
                own, all_spans = find(text.as_py() or "")
                kinds = [kind for _, kind, _ in own]
                counts.append([kinds.count(k) for k in range(3)])
                base.append(listed(own))
                every.append(listed(all_spans))
            numbers = [pa.array([c[k] for c in counts], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *numbers, pa.array(base, pa.string()), pa.array(every, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string"
    )
