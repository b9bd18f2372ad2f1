"""Secrets in whole texts, also behind nested URL, Unicode, base64 and compressed layers.

The search starts with the text itself. Each layer is scanned, then unwrapped in every way that
applies; what comes out is a new layer unless the same text was seen before from the same place.
Every layer keeps the pieces it was made of, so a finding is mapped back to the span of the original
text that holds it. Large blobs are unpacked and scanned window by window, each searched to its
end before the next is made.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.session import ship_package

KINDS = ("assign", "access", "hex")
WINDOW = 1 << 22  # bytes of a blob scanned at a time; more only where one run of encoded lines is longer

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2})+")
_UNICODE_UNIT = re.compile(r"\\[uUx]([0-9A-Fa-f]+)")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{22,}+(?:[\x20\t]*+\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)*+={0,2}")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_PACKED = ("H4sI", "eAE", "eF4", "eJw", "eNo")  # how gzip and zlib data begin in base64
_IN_PROSE = re.compile(r"[,.;:!?]?\x20")
_WIDE = re.compile(rb"[\t\n\r\x20-\x7e](?:\x00(?:\x00\x00)?[\t\n\r\x20-\x7e]){3,}")  # ASCII in UTF-16 or UTF-32
_ZEROS = re.compile(rb"\x00*")
_Z = rb"\x00{0,3}+"  # between the characters of UTF-16 or UTF-32
_OPEN_END = re.compile(  # of reversed bytes: a last line of any length after long encoded lines, and four words before
    rb"(?:Z\s)*+(?:Z[\w+/=%\\-])*+(?:(?:Z[\x20\t])*+Z\n(?:Z\r)?+(?:Z[\x20\t])*+(?:Z[\w+/=%\\-]){22,}+)*+(?:(?:Z\s)*+(?:Z[^\s\x00])++){0,4}+"
    .replace(b"Z", _Z))
_READABLE = re.compile(rb"[\t\n\r\x20-\x7e]{16}")  # no secret, open or encoded, is shorter

Span = tuple[int, int]
SPANS = "array<struct<kind:string,start:int,end:int>>"


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand openly in a text, per kind from the left."""
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        yield from (("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in _ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in _HEX.finditer(text))


class Layer:
    """A text with, for each piece of it, where in the original text the piece came from."""

    def __init__(self, text: str, starts: list[int], sources: list[Span], literal: list[bool]) -> None:
        self.text, self.starts, self.sources, self.literal = text, starts, sources, literal

    def origin(self, start: int, end: int) -> Span:
        first, last = (bisect_right(self.starts, at) - 1 for at in (start, max(start, end - 1)))
        low = self.sources[first][0] + (start - self.starts[first] if self.literal[first] else 0)
        high = self.sources[last][0] + end - self.starts[last] if self.literal[last] else self.sources[last][1]
        return low, high


def _url(found: str) -> str:
    return bytes.fromhex(found.replace("%", "")).decode("utf-8", "replace")


def _unicode(found: str) -> str:
    codes = [int(m[1], 16) for m in _UNICODE_UNIT.finditer(found)]
    units = b"".join((c if c < 0x110000 else 0xFFFD).to_bytes(2, "little") if c < 0x10000
                     else (chr(c) if c < 0x110000 else "�").encode("utf-16-le") for c in codes)
    return units.decode("utf-16-le", "replace")


def _rewritten(layer: Layer, pattern: re.Pattern, decode: Callable[[str], str]) -> Layer | None:
    """The whole layer with each run of escapes decoded in place; None if it has none."""
    parts, starts, sources, literal, at, size = [], [], [], [], 0, 0

    def add(text: str, span: Span, same: bool) -> None:
        nonlocal size
        if text:
            parts.append(text)
            starts.append(size)
            sources.append(span)
            literal.append(same)
            size += len(text)

    def copy(start: int, end: int) -> None:
        while start < end:  # piece by piece, as an earlier decoding left them
            k = bisect_right(layer.starts, start) - 1
            stop = min(end, layer.starts[k + 1] if k + 1 < len(layer.starts) else end)
            add(layer.text[start:stop], layer.origin(start, stop), layer.literal[k])
            start = stop

    for m in pattern.finditer(layer.text):
        copy(at, m.start())
        add(decode(m[0]), layer.origin(*m.span()), False)
        at = m.end()
    if not at:
        return None
    copy(at, len(layer.text))
    return Layer("".join(parts), starts, sources, literal)


def _unpacked(data: bytes) -> Iterator[bytes]:
    """The content of gzip and zlib data, one member after the other, in pieces.

    Other bytes come as they are, and so does damaged data, after what could be unpacked of it.
    """
    at = 0
    while at < len(data):
        start = at
        if data[at : at + 2] != b"\x1f\x8b" and (data[at : at + 1] != b"\x78" or int.from_bytes(data[at : at + 2]) % 31):
            yield data[at:]
            return
        unpack = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            while not unpack.eof and (unpack.unconsumed_tail or at < len(data)):
                packed = unpack.unconsumed_tail
                if not packed:
                    packed = data[at : at + WINDOW]
                    at += len(packed)
                yield unpack.decompress(packed, WINDOW)
            yield unpack.flush()
        except zlib.error:
            yield data[start:]
            return
        at = _ZEROS.match(data, at - len(unpack.unused_data)).end()  # members may be padded


def _windows(data: bytes) -> Iterator[bytes]:
    """The unpacked data in windows; each starts with what the end of the one before left unfinished."""
    held, size, fresh = bytearray(), WINDOW, False
    for piece in _unpacked(data):
        held += piece
        fresh = fresh or bool(piece)
        if len(held) >= size:
            yield bytes(held)
            del held[: len(held) - _OPEN_END.match(held[::-1]).end()]
            size, fresh = max(WINDOW, 2 * len(held)), False
    if fresh:
        yield bytes(held)


def _readings(text: str, run: re.Match) -> Iterator[Span]:
    """The spans to decode in a run of base64 lines: each long line, and lines wrapped at one width together."""
    lines = [m.span() for m in _BASE64_LINE.finditer(text, *run.span())]
    widths = [end - start for start, end in lines]
    padding = run.end() - lines[-1][1]
    lines[-1] = lines[-1][0], run.end()
    yield from (line for line, width in zip(lines, widths) if width >= 22)
    for k in range(len(lines) - 1):
        width = widths[k + 1]
        if widths[k] < 22 or k and (width > widths[k] or widths[k] == widths[k - 1] and not text.startswith(_PACKED, lines[k][0])):
            continue
        last = k + 1
        if width >= widths[k]:  # the first line may be shorter, after other text
            while last + 1 < len(lines) and widths[last] == width >= widths[last + 1]:
                last += 1
        if last == len(lines) - 1 and (sum(widths[k:]) + padding) % 4 and _IN_PROSE.match(text, run.end()):
            last -= 1  # a word of the text that follows
        if last > k:
            yield lines[k][0], lines[last][1]


def _blobs(layer: Layer) -> Iterator[Layer]:
    """Texts behind base64, compressed or not. Bytes that are not text stay as characters that no secret holds."""
    for run in _BASE64.finditer(layer.text):
        for start, end in _readings(layer.text, run):
            raw = "".join(layer.text[start:end].split()).rstrip("=").replace("-", "+").replace("_", "/")
            for data in _windows(base64.b64decode(raw[: len(raw) - (len(raw) % 4 == 1)] + "=" * (-len(raw) % 4 % 3))):
                if b"\0" in data:
                    data = _WIDE.sub(lambda m: m[0].replace(b"\0", b""), data)
                if _READABLE.search(data):
                    yield Layer(data.decode("utf-8", "replace"), [0], [layer.origin(start, end)], [False])


def _inner(layer: Layer) -> Iterator[Layer]:
    yield from _blobs(layer)
    for mark, pattern, decode in (("%", _URL, _url), ("\\", _UNICODE, _unicode)):
        if mark in layer.text and (new := _rewritten(layer, pattern, decode)):
            yield new


def scan(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The open secrets of a text, and all its secrets: (kind, start, end) by start, then kind."""
    def in_order(spans: set[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))

    def key(layer: Layer) -> tuple[bytes, tuple[Span, ...]]:
        return hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass")).digest(), tuple(layer.sources)

    base, whole = set(matches(text)), Layer(text, [0], [(0, len(text))], [True])
    found, seen, work = set(base), {key(whole)}, [_inner(whole)]
    while work:
        new = next(work[-1], None)
        if not new:
            work.pop()
        elif (known := key(new)) not in seen:  # a decoding that leads back to a known layer ends there
            seen.add(known)
            found |= {(kind, *new.origin(a, b)) for kind, a, b in matches(new.text)}
            work.append(_inner(new))
    return in_order(base), in_order(found)


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) of every row: secrets that stand openly, and all, as structs of kind,
    start and end in code points (end exclusive), by start and then kind.

    Null and empty texts have none. Repeated rows stay; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(t.as_py() or "") for t in batch.column(1)]
            both = ([[dict(zip(("kind", "start", "end"), s)) for s in x[k]] for x in found] for k in (0, 1))
            yield pa.record_batch([batch.column(0), *(pa.array(x, kind) for x in both)], ["id", "base", "spans"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id long, base {SPANS}, spans {SPANS}").withColumnRenamed("id", id_col))


def spans_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_documents(docs: DataFrame, text_col: str = "text", size_col: str = "n_chars", mask: str = "[SECRET]") -> DataFrame:
    """The rows of ``docs``, with all their columns and all secrets masked.

    Where there is a column ``size_col``, changed rows get the length of their new text. Null stays null.
    """
    ship_package(docs.sparkSession)
    names, schema = docs.columns, docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            texts = columns[text_col].to_pylist()
            found = {k: spans for k, t in enumerate(texts) if t and (spans := scan(t)[1])}
            if found:
                sizes = columns[size_col].to_pylist() if size_col in names else None
                for k, spans in found.items():
                    texts[k] = masked(texts[k], spans, mask)
                    if sizes:
                        sizes[k] = len(texts[k])
                columns[text_col] = pa.array(texts, columns[text_col].type)
                if sizes:
                    columns[size_col] = pa.array(sizes, columns[size_col].type)
            yield pa.record_batch(list(columns.values()), names)

    return docs.mapInArrow(run, schema)
