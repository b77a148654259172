"""Find credentials in texts, also inside nested encodings."""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
LAYER_BYTES = 64 << 20
LEAST_CHARS = 16  # no credential is shorter

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_PERCENT = re.compile(r"[!-$&-~]*+(?:%[0-9A-Fa-f]{2}[!-$&-~]*+)+")
_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})(?:[!-\[\]-~]|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})*+")
_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[\t\x20]*+[A-Za-z0-9+/_-]{16,}+)*\r?\n[\t\x20]*+[A-Za-z0-9+/_-]++={0,2}")
_NOT_BASE64 = re.compile(r"[\s=]+")
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int64())]))


def plain_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Credentials written openly: assignments to secret names, access key ids, long hex runs."""
    if "=" in text or ":" in text:
        for m in _ASSIGN.finditer(text):
            if len(m[1]) >= 12:
                yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _inflate(data: bytes) -> Iterator[str | None]:
    """Text compressed as gzip or zlib at the start of ``data``, also if it breaks off.

    Text past ``LAYER_BYTES`` comes in pieces that overlap by half, after a None.
    """
    unpack, held, size = zlib.decompressobj(wbits=47), b"", LAYER_BYTES
    while data and not unpack.eof:
        more = b""
        try:
            more = unpack.decompress(data, size)
            data = unpack.unconsumed_tail
        except zlib.error:
            data = b""
        if held and more:
            yield None
        if more:
            held = held[-(LAYER_BYTES // 2) :] + more
            yield held.decode(errors="replace")
        size = LAYER_BYTES // 2


def _decoded(run: str) -> Iterator[str | None]:
    """What a base64 run holds, wherever in the run the data begins: it is read from each of four places."""
    run = _NOT_BASE64.sub("", run).replace("-", "+").replace("_", "/")
    for first in range(4):
        length = len(run) - first
        part = run[first : len(run) - (length % 4 == 1)]
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        yield data.decode(errors="replace")
        for m in _PACKED.finditer(data):
            if m.start() % 3 == 0:
                yield from _inflate(data[m.start() :])


def _unwrapped(text: str) -> Iterator[tuple[int, int, str | None]]:
    """Encoded stretches of a text with what they hold; None marks one that is unpacked in pieces."""
    if "%" in text:
        for m in _PERCENT.finditer(text):
            yield m.start(), m.end(), unquote_to_bytes(m[0]).decode(errors="replace")
    if "\\" in text:
        for m in _ESCAPES.finditer(text):
            inner = _ESCAPE.sub(lambda e: chr(int(e[1] or e[2], 16)), m[0])
            yield m.start(), m.end(), inner.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    for pattern in (_BASE64, _WRAPPED):
        for m in pattern.finditer(text):
            for inner in _decoded(m[0]):
                yield m.start(), m.end(), inner


def find_in(text: str | None) -> list[dict]:
    """All credentials of one text, by start, kind and end.

    Each layer is searched, then its encoded stretches are unwrapped and searched
    the same way, one at a time, until nothing new turns up; a layer seen before
    is not opened again. What an inner layer holds is reported at the outermost
    encoded stretch, with its nesting ``depth``, unless a shorter stretch inside
    that one, such as one line of a block, was found to hold it.
    """
    text = text or ""
    found = {(kind, a, b): 0 for kind, a, b in plain_secrets(text)}
    open_layers, seen, places = [(_unwrapped(text), None)], set(), {}
    while open_layers:
        stretches, outermost = open_layers[-1]
        depth = len(open_layers)
        a, b, inner = next(stretches, (0, 0, ""))
        if (a, b) == (0, 0):
            open_layers.pop()
            continue
        span = a, b = outermost or (a, b)
        if inner is None:
            found.setdefault(("oversize", a, b), depth)
            continue
        mark = (hash(inner), len(inner), span)
        if len(inner) < LEAST_CHARS or mark in seen:
            continue
        seen.add(mark)
        for kind, first, last in plain_secrets(inner):
            known = places.setdefault((kind, inner[first:last]), [])
            k = bisect_left(known, (a, 0))
            if k == len(known) or known[k][1] > b:
                insort(known, span)
            elif known[k] != span:
                continue
            found[kind, a, b] = min(depth, found.get((kind, a, b), depth))
        open_layers.append((_unwrapped(inner), span))
    rank = {k: i for i, k in enumerate((*KINDS, "oversize"))}
    return [
        {"kind": k, "start": a, "end": b, "depth": d}
        for (k, a, b), d in sorted(found.items(), key=lambda x: (x[0][1], rank[x[0][0]], x[0][2]))
    ]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: credentials in ``text`` as an array of kind, start, end and depth.

    Positions count characters, end exclusive. ``depth`` is 0 for what stands
    openly and otherwise the number of encodings around it: percent escapes,
    Unicode escapes, base64, and gzip or zlib inside base64, in any nesting.
    Base64 may be wrapped or follow other letters, and layers need not be clean
    text. A packed layer of over 64 MB is searched in pieces that overlap by 32 MB
    and also reported as ``oversize``, as packed data longer than that can be cut.
    Null and empty texts give an empty array. A column already called
    ``secrets`` is replaced.
    """
    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, depth: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array((find_in(t.as_py()) for t in texts), _SPANS)

    return docs.withColumn("secrets", scan("text"))
