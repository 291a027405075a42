"""Finding secrets in texts, also behind layers of encoding.

A worklist holds the texts still to scan: first the document, then whatever
URL escapes, Unicode escapes, base64 and compression in them hide. It runs
until nothing new is left. A finding is reported by its place in the document.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.tokens import slices
from tessera.sources.tables import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]+)+={0,2}")
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")  # how gzip and zlib data begin
# the same behind escapes, and the runs and bytes of such data
PACKED_ESCAPES = re.compile(r"(?:%1f|\\x1f)(?:%8b|\\x8b)|(?:x|%78|\\x78)(?:\^|%5e|\\x5e|%01|\\x01|%9c|\\x9c|%da|\\xda)", re.IGNORECASE)
ESCAPED_RUNS = (re.compile(r"(?:%[0-9A-Fa-f]{2}|[!-$&-~])+"), re.compile(r"(?:\\x[0-9A-Fa-f]{2}|\\[nrt'\"\\]|[ -\[\]-~])+"))
ESCAPED_BYTE = (re.compile(r"%..|."), re.compile(r"\\x..|\\.|."))
PLAIN = {"\\n": 10, "\\r": 13, "\\t": 9, "\\'": 39, '\\"': 34, "\\\\": 92}
INFLATED = 1 << 20  # characters that a compressed layer is scanned in at a time
FED = 1 << 10  # bytes given to the decompressor at a time; most data that only looks compressed ends here
OVERLAP = 1 << 12

Span = tuple[int, int, int]  # start, kind, end


def scan(text: str) -> list[Span]:
    """Secrets in plain sight."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _characters(data: bytes) -> tuple[str, list[int]] | None:
    """UTF-8 text and the byte at which each character begins, if ``data`` is such text."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    if any(c < 9 for c in data):
        return None
    return text, [i for i, b in enumerate(data) if b & 0xC0 != 0x80] + [len(data)]


def _unescaped(text: str) -> tuple[str, np.ndarray, np.ndarray] | None:
    """``text`` with its escapes resolved, and where each character began and ended."""
    parts, begin, end, at = [], [], [], 0
    for m in ESCAPES.finditer(text):
        if m[0][0] == "%":
            plain, width = unquote_to_bytes(m[0]).decode("utf-8", "replace"), None
        elif m[0][1] == "u":
            units = b"".join(int(x, 16).to_bytes(2, "big") for x in m[0].split("\\u")[1:])
            plain, width = units.decode("utf-16-be", "replace"), 6
        else:
            plain, width = bytes.fromhex(m[0].replace("\\x", "")).decode("utf-8", "replace"), 4
        sizes = [max(1, len(c.encode("utf-8", "replace"))) * 3 if width is None
                 else len(c.encode("utf-16-be", "replace")) // 2 * width if width == 6
                 else len(c.encode("utf-8", "replace")) * width for c in plain]
        stops = np.minimum(m.start() + np.cumsum(sizes), m.end())
        parts += [text[at:m.start()], plain]
        begin += [np.arange(at, m.start()), np.concatenate([[m.start()], stops[:-1]])]
        end += [np.arange(at, m.start()) + 1, stops]
        at = m.end()
    if not parts:
        return None
    tail = np.arange(at, len(text))
    return "".join([*parts, text[at:]]), np.concatenate([*begin, tail]), np.concatenate([*end, tail + 1])


def _unpacked(parts: Iterator[bytes], seen: frozenset[bytes] = frozenset()) -> Iterator[bytes]:
    """Data without its layers of compression, in pieces of bounded size. Data
    that unpacks to itself ends."""
    head = next(parts, b"")
    while len(head) < 3 and (more := next(parts, b"")):
        head += more
    if not PACKED.match(head):
        yield head
        yield from parts
        return

    def inflated() -> Iterator[bytes]:
        unpacker = zlib.decompressobj(wbits=47)  # zlib or gzip
        try:
            for data in chain([head], parts):
                while data and not unpacker.eof:
                    piece = unpacker.decompress(data, INFLATED)
                    data = unpacker.unconsumed_tail
                    if piece:
                        yield piece
        except zlib.error:
            return

    pieces = inflated()
    if first := next(pieces, b""):
        digest = hashlib.blake2b(head, digest_size=16).digest()
        if digest not in seen:
            yield from _unpacked(chain([first], pieces), seen | {digest})


def _fed(data: bytes | memoryview) -> Iterator[bytes]:
    return (bytes(data[at:at + FED]) for at in range(0, len(data), FED))


def _inflated(data: bytes | memoryview) -> Iterator[str]:
    """Compressed text, in overlapping pieces of bounded size."""
    rest = b""
    for piece in _unpacked(_fed(data)):
        rest = rest[-OVERLAP:] + piece
        yield rest.decode("utf-8", "replace")


def _packed_size(data: bytes | memoryview) -> int:
    """How many bytes of ``data`` the compressed data at its start takes."""
    unpacker, taken = zlib.decompressobj(wbits=47), 0
    try:
        for rest in _fed(data):
            taken += len(rest)
            while rest and not unpacker.eof:
                unpacker.decompress(rest, INFLATED)
                rest = unpacker.unconsumed_tail
            if unpacker.eof:
                return taken - len(unpacker.unused_data)
    except zlib.error:
        pass
    return len(data)


def _escaped_data(text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Compressed data whose bytes are written as URL or ``\\x`` escapes."""
    for run, byte in zip(ESCAPED_RUNS, ESCAPED_BYTE):
        for m in run.finditer(text):
            if not PACKED_ESCAPES.search(m[0]):
                continue
            units = byte.findall(m[0])
            data = bytes(PLAIN[u] if u in PLAIN else int(u[-2:], 16) if len(u) > 2 else ord(u[-1]) for u in units)
            edge = m.start() + np.concatenate([[0], np.cumsum([len(u) for u in units])])
            for at in PACKED.finditer(data):
                packed, stop = memoryview(data)[at.start():], None
                for piece in _inflated(packed):
                    stop = stop or edge[at.start() + _packed_size(packed)]
                    yield piece, np.full(len(piece), edge[at.start()]), np.full(len(piece), stop)


def _from_base64(body: str) -> bytes | None:
    body = body.replace("-", "+").replace("_", "/")
    if len(body) % 4 == 1:
        body = body[:-1]
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return None


def _decoded(body: str, place: np.ndarray, end: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """The text in a base64 run whose characters lie at ``place``; none if it is no text."""
    data = _from_base64(body)
    if not data:
        return []
    if PACKED.match(data):
        return [(piece, np.full(len(piece), place[0]), np.full(len(piece), end)) for piece in _inflated(data)]
    if not (found := _characters(data)):
        return []
    plain, at = found
    at = np.array(at)
    begin = at[:-1] // 3 * 4 + at[:-1] % 3
    stop = (at[1:] - 1) // 3 * 4 + (at[1:] - 1) % 3 + 2
    return [(plain, place[begin], place[np.minimum(stop, len(place)) - 1] + 1)]


def _behind_path(body: str) -> int | None:
    """Where text or compressed data begins in a base64 run behind a path or a
    name. A run decodes alike from every fourth character on, so it is decoded
    four times at most, and each cut looks into the result."""
    decoded: dict[int, tuple[bytes, int]] = {}
    for cut in re.finditer("[/_-]", body):
        at = cut.end()
        if len(body) - at < 16:
            break
        if at % 4 not in decoded:
            data = _from_base64(body[at % 4:]) or b""
            text = re.split("[\0-\x08\udc80-\udcff]", data.decode("utf-8", "surrogateescape"))[-1]
            decoded[at % 4] = data, len(data) - len(text.encode())
        data, text_from = decoded[at % 4]
        byte = at // 4 * 3
        if text_from <= byte < len(data) and data[byte] & 0xC0 != 0x80:
            return at
        if PACKED.match(data, byte) and next(_inflated(memoryview(data)[byte:]), None):
            return at
    return None


def _layers(text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """What is encoded in ``text``, with the place of each character in it."""
    if "%" in text or "\\" in text:
        plain = _unescaped(text)
        if plain:
            yield plain
        if PACKED_ESCAPES.search(text):
            yield from _escaped_data(text)
    for m in LINES.finditer(text):  # one run broken over lines; the last line may be a text's next word
        for end in (m.end(), m.start() + m[0].rindex("\n")):
            own = text[m.start():end].rstrip("=\r")
            place = m.start() + np.flatnonzero(~np.isin(np.frombuffer(own.encode(), np.uint8), (10, 13)))
            if found := _decoded(own.replace("\r", "").replace("\n", ""), place, end):
                yield from found
                break
    for m in BASE64.finditer(text):
        body = m[0].rstrip("=")
        found = _decoded(body, np.arange(m.start(), m.start() + len(body)), m.end())
        if not found and (cut := _behind_path(body)):
            found = _decoded(body[cut:], np.arange(m.start() + cut, m.start() + len(body)), m.end())
        yield from found


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets in plain sight, and all secrets, decoded ones included, in order.

    A decoded secret covers the characters that encode it; a compressed one
    covers the whole compressed run. A layer that came up before at the same place is
    not scanned again, so layers that lead back to each other end.
    """
    base = sorted(scan(text))
    found = set(base)
    seen = {(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).digest(), 0, len(text))}
    work = [(text, None, None)]
    while work:
        outer, begin, end = work.pop()
        for plain, start, stop in _layers(outer):
            if not plain:
                continue
            if begin is not None:
                start, stop = begin[start], end[stop - 1]
            layer = hashlib.blake2b(plain.encode("utf-8", "replace"), digest_size=16).digest(), int(start[0]), int(stop[-1])
            if layer in seen:
                continue
            seen.add(layer)
            found.update((int(start[a]), kind, int(stop[b - 1])) for a, kind, b in scan(plain))
            work.append((plain, start, stop))
    return base, sorted(found)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets of every document.

    n_assign, n_access, n_hex and base_sha256 tell of secrets in plain sight;
    ``spans`` lists all, decoded ones included, as kind:start:end in
    characters. A null or empty text has none; repeated rows are scanned alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, texts in slices(batch.column("text")):
                found = [find_secrets(t) for t in texts.to_pylist()]
                kinds = [[k for _, k, _ in base] for base, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, len(texts)),
                     *(pa.array([k.count(i) for k in kinds], pa.int64()) for i in range(3)),
                     pa.array([hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found]),
                     pa.array([_written(every) for _, every in found])],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def secret_report_job(spark: SparkSession, root: str) -> DataFrame:
    return secret_report(read_table(spark, root, "documents"))
