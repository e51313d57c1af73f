"""Parsing and serialization of WARC 1.1 (ISO 28500) records within a single task.

Headers are parsed first. A record's block is read lazily and skipped if it is never requested.
"""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

Headers = dict[str, str]
Record = tuple[Headers, Callable[[], bytes]]

# A gzip member header with one extra field, "sl", holding the compressed and uncompressed sizes.
# Crawlers write it so that readers can skip a record without decompressing it.
_SIZED_MEMBER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_HEADER, _MEMBER_TRAILER = len(_SIZED_MEMBER) + 8, 8

_LONGEST_LINE = 1 << 24


class Payload(NamedTuple):
    """A record's content."""

    body: bytes
    coding: str | None = None
    """Encodings declared in the HTTP headers that were not decoded."""
    oversized: bool = False


def compress_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a single gzip member, percent-encoding line breaks in headers."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = b"".join([header_text.encode(), block, b"\r\n\r\n"])
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body = compressor.compress(record) + compressor.flush()
    lengths = struct.pack(
        "<II", _MEMBER_HEADER + len(body) + _MEMBER_TRAILER, len(record)
    )
    return (
        _SIZED_MEMBER
        + lengths
        + body
        + struct.pack("<II", zlib.crc32(record), len(record))
    )


def records(file: BinaryIO) -> Iterator[Record]:
    """Yield ``(headers, read_block)`` for each record in an uncompressed or gzipped file.

    Header names are lowercased. ``read_block()`` is only valid until the iterator advances.
    """
    while prefix := file.read(_MEMBER_HEADER):
        file.seek(-len(prefix), io.SEEK_CUR)
        if prefix[:4] != _SIZED_MEMBER[:4] or prefix[10:16] != _SIZED_MEMBER[10:]:
            yield from _iter_stream_records(
                gzip.open(file) if prefix[:2] == _SIZED_MEMBER[:2] else file
            )
            return
        compressed_size = max(_MEMBER_HEADER, int.from_bytes(prefix[16:20], "little"))
        member = io.BufferedReader(
            _GzipMemberReader(_read_exactly(file, compressed_size)), 512
        )
        yield next(_iter_stream_records(member, verify=member.read))


def decode_payload(headers: Headers, block: bytes, max_bytes: int) -> Payload:
    """De-chunk and decompress the body of an HTTP block. Other blocks are returned unchanged.

    Crawlers often store a decoded body with the original headers, so a body that does not match its
    declared encoding is left as is. So is one that would decompress to more than ``max_bytes``,
    which guards against decompression bombs. The returned ``Payload`` reports both cases.
    """
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return Payload(block)
    message = io.BytesIO(block)
    message.readline()
    http_headers = _read_headers(message)
    body = message.read()
    oversized = False
    declared_codings = f"{http_headers.get('content-encoding', '')},{http_headers.get('transfer-encoding', '')}"
    codings = [
        name
        for name in declared_codings.lower().replace(",", " ").split()
        if name != "identity"
    ]
    for coding in codings[::-1]:
        with suppress(ValueError, zlib.error):
            if coding == "chunked":
                body = _decode_chunked_body(body)
                codings.remove(coding)
            elif coding in ("gzip", "x-gzip", "deflate"):
                decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
                decompressed = decompressor.decompress(body, max_bytes + 1)
                oversized = len(decompressed) > max_bytes
                if decompressor.eof and not oversized:
                    body = decompressed
                    codings.remove(coding)
    return Payload(body, ", ".join(codings) or None, oversized)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, member: bytes):
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._pending = member

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._inflater.decompress(self._pending, len(buffer))
        buffer[: len(data)], self._pending = data, self._inflater.unconsumed_tail
        return len(data)


def _iter_stream_records(
    stream: BinaryIO, verify: Callable[[], object] = bytes
) -> Iterator[Record]:
    while line := _read_line(stream):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = _read_headers(stream)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        remaining_bytes = int(headers["content-length"])

        def read_block() -> bytes:
            nonlocal remaining_bytes
            data, remaining_bytes = _read_exactly(stream, remaining_bytes), 0
            verify()
            return data

        yield headers, read_block
        if remaining_bytes:
            stream.seek(remaining_bytes - 1, io.SEEK_CUR)
            _read_exactly(stream, 1)


def _read_headers(stream: BinaryIO) -> Headers:
    """Parse headers up to a blank line, unfolding continuation lines and comma-joining repeats."""
    headers, name = {}, ""
    while line := _read_line(stream).decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and headers:
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_line(stream: BinaryIO) -> bytes:
    if len(line := stream.readline(_LONGEST_LINE + 1)) > _LONGEST_LINE:
        raise ValueError(f"a header line is longer than {_LONGEST_LINE} bytes")
    return line


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(_read_exactly(stream, min(size, len(body))))
        stream.readline()
    return b"".join(chunks)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(data := stream.read(size)) != size:
        raise ValueError("a record is cut off")
    return data
