"""Byte-range splits for reading a large archive in parallel.

A split contains the records that start within its range. Record boundaries are detected by magic
bytes, so a payload that is itself an archive can cause a false positive. Adjacent splits always
agree on their shared boundary, so a false one truncates a record in the earlier split and the job
fails instead of returning incorrect rows.
"""

from __future__ import annotations

import io
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

_GZIP_MEMBER = re.compile(b"\x1f\x8b\x08")
_PLAIN_RECORD = re.compile(rb"(?<=\r\n\r\n)WARC/\d\.\d+\r\n")
_WINDOW_BYTES, _PROBE_BYTES = 1 << 20, 1 << 12


class Split(NamedTuple):
    """The byte range ``[start, stop)`` of a file."""

    path: str
    start: int
    stop: int

    @property
    def size(self) -> int:
        return self.stop - self.start


def open_split(file: pa.NativeFile, split: Split) -> io.BufferedReader:
    """Open a stream over exactly the records that start within ``split``."""
    start_offset = (
        _find_next_record(file, split.start, split.stop) if split.start else 0
    )
    end_offset = (
        _find_next_record(file, split.stop, file.size())
        if start_offset < split.stop
        else start_offset
    )
    file.seek(start_offset)
    return io.BufferedReader(_BoundedReader(file, end_offset), _WINDOW_BYTES)


def _find_next_record(file: pa.NativeFile, start: int, stop: int) -> int:
    """Return the offset of the first candidate record in ``[start, stop)``, or ``stop`` if none."""
    is_gzipped = _GZIP_MEMBER.match(file.read_at(3, 0))
    for offset in range(start, stop, _WINDOW_BYTES):
        window_start = max(offset - 4, 0)
        window = file.read_at(_WINDOW_BYTES + _PROBE_BYTES, window_start)
        for match in (_GZIP_MEMBER if is_gzipped else _PLAIN_RECORD).finditer(
            window, offset - window_start
        ):
            if not is_gzipped or _is_record_start(
                file.read_at(_PROBE_BYTES, window_start + match.start())
            ):
                return min(window_start + match.start(), stop)
    return stop


def _is_record_start(member: bytes) -> bool:
    with suppress(zlib.error):
        return zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(member, 5) == b"WARC/"
    return False


class _BoundedReader(io.RawIOBase):
    """A file wrapper that reports EOF at offset ``end``."""

    def __init__(self, file: pa.NativeFile, end: int):
        self._file, self._end = file, end

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        data = self._file.read(max(0, min(len(buffer), self._end - self._file.tell())))
        buffer[: len(data)] = data
        return len(data)
