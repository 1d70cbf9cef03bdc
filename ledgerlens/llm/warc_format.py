"""Serialise WARC 1.1 records (ISO 28500) and recover all valid records from a possibly corrupt file."""

import base64
import hashlib
import re
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

MAX_RECORD_BYTES = 1 << 30
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_LINE_BYTES = 10
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_DOUBLE_CRLF = b"\r\n\r\n"
_MANDATORY_FIELDS = frozenset(
    {"warc-type", "warc-record-id", "warc-date", "content-length"}
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 16 << 20
_STEP_BYTES = 8 << 10
_BUFFER_BYTES = 4 << 20


@dataclass(frozen=True)
class Record:
    """A validated record. ``start`` and ``end`` are the file offsets of the record or its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class Gap:
    """A byte range outside any valid record, with the first check that failed on it.

    Inside a gzip member, ``start`` and ``end`` delimit the member and ``inflated`` is the gap's decompressed range.
    """

    start: int
    end: int
    reason: str
    inflated: range | None = None


class _CorruptRecordError(Exception):
    """Raised when validation fails. The message names the failed check."""


def build_gzip_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record as its own gzip member, so that corruption does not affect adjacent records."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = b"".join(("\r\n".join(lines).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF))
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WINDOW)


def salvage_records(
    file: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a plain or gzipped archive in order; together they cover every byte.

    After a failed check, reading resumes at the next gzip member or version line that starts a valid record.
    Multi-record members are streamed and salvaged the same way, even if the file is truncated within them.
    No records are recovered from a member that fails to decompress or fails its checksum.
    """
    return _scan(_BufferedFile(file), max_record_bytes)


class _ByteSource(ABC):
    """A sequential byte source with lookahead."""

    size: int

    @abstractmethod
    def read(self, offset: int, count: int) -> bytes:
        """Read up to ``count`` bytes at ``offset``, which must not have been released by ``forget``."""

    def forget(self, offset: int) -> None:
        """Release the bytes before ``offset``. The caller must not read them again."""

    def next_start(self, offset: int) -> int:
        for chunk_start in range(offset, self.size, _STEP_BYTES):
            self.forget(chunk_start)
            if match := _RECORD_START.search(
                self.read(chunk_start, _STEP_BYTES + _VERSION_LINE_BYTES)
            ):
                return chunk_start + match.start()
        return self.size


class _BufferedFile(_ByteSource):
    """A buffered file reader."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._start = 0
        self._buffer = b""
        self.size = file.size()

    def read(self, offset: int, count: int) -> bytes:
        count = max(0, min(count, self.size - offset))
        if (
            count
            and not self._start <= offset <= self._start + len(self._buffer) - count
        ):
            self._start, self._buffer = offset, self._file.read_at(
                min(max(count, _BUFFER_BYTES), self.size - offset), offset
            )
        return self._buffer[offset - self._start : offset - self._start + count]


class _InflatedStream(_ByteSource):
    """The decompressed content of a gzip member, buffering only what has been read but not yet released."""

    def __init__(self, chunks: Iterable[bytes], size: int):
        self._pieces = iter(chunks)
        self._start = 0
        self._buffer = bytearray()
        self.size = size

    def read(self, offset: int, count: int) -> bytes:
        end = min(offset + count, self.size) - self._start
        while len(self._buffer) < end:
            self._buffer += next(self._pieces)
        return bytes(memoryview(self._buffer)[offset - self._start : end])

    def forget(self, offset: int) -> None:
        released_bytes = min(offset - self._start, len(self._buffer))
        del self._buffer[:released_bytes]
        self._start += released_bytes


def _scan(source: _ByteSource, max_record_bytes: int) -> Iterator[Record | Gap]:
    offset, pending_gap = 0, None
    while offset < source.size:
        source.forget(offset)
        try:
            if (
                isinstance(source, _BufferedFile)
                and source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            ):
                entries, end = _read_member(source, offset, max_record_bytes)
            else:
                record = _read_record(source, offset, max_record_bytes)
                entries, end = [record], record.end
        except _CorruptRecordError as error:
            pending_gap = pending_gap or (offset, str(error))
            offset = source.next_start(offset + 1)
            continue
        if pending_gap:
            yield Gap(pending_gap[0], offset, pending_gap[1])
        yield from entries
        offset, pending_gap = end, None
    if pending_gap:
        yield Gap(pending_gap[0], source.size, pending_gap[1])


def _read_member(
    file: _BufferedFile, start: int, max_record_bytes: int
) -> tuple[Iterator[Record | Gap], int]:
    """Validate a gzip member and return its entries and end offset. It is decompressed twice if too large to buffer."""
    buffered_chunks, size, end = [], 0, None
    for chunk, end in _inflate(file, start):
        size += len(chunk)
        if size <= _BUFFER_BYTES:
            buffered_chunks.append(chunk)
    content = _InflatedStream(
        (
            buffered_chunks
            if size <= _BUFFER_BYTES
            else (chunk for chunk, _ in _inflate(file, start))
        ),
        size,
    )
    is_truncated, end = end is None, end or file.size
    # A single-record member that looks truncated may be missing its middle and have consumed the following members.
    if is_truncated and not _has_second_record(content, max_record_bytes):
        raise _CorruptRecordError("truncated_member")
    if not size:
        raise _CorruptRecordError("no_version_line")

    def iter_entries() -> Iterator[Record | Gap]:
        for entry in _scan(content, max_record_bytes):
            if isinstance(entry, Gap):
                yield Gap(start, end, entry.reason, range(entry.start, entry.end))
            else:
                yield Record(start, end, entry.fields, entry.payload)
        if is_truncated:
            yield Gap(start, end, "truncated_member", range(size, size))

    return iter_entries(), end


def _inflate(file: _BufferedFile, offset: int) -> Iterator[tuple[bytes, int | None]]:
    """Yield a member's decompressed chunks. The last comes with the member's end offset, unless it is truncated."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    while not decompressor.eof and (compressed := file.read(offset, _STEP_BYTES)):
        offset += len(compressed)
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt_member") from error
        yield chunk, (
            offset - len(decompressor.unused_data) if decompressor.eof else None
        )


def _has_second_record(content: _ByteSource, max_record_bytes: int) -> bool:
    try:
        first_record = _read_record(content, 0, max_record_bytes)
    except _CorruptRecordError:
        return False
    return bool(
        _VERSION_LINE.match(content.read(first_record.end, _VERSION_LINE_BYTES))
    )


def _read_record(source: _ByteSource, start: int, max_record_bytes: int) -> Record:
    fields, block_start = _read_header(source, start)
    length = int(fields["content-length"])
    end = block_start + length + len(_DOUBLE_CRLF)
    if end > source.size:
        raise _CorruptRecordError("truncated_record")
    if length > max_record_bytes:
        raise _CorruptRecordError("oversized")
    if source.read(block_start + length, len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
        raise _CorruptRecordError("wrong_length")
    block = source.read(block_start, length)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_DOUBLE_CRLF)[2] if is_http else block
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong_block_digest")
    has_full_payload = fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if has_full_payload and not _digest_matches(
        fields.get("warc-payload-digest", ""), payload
    ):
        raise _CorruptRecordError("wrong_payload_digest")
    return Record(start, end, fields, payload)


def _read_header(source: _ByteSource, start: int) -> tuple[dict[str, str], int]:
    """Return a record's header fields, keyed by lower-case name, and the offset of its content block."""
    if not _VERSION_LINE.match(source.read(start, _VERSION_LINE_BYTES)):
        raise _CorruptRecordError("no_version_line")
    read_size = _STEP_BYTES
    while (length := source.read(start, read_size).find(_DOUBLE_CRLF)) < 0:
        if read_size >= min(_MAX_HEADER_BYTES, source.size - start):
            raise _CorruptRecordError("bad_header")
        read_size *= 2
    unfolded_header = re.sub(
        r"\r\n[ \t]+", " ", source.read(start, length).decode(errors="replace")
    )
    fields = {}
    for line in unfolded_header.split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name = name.lower()
        # A duplicate mandatory field means that a truncated header has run into the next record's header.
        if not colon or name in _MANDATORY_FIELDS and name in fields:
            raise _CorruptRecordError("bad_header")
        fields[name] = value.strip(" \t")
    if not fields.keys() >= _MANDATORY_FIELDS or not re.fullmatch(
        r"[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    return fields, start + length + len(_DOUBLE_CRLF)


def _digest_matches(labelled_digest: str, content: bytes) -> bool:
    """Verify an ``algorithm:value`` digest in hex or Base32. Missing digests and unknown algorithms always pass."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
