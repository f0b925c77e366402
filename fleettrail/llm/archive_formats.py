"""Record parsing for ARC (versions 1 and 2) and WARC files. In both, each record has a header and a declared length."""

import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

# Record header fields for each ARC version. Legacy crawlers left unescaped spaces in URLs and content types.
_ARC_PREFIX_PATTERN = rb"(?P<url>.+?) (?P<ip_address>[^ ]+) (?P<archive_date>\d{14}|\d{12}) (?P<content_type>.*?) "
_ARC_V2_FIELDS_PATTERN = rb"(?P<result_code>\d{1,3}|-) (?P<checksum>[^ ]+) (?P<location>[^ ]+) (?:\d+|-) [^ ]+ "
_ARC_LENGTH_PATTERN = rb"(?P<length>\d{1,10})\r?\n"
_ARC_HEADER_PATTERNS = {
    1: re.compile(_ARC_PREFIX_PATTERN + _ARC_LENGTH_PATTERN),
    2: re.compile(_ARC_PREFIX_PATTERN + _ARC_V2_FIELDS_PATTERN + _ARC_LENGTH_PATTERN),
}

_GZIP_HEADER_PATTERN = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
_READ_CHUNK_BYTES = 2**24
_INFLATE_CHUNK_BYTES = 2**13


def arc_records(content: bytes) -> Iterator[dict]:
    """Yield each record's header fields, ``arc_version``, ``offset`` and ``block``, or a ``problem`` if corrupt."""
    return _parse_safely(_parse_arc_records, content)


def warc_records(content: bytes) -> Iterator[dict]:
    """Yield each record's ``headers`` (lowercase keys), ``offset`` and ``block``, or a ``problem`` if corrupt."""
    return _parse_safely(_parse_warc_records, content)


def encode_warc_record(header: str, block: bytes) -> bytes:
    """Add ``Content-Length`` and encode the record as its own gzip member, so readers can seek to any record."""
    header_bytes = (
        f"WARC/1.0\r\n{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(
        b"".join((header_bytes, block, b"\r\n\r\n")), level=3, wbits=31
    )


def _parse_safely(
    parser: Callable[[BinaryIO], Iterator[dict]], content: bytes
) -> Iterator[dict]:
    """Parse a plain or gzipped file. Offsets count only the uncompressed bytes that were read successfully."""
    if not content.startswith(b"\x1f\x8b"):
        yield from parser(io.BytesIO(content))
        return
    reader = _TolerantGzipReader(content)
    yield from parser(io.BufferedReader(reader))
    yield from (
        {"offset": offset, "problem": "broken compression"} for offset in reader.gaps
    )


class _TolerantGzipReader(io.RawIOBase):
    """Multi-member gzip reader that skips corrupt members and records their offsets in ``gaps``."""

    def __init__(self, content: bytes):
        self.gaps: list[int] = []
        self._pieces = self._inflate(content)
        self._piece = memoryview(b"")
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        self._piece = self._piece or memoryview(next(filter(None, self._pieces), b""))
        size = min(len(buffer), len(self._piece))
        buffer[:size], self._piece = self._piece[:size], self._piece[size:]
        self._position += size
        return size

    def _inflate(self, content: bytes) -> Iterator[bytes]:
        """Yield each member once its checksum is verified. Members too large to buffer are streamed in chunks."""
        end, is_resyncing = 0, False
        while True:
            header_match = _GZIP_HEADER_PATTERN.search(content, end)
            start = header_match.start() if header_match else len(content)
            if content[end:start].strip(b"\0") and not is_resyncing:
                self.gaps.append(self._position)
            if not header_match:
                return
            decompressor = zlib.decompressobj(31)
            buffer = bytearray()
            end = start
            try:
                while not decompressor.eof and (
                    chunk := content[end : end + _INFLATE_CHUNK_BYTES]
                ):
                    buffer += decompressor.decompress(chunk)
                    end += len(chunk) - len(decompressor.unused_data)
                    if len(buffer) >= _READ_CHUNK_BYTES:
                        yield buffer
                        buffer = bytearray()
                # Keep the readable records of a single-member file that is only truncated.
                is_truncated_file = (
                    start == 0
                    and not decompressor.eof
                    and not _GZIP_HEADER_PATTERN.search(content, 1)
                )
                yield buffer if decompressor.eof or is_truncated_file else b""
            except zlib.error:
                pass
            if is_resyncing := not decompressor.eof:
                self.gaps.append(self._position)
                end = start + 1


def _parse_arc_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse ARC records, skipping to the next valid header after a malformed line.

    The version comes from the leading ``filedesc`` record or, if that is missing, from the first valid header.
    """
    version = None
    is_resyncing = False
    has_filedesc = False
    for offset, line in _iter_nonblank_lines(stream):
        has_filedesc = has_filedesc or line.startswith(b"filedesc://")
        if not (version or has_filedesc) and line.rstrip()[-1:].isdigit():
            version = next(
                (
                    candidate
                    for candidate in (2, 1)
                    if _ARC_HEADER_PATTERNS[candidate].match(line)
                ),
                None,
            )
        if line.startswith(b"filedesc://") and (
            header := _ARC_HEADER_PATTERNS[2].match(line)
            or _ARC_HEADER_PATTERNS[1].match(line)
        ):
            filedesc = _parse_arc_record(header, stream)
            version = {b"1": 1, b"2": 2}.get(filedesc["block"].split(b" ", 1)[0])
            is_resyncing = False
            yield {**filedesc, "arc_version": version, "offset": offset}
        elif (
            header := version
            and line.rstrip()[-1:].isdigit()
            and _ARC_HEADER_PATTERNS[version].match(line)
        ):
            yield {
                **_parse_arc_record(header, stream),
                "arc_version": version,
                "offset": offset,
            }
            is_resyncing = False
        elif not is_resyncing:
            yield {
                "offset": offset,
                "problem": "unreadable header" if version else "unknown version",
            }
            is_resyncing = True


def _parse_arc_record(header: re.Match, stream: BinaryIO) -> dict:
    fields = {
        name: value.decode(errors="replace")
        for name, value in header.groupdict().items()
        if value != b"-"
    }
    return fields | _read_block(stream, int(header["length"]))


def _parse_warc_records(stream: BinaryIO) -> Iterator[dict]:
    is_resyncing = False
    for offset, line in _iter_nonblank_lines(stream):
        headers = {}
        while line.startswith(b"WARC/1.") and (
            header_line := stream.readline().strip()
        ):
            name, _, value = header_line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        if headers.get("content-length", "").isdecimal():
            yield {
                "headers": headers,
                "offset": offset,
                **_read_block(stream, int(headers["content-length"])),
            }
            is_resyncing = False
        elif not is_resyncing:
            yield {"offset": offset, "problem": "unreadable header"}
            is_resyncing = True


def _iter_nonblank_lines(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    while line := stream.readline():
        if line.strip():
            yield stream.tell() - len(line), line


def _read_block(stream: BinaryIO, bytes_to_read: int) -> dict:
    """Read a record block in chunks, so a corrupt declared length cannot trigger a huge allocation."""
    chunks = []
    while bytes_to_read and (
        chunk := stream.read(min(bytes_to_read, _READ_CHUNK_BYTES))
    ):
        chunks.append(chunk)
        bytes_to_read -= len(chunk)
    return {
        "block": b"".join(chunks),
        "problem": "truncated" if bytes_to_read else None,
    }
