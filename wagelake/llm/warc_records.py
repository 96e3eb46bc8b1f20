"""Parse WARC (ISO 28500) records from a byte stream, and compress or decompress them as gzip members."""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

# Terminates both a record's header and the record itself.
BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_DECOMPRESS_CHUNK_BYTES = 1 << 14


class CorruptArchiveError(ValueError):
    """Raised for a malformed archive, since skipping the corrupt data would silently drop records."""


@dataclass(frozen=True)
class Record:
    """A WARC record's raw bytes, header ``fields`` keyed by lowercase name, and content block offset."""

    raw: bytes
    fields: dict[str, str]
    block_start: int

    @classmethod
    def parse(cls, raw: bytes) -> "Record":
        header_end = raw.index(BLANK_LINE)
        return cls(
            raw, parse_header_fields(raw[:header_end]), header_end + len(BLANK_LINE)
        )

    def http_and_payload(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP header fields and payload, or an empty dict and the whole block if it is not HTTP."""
        block = self.raw[self.block_start : -len(BLANK_LINE)]
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, block
        header, _, payload = block.partition(BLANK_LINE)
        return parse_header_fields(header), payload


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, joining folded lines. Duplicate fields keep the last value."""
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    fields = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def split_records(stream: Iterable[bytes], archive_name: str) -> Iterator[Record]:
    """Yield records from consecutive chunks of a decompressed archive, buffering one record at a time.

    Record boundaries come from ``Content-Length``, so a payload may contain arbitrary bytes, including
    another archive. Extra line endings between records are skipped.
    """
    buffer = bytearray()
    fields = None
    block_start = 0
    record_end = 0
    for chunk in stream:
        buffer += chunk
        while True:
            if fields is None:
                while buffer[:1] in (b"\r", b"\n"):
                    del buffer[:1]
                if not buffer.startswith(b"WARC/"[: len(buffer)]):
                    raise CorruptArchiveError(
                        f"{archive_name}: found {bytes(buffer[:20])!r} where a record should start"
                    )
                if (header_end := buffer.find(BLANK_LINE)) < 0:
                    break
                fields = parse_header_fields(bytes(buffer[:header_end]))
                block_start = header_end + len(BLANK_LINE)
                if not fields.get("content-length", "").isdecimal():
                    raise CorruptArchiveError(f"{archive_name}: a record has no length")
                record_end = (
                    block_start + int(fields["content-length"]) + len(BLANK_LINE)
                )
            if len(buffer) < record_end:
                break
            if not buffer.startswith(BLANK_LINE, record_end - len(BLANK_LINE)):
                raise CorruptArchiveError(
                    f"{archive_name}: a record does not end where its length says"
                )
            yield Record(bytes(buffer[:record_end]), fields, block_start)
            del buffer[:record_end]
            fields = None
    if buffer:
        raise CorruptArchiveError(f"{archive_name}: the last record is cut short")


def gzip_member(data: bytes, level: int) -> bytes:
    """Compress ``data`` as one gzip member. The last byte (the size field's high byte) is zero for data under 16 MiB."""
    return zlib.compress(data, level, _GZIP_WBITS)


def ensure_trailing_zero_byte(member: bytes) -> bytes:
    """Append an empty gzip member, which readers skip, unless ``member`` already ends with a zero byte."""
    return member if member.endswith(b"\0") else member + gzip_member(b"", 1)


def decompress_members(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed bytes of each non-empty gzip member."""
    offset = 0
    while offset < len(content):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        read_offset = offset
        while not decompressor.eof:
            if read_offset == len(content):
                raise CorruptArchiveError("The last gzip member is cut short")
            chunk = content[read_offset : read_offset + _DECOMPRESS_CHUNK_BYTES]
            parts.append(decompressor.decompress(chunk))
            read_offset += len(chunk)
        member_end = read_offset - len(decompressor.unused_data)
        if data := b"".join(parts):
            yield offset, member_end - offset, data
        offset = member_end
