"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

READ_BYTES = 1 << 14

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    """Raised when a record has invalid framing or fails digest verification."""


class Record(NamedTuple):
    """A parsed record: WARC and HTTP header fields keyed by lower-case name, and the payload."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member. Omit null fields, and add the block length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_members(archive: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield each gzip member's offset and decompressed content, buffering one member at a time.

    A corrupt or truncated range yields one ``(offset, None)``; reading resumes at the next member.
    """
    offset, buffer, is_resyncing = 0, b"", False
    while buffer := buffer or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        bytes_read = 0
        try:
            while buffer:
                bytes_read += len(buffer)
                chunks.append(decompressor.decompress(buffer))
                buffer = b"" if decompressor.eof else archive.read(READ_BYTES)
        except zlib.error:
            buffer = b""
        if decompressor.eof:
            yield offset, b"".join(chunks)
            buffer = decompressor.unused_data
            is_resyncing = False
            offset += bytes_read - len(buffer)
        else:
            if not is_resyncing:
                yield offset, None
            offset = _seek_member(archive, offset + 1)
            is_resyncing = True


def parse_record(member: bytes) -> Record:
    """Parse a decompressed member, validating its Content-Length and any declared digests.

    A revisit's payload digest refers to another record, so only its block digest can be verified.
    """
    header, _, rest = member.partition(_BLANK_LINE)
    if not header.startswith(b"WARC/"):
        raise CorruptRecordError("not a WARC record")
    fields = _parse_fields(header)
    length = parse_length(fields)
    if length is None or rest[length:] != _BLANK_LINE:
        raise CorruptRecordError("wrong Content-Length")
    block = payload = rest[:length]
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    _verify_digest(fields.get("warc-block-digest"), block, "block")
    if fields.get("warc-type") != "revisit":
        _verify_digest(fields.get("warc-payload-digest"), payload, "payload")
    return Record(fields, _parse_fields(http_header), payload)


def parse_length(fields: Mapping[str, str]) -> int | None:
    """Return Content-Length as an int, or None if it is missing, invalid or implausibly large."""
    raw_length = fields.get("content-length", "")
    return int(raw_length) if raw_length.isdecimal() and len(raw_length) < 19 else None


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines.

    If a field name is repeated, the last value is kept.
    """
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    parts = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in parts}


def _verify_digest(expected: str | None, content: bytes, part: str) -> None:
    if expected is None:
        return
    label, _, value = expected.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptRecordError(f"unknown {part} digest")
    actual = hashlib.new(algorithm, content).digest()
    encodings = (base64.b32encode(actual).decode().rstrip("="), actual.hex().upper())
    if value.upper().rstrip("=") not in encodings:
        raise CorruptRecordError(f"wrong {part} digest")


def _seek_member(archive: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic number at or after ``offset``, or to EOF if there is none."""
    while True:
        archive.seek(offset)
        window = archive.read(READ_BYTES + len(_GZIP_MAGIC))
        magic_index = window.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(window) <= READ_BYTES:
            return archive.seek(
                offset + (magic_index if magic_index >= 0 else len(window))
            )
        offset += READ_BYTES
