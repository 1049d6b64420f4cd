"""Encode and parse WARC 1.1 records (ISO 28500). Each record is one gzip member of an archive."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_READ_BYTES = 2**15
_INFLATE_BYTES = 2**20
_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record and its byte offset in the archive. Header names are lowercased."""

    offset: int
    headers: Mapping[str, str]
    payload: bytes | None
    error: str | None


def sha1_label(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes, level: int = 4) -> bytes:
    """Encode a record as a gzip member with its length and block digest, omitting null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    header_bytes = f"WARC/1.1{lines}".encode()
    return zlib.compress(header_bytes + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP)


def read_records(archive: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield the records of a seekable archive, keeping one in memory at a time.

    A byte range that cannot be decompressed yields a single error record, and reading resumes at
    the next gzip member. Records larger than ``max_record_bytes`` are reported the same way.
    """
    offset, pending, is_resyncing = 0, b"", False
    while pending := pending or archive.read(_READ_BYTES):
        try:
            member, pending = _inflate(archive, pending, max_record_bytes)
        except (zlib.error, EOFError) as exc:
            if not is_resyncing:
                reason = "truncated" if isinstance(exc, EOFError) else "corrupt"
                yield Record(offset, {}, None, f"{reason} gzip member")
            pending, is_resyncing = _find_next_member(archive, offset + 1), True
        else:
            oversized_record = Record(offset, {}, None, "record too large")
            yield oversized_record if member is None else _parse_record(offset, member)
            is_resyncing = False
        offset = archive.tell() - len(pending)


def _inflate(
    archive: BinaryIO, pending: bytes, max_bytes: int
) -> tuple[bytes | None, bytes]:
    """Decompress one gzip member incrementally.

    Returns its content (``None`` if it exceeds ``max_bytes``) and any bytes read past its end.
    """
    inflater = zlib.decompressobj(_GZIP)
    chunks = []
    size = 0
    while not inflater.eof:
        pending = pending or archive.read(_READ_BYTES)
        chunk = inflater.decompress(pending, _INFLATE_BYTES)
        if not (pending or chunk or inflater.eof):
            raise EOFError
        pending = inflater.unconsumed_tail
        size = size + len(chunk)
        if size <= max_bytes:
            chunks.append(chunk)
    return b"".join(chunks) if size <= max_bytes else None, inflater.unused_data


def _find_next_member(archive: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` to the next gzip magic number and return the bytes read from there."""
    archive.seek(offset)
    buffer = b""
    while chunk := archive.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[magic_index:]
    return b""


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and comma-joining repeated fields."""
    headers = {}
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _parse_record(offset: int, member: bytes) -> Record:
    header_bytes, blank_line, rest = member.partition(_BLANK_LINE)
    if not (header_bytes.startswith(b"WARC/") and blank_line):
        return Record(offset, {}, None, "not a WARC record")
    headers = _parse_headers(header_bytes)
    content_length = headers.get("content-length", "")
    if not (
        content_length.isdecimal()
        and len(content_length) < 20
        and rest[int(content_length) :] == _BLANK_LINE
    ):
        return Record(offset, headers, None, "wrong Content-Length")

    payload = block = rest[: int(content_length)]
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    error = _digest_error("block", headers, block)
    # Revisit and truncated records lack the full payload, so its digest cannot be verified.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        error = error or _digest_error("payload", headers, payload)
    return Record(offset, headers, payload, error)


def _digest_error(
    digest_type: str, headers: Mapping[str, str], data: bytes
) -> str | None:
    """Verify a base32 or hex digest header, if present; return an error message or ``None``."""
    if (label := headers.get(f"warc-{digest_type}-digest")) is None:
        return None
    algorithm, _, expected = label.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return f"unknown {digest_type} digest algorithm"
    digest = hashlib.new(algorithm, data).digest()
    encodings = digest.hex(), base64.b32encode(digest).decode().lower().rstrip("=")
    return None if expected.rstrip("=") in encodings else f"wrong {digest_type} digest"
