"""Serialize and parse individual WARC 1.1 records and the HTTP messages they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_GZIP_MAGIC = b"\x1f\x8b"
_RECORD_END = b"\r\n\r\n"
_HTTP_TYPE = "application/http"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.I | re.M
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class CorruptRecordError(ValueError):
    """Raised when a record fails parsing or validation. The message is a short reason."""


def response_records(
    fields: Mapping[str, object], payload: bytes, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield a response record with a chunk-encoded payload, then any continuation records."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    block = b"".join(
        [_HTTP_HEAD, *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"]
    )
    headers = {"WARC-Type": "response", **fields, **_payload_fields(payload)}
    if len(block) <= segment_bytes:
        yield _serialize_record(headers, block)
        return
    origin_id = str(fields["WARC-Record-ID"])
    for segment_number, offset in enumerate(range(0, len(block), segment_bytes), 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"{origin_id[:-1]}#{segment_number}>",
                "WARC-Date": fields["WARC-Date"],
                "WARC-Target-URI": fields["WARC-Target-URI"],
                "WARC-Segment-Origin-ID": origin_id,
            }
        headers["WARC-Segment-Number"] = segment_number
        if offset + segment_bytes >= len(block):
            headers["WARC-Segment-Total-Length"] = len(block)
        yield _serialize_record(headers, block[offset : offset + segment_bytes])


def revisit_record(
    fields: Mapping[str, object], payload: bytes, original_id: str
) -> bytes:
    """Build a revisit record that references ``original_id`` instead of repeating its payload."""
    reference = {
        "WARC-Refers-To": original_id,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
    }
    headers = {
        "WARC-Type": "revisit",
        **fields,
        **reference,
        **_payload_fields(payload),
    }
    return _serialize_record({**headers, "WARC-Truncated": "length"}, _HTTP_HEAD)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of a plain or gzipped file, lowercasing field names."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while version := stream.readline():
            if version.isspace():
                continue
            fields = _read_fields(stream)
            length = parse_int_field(fields, "content-length")
            if not version.startswith(b"WARC/") or length is None:
                raise CorruptRecordError("not a record")
            block = stream.read(length)
            if len(block) < length:
                raise CorruptRecordError("archive cut off")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptRecordError(
            "archive cut off" if isinstance(error, EOFError) else "bad gzip"
        ) from error


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    value = fields.get(name, "")
    return (
        int(value) if value.isascii() and value.isdigit() and len(value) < 19 else None
    )


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return a complete record's dechunked HTTP body, or the block unchanged if it is not HTTP."""
    raw_body = payload = block
    if fields.get("content-type", "").lower().startswith(_HTTP_TYPE):
        body_offset = match.end() if (match := _HEAD_END.search(block)) else len(block)
        raw_body = payload = block[body_offset:]
        if raw_body and _IS_CHUNKED.search(block, 0, body_offset):
            payload = _decode_chunked_body(raw_body)
    # Crawlers disagree on whether the digest covers the chunk framing, so either is accepted.
    expected_digest = fields.get("warc-payload-digest", "")
    if not _passes_digest_check(payload, expected_digest) and not _passes_digest_check(
        raw_body, expected_digest
    ):
        raise CorruptRecordError("wrong digest")
    return payload


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        end = size_line.end() + size
        if not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[size_line.end() : end])
        offset = line_end.end()
    raise CorruptRecordError("bad chunk framing")


def _passes_digest_check(payload: bytes, expected_digest: str) -> bool:
    """Verify a SHA-1 or SHA-256 digest in base32 or hex. Missing or unsupported algorithms pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("sha1", "sha256"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    base32 = base64.b32encode(digest).decode().lower().rstrip("=")
    return value.rstrip("=") in (base32, digest.hex())


def _payload_fields(payload: bytes) -> dict[str, str]:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    content_type = f"{_HTTP_TYPE};msgtype=response"
    return {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": content_type}


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_END
    )


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields
