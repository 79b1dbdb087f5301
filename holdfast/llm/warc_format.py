"""Stream between WARC 1.1 bytes and chunk rows, keeping at most one chunk in memory."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

_LINE_END = b"\r\n"
_MAX_HEADER_BYTES = 1 << 24
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps column names to WARC header field names.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows from an uncompressed WARC stream. Raises ``ValueError`` if malformed."""
    while header := _read_header(stream, _MAX_HEADER_BYTES):
        if header.isspace():
            continue
        fields = _parse_fields(header)
        if (
            not header.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"Not the header of a WARC record: {header[:80]!r}")
        record = {column: fields.get(name.lower()) for column, name in _FIELDS.items()}
        remaining, record["http_head"] = int(fields["content-length"]), b""
        if (record["content_type"] or "").startswith("application/http"):
            record["http_head"] = _read_header(
                stream, min(remaining, _MAX_HEADER_BYTES)
            )
        record["payload_length"] = remaining = remaining - len(record["http_head"])
        if record["record_type"] == "revisit":
            declared_length = _parse_fields(record["http_head"]).get(
                "content-length", ""
            )
            record["payload_length"] = (
                int(declared_length) if declared_length.isdecimal() else None
            )
        yield from _read_payload(stream, record, remaining, chunk_bytes)


def write_chunks(
    chunks: Iterable[dict], stream: BinaryIO, compression_level: int
) -> int:
    """Write each record as a separate gzip member and return the number of records.

    Raises ``ValueError`` if a record's chunks are missing, out of order or do not match its header.
    """
    num_records, expected = 0, None
    for chunk in chunks:
        if (chunk["record_id"], chunk["chunk_no"]) != (
            expected or (chunk["record_id"], 0)
        ):
            raise ValueError(
                f"Chunks are missing or out of order near {chunk['record_id']}"
            )
        if chunk["chunk_no"] == 0:
            remaining = (
                0 if chunk["record_type"] == "revisit" else chunk["payload_length"]
            )
            member = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            digest = hashlib.sha1()
            stream.write(member.compress(_format_header(chunk, remaining)))
        stream.write(member.compress(chunk["data"]))
        digest.update(chunk["data"])
        remaining -= len(chunk["data"])
        expected = (chunk["record_id"], chunk["chunk_no"] + 1)
        if chunk["is_last"]:
            declared = (
                ""
                if chunk["record_type"] == "revisit"
                else chunk["payload_digest"] or ""
            )
            if (
                remaining
                or declared.startswith("sha1:")
                and declared != _format_digest(digest)
            ):
                raise ValueError(
                    f"The payload of {chunk['record_id']} does not match its header"
                )
            stream.write(member.compress(_LINE_END * 2) + member.flush())
            num_records, expected = num_records + 1, None
    if expected:
        raise ValueError(f"The last chunks of {expected[0]} are missing")
    return num_records


def _read_payload(
    stream: BinaryIO, record: dict, length: int, chunk_bytes: int
) -> Iterator[dict]:
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"The archive ends inside record {record['record_id']}")
        digest.update(data)
        yield record | {
            "chunk_no": chunk_no,
            "is_last": end == length,
            "data": data,
            "bytes_so_far": end,
            "digest_so_far": _format_digest(digest),
        }


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read lines up to and including the first blank line."""
    header = bytearray()
    while line := stream.readline(limit - len(header)):
        header += line
        if line in (_LINE_END, b"\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.decode(errors="replace").partition(":") for line in header.splitlines()[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}


def _format_header(record: dict, stored_length: int) -> bytes:
    fields = {
        name: record[column] for column, name in _FIELDS.items() if record[column]
    }
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["Content-Length"] = str(len(record["http_head"]) + stored_length)
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    escaped = (
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
    )
    return _LINE_END.join(escaped) + record["http_head"]


def _format_digest(digest) -> str:
    return "sha1:" + base64.b32encode(digest.digest()).decode()
