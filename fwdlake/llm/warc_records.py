"""WARC 1.1 serialization. Each record is a separate gzip member, so it can be read from its byte range alone."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

from fwdlake.errors import ConsistencyError

_DOUBLE_CRLF = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class Record(NamedTuple):
    """A WARC record. A revisit has no payload, but stores the length and SHA-1 digest of the original payload."""

    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    target_uri: str
    payload: bytes | None


def target_uri(url: str | None) -> str:
    """Return a header-safe URL by percent-encoding spaces, control characters and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{payload_digest}').urn}>"


def serialize_record(record: Record, date: str, level: int) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}"
    block = http_header.encode() + _DOUBLE_CRLF + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": record.target_uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(record.payload_digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": record.page_id,
    }
    if record.record_type == "revisit":
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(record.refers_to, record.payload_digest)
        fields["Refers-To-Page-ID"] = record.refers_to
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        b"".join([header.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF]), level, mtime=0
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def parse_record(member: bytes) -> Record:
    """Parse a gzip member and validate the record against its declared lengths and digest."""
    try:
        header, http_header, body = zlib.decompress(member, wbits=31).split(
            _DOUBLE_CRLF, 2
        )
        fields = _parse_header_fields(header)
        payload = body.removesuffix(_DOUBLE_CRLF)
        page_id, refers_to = (
            fields.get(name) and int(fields[name])
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        size = int(_parse_header_fields(http_header)["Content-Length"])
        record_type = fields["WARC-Type"]
        uri = fields["WARC-Target-URI"]
        digest = base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex()
        length_matches = int(fields["Content-Length"]) == len(http_header) + len(
            _DOUBLE_CRLF
        ) + len(payload)
    except (zlib.error, KeyError, ValueError) as error:
        raise ConsistencyError(f"a WARC record is unreadable: {error}") from error
    if not length_matches or (
        record_type == "response"
        and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest)
    ):
        raise ConsistencyError(
            f"the WARC record of page {page_id} contradicts its header"
        )
    return Record(
        page_id,
        size,
        digest,
        record_type,
        refers_to,
        uri,
        payload if record_type == "response" else None,
    )
