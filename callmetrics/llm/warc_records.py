"""Encoding and parsing of WARC 1.1 (ISO 28500) response and identical-payload revisit records."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

from callmetrics.llm.seekable import CorruptArchiveError

RESPONSE, REVISIT = "response", "revisit"

_WARC_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The fields that uniquely identify a record."""

    page_id: int
    url: str
    sha1: bytes
    date: str

    @property
    def record_id(self) -> str:
        name = f"{self.page_id} {self.date} {self.sha1.hex()} {self.url}"
        return uuid.uuid5(uuid.NAMESPACE_URL, name).urn

    @property
    def target(self) -> str:
        """The URL, percent-encoded to printable ASCII to prevent header injection."""
        return quote(self.url, safe=string.punctuation)


class Record(NamedTuple):
    record_id: str
    record_type: str
    page_id: int
    url: str
    date: str
    refers_to_id: str | None
    payload_digest: str
    payload: bytes | None


def encode_response(capture: Capture, payload: bytes) -> bytes:
    return _encode_record(
        RESPONSE, capture, {}, _encode_http_headers(len(payload)) + payload
    )


def encode_revisit(capture: Capture, original: Capture, payload_size: int) -> bytes:
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<{original.record_id}>",
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": original.date,
    }
    return _encode_record(
        REVISIT, capture, revisit_headers, _encode_http_headers(payload_size)
    )


def parse_records(content: bytes) -> Iterator[Record]:
    """Parse the concatenated records in ``content``, verifying each payload against its digest."""
    offset = 0
    while offset < len(content):
        try:
            record, offset = _parse_record(content, offset)
        except (KeyError, ValueError) as error:
            raise CorruptArchiveError(
                f"the record at offset {offset}: {error}"
            ) from error
        yield record


def _parse_record(content: bytes, offset: int) -> tuple[Record, int]:
    header_end = content.index(_BLANK_LINE, offset)
    version, *lines = content[offset:header_end].decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_BLANK_LINE)
    end = block_start + int(headers["Content-Length"])
    if version != _WARC_VERSION or not content.startswith(_BLANK_LINE, end):
        raise ValueError("not a whole record")

    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if headers["WARC-Type"] == RESPONSE:
        payload = content[
            content.index(_BLANK_LINE, block_start, end) + len(_BLANK_LINE) : end
        ]
        if _base32(hashlib.sha1(payload).digest()) != digest:
            raise ValueError("the payload does not match its digest")
    record = Record(
        record_id=headers["WARC-Record-ID"].strip("<>"),
        record_type=headers["WARC-Type"],
        page_id=int(headers["Page-ID"]),
        url=headers["WARC-Target-URI"],
        date=headers["WARC-Date"],
        refers_to_id=headers.get("WARC-Refers-To", "").strip("<>") or None,
        payload_digest=digest,
        payload=payload,
    )
    return record, end + len(_BLANK_LINE)


def _encode_record(
    record_type: str, capture: Capture, extra_headers: dict[str, str], block: bytes
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{capture.record_id}>",
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{_base32(capture.sha1)}",
        **extra_headers,
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers(_WARC_VERSION, headers) + block + _BLANK_LINE


def _encode_http_headers(payload_size: int) -> bytes:
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_size,
    }
    return _encode_headers("HTTP/1.1 200 OK", headers)


def _encode_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
