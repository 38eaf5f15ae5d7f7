"""Serialize and parse WARC 1.1 records (ISO 28500). All headers, lengths and digests are computed from the page."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"


class Page(NamedTuple):
    """Unique key of a captured page. ``content`` is the SHA-256 digest of its payload."""

    page_id: int | None
    url: str
    content: bytes

    @property
    def record_id(self) -> str:
        """The page's record ID, deterministic across runs."""
        return _record_id(f"{self.page_id} {self.content.hex()} {self.url}")

    @property
    def target(self) -> str:
        """The target URI, with characters that could break a header percent-encoded."""
        return quote(self.url, safe=string.punctuation) or PLACEHOLDER_URL


def compute_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in uppercase Base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _record(
    record_type: str,
    record_id: str,
    date: str,
    fields: Mapping[str, object],
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    headers |= {
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join([VERSION_LINE, lines.encode(), BLANK_LINE, block, BLANK_LINE])


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record that starts a file, deriving its unique record ID from ``name``."""
    block = b"software: hearthmark\r\nformat: WARC File Format 1.1\r\n"
    return _record(
        "warcinfo",
        _record_id(name),
        date,
        {"Content-Type": "application/warc-fields"},
        block,
    )


def page_record(
    page: Page, payload: bytes, original: Page | None, date: str, media_type: str
) -> bytes:
    """Build a response record, or a revisit record without the payload if the page duplicates ``original``."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": f"sha1:{compute_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page.page_id,
    }
    if original is None:
        return _record("response", page.record_id, date, fields, http_headers + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _record("revisit", page.record_id, date, fields, http_headers)


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _verify_digest(data: bytes, headers: Mapping[str, str], field: str) -> bytes:
    if headers[field] != f"sha1:{compute_digest(data)}":
        raise ValueError(
            f"Record {headers['warc-record-id']} does not match its {field}."
        )
    return data


def _read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        lines = []
        while line := stream.readline().rstrip():
            lines.append(line)
        headers = _fields(lines)
        block = stream.read(int(headers.get("content-length", 0)))
        if version != VERSION_LINE or stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError("The stream does not hold whole WARC 1.1 records.")
        yield headers, _verify_digest(block, headers, "warc-block-digest")


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream, raising on a digest or length mismatch."""
    for headers, block in _read_records(stream):
        if (record_type := headers["warc-type"]) in ("response", "revisit"):
            http_head, _, payload = block.partition(BLANK_LINE)
            has_body = record_type == "response"
            yield {
                "page_id": int(headers["page-id"]) if "page-id" in headers else None,
                "payload_bytes": (
                    len(payload)
                    if has_body
                    else int(_fields(http_head.splitlines())["content-length"])
                ),
                "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
                "record_type": record_type,
                "refers_to": (
                    int(headers["refers-to-page-id"])
                    if "refers-to-page-id" in headers
                    else None
                ),
                "url": headers["warc-target-uri"],
                "payload": (
                    _verify_digest(payload, headers, "warc-payload-digest")
                    if has_body
                    else None
                ),
            }
