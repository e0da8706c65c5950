"""Serialize and parse WARC 1.1 response and revisit records."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

LINE_END = b"\r\n"
BLANK_LINE = LINE_END * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for pages without a URL, since WARC requires a target URI.
UNKNOWN_URI = "urn:x-unknown"
# Punctuation allowed in a URI without percent-encoding.
URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="


def _target_uri(url: str | None) -> str:
    return UNKNOWN_URI if url is None else quote(url, URI_SAFE_CHARACTERS)


def _labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a response, or as a revisit with no payload if it has an `original`."""
    payload = page["payload"]
    original = page["original"]
    block = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": _labelled_digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), BLANK_LINE, block, BLANK_LINE])


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while (line := stream.readline()) != LINE_END:
        if not line:
            raise ValueError("The archive ends within a record's header.")
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from an uncompressed archive. Raise ValueError if corrupt."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A record begins with {version[:20]!r}.")
        fields = _read_fields(stream)
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"Record {fields['warc-record-id']} is cut off.")
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        payload = (
            block.partition(BLANK_LINE)[2]
            if fields["warc-type"] == "response"
            else None
        )
        if (
            payload is not None
            and _labelled_digest(payload) != fields["warc-payload-digest"]
        ):
            raise ValueError(
                f"Record {fields['warc-record-id']} does not match its digest."
            )
        yield {
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": (
                None
                if fields["warc-target-uri"] == UNKNOWN_URI
                else fields["warc-target-uri"]
            ),
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "original_id": fields.get("warc-refers-to"),
            "payload": payload,
        }
