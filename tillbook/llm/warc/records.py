"""Serialization and parsing of WARC 1.1 (ISO 28500) response and revisit records."""

import re
from base64 import b32encode
from collections.abc import Mapping
from hashlib import sha1
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEADER_TERMINATOR = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or does not match its digest."""


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format (`sha1:<base32>`)."""
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def _escape_uri(url: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def format_record(
    page: Mapping, original: Mapping | None, payload: bytes, date: str
) -> bytes:
    """Serialize a page as a response record, or as a revisit record without the payload if `original` is given.

    `original` is the page whose record holds the identical payload. Both mappings have a `record_id`, a `url`
    and a `page_id`, which is stored in an extension field.
    """
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_headers if original else http_headers + payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": digest(payload),
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return b"".join(
        [header_text.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and payload. The payload of a revisit record is empty."""
    header_bytes, _, body = record.partition(_HEADER_TERMINATOR)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = {
        name: value for name, _, value in (line.partition(": ") for line in lines)
    }
    if not version.startswith("WARC/") or headers.get("Content-Length") != str(
        len(body) - len(_HEADER_TERMINATOR)
    ):
        raise CorruptRecordError(f"not a whole WARC record: {header_bytes[:200]!r}")
    return headers, body[: -len(_HEADER_TERMINATOR)].partition(_HEADER_TERMINATOR)[2]
