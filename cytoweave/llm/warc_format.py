"""Parse and serialize a single WARC record (ISO 28500) and the HTTP response it contains."""

import base64
import hashlib
import re
import zlib
from dataclasses import dataclass
from functools import cached_property

RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"

# Maximum size of a record's content block or of a decompressed payload.
MAX_CONTENT_BYTES = 256 * 2**20

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]++)[^\n]*+\n")


class CorruptRecordError(ValueError):
    """Raised when a record is malformed or does not match its headers."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes | None, protocol: str) -> "Message":
        separator = (
            data and data.startswith(protocol.encode()) and _BLANK_LINE.search(data)
        )
        if not separator:
            raise CorruptRecordError(f"no {protocol} header")
        first_line, *lines = _HEADER_CONTINUATION.sub(
            " ", data[: separator.start()].decode(errors="replace")
        ).split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        return cls(first_line.strip(), fields, data[separator.end() :])

    def get(self, name: str) -> str:
        """Return the first value of a header (case-insensitive), or an empty string if it is missing."""
        return self._by_name.get(name.lower(), "")

    def to_bytes(self) -> bytes:
        headers = "".join(
            [f"{name}: {value}\r\n" for name, value in self.fields if value]
        )
        return f"{self.first_line}\r\n{headers}\r\n".encode() + self.body

    @cached_property
    def _by_name(self) -> dict[str, str]:
        return {name.lower(): value for name, value in reversed(self.fields)}


def content_length(record: Message) -> int:
    declared_length = record.get("Content-Length")
    if (
        not re.fullmatch("[0-9]{1,18}", declared_length)
        or int(declared_length) > MAX_CONTENT_BYTES
    ):
        raise CorruptRecordError("unusable Content-Length")
    return int(declared_length)


def get_content_block(record: Message) -> bytes:
    length = content_length(record)
    if len(record.body) < length:
        raise CorruptRecordError("truncated block")
    return record.body[:length]


def digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def has_digest_mismatch(labelled_digest: str, data: bytes) -> bool:
    """Return True if a hex or Base32 digest does not match `data`. Unsupported algorithms return False."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_payload(response: Message) -> bytes:
    """Return the HTTP response body after decoding its transfer and content encodings."""
    payload = (
        _decode_chunked_body(response.body)
        if "chunked" in response.get("Transfer-Encoding").lower()
        else response.body
    )
    encoding = response.get("Content-Encoding").lower()
    if encoding in ("", "identity") or not payload:
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise CorruptRecordError("unknown content encoding")
    # Many servers send "deflate" without the zlib header, whose two bytes are a multiple of 31.
    is_raw_deflate = (
        encoding == "deflate"
        and int.from_bytes(payload[:2]) % 31
        and not payload.startswith(GZIP_MAGIC)
    )
    decompressor = zlib.decompressobj(
        -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
    )
    try:
        payload = decompressor.decompress(payload, MAX_CONTENT_BYTES)
    except zlib.error as error:
        raise CorruptRecordError("corrupt content encoding") from error
    if not decompressor.eof:
        raise CorruptRecordError("truncated or oversized payload")
    return payload


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it is not validly chunked.

    Some crawlers store the decoded body but keep the original Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while offset < len(body) and (size_match := _CHUNK_SIZE.match(body, offset)):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return body
