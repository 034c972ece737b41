"""Read and write WARC 1.1 (ISO 28500) records. Each record is a separate gzip member, which allows random access."""

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 4
_READ_BYTES = 1 << 16


class CorruptRecord(ValueError):
    """Raised when a record is malformed or does not match its index entry."""


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block. Fields set to None are not serialised."""

    fields: Mapping[str, object]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body of the content block."""
        return self.block.partition(_BLANK_LINE)[2]

    @property
    def payload_digest(self) -> str:
        """The digest, computed from the payload for a response and read from the header for a revisit."""
        if self.fields["WARC-Type"] == REVISIT:
            return self.fields["WARC-Payload-Digest"].removeprefix("sha1:")
        return payload_digest(self.payload)

    def compressed(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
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
            header.encode() + _BLANK_LINE + self.block + _BLANK_LINE,
            _COMPRESSION_LEVEL,
            mtime=0,
        )

    @classmethod
    def parse(cls, content: bytes) -> "Record":
        header, _, body = content.partition(_BLANK_LINE)
        version, *lines = header.decode(errors="replace").split("\r\n")
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(fields.pop("Content-Length", -1))
        if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
            raise CorruptRecord("This is not one whole WARC record.")
        return cls(fields, body[:length])


def scan_records(file: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record) for each record in an archive, holding one in memory at a time."""
    offset, buffer = 0, file.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise CorruptRecord(
                    f"The archive ends within the record at byte {offset}."
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or file.read(_READ_BYTES)
        yield offset, length, Record.parse(b"".join(chunks))
        offset += length


def build_http_header(content_length: int) -> bytes:
    """Build the HTTP 200 response header for an HTML page of `content_length` bytes."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case Base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header. WARC requires a target URI, so a missing URL becomes `about:blank`."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID, so that any task can derive it from the record's key."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"
