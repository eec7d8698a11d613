"""Parse and serialise individual WARC records (ISO 28500)."""

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A WARC record. ``fields`` maps each lower-case header name to a list of its values."""

    fields: dict[str, list[str]]
    block: bytes

    def get(self, name: str) -> str | None:
        return self.fields.get(name, [None])[0]

    def http_parts(self) -> tuple[str | None, bytes]:
        """Split the block into its HTTP head (``None`` if not an HTTP message) and payload."""
        if not (self.get("content-type") or "").startswith("application/http"):
            return None, self.block
        http_head, _, payload = self.block.partition(BLANK_LINE)
        return http_head.decode(errors="replace"), payload

    def declared_sha1(self) -> str | None:
        """Return the payload SHA-1 declared in the header as hex, decoding Base32 if needed."""
        algorithm, _, value = (self.get("warc-payload-digest") or "").partition(":")
        if algorithm.lower() != "sha1":
            return None
        return (
            base64.b32decode(value, casefold=True).hex()
            if len(value) == 32
            else value.lower()
        )


def labelled_sha1(hex_digest: str) -> str:
    """Format a hex digest as a ``sha1:<Base32>`` header value."""
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def sanitize_header_value(value: str) -> str:
    """Percent-encode CR and LF to prevent header injection."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record, omitting fields whose value is ``None``."""
    lines = [
        f"{name}: {sanitize_header_value(value)}"
        for name, value in fields.items()
        if value is not None
    ]
    header = "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raises ``ValueError`` on corrupt input."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        fields, values = {}, [""]
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if header_line[0] in " \t":
                values[-1] += " " + header_line.strip()
            else:
                name, _, value = header_line.partition(":")
                values = fields.setdefault(name.lower(), [])
                values.append(value.strip(" \t"))
        length = int(fields.get("content-length", ["-1"])[0])
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut off")
        yield Record(fields, block)
