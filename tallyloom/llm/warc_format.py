"""Serialization and parsing of records in the WARC 1.1 web archive format (ISO 28500)."""

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"

Fields = dict[str, list[str]]


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as `Name: value` lines, skipping None values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def parse_fields(data: bytes) -> Fields:
    """Parse header lines into lists of values keyed by lowercased name. Indented lines continue the previous value."""
    fields, values = defaultdict(list), [""]
    for line in data.decode(errors="replace").split("\n"):
        name, colon, value = line.partition(":")
        if line.startswith((" ", "\t")):
            values[-1] += " " + line.strip(" \t\r")
        elif colon:
            values = fields[name.lower()]
            values.append(value.strip(" \t\r"))
    return fields


def gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so readers can seek to any record."""
    record = (
        b"WARC/1.1\r\n"
        + format_fields({**headers, "Content-Length": len(block)})
        + b"\r\n"
        + block
        + BLANK_LINE
    )
    return zlib.compress(record, level=1, wbits=31)


def read_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Yield (headers, block) for each record in an uncompressed stream. Raise ValueError on a malformed record."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")
        header_lines = []
        while (line := stream.readline()).strip(b"\r\n"):
            header_lines.append(line)
        headers = parse_fields(b"".join(header_lines))
        content_length = "".join(headers["content-length"])
        if not content_length.isdigit() or len(
            block := stream.read(int(content_length))
        ) < int(content_length):
            raise ValueError(f"the record {headers['warc-record-id']} is cut off")
        yield headers, block
