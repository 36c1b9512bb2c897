"""Parsing and serialization of WARC 1.1 records. Tasks access files through Arrow filesystems."""

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO

from pyarrow.fs import FileSystem

VERSION_LINE = b"WARC/1.1\r\n"
READABLE_VERSIONS = (b"WARC/1.0\r\n", VERSION_LINE)
LINE_END = b"\r\n"
RECORD_END = b"\r\n\r\n"
GZIP_SUFFIX = ".gz"
GZIP_WBITS = 31
HEADER_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):(.*)\r\n", re.DOTALL)

BUFFER_BYTES = 2**20
DECOMPRESS_CHUNK_BYTES = 2**13


class MalformedRecordError(ValueError):
    """Raised when a complete record cannot be parsed at the current offset."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting header fields whose value is ``None``."""
    header = {**fields, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in header.items() if value is not None
    )
    return b"".join((VERSION_LINE, lines.encode(), LINE_END, block, RECORD_END))


def open_archive(uri: str) -> BinaryIO:
    """Open a file as a buffered, seekable stream."""
    file_system, path = FileSystem.from_uri(uri)
    return io.BufferedReader(file_system.open_input_file(path), BUFFER_BYTES)


def read_record(
    stream: BinaryIO, file_size: int, is_gzip: bool, with_block: bool = True
) -> tuple[dict[str, str], bytes]:
    """Read the next record's header fields, keyed by lowercase name, and its content block.

    ``file_size`` is in bytes. The stream is left at the expected start of the following record.
    In a gzip archive, each record must be exactly one gzip member.
    """
    if is_gzip:
        member = _decompress_gzip_member(stream)
        member_stream = io.BytesIO(member)
        record = read_record(member_stream, len(member), False, with_block)
        if member_stream.tell() != len(member):
            raise MalformedRecordError("a gzip member holds more than one record")
        return record

    fields = _read_header_fields(stream)
    length = fields.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", length)
        or stream.tell() + int(length) > file_size
    ):
        raise MalformedRecordError("the content length is missing or runs past the end")
    end = stream.tell() + int(length)
    block = stream.read(int(length)) if with_block else b""
    stream.seek(end)
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise MalformedRecordError("the block is not followed by two line ends")
    return fields, block


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    if stream.read(len(VERSION_LINE)) not in READABLE_VERSIONS:
        raise MalformedRecordError("there is no version line")
    fields, name = {}, None
    while (line := stream.readline()) != LINE_END:
        if field := HEADER_FIELD_PATTERN.fullmatch(line):
            name = field[1].decode().lower()
            fields[name] = field[2].strip().decode("utf-8", "replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode("utf-8", "replace")
        else:
            raise MalformedRecordError("a header line is no field")
    return fields


def _decompress_gzip_member(stream: BinaryIO) -> bytes:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    parts = []
    while not decompressor.eof:
        if not (chunk := stream.read(DECOMPRESS_CHUNK_BYTES)):
            raise MalformedRecordError("the gzip member is cut short")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as exc:
            raise MalformedRecordError("there is no valid gzip member") from exc
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(parts)
