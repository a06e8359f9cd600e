"""Read and write ``.warc.zst`` files: a dictionary, then one Zstandard frame per WARC record."""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

# Zstandard magic numbers, including the skippable frame where WARC stores its dictionary.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_SKIPPABLE_MAGICS = {struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)}
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_RUN_LENGTH_BLOCK = 1
_HAS_CHECKSUM = 0x04

# Record header requirements from the WARC standard.
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_ALWAYS_REQUIRED = ("warc-record-id", "content-length", "warc-date", "warc-type")
_REQUIRED_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
    "continuation": ("warc-target-uri",),
}
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):([^\r\n]*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 64 << 10
_TRAINING_BYTES = 2 << 20


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


@dataclass
class Record:
    """A frame's offset and length, with either its parsed record or an error message."""

    offset: int
    length: int | None = None
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: str | None = None
    payload: bytes | None = None
    error: str | None = None


def format_sha1_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` headers and setting Content-Length from ``block``."""
    fields = (headers | {"Content-Length": len(block)}).items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def write_archive(stream: BinaryIO, records: Iterable[bytes], level: int = 3) -> int:
    """Write records using a dictionary trained on a leading sample, and return the record count."""
    records = iter(records)
    sample, sample_bytes = [], 0
    while (
        sample_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        sample.append(record)
        sample_bytes += len(record)
    dictionary = _train_dictionary(
        sample, min(_DICTIONARY_BYTES, max(sample_bytes // 16, 1024))
    )
    if dictionary:
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(
            _DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    count = 0
    for record in itertools.chain(sample, records):
        stream.write(compressor.compress(record))
        count += 1
    return count


def read_archive(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield each record, continuing past corrupt ones as long as frame boundaries are intact."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_next_frame(stream, max_record_bytes):
            if frame.startswith(_FRAME_MAGIC):
                try:
                    content = _decompress(decompressor, frame, max_record_bytes)
                    yield Record(offset, len(frame), *_parse_record(content))
                except WarcError as error:
                    yield Record(offset, len(frame), error=str(error))
            elif frame.startswith(_DICTIONARY_MAGIC):
                if offset:
                    raise WarcError("a dictionary is not the first frame")
                decompressor = _make_decompressor(frame[8:], max_record_bytes)
            offset += len(frame)
    except WarcError as error:
        yield Record(offset, error=f"{error}; the rest of the file is unread")


def _train_dictionary(
    sample: list[bytes], size: int
) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(size, sample, k=256, d=8, split_point=1.0)
    except zstandard.ZstdError:
        # Training fails on too few records, and the dictionary is optional in this format.
        return None


def _make_decompressor(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if content.startswith(_FRAME_MAGIC):
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    try:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_FULLDICT
        )
        return zstandard.ZstdDecompressor(dictionary)
    except zstandard.ZstdError as error:
        raise WarcError("the dictionary is damaged") from error


def _read_next_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read the next frame using only its block sizes. Return empty bytes at EOF."""
    frame = bytearray(stream.read(4))

    def consume(num_bytes: int) -> int:
        if len(frame) + num_bytes > max_bytes:
            raise WarcError(f"a frame has more than {max_bytes} bytes")
        chunk = stream.read(num_bytes)
        if len(chunk) < num_bytes:
            raise WarcError("the file ends inside a frame")
        frame.extend(chunk)
        return int.from_bytes(chunk[:4], "little")

    if bytes(frame) in _SKIPPABLE_MAGICS:
        consume(consume(4))
    elif frame == _FRAME_MAGIC:
        flags = consume(1)
        consume(zstandard.frame_header_size(bytes(frame)) - len(frame))
        is_last = False
        while not is_last:
            block_header = consume(3)
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            size = block_header >> 3
            consume(1 if block_type == _RUN_LENGTH_BLOCK else size)
        consume(4 if flags & _HAS_CHECKSUM else 0)
    elif frame:
        raise WarcError("no Zstandard frame starts here")
    return bytes(frame)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    try:
        if zstandard.frame_content_size(frame) > max_bytes:
            raise WarcError(f"the record has more than {max_bytes} bytes")
        return decompressor.decompress(frame, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        raise WarcError(f"the frame does not decode: {error}") from error


def _parse_record(content: bytes) -> tuple[dict[str, str], str | None, bytes]:
    raw_header, _, body = content.partition(BLANK_LINE)
    headers = _parse_header(raw_header)
    length = int(headers["content-length"])
    if body[length:] != BLANK_LINE:
        raise WarcError("the record does not end where Content-Length says")
    block = body[:length]
    _check_digest(headers, "warc-block-digest", block)
    http_headers, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(BLANK_LINE)
        http_headers = raw_http_headers.decode("latin-1")
    is_partial = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, http_headers, payload


def _parse_header(raw_header: bytes) -> dict[str, str]:
    """Return header fields keyed by lowercase name, joining repeated fields with commas."""
    try:
        version, *lines = _LINE_FOLD_PATTERN.sub(" ", raw_header.decode()).split("\r\n")
    except UnicodeDecodeError as error:
        raise WarcError("the header is not UTF-8") from error
    if version not in _VERSIONS:
        raise WarcError("the record does not start with a known WARC version")
    headers: dict[str, str] = {}
    for line in lines:
        if not (match := _FIELD_PATTERN.fullmatch(line)):
            raise WarcError("a header line is not a field")
        name = match[1].lower()
        value = match[2].strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in _ALWAYS_REQUIRED + _REQUIRED_BY_TYPE.get(headers.get("warc-type"), ()):
        if not headers.get(name):
            raise WarcError(f"the field {name} is missing")
    for name, pattern in (
        ("content-length", _LENGTH_PATTERN),
        ("warc-date", _DATE_PATTERN),
    ):
        if not pattern.fullmatch(headers[name]):
            raise WarcError(f"the field {name} is malformed")
    return headers


def _check_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        )
        if expected.rstrip("=") not in encoded_digests:
            raise WarcError(f"the content does not match {name}")
