"""Serialization and parsing of WARC 1.1 records and Zstandard-compressed WARC files.

A compressed file starts with a skippable frame containing the compression dictionary. Each record
is stored in its own frame, which allows random access by offset.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping, Sequence

import zstandard

# Magic numbers for skippable frames (the low four bits may vary) and for the dictionary frame.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_RECORD_END = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_MIN_SAMPLES = 16

# Readers must skip this frame. All its bytes happen to be ASCII.
EMPTY_FRAME = _FRAME_HEADER.pack(_SKIPPABLE_FRAME_MAGIC, 0)


def serialize_message(
    start_line: str, headers: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode() + body


def parse_message(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into its headers, keyed by lowercase name, and its body."""
    head, _, body = content.partition(b"\r\n\r\n")
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize headers and a content block as a complete WARC record."""
    return serialize_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _RECORD_END
    )


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a single WARC record into its headers and content block."""
    headers, body = parse_message(content)
    length = int(headers.get("content-length", 0))
    if not content.startswith(b"WARC/") or body[length:] != _RECORD_END:
        raise ValueError("a frame does not hold exactly one WARC record")
    return headers, body[:length]


def train_dictionary(
    records: Sequence[bytes], max_size: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary on the records.

    The size limit is the smaller of ``max_size`` bytes and 1/8 of the input, but at least 1 KiB.
    """
    max_size = max(1024, min(max_size, sum(map(len, records)) // 8))
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(
        max_size, samples, k=256, d=8, split_point=1.0, steps=1
    )


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the file's leading skippable frame, which contains the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return _FRAME_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def iter_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each record frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        if offset + _FRAME_HEADER.size > len(archive):
            raise ValueError("the archive ends inside a frame")
        magic, size = _FRAME_HEADER.unpack_from(archive, offset)
        if magic & ~0xF == _SKIPPABLE_FRAME_MAGIC:
            offset += _FRAME_HEADER.size + size
            if magic == _DICTIONARY_FRAME_MAGIC:
                decompressor = _build_decompressor(
                    bytes(archive[offset - size : offset])
                )
            continue
        stream = decompressor.decompressobj()
        chunks = []
        end = offset
        while not stream.eof:
            if end == len(archive):
                raise ValueError("the archive ends inside a frame")
            chunks.append(stream.decompress(archive[end : end + _READ_BYTES]))
            end = min(end + _READ_BYTES, len(archive))
        end -= len(stream.unused_data)
        yield offset, end - offset, b"".join(chunks)
        offset = end


def _build_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
