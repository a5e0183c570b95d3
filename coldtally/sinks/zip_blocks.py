"""Assemble ZIP archives from blocks compressed independently on different executors."""

import struct
import zlib
from collections.abc import Iterable, Sequence
from typing import BinaryIO, NamedTuple

_RAW_DEFLATE = -zlib.MAX_WBITS
_END_OF_STREAM = zlib.compress(b"", wbits=_RAW_DEFLATE)

# The CRC-32 polynomial and the polynomial 1, both bit-reflected (lowest power in the highest bit).
_POLYNOMIAL, _ONE = 0xEDB88320, 1 << 31

#: Sizes and offsets at or above this threshold are stored in ZIP64 format.
WIDE_FROM = _SEE_WIDE_FORM = 0xFFFFFFFF


class Block(NamedTuple):
    """Metadata for a deflated block: compressed ``length``, and uncompressed ``size`` and ``crc``.

    ``shift`` is the multiplier applied to the CRC of the preceding data when combining checksums.
    """

    length: int
    size: int
    crc: int
    shift: int


def deflate(data: bytes | memoryview) -> tuple[Block, bytes]:
    """Compress data into a raw DEFLATE block that can be concatenated with other blocks."""
    compressor = zlib.compressobj(level=3, wbits=_RAW_DEFLATE)
    crc = zlib.crc32(data)
    payload = compressor.compress(data) + compressor.flush(zlib.Z_SYNC_FLUSH)
    return Block(len(payload), len(data), crc, zlib.crc32(data, _ONE) ^ crc), payload


class ZipWriter:
    """A writer that wraps precompressed data in standard ZIP records without recompressing it."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._directory = stream, []

    def add(
        self, name: str, blocks: Sequence[Block], payloads: Iterable[bytes]
    ) -> None:
        """Append the blocks as a single entry, streaming their payloads one at a time."""
        crc = 0
        encoded_name = name.encode("ascii")
        offset = self._stream.tell()
        for block in blocks:
            crc = _multiply_mod_crc32(crc, block.shift) ^ block.crc
        uncompressed_size = sum(block.size for block in blocks)
        compressed_size = sum(block.length for block in blocks) + len(_END_OF_STREAM)
        version, extra = 20, b""
        if max(uncompressed_size, compressed_size, offset) >= WIDE_FROM:
            version = 45
            extra = struct.pack(
                "<2H3Q", 1, 24, uncompressed_size, compressed_size, offset
            )
            uncompressed_size = compressed_size = offset = _SEE_WIDE_FORM

        # No flags, DEFLATE compression, timestamp 1980-01-01 00:00.
        header = struct.pack(
            "<5H3I", version, 0, 8, 0, 33, crc, compressed_size, uncompressed_size
        )
        header += struct.pack("<2H", len(encoded_name), len(extra))
        self._stream.write(b"PK\3\4" + header + encoded_name + extra)
        for payload in payloads:
            self._stream.write(payload)
        self._stream.write(_END_OF_STREAM)
        directory_header = struct.pack(
            "<4sH26s10xI", b"PK\1\2", version, header, offset
        )
        self._directory.append(directory_header + encoded_name + extra)

    def finish(self) -> None:
        """Write the central directory and its end records."""
        offset = self._stream.tell()
        directory = b"".join(self._directory)
        entry_count = len(self._directory)
        self._stream.write(directory)
        if offset >= WIDE_FROM:
            zip64_fields = (
                b"PK\6\6",
                44,
                45,
                45,
                entry_count,
                entry_count,
                len(directory),
                offset,
            )
            self._stream.write(struct.pack("<4sQ2H8x4Q", *zip64_fields))
            self._stream.write(
                struct.pack("<4s4xQI", b"PK\6\7", offset + len(directory), 1)
            )
            offset = _SEE_WIDE_FORM
        self._stream.write(
            struct.pack(
                "<4s4x2H2I2x",
                b"PK\5\6",
                entry_count,
                entry_count,
                len(directory),
                offset,
            )
        )


def _multiply_mod_crc32(left: int, right: int) -> int:
    """Multiply two polynomials modulo the CRC-32 polynomial."""
    product = 0
    for power in range(32):
        if left & _ONE >> power:
            product ^= right
        right = right >> 1 ^ (_POLYNOMIAL if right & 1 else 0)
    return product
