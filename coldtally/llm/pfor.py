"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in independently decodable blocks of 128. Little-endian layout:

    4 bytes        block minimum, subtracted from every value to get its delta
    1 byte         width: the number of bits needed for the chosen percentile of the deltas
    1 byte         number of exceptions (deltas that exceed the bit width)
    1 byte         bytes per exception
    16 * width     low bits of all deltas, stored as consecutive 128-bit planes
    remainder      exceptions, each stored as high bits * 128 + position in the block
"""

import numpy as np

from coldtally.llm.batches import lengths_to_offsets

BLOCK_SIZE = 128

_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("size", "u1")]
)


def encode(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Return the encoded blocks and their byte offsets, including the final end offset."""
    padded = np.concatenate([values, values[-1:].repeat(-len(values) % BLOCK_SIZE)])
    blocks = padded.astype(np.uint32).reshape(-1, BLOCK_SIZE)
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    header["minimum"] = blocks.min(axis=1)
    deltas = blocks - header["minimum"][:, None]
    percentile_rank = max(int(np.ceil(BLOCK_SIZE * percentile / 100)), 1)
    header["width"] = _bit_length(np.sort(deltas, axis=1)[:, percentile_rank - 1])

    planes = np.zeros(
        (len(blocks), header["width"].max(initial=0), _BIT_PLANE_BYTES), np.uint8
    )
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            deltas & np.uint32(1 << bit) != 0, axis=1, bitorder="little"
        )

    high_bits = deltas.astype(np.int64) >> header["width"][:, None]
    block, position = np.nonzero(high_bits)
    header["exceptions"] = np.bincount(block, minlength=len(blocks))
    patches = np.zeros((len(blocks), header["exceptions"].max(initial=0)), "<i8")
    patches[_prefix_mask(header["exceptions"])] = (
        high_bits[block, position] * BLOCK_SIZE + position
    )
    header["size"] = (_bit_length(patches.max(axis=1, initial=0)) + 7) // 8

    byte_masks = _used_byte_masks(header)
    parts = zip((header, planes, patches), byte_masks, strict=True)
    block_bytes = np.hstack(
        [part.ravel().view(np.uint8).reshape(mask.shape) for part, mask in parts]
    )
    mask = np.hstack(byte_masks)
    return block_bytes[mask].tobytes(), lengths_to_offsets(mask.sum(axis=1))


def decode(
    data: bytes | memoryview, offsets: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Decode the values in ``[start, end)``, reading only the blocks that contain them."""
    offsets = np.asarray(offsets)[
        start // BLOCK_SIZE : (end + BLOCK_SIZE - 1) // BLOCK_SIZE + 1
    ]
    encoded = np.frombuffer(data, np.uint8)
    header = (
        encoded[offsets[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    byte_masks = _used_byte_masks(header)
    mask = np.hstack(byte_masks)
    block_bytes = np.zeros(mask.shape, np.uint8)
    block_bytes[mask] = encoded[offsets[0] : offsets[-1]]
    _, planes, patches = np.hsplit(
        block_bytes, np.cumsum([part.shape[1] for part in byte_masks[:2]])
    )

    deltas = np.zeros((len(header), BLOCK_SIZE), np.uint32)
    for bit in range(header["width"].max(initial=0)):
        plane = planes[:, bit * _BIT_PLANE_BYTES : (bit + 1) * _BIT_PLANE_BYTES]
        deltas |= np.unpackbits(plane, axis=1, bitorder="little") << np.uint32(bit)

    exception_mask = _prefix_mask(header["exceptions"])
    block = np.nonzero(exception_mask)[0]
    high_bits, position = np.divmod(
        patches.ravel().view("<i8")[exception_mask.ravel()], BLOCK_SIZE
    )
    deltas[block, position] |= (high_bits << header["width"][block]).astype(np.uint32)
    return (deltas + header["minimum"][:, None]).ravel()[start % BLOCK_SIZE :][
        : end - start
    ]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _prefix_mask(counts: np.ndarray) -> np.ndarray:
    """Return a boolean mask in which the first ``counts[i]`` entries of row ``i`` are true."""
    return np.arange(counts.max(initial=0)) < counts[:, None]


def _used_byte_masks(header: np.ndarray) -> list[np.ndarray]:
    """Return per-block masks of the non-padding bytes in the header, bit planes and exceptions."""
    exception_mask = _prefix_mask(header["exceptions"])
    low_bytes = np.arange(8) < header["size"][:, None]
    return [
        np.ones((len(header), _HEADER_DTYPE.itemsize), bool),
        _prefix_mask(header["width"]).repeat(_BIT_PLANE_BYTES, axis=1),
        exception_mask.repeat(8, axis=1) & np.tile(low_bytes, exception_mask.shape[1]),
    ]
