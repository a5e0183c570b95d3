"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard of a corpus.

Operations are vectorized over arrays of positions, so all patterns are searched at once.
"""

import numpy as np

from coldtally.llm.batches import lengths_to_offsets, concat_ranges


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the unique minimum.

    Each pass doubles the compared prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    base = max(size, int(symbols.max()) + 1)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_boundary = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length = 2 * prefix_length
    return order


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        remaining_bits = self._words[word_indices] >> (positions & 63).astype(np.uint64)
        return self._before[word_indices + 1] - np.bitwise_count(remaining_bits)


class WaveletTree:
    """A symbol sequence stored as one bit vector per symbol bit.

    The nodes of each level are concatenated, left children first (the wavelet matrix layout), and
    levels start at the least significant bit. The leaves are therefore sorted by symbol, and a
    traversal from the root ends at the number of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((BitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        ``symbols`` defaults to the symbol stored at each position.
        """
        for bit, (bits, n_zeros) in enumerate(self._levels):
            ones_before = bits.rank(positions)
            is_set = bits[positions] if symbols is None else symbols >> bit & 1
            positions = np.where(is_set, n_zeros + ones_before, positions - ones_before)
        return positions


class FMIndex:
    """A substring index over a sequence of positive symbols.

    Stores the Burrows-Wheeler transform and the position of every ``sample_rate``-th suffix instead
    of the original sequence.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Search for each row of ``patterns``; return the row index and start of every match."""
        active = np.arange(len(patterns))
        bounds = np.array([[0], [self._size]]).repeat(len(active), axis=1)
        for symbols in patterns.T[::-1]:
            bounds = self._transform.sorted_rank(bounds, symbols[active])
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds[:, has_match]
        counts = bounds[1] - bounds[0]
        return active.repeat(counts), self._locate(concat_ranges(bounds[0], counts))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by stepping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
