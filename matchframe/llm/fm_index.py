"""A word-level FM-index (Ferragina and Manzini, 2000) over one shard, with batched phrase search."""

import numpy as np

from matchframe.llm.batches import sizes_to_offsets, concat_ranges

TEXT_END = 0
NO_SYMBOL = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Each TEXT_END is a distinct sentinel that sorts before other symbols.

    Only tied suffixes are re-sorted, so the cost scales with the amount of repeated text.
    """
    size = len(symbols)
    suffixes = np.empty(size, np.int64)
    slots = np.arange(size)
    tied = np.arange(size)
    rank = np.where(symbols == TEXT_END, slots, symbols + size)
    keys = rank << 32 | np.roll(rank, -1)
    prefix_length = 2
    while len(tied):
        sort_order = np.argsort(keys)
        tied, keys = tied[sort_order], keys[sort_order]
        suffixes[slots] = tied
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[tied] = np.maximum.accumulate(slots * is_group_start[:-1])
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied, slots = tied[unresolved], slots[unresolved]
        keys = rank[tied] << 32 | rank[tied + prefix_length]
        prefix_length = 2 * prefix_length
    return suffixes


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bits at ``positions`` are set."""
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each of the ``positions``."""
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A level-wise wavelet tree (Claude and Navarro, 2012), partitioned by the least significant bit first.

    This puts the leaves in symbol order. Descending from a position to a symbol's leaf therefore yields
    the number of smaller symbols plus the symbol's rank, which is the LF-mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for depth in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << depth) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` to the leaves of ``symbols``, which default to the symbols stored at those positions."""
        for depth, level in enumerate(self._levels):
            goes_right = (
                level.at(positions) if symbols is None else symbols & (1 << depth) != 0
            )
            ones = level.rank(positions)
            positions = np.where(goes_right, level.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """An index of TEXT_END-terminated texts of positive symbols, backed by a Burrows-Wheeler wavelet tree.

    The suffix array is sampled at the start of each text and at every ``sample_rate``-th position.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        suffixes = suffix_array(symbols)
        bwt = symbols.astype(np.int32)[suffixes - 1]
        is_sampled = (suffixes % sample_rate == 0) | (bwt == TEXT_END)
        self._size = len(symbols)
        self._transform = WaveletTree(bwt)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every occurrence of each row of ``phrases``.

        All phrase symbols must occur in the indexed texts. Short phrases must be right-padded with NO_SYMBOL.
        """
        active = np.arange(len(phrases))
        bounds = np.repeat([[0], [self._size]], len(phrases), axis=1)
        for column in phrases.T[::-1]:
            symbols = column[active]
            bounds = np.where(
                symbols == NO_SYMBOL, bounds, self._transform.descend(bounds, symbols)
            )
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds[:, has_match]
        counts = bounds[1] - bounds[0]
        return np.repeat(active, counts), self._locate(concat_ranges(bounds[0], counts))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF-mapping until a sample is reached."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions
