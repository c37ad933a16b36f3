"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000).

All operations are vectorised, so a whole batch of phrases is searched at once.
"""

import numpy as np

from periodburn.llm.texts import expand_ranges

NO_SYMBOL = -1


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the wavelet matrix of Claude and Navarro, 2012).

    Levels partition on the least significant bit first, so the leaves are in symbol order. A traversal
    therefore returns the number of smaller symbols plus the rank, which is the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for depth in range(int(symbols.max()).bit_length()):
            is_right = (symbols & (1 << depth)) != 0
            self._levels.append(RankBitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for depth, level in enumerate(self._levels):
            is_right = (
                level.get(positions)
                if symbols is None
                else (symbols & (1 << depth)) != 0
            )
            ones = level.rank(positions)
            positions = np.where(is_right, level.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """Phrase index over a sequence of positive symbols. Stores neither the sequence nor its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        is_sampled = suffixes % sample_every == 0
        self._rows = len(terminated)
        self._preceding = WaveletTree(terminated[suffixes - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase row index and start position of every occurrence.

        Phrases must not contain a symbol larger than the sequence's maximum. Shorter phrases must be padded
        with ``NO_SYMBOL``.
        """
        phrase_indices, low, high = self._search_backward(phrases)
        return np.repeat(phrase_indices, high - low), self._locate(
            expand_ranges(low, high - low)
        )

    def _search_backward(
        self, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching phrases and the suffix array range of each."""
        active = np.arange(len(phrases))
        bounds = np.tile([[0], [self._rows]], len(phrases))
        for column in phrases.T[::-1]:
            symbols = column[active]
            bounds = np.where(
                symbols == NO_SYMBOL,
                bounds,
                self._preceding.sorted_rank(bounds, symbols),
            )
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds[:, has_match]
        return active, *bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to positions by following the LF mapping to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    The sequence must end with a unique 0 sentinel.
    """
    order = np.arange(len(symbols), dtype=np.int32)
    ranks = symbols.astype(np.int32)
    tied, prefix_length = order.copy(), 1
    while len(tied):
        suffixes = order.take(tied)
        keys = ranks.take(suffixes).astype(np.int64) << 32 | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        sort_order = np.argsort(keys)
        suffixes = suffixes.take(sort_order)
        keys = keys.take(sort_order)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length = 2 * prefix_length
    return order
