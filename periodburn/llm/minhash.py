"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010), computed locally within a task."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import exp, lgamma, log

import numpy as np
import xxhash

from periodburn.llm.texts import WHITE_SPACE, split_words

_ODD_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and MinHash sketch computation.

    Each text is represented by its distinct shingles of ``shingle_words`` words, or by a single shingle if it
    is shorter. Words are split on whitespace with A-Z lower-cased, and shingles are stored as 64-bit hashes.
    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``percent``%.

    ``miss_chance`` determines the LSH band size and the signature filter's cutoff. It bounds each stage's
    false negative rate for a pair exactly at the threshold; the rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    minima: int = 256
    kept_bits: int = 2
    miss_chance: float = 5e-6
    seed: int = 0

    def __post_init__(self):
        if (
            self.minima % 64
            or not 0 < self.percent <= 100
            or min(self.shingle_words, self.kept_bits) < 1
        ):
            raise ValueError(
                f"{self}: minima must be a multiple of 64, percent 1 to 100, the rest positive"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that keeps the false negative rate within ``miss_chance``."""
        miss_rates = {
            r: (1 - (self.percent / 100) ** r) ** (self.minima // r)
            for r in range(1, self.minima + 1)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_chance),
            default=1,
        )

    @cached_property
    def least_estimate(self) -> float:
        """The similarity estimate cutoff at which the binomial lower tail stays within ``miss_chance``."""
        p_mismatch = (1 - self.percent / 100) * (1 - 0.5**self.kept_bits)
        n = self.minima
        if not p_mismatch:
            return 1.0
        log_coeffs = (
            lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) for k in range(n + 1)
        )
        pmf = (
            exp(log_coeff + k * log(1 - p_mismatch) + (n - k) * log(p_mismatch))
            for k, log_coeff in enumerate(log_coeffs)
        )
        return self._corrected(
            sum(tail <= self.miss_chance for tail in accumulate(pmf))
        )

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(texts, WHITE_SPACE)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
        )
        sets = []
        for start, end in pairwise(words.firsts.tolist()):
            word_hashes = shingles = vocab_hashes.take(words.codes[start:end])
            for offset in range(1, min(self.shingle_words, len(word_hashes))):
                shingles = shingles[:-1] * _ODD_MULTIPLIER + word_hashes[offset:]
            shingles.sort()
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def minima_of(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with its minimum under each hash function, rehashed so all bits are uniform."""
        padded_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
        ]
        values = (np.concatenate(padded_sets) >> 32).astype(np.uint32)
        starts = np.cumsum([0, *map(len, padded_sets[:-1])])
        multipliers = (
            np.random.RandomState(self.seed).randint(
                1 << 32, size=self.minima, dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.empty((self.minima, len(sets)), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier in zip(min_hashes, multipliers):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        return _mix_hash(min_hashes.T + (np.arange(self.minima, dtype=np.uint64) << 32))

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        n_bands = self.minima // self.band_rows
        banded = minima[:, : n_bands * self.band_rows].reshape(
            len(minima), n_bands, self.band_rows
        )
        return banded.sum(axis=2).view(np.int64)

    def signatures(self, minima: np.ndarray) -> list[bytes]:
        """Pack the low ``kept_bits`` bits of the minima into bit planes, least significant plane first."""
        planes = np.hstack(
            [(minima >> bit & 1).astype(bool) for bit in range(self.kept_bits)]
        )
        return [row.tobytes() for row in np.packbits(planes, axis=1)]

    def estimates(
        self, signatures: list[bytes], other_signatures: list[bytes]
    ) -> np.ndarray:
        """Estimate pairwise Jaccard similarity between two signature lists by counting matching b-bit minima."""
        left, right = (
            np.frombuffer(b"".join(side), np.uint64)
            .reshape(len(side), self.kept_bits, -1)
            .T
            for side in (signatures, other_signatures)
        )
        match_counts = np.full(
            (len(signatures), len(other_signatures)), self.minima, np.int32
        )
        for left_block, right_block in zip(left, right):
            diff_bits = (
                np.ascontiguousarray(left_block)[:, :, None]
                ^ np.ascontiguousarray(right_block)[:, None]
            )
            match_counts -= np.bitwise_count(np.bitwise_or.reduce(diff_bits))
        return self._corrected(match_counts)

    def is_link(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return (intersection_sizes > 0) & (
            100 * intersection_sizes >= self.percent * (size_sums - intersection_sizes)
        )

    def _corrected(self, match_counts):
        """Convert match counts to similarity, correcting for b-bit collisions (probability 2^-b)."""
        collision_rate = 0.5**self.kept_bits
        return (match_counts / self.minima - collision_rate) / (1 - collision_rate)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 32) * _ODD_MULTIPLIER
    return values ^ values >> 32
