"""Document fingerprints based on polynomial prefix hashes (Karp and Rabin, 1987).

A text's prefix array stores the hash of each prefix modulo the prime 2^61 - 1. The hash of any span can be
derived from two entries, so spans are compared in constant time and the longest common extension of two
positions is found by binary search. Two different spans of n code points collide for at most n of the 2^61
bases; use a secret base if the input may be adversarial.

Prefix arrays take eight bytes per code point, so they are built in the task that uses them and never shuffled.
All functions treat null text as empty, process rows independently, and use zero-based code point offsets.
"""

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from periodburn.llm.frames import batch_udf, text_udf, text_or_empty, with_struct_fields

PRIME = (1 << 61) - 1
DEFAULT_BASE = 0x1B87_3593_CC9E_2D51

_COMPARISON = pa.struct(
    {
        "fingerprint": pa.string(),
        "common_prefix": pa.int64(),
        "common_suffix": pa.int64(),
        "likeness": pa.float64(),
    }
)
_FINGERPRINT = pa.struct(
    {
        "n_chars": pa.int64(),
        "fingerprint": pa.string(),
        "comparisons": pa.list_(_COMPARISON),
    }
)
_LOW_31_BITS = (1 << 31) - 1
_CHUNK_CHARS = 1 << 13


def fingerprint_documents(
    docs: DataFrame, *compare_columns: str, base: int = DEFAULT_BASE
) -> DataFrame:
    """Add ``n_chars``, ``fingerprint`` (length and hash of the whole text) and ``comparisons``.

    ``comparisons`` has one entry per text column in ``compare_columns``, with that column's ``fingerprint``,
    the ``common_prefix`` length, the ``common_suffix`` length of the remaining text, and ``likeness``, the
    fraction of the longer text covered by the prefix and suffix. Equal texts, even empty ones, score 1.
    """
    powers = ModularPowers(base)

    def fingerprint_row(text: str, *other_texts: str) -> tuple:
        hashes = PrefixHashes(text, powers)
        return (
            len(hashes),
            hashes.fingerprint(),
            [hashes.compare(PrefixHashes(other, powers)) for other in other_texts],
        )

    text_columns = [
        text_or_empty(),
        *(col(name).cast("string") for name in compare_columns),
    ]
    return with_struct_fields(
        docs, text_udf(fingerprint_row, _FINGERPRINT)(*text_columns)
    )


def common_extensions(
    left: Column, right: Column, starts: Column, base: int = DEFAULT_BASE
) -> Column:
    """Return the longest common extension for each [left position, right position] pair in ``starts``.

    Two spans are equal if the extension from their start positions is at least their length. An out-of-range
    position returns 0, and a null ``starts`` returns an empty array.
    """
    powers = ModularPowers(base)
    result_type = pa.list_(pa.int64())

    def process_batch(*columns):
        rows = []
        for left_text, right_text, pairs in zip(*columns):
            left_hashes, right_hashes = (
                PrefixHashes(text.as_py() or "", powers)
                for text in (left_text, right_text)
            )
            rows.append(
                [
                    left_hashes.extension(i, right_hashes, j)
                    for i, j in pairs.as_py() or ()
                ]
            )
        return pa.array(rows, result_type)

    return batch_udf(process_batch, result_type)(left, right, starts)


class ModularPowers:
    """Cache of the powers of a base modulo ``PRIME``, grown on demand for longer texts."""

    def __init__(self, base: int):
        self._base = base
        self.values = np.ones(1, np.uint64)

    def first(self, count: int) -> np.ndarray:
        while len(self.values) <= count:
            factor = pow(self._base, len(self.values), PRIME)
            high, low = (
                _mod_multiply_small(self.values, np.uint64(half))
                for half in divmod(factor, 1 << 31)
            )
            self.values = np.append(
                self.values, _partial_reduce(_mod_shift_31(high) + low)
            )
        return self.values[:count]


class PrefixHashes:
    """Prefix hashes of a text: entry i sums (code point + 1) * base^position over the first i code points."""

    def __init__(self, text: str, powers: ModularPowers):
        self._powers = powers
        self._prefixes = np.zeros(len(text) + 1, np.uint64)
        for start in range(0, len(text), _CHUNK_CHARS):
            end = min(start + _CHUNK_CHARS, len(text))
            codes = np.frombuffer(
                text[start:end].encode("utf-32-le"), "<u4"
            ) + np.uint64(1)
            terms = _mod_multiply_small(powers.first(end)[start:], codes)
            sums = (
                _mod_shift_31((terms >> 31).cumsum()) + (terms & _LOW_31_BITS).cumsum()
            )
            self._prefixes[start + 1 : end + 1] = _partial_reduce(
                sums + self._prefixes[start]
            )

    def __len__(self) -> int:
        return len(self._prefixes) - 1

    def fingerprint(self) -> str:
        return f"{len(self):08x}{self._prefixes.item(-1) % PRIME:016x}"

    def same_span(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Check whether two spans are equal, cross-multiplying their hashes to avoid a modular division."""
        span_hash = self._prefixes.item(start + length) - self._prefixes.item(start)
        other_hash = other._prefixes.item(other_start + length) - other._prefixes.item(
            other_start
        )
        power = self._powers.values.item
        return (span_hash * power(other_start) - other_hash * power(start)) % PRIME == 0

    def extension(self, start: int, other: "PrefixHashes", other_start: int) -> int:
        """Return the length of the longest common span starting at the given positions."""
        max_length = (
            min(len(self) - start, len(other) - other_start)
            if min(start, other_start) >= 0
            else 0
        )
        return _longest_match_length(
            max_length, lambda length: self.same_span(start, other, other_start, length)
        )

    def compare(self, other: "PrefixHashes") -> tuple[str, int, int, float]:
        self_len, other_len = len(self), len(other)
        prefix = self.extension(0, other, 0)
        suffix = _longest_match_length(
            min(self_len, other_len) - prefix,
            lambda n: self.same_span(self_len - n, other, other_len - n, n),
        )
        max_length = max(self_len, other_len)
        return (
            other.fingerprint(),
            prefix,
            suffix,
            (prefix + suffix) / max_length if max_length else 1.0,
        )


def _longest_match_length(max_length: int, is_match: Callable[[int], bool]) -> int:
    return bisect_left(
        range(1, max_length + 1), True, key=lambda length: not is_match(length)
    )


# Arithmetic modulo PRIME in 64 bits. Since 2^61 is congruent to 1, bits above the 61st wrap to the low bits.


def _partial_reduce(values: np.ndarray) -> np.ndarray:
    return (values & PRIME) + (values >> 61)


def _mod_shift_31(values: np.ndarray) -> np.ndarray:
    return (values << 31 & PRIME) + (values >> 30)


def _mod_multiply_small(values: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Multiply modulo ``PRIME`` by a factor below 2^31."""
    return _partial_reduce(
        _mod_shift_31((values >> 31) * factor) + (values & _LOW_31_BITS) * factor
    )
