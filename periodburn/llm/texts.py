"""Splitting and splicing texts inside a task, a bounded run of them at a time."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """The words of several texts, end to end."""

    vocabulary: pa.Array  # the distinct words, as UTF-8
    codes: np.ndarray  # per word, its place in the vocabulary
    firsts: (
        np.ndarray
    )  # per text, the number of words before it; then the number of all words
    edges: (
        np.ndarray
    )  # per word, the bytes at which it starts and ends in the joined texts
    origins: np.ndarray  # per text, the byte at which it starts in the joined texts


def batch_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[list[bytes]]:
    """Consecutive whole texts as UTF-8, up to ``max_bytes`` together; a longer text comes alone."""
    run, size = [], 0
    for cell in texts.cast(pa.large_binary()).fill_null(b""):
        text = cell.as_py()
        if run and size + len(text) >= max_bytes:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield run


def split_words(texts: Sequence[bytes], separators: bytes) -> TokenizedTexts:
    """The runs of bytes between ``separators``, which include the space, with A-Z lower-cased."""
    folding = (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )
    joined = b" ".join([b"", *texts, b""]).translate(folding)
    inside = np.frombuffer(joined, np.uint8) != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1

    # Words and gaps alternate, so Arrow can read the words in place if every second entry is null.
    every_second = np.full(len(edges) // 8 + 1, 0b01010101, np.uint8)
    buffers = [
        pa.py_buffer(part)
        for part in (every_second, np.append(edges, len(joined)), joined)
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(edges), buffers
    ).dictionary_encode()
    codes = np.frombuffer(encoded.indices.buffers()[1], np.int32, len(edges))[::2]

    origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
    firsts = np.searchsorted(edges, origins) // 2
    return TokenizedTexts(
        encoded.dictionary, codes, firsts, edges.reshape(-1, 2), origins[:-1]
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def replace_spans(text: str, changes: Iterable[tuple[int, int, str]]) -> str:
    """Replace ``(start, end, replacement)`` spans, given by start; one that overlaps extends the last."""
    pieces, done = [], 0
    for start, end, replacement in changes:
        if start >= done:
            pieces += [text[done:start], replacement]
        done = max(done, end)
    return "".join([*pieces, text[done:]])
