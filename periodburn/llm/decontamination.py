"""Detect benchmark contamination in training documents, using one FM-index per training shard.

Each task splits its documents into shards and indexes the words of each shard. It then runs a backward search
for every benchmark window (word n-gram), locates the matches and merges them into spans to remove. The corpus
is read once and is not shuffled.

The benchmark's size is checked before it is broadcast. If it exceeds ``block_bytes``, it is split into blocks
of roughly that size, each requiring one pass over the corpus. Only the matches are kept between passes.
"""

from collections import defaultdict
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from periodburn.llm.fm_index import NO_SYMBOL, FMIndex
from periodburn.llm.frames import (
    batch_udf,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from periodburn.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    expand_ranges,
    batch_by_bytes,
    replace_spans,
    split_words,
)
from periodburn.operators.joins import skew_join_lookup
from periodburn.sources.folders import materialize

_END_OF_DOCUMENT, _FIRST_WORD_SYMBOL = 1, 2
_SPAN = pa.struct(dict.fromkeys(["start", "end", "start_word", "end_word"], pa.int64()))
_CONTAMINATION_RESULT = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN),
        "clean_text": pa.string(),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with the spans that match a window of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. Adds these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by any match;
    - ``item_ids``: the ids of the matched items, as sorted distinct strings;
    - ``spans``: the matches, merged where overlapping or adjacent, as ``start`` and ``end`` in code
      points and as ``start_word`` and ``end_word``, with exclusive ends;
    - ``clean_text``: the text with the spans removed.

    A null or empty text has no words and is left unchanged; a null or empty item matches nothing. A null item
    id is reported as an empty string, and items that share an id count as one. Results depend only on a row's
    text, so null and duplicate document ids have no effect. A shard is an Arrow batch of texts, split at
    ``shard_bytes``; a text above that limit gets its own shard.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items_df = benchmark.select(
        item_id.alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length("item_id") + octet_length("text") + 1)
    ).first()[0]
    num_blocks = ceil((total_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))

    def search_block(block_index: int, prior_matches: Column) -> Column:
        return _search(
            items_df.filter(block_id == block_index),
            prior_matches,
            window_words,
            shard_bytes,
        )

    no_matches = lit(None).cast("array<int>")
    if num_blocks == 1:
        result_df = with_struct_fields(docs, search_block(0, no_matches))
    else:
        hash_col = unique_column_name(docs, "digest")
        prior_col = unique_column_name(docs, "earlier")
        hashed_df = docs.withColumn(hash_col, sha2(text_or_empty(), 256))
        matches_df = None
        for block_index in range(1, num_blocks):
            hits_df = with_struct_fields(
                hashed_df.select(hash_col, "text"),
                search_block(block_index, no_matches),
            ).filter("n_hit > 0")
            materialized_df = materialize(
                hits_df.select(
                    hash_col, struct("item_ids", "spans").alias(prior_col)
                ).distinct()
            )
            matches_df = (
                materialized_df
                if matches_df is None
                else matches_df.union(materialized_df)
            )
        lookup_df = matches_df.groupBy(hash_col).agg(
            collect_list(prior_col).alias(prior_col)
        )
        result_df = with_struct_fields(
            skew_join_lookup(hashed_df, lookup_df, hash_col),
            search_block(0, col(prior_col)),
        )
        result_df = result_df.drop(hash_col, prior_col)
    return result_df.withColumn("clean_text", coalesce("clean_text", "text"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, keeping only the input columns."""
    nested_df = docs.select(struct("*").alias("row"), "text")
    return (
        find_contamination(nested_df, benchmark, window_words)
        .filter("n_hit = 0")
        .select("row.*")
    )


def _search(
    items_df: DataFrame, prior_matches: Column, window_words: int, shard_bytes: int
) -> Column:
    """Match each text against one block of benchmark items and merge the result with ``prior_matches``."""
    broadcast_windows = items_df.sparkSession.sparkContext.broadcast(
        _build_benchmark_windows(items_df.collect(), window_words)
    )

    def search_batch(texts, prior_batch):
        results = []
        prior_iter = iter(prior_batch.to_pylist())
        for shard in batch_by_bytes(texts, shard_bytes):
            words = split_words(shard, ASCII_NON_ALPHANUMERIC)
            ranges, item_ids = _find_window_matches(words, **broadcast_windows.value)
            for doc_index, doc_matches in enumerate(islice(prior_iter, len(shard))):
                for match in doc_matches or ():
                    ranges[doc_index] += [
                        (span["start_word"], span["end_word"])
                        for span in match["spans"]
                    ]
                    item_ids[doc_index].update(match["item_ids"])
                results.append(
                    _build_contamination_result(
                        shard[doc_index],
                        words,
                        doc_index,
                        _merge_ranges(ranges[doc_index]),
                        item_ids[doc_index],
                    )
                )
        return pa.array(results, _CONTAMINATION_RESULT)

    return batch_udf(search_batch, _CONTAMINATION_RESULT)(
        text_or_empty(), prior_matches
    )


def _build_benchmark_windows(items: list, window_words: int) -> dict:
    """Return the items' distinct windows as rows of word codes, with the ids of the items containing each."""
    words = split_words([item.text.encode() for item in items], ASCII_NON_ALPHANUMERIC)
    lengths = np.diff(words.firsts)
    windows_per_item = np.maximum(lengths - window_words + 1, lengths > 0)
    item_indices = np.repeat(np.arange(len(items)), windows_per_item)
    starts = expand_ranges(words.firsts[:-1], windows_per_item)
    windows = np.full((len(starts), window_words), NO_SYMBOL, np.int32)
    for offset in range(window_words):
        in_bounds = offset < lengths[item_indices]
        windows[in_bounds, offset] = words.codes[starts[in_bounds] + offset]
    unique_windows, inverse, counts = np.unique(
        windows, axis=0, return_inverse=True, return_counts=True
    )
    return {
        "vocabulary": words.vocabulary,
        "windows": unique_windows,
        "owners": np.array([item.item_id for item in items], object)[
            item_indices[np.argsort(inverse)]
        ],
        "owner_bounds": np.append(0, np.cumsum(counts)),
    }


def _find_window_matches(
    words: TokenizedTexts,
    vocabulary: pa.Array,
    windows: np.ndarray,
    owners: np.ndarray,
    owner_bounds: np.ndarray,
) -> tuple[dict, dict]:
    """Index one shard and return the matched word ranges and benchmark item ids, keyed by document index."""
    index = FMIndex(
        np.insert(words.codes + _FIRST_WORD_SYMBOL, words.firsts[1:], _END_OF_DOCUMENT)
    )
    shard_codes = pc.index_in(vocabulary, value_set=words.vocabulary)
    # Words missing from the shard map to 0. The appended entry maps the padding symbol to itself.
    symbols = np.append(
        pc.add(shard_codes, _FIRST_WORD_SYMBOL).fill_null(0), NO_SYMBOL
    ).astype(np.int32)
    candidates = np.flatnonzero((symbols != 0)[windows].all(axis=1))
    candidate_indices, positions = index.find(symbols[windows[candidates]])

    matched_windows = candidates[candidate_indices]
    doc_starts = words.firsts + np.arange(len(words.firsts))
    doc_indices = np.searchsorted(doc_starts, positions, side="right") - 1
    starts = positions - doc_starts[doc_indices]
    ends = starts + (windows[matched_windows] != NO_SYMBOL).sum(axis=1)
    ranges = defaultdict(list)
    item_ids = defaultdict(set)
    for doc_index, start, end in zip(
        doc_indices.tolist(), starts.tolist(), ends.tolist()
    ):
        ranges[doc_index].append((start, end))
    for doc_index, window_index in set(
        zip(doc_indices.tolist(), matched_windows.tolist())
    ):
        item_ids[doc_index].update(
            owners[owner_bounds[window_index] : owner_bounds[window_index + 1]]
        )
    return ranges, item_ids


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _build_contamination_result(
    text: bytes,
    words: TokenizedTexts,
    doc_index: int,
    ranges: list[list[int]],
    item_ids: set,
) -> tuple:
    """Build the result for one document; the clean text is null if there are no spans to remove."""
    word_bounds = words.edges[words.firsts[doc_index] : words.firsts[doc_index + 1]]
    doc_offset = words.origins[doc_index]
    spans, byte_offset, end = [], 0, 0
    for start_word, end_word in ranges:
        start_byte = word_bounds[start_word, 0] - doc_offset
        end_byte = word_bounds[end_word - 1, 1] - doc_offset
        start = end + len(text[byte_offset:start_byte].decode(errors="replace"))
        end = start + len(text[start_byte:end_byte].decode(errors="replace"))
        byte_offset = end_byte
        spans.append((start, end, start_word, end_word))
    clean_text = (
        replace_spans(
            text.decode(errors="replace"), [(*span[:2], "") for span in spans]
        )
        if spans
        else None
    )
    return (
        len(word_bounds),
        sum(end_word - start_word for start_word, end_word in ranges),
        sorted(item_ids),
        spans,
        clean_text,
    )
