"""Test the FM-index and contamination spans against a brute-force scan."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from periodburn.llm import queries
from periodburn.llm.decontamination import drop_contaminated, find_contamination
from periodburn.llm.fm_index import NO_SYMBOL, FMIndex, suffix_array
from periodburn.llm.texts import ASCII_NON_ALPHANUMERIC, split_words
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    collect_by_doc_id,
    random_words,
)

SYMBOLS = st.integers(1, 5)
PHRASES = st.lists(SYMBOLS, min_size=1, max_size=4)


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@given(st.lists(st.text(), max_size=6))
@settings(deadline=None)
def test_split_words_matches_regex_tokenization(texts):
    tokenized = split_words([text.encode() for text in texts], ASCII_NON_ALPHANUMERIC)
    words = [tokenized.vocabulary[code].as_py() for code in tokenized.codes]
    assert [
        words[start:end] for start, end in zip(tokenized.firsts, tokenized.firsts[1:])
    ] == list(map(words_of, texts))


@given(st.lists(SYMBOLS, max_size=200), st.lists(PHRASES), st.integers(1, 40))
@settings(deadline=None)
def test_fm_index_finds_all_occurrences(sequence, phrases, sample_interval):
    sequence = [*sequence, 5]
    terminated = [*sequence, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    padded = np.array(
        [phrase + [NO_SYMBOL] * (4 - len(phrase)) for phrase in phrases], int
    ).reshape(-1, 4)
    assert sorted(zip(*FMIndex(np.array(sequence), sample_interval).find(padded))) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(sequence))
        if sequence[start : start + len(phrase)] == phrase
    ]


def brute_force_contamination(text, items, window_words):
    doc_words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        size = min(window_words, len(item_words))
        windows = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if item_words
        ]
        for start in range(len(doc_words)):
            if doc_words[start : start + size] in windows:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(str(item_id))
    return len(doc_words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}], ids=["whole", "in pieces"]
)
def test_matches_brute_force_regardless_of_shard_and_block_size(spark, sizes):
    rng = Random(1)
    texts = [" ".join(random_words(rng, rng.randrange(120), 5)) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, "w1 " * 5000]
    items = (
        [", ".join(random_words(rng, rng.randrange(3, 9), 6)) for _ in range(12)]
        + EDGE_CASE_TEXTS
        + ["W1 " * 7]
    )
    result_df = find_contamination(
        documents(spark, texts * 2), benchmark(spark, items), window_words=4, **sizes
    )
    expected = [brute_force_contamination(text, items, 4) for text in texts]
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == expected * 2


def test_merges_and_removes_spans_using_code_point_offsets(spark):
    docs_df = documents(
        spark, ["🙂 é: A b, c d é. Keep é! a b", "ends in a", "b begins", None]
    )
    benchmark_df = benchmark(spark, ["a b c", "d é", "a b"], ids=[7, None, 7])
    assert collect_by_doc_id(
        find_contamination(docs_df, benchmark_df, window_words=2),
        "spans",
        "item_ids",
        "clean_text",
    ) == [
        ([(5, 15, 2, 7), (25, 28, 9, 11)], ["", "7"], "🙂 é: . Keep é! "),
        ([], [], "ends in a"),
        ([], [], "b begins"),
        ([], [], None),
    ]
    assert collect_by_doc_id(
        drop_contaminated(docs_df, benchmark_df, window_words=2), "doc_id"
    ) == [1, 2, 3]


def test_empty_benchmark_yields_no_matches(spark):
    result_df = find_contamination(
        documents(spark, ["some words"]), benchmark(spark, [])
    )
    assert collect_by_doc_id(result_df, "n_words", "n_hit") == [(2, 0)]


def test_report_matches_reference_sql(spark, small_dir):
    report_df = queries.benchmark_contamination(spark, small_dir).drop("spans")
    assert_matches_sql(report_df, queries.BENCHMARK_CONTAMINATION_SQL, small_dir)
    assert not report_df.filter("contaminated").isEmpty()
