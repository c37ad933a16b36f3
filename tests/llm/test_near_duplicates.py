"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from periodburn.llm import near_duplicates, queries
from periodburn.llm.minhash import MinHash
from periodburn.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_by_doc_id, random_words

BIGRAM_MINHASH = MinHash(shingle_words=2)


def brute_force_clusters(texts, width):
    """Return each text's distinct shingle count and the lowest index in its connected component."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(1, len(words) - width + 1))
            if words
        }
        for words in tokenized
    ]
    roots = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return list(zip(map(len, shingle_sets), roots))


def mutate_words(rng, words, num_changes):
    mutated = list(words)
    for index in rng.sample(range(len(mutated)), num_changes):
        mutated[index] = f"x{rng.randrange(30)}"
    return mutated


def make_near_duplicate_texts(seed):
    """Generate near duplicates around the threshold, a transitive chain, exact duplicates and a shared passage."""
    rng = Random(seed)
    original = random_words(rng, 100)
    passage = random_words(rng, 70)
    chain = [random_words(rng, 150)]
    for _ in range(40):
        chain.append(mutate_words(rng, chain[-1], 3))
    texts = [mutate_words(rng, original, rng.randrange(9)) for _ in range(200)]
    texts += [passage + random_words(rng, rng.randrange(30)) for _ in range(80)]
    texts += chain + [random_words(rng, 30) for _ in range(30)] * 2
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "block_docs"), [(2, 512), (2, 8), (5, 16)])
def test_components_match_brute_force_at_any_block_size(spark, width, block_docs):
    texts = make_near_duplicate_texts(seed=block_docs)
    result_df = find_near_duplicates(
        documents(spark, texts), MinHash(width), block_docs
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force_clusters(texts, width)


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    texts = collect_by_doc_id(queries.read(spark, small_dir, "documents"), "text")
    actual = collect_by_doc_id(
        queries.near_duplicates(spark, small_dir), "n_shingles", "component_id"
    )
    assert actual == brute_force_clusters(texts, 2)


def test_threshold_is_inclusive_and_one_document_per_cluster_is_kept(spark):
    tokens = [str(i) for i in range(101)]
    token_lists = [tokens, tokens[:81], tokens[::-1], tokens[::-1][:80]]
    docs_df = documents(spark, [" ".join(words) for words in token_lists])
    assert collect_by_doc_id(
        drop_near_duplicates(docs_df, BIGRAM_MINHASH), "doc_id"
    ) == [0, 2, 3]


def test_null_ids_are_not_clustered_and_rows_with_same_id_count_as_one_document(spark):
    docs_df = documents(
        spark, ["a b", "c d", "a b", "c d", "a b"], ids=[1, 2, 3, 3, None]
    )
    assert_same_rows(
        find_near_duplicates(docs_df).drop("n_shingles"),
        [(1, 1, True), (2, 1, False), (3, 1, False), (3, 1, False), (None, None, True)],
    )


def test_empty_texts_sharing_candidate_ids_do_not_merge_clusters(spark):
    tokens = [str(i) for i in range(101)]
    docs_df = documents(
        spark, [" ".join(tokens), " ".join(tokens[:80]), "", None], ids=[1, 2, 1, 2]
    )
    assert collect_by_doc_id(
        find_near_duplicates(docs_df, BIGRAM_MINHASH), "component_id"
    ) == [1, 1, 2, 2]


def test_large_cluster_verifies_at_most_two_rows_per_document(spark, monkeypatch):
    rng = Random(5)
    row_counts = []
    original_confirm = near_duplicates._confirm
    base_words = random_words(rng, 200)
    texts = [" ".join([*base_words, f"copy{i}"]) for i in range(1500)]

    def confirm_spy(df, *args):
        row_counts.append(df.count())
        return original_confirm(df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    result_df = find_near_duplicates(
        documents(spark, texts), BIGRAM_MINHASH, block_docs=32
    )
    assert set(collect_by_doc_id(result_df, "component_id")) == {0} and sum(
        row_counts
    ) <= 2 * len(texts)


@pytest.mark.parametrize("kept_bits", [1, 2, 4])
@pytest.mark.parametrize("common", [0, 100, 240])
def test_jaccard_estimates_correct_for_random_bit_collisions(kept_bits, common):
    minhash = MinHash(shingle_words=1, kept_bits=kept_bits)

    def compute_signatures(start):
        texts = [
            " ".join(f"{pair_id}-{n}" for n in range(start, start + 270)).encode()
            for pair_id in range(200)
        ]
        return minhash.signatures(minhash.minima_of(minhash.shingle_sets(texts)))

    left = compute_signatures(0)
    right = compute_signatures(270 - common)
    estimates = np.diag(minhash.estimates(left, right))
    assert len(left[0]) == 32 * kept_bits
    assert estimates.mean() == pytest.approx(common / (540 - common), abs=0.015)
    assert set(estimates >= minhash.least_estimate) == {common == 240}
