"""Test prefix hashes against exact integer arithmetic and direct string comparison."""

from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from periodburn.llm.fingerprints import (
    DEFAULT_BASE,
    PRIME,
    ModularPowers,
    PrefixHashes,
    common_extensions,
    fingerprint_documents,
)
from tests.llm.corpus import documents, collect_by_doc_id

POWERS = ModularPowers(DEFAULT_BASE)
REPETITIVE_TEXTS = st.text("a\0\U0010ffff", max_size=30)


def reference_fingerprint(text):
    hash_value = 0
    for char in reversed(text):
        hash_value = (hash_value * DEFAULT_BASE + ord(char) + 1) % PRIME
    return f"{len(text):08x}{hash_value:016x}"


@given(st.text(), st.sampled_from([1, 3000]))
@settings(deadline=None)
def test_fingerprint_matches_reference_polynomial_hash(text, repeats):
    assert PrefixHashes(text * repeats, POWERS).fingerprint() == reference_fingerprint(
        text * repeats
    )


@given(REPETITIVE_TEXTS, REPETITIVE_TEXTS, st.integers(0, 12), st.integers(0, 12))
@settings(deadline=None, max_examples=300)
def test_extension_returns_longest_common_prefix_length(
    left, right, left_start, right_start
):
    actual = PrefixHashes(left, POWERS).extension(
        left_start, PrefixHashes(right, POWERS), right_start
    )
    assert actual == len(commonprefix([left[left_start:], right[right_start:]]))


def test_thue_morse_strings_do_not_collide():
    left, right = (
        "".join(alphabet[n.bit_count() % 2] for n in range(4096))
        for alphabet in ("ab", "ba")
    )
    assert (
        PrefixHashes(left, POWERS).fingerprint()
        != PrefixHashes(right, POWERS).fingerprint()
    )


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    cases = [
        ("🙂bcd", "🙂bcd", (4, 0, 1.0)),
        ("abcdef", "abXYef", (2, 2, 4 / 6)),
        ("aaaa", "aa", (2, 0, 0.5)),
        ("abc", None, (0, 0, 0.0)),
        (None, "", (0, 0, 1.0)),
    ]
    texts, other_texts, _ = zip(*cases)
    result_df = fingerprint_documents(
        documents(spark, texts, sources=other_texts), "source"
    )
    assert collect_by_doc_id(result_df, "n_chars", "fingerprint", "comparisons") == [
        (
            len(text or ""),
            reference_fingerprint(text or ""),
            [(reference_fingerprint(other_text or ""), *metrics)],
        )
        for text, other_text, metrics in cases
    ]


def test_common_extensions_accepts_arbitrary_offsets(spark):
    docs_df = documents(spark, ["a banana", None], sources=["ananas", "x"])
    start_offsets = lit([[3, 0], [5, 2], [0, 1], [99, 0], [-1, 0]])
    result_df = docs_df.withColumn(
        "lengths", common_extensions(col("text"), col("source"), start_offsets)
    )
    assert collect_by_doc_id(result_df, "lengths") == [[5, 3, 0, 0, 0], [0] * 5]
