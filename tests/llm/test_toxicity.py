"""Test the toxicity classifier on unseen texts."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from periodburn.llm import queries, toxicity
from periodburn.llm.toxicity import TOXIC_FROM, drop_toxic, train_toxicity
from tests.llm.corpus import documents, collect_by_doc_id, labels, random_words

# Synthetic test data: nonsense words that stand in for insults.
TOXIC_WORDS = ["grobnik", "snarfle", "жмыхло"]


def make_text(rng, is_toxic, length=60):
    words = random_words(rng, length, vocabulary=300)
    for index in rng.sample(range(length), length // 20 * is_toxic):
        words[index] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def score_texts(spark, model, texts):
    return collect_by_doc_id(
        documents(spark, texts).withColumn("score", model.score(col("text"))), "score"
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    toxic_labels = [i % 5 == 0 for i in range(400)]
    return train_toxicity(
        documents(spark, [make_text(rng, label) for label in toxic_labels]),
        labels(spark, toxic_labels),
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    rng = Random(2)
    texts = [
        make_text(rng, is_toxic, length)
        for length in (40, 400, 4000)
        for is_toxic in (False, True)
    ]
    assert collect_by_doc_id(drop_toxic(documents(spark, texts), model), "doc_id") == [
        0,
        2,
        4,
    ]


def test_detects_toxic_words_regardless_of_case_and_punctuation(spark, model):
    assert (
        min(score_texts(spark, model, ["w1 GROBNIK!!! w2", "«Жмыхло»"])) >= TOXIC_FROM
    )


def test_unseen_inflection_of_toxic_word_partially_raises_score(spark, model):
    clean_score, one_word_score, two_word_score = score_texts(
        spark, model, ["you readers", "you snarfles", "snarfles and grobniks"]
    )
    assert 10 * clean_score < one_word_score < TOXIC_FROM <= two_word_score


def test_start_and_end_of_long_text_are_weighted_equally(spark, model):
    clean_text = make_text(Random(3), False, 20_000)
    toxic_text = " ".join(TOXIC_WORDS * 100)
    clean_score, prefix_score, suffix_score = score_texts(
        spark,
        model,
        [clean_text, f"{toxic_text} {clean_text}", f"{clean_text} {toxic_text}"],
    )
    assert clean_score < prefix_score == pytest.approx(suffix_score)


def test_features_are_independent_of_chunk_size(monkeypatch):
    def extract_features():
        chunks, scale = toxicity._reduce_ngrams(make_text(Random(4), True), list)
        return sorted(sum(chunks, [])), scale

    expected = extract_features()
    monkeypatch.setattr(toxicity, "PIECE_CHARS", 5)
    assert extract_features() == expected


def test_null_and_empty_texts_get_same_low_score(spark, model):
    null_score, empty_score = score_texts(spark, model, [None, ""])
    assert 0 < null_score == empty_score < 0.5


@pytest.mark.parametrize("toxic", [[], [0, 0, None], [1, 7, None]])
def test_scores_default_to_one_half_when_a_class_is_missing(spark, toxic):
    untrained_model = train_toxicity(
        documents(spark, ["a", "b", "c"]), labels(spark, toxic)
    )
    assert score_texts(spark, untrained_model, ["a", None]) == [0.5, 0.5]


def test_training_handles_conflicting_labels_and_empty_texts(spark):
    docs_df = documents(spark, [None, "", "", "unlabelled"], ids=[0, 1, 1, None])
    trained_model = train_toxicity(
        docs_df, labels(spark, [0, 1, 0, 1, 1], ids=[0, 1, 1, None, 9])
    )
    assert score_texts(spark, trained_model, [""]) == [pytest.approx(0.5)]


def test_held_out_sample_meets_recall_and_false_positive_rate_targets(
    spark, medium_dir
):
    labels_df = queries.read(spark, medium_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    predicted, is_toxic = np.array(
        scored_df.select("predicted", "toxic").collect(), bool
    ).T
    assert predicted[is_toxic].mean() >= 0.6 and predicted[~is_toxic].mean() <= 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df = queries.read(spark, small_dir, "labels")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read(spark, small_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    baseline_scores = collect_by_doc_id(
        queries.toxicity_scores(spark, small_dir), "score"
    )
    rerun_scores = collect_by_doc_id(
        queries.toxicity_scores(spark, str(tmp_path)), "score"
    )
    assert baseline_scores == rerun_scores
