"""Test source budgets, truncation and corpus mixing against plain Python reference calculations."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from periodburn.llm import queries
from periodburn.llm.mixing import MixConfig
from periodburn.llm.ranges import (
    bisect_right_column,
    with_global_index,
    with_prefix_sum,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, collect_by_doc_id, random_words


def make_weights_df(spark, source_weights):
    return spark.createDataFrame(source_weights, "source string, weight double")


def reference_targets(sizes, weights):
    capped_sources = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped_sources
        )
        scale = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped_sources
        )
        sources_over_cap = {
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        }
        if sources_over_cap == capped_sources:
            return {
                source: min(3 * sizes[source], weights[source] * scale)
                for source in weights
            }
        capped_sources = sources_over_cap


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(2)
    sources = ["big"] * 300 + ["Zed"] * 60 + ["small"] * 4 + [None] * 45 + ["é"] * 20
    texts = ["\t ".join(random_words(rng, rng.randrange(40))) for _ in sources]
    return documents(spark, [*texts, None, " "], sources=[*sources, "wordless", "big"])


def test_each_source_meets_its_target_word_count_exactly(corpus):
    rows = MixConfig(queries.rotating_weights(corpus)).allot(corpus).collect()
    sizes = Counter()
    for doc in corpus.collect():
        sizes[doc.source] += len((doc.text or "").split())
    weights = {"Zed": 1, "big": 2, "small": 3, "wordless": 1, "é": 2, None: 3}
    for source, target in reference_targets(sizes, weights).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == round(target)
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert sum(doc_epochs % 1 > 0 for doc_epochs in epochs) <= 1
        assert all(
            doc_epochs <= 3 and doc_epochs - min(epochs) <= 1 for doc_epochs in epochs
        )


def test_mixed_corpus_matches_allocated_word_counts(corpus):
    config = MixConfig(queries.rotating_weights(corpus))
    original_texts = collect_by_doc_id(corpus, "text")
    word_counts = Counter()
    rows = config.draw(corpus).collect()
    for row in rows:
        assert original_texts[row.doc_id].startswith(row.text) and row.text.strip()
        word_counts[row.doc_id] += len(row.text.split())
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert word_counts == {
        row.doc_id: row.taken for row in config.allot(corpus).collect() if row.taken
    }


def test_sampling_depends_on_seed_but_not_on_partitioning(corpus, configure):
    weights_df = queries.rotating_weights(corpus)
    baseline = collect_by_doc_id(MixConfig(weights_df).allot(corpus), "taken")
    configure({"spark.sql.shuffle.partitions": "13"})
    assert (
        collect_by_doc_id(MixConfig(weights_df).allot(corpus.repartition(5)), "taken")
        == baseline
    )
    assert (
        collect_by_doc_id(MixConfig(weights_df, seed=1).allot(corpus), "taken")
        != baseline
    )


def test_duplicate_rows_get_equal_allocations_and_unweighted_sources_get_zero(spark):
    docs_df = documents(
        spark,
        ["a b c d"] * 4,
        ids=[1, 1, 2, 3],
        sources=["kept", "kept", "zero", "unlisted"],
    )
    weights_df = make_weights_df(
        spark, [("kept", 1.0), ("kept", None), ("zero", 0.0), ("absent", 5.0)]
    )
    assert collect_by_doc_id(
        MixConfig(weights_df, total_words=13).allot(docs_df), "taken"
    ) == [6, 6, 0, 0]
    assert collect_by_doc_id(
        MixConfig(weights_df, total_words=10**12).allot(docs_df), "taken"
    ) == [12, 12, 0, 0]


def test_documents_with_null_ids_are_sampled_individually(spark):
    docs_df = documents(spark, [f"text number {i}" for i in range(10)], ids=[None] * 10)
    allocated_df = MixConfig(
        make_weights_df(spark, [("web", 1.0)]), total_words=14
    ).allot(docs_df)
    assert sorted(row.taken for row in allocated_df.collect()) == [
        *[0] * 5,
        2,
        *[3] * 4,
    ]


def test_mixing_plan_has_no_python_udfs_or_hash_shuffles(corpus, capsys):
    MixConfig(queries.rotating_weights(corpus)).draw(corpus).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "hashpartitioning" not in plan


def test_prefix_sum_matches_running_total_and_splits_skewed_group(
    spark, as_if_large, configure
):
    configure(
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"}
    )
    df = spark.range(4000).selectExpr(
        "xxhash64(id) AS key", "id % 7 AS value", "id < 50 AS part"
    )
    result_df = with_prefix_sum(df, "before", col("value"), "key", ["part"])
    rows = sorted(
        result_df.select(
            "key", "value", "part", "before", spark_partition_id()
        ).collect()
    )
    for group_key in (False, True):
        group_rows = [row for row in rows if row.part == group_key]
        assert [row.before + row.value for row in group_rows] == list(
            accumulate(row.value for row in group_rows)
        )
    assert max(Counter(row[-1] for row in rows).values()) < 1000


@pytest.mark.parametrize(
    "bounds", [[], [3], [-(2**63), 0, 2, 2, 7, 2**63 - 1], list(range(8))]
)
def test_bisect_right_column_counts_bounds_at_or_below_value(spark, bounds):
    result_df = spark.range(-1, 9).select("id", bisect_right_column(bounds, col("id")))
    assert_same_rows(
        result_df,
        [(value, sum(bound <= value for bound in bounds)) for value in range(-1, 9)],
    )


def test_many_sources_are_ranked_by_code_point_across_multiple_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = ["", "Z", "é", "\uffff", "🙂", *(f"host{i}" for i in range(500))]
    sources = [None, *names] * 2
    weights_df = queries.rotating_weights(
        documents(spark, ["word"] * len(sources), sources=sources)
    )
    assert dict(weights_df.collect()) == {
        name: rank % 3 + 1 for rank, name in enumerate([*sorted(names), None])
    }
    assert len(weights_df.inputFiles()) > 1


@pytest.mark.parametrize("count", [0, 40])
def test_global_index_is_contiguous_despite_ties_and_column_name_collisions(
    spark, count
):
    df = spark.range(count).selectExpr("id % 7 AS range", "id AS offset")
    indexed_rows = sorted(
        with_global_index(df, "place", desc("range")).collect(),
        key=lambda row: row.place,
    )
    assert (
        [row.place for row in indexed_rows]
        == sorted(row.offset for row in indexed_rows)
        == list(range(count))
    )
    assert [row.range for row in indexed_rows] == sorted(
        (n % 7 for n in range(count)), reverse=True
    )
