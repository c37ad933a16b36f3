"""Test that salted joins match plain joins and distribute hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
)

from periodburn.operators import joins
from tests.comparing import assert_same_rows

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and a third have a null key."""
    return spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key",
        "if(id % 3 = 0, 0, id) AS value",
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, NUM_ROWS, 2).groupBy(col("id").alias("key")).count()


@pytest.fixture
def sixteen_tasks(as_if_large, configure):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )


def largest_partition_share(df) -> float:
    # Collect all columns; otherwise the optimizer would eliminate a left join whose output is unused.
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_large, skewed, lookup, how):
    assert_same_rows(
        joins.skew_join_lookup(skewed, lookup, "key", how),
        skewed.join(lookup, "key", how),
    )


def test_distributes_hot_and_null_keys_across_partitions(sixteen_tasks, skewed, lookup):
    assert largest_partition_share(skewed.join(lookup, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(joins.skew_join_lookup(skewed, lookup, "key")) < 1 / 8
    )


def test_partitioning_is_deterministic_when_task_retry_reorders_rows(
    sixteen_tasks, skewed, lookup
):
    def join_with_partition_id(df):
        return joins.skew_join_lookup(df, lookup, "key").withColumn(
            "task", spark_partition_id()
        )

    assert_same_rows(
        join_with_partition_id(skewed),
        join_with_partition_id(skewed.sortWithinPartitions(rand(seed=1))),
    )


def test_distributes_right_side_hot_key_across_partitions(
    sixteen_tasks, skewed, lookup
):
    assert largest_partition_share(lookup.join(skewed, "key")) > 2 / 3
    assert (
        largest_partition_share(joins.skew_join_many_to_many(lookup, skewed, "key"))
        < 1 / 5
    )


def test_hot_key_on_both_sides_yields_each_pair_once(spark, as_if_large):
    left_df = spark.range(60).selectExpr(
        "if(id < 30, 0, id) AS key", "id AS left_value"
    )
    right_df = spark.range(60).selectExpr(
        "if(id < 20, 0, least(id, 50)) AS key", "id AS right_value"
    )
    assert_same_rows(
        joins.skew_join_many_to_many(left_df, right_df, "key"),
        left_df.join(right_df, "key"),
    )


def test_sampling_detects_hot_key_and_estimates_salt_buckets(
    sixteen_tasks, configure, skewed
):
    configure({joins.HOT_KEY_SETTING: "2000"})
    assert joins.hot_keys(skewed, "key") == {
        0: pytest.approx(2 * NUM_ROWS / 3 / 2000, abs=2)
    }


def test_distinct_hot_key_detection_ignores_duplicate_rows(
    sixteen_tasks, configure, skewed
):
    configure({joins.HOT_KEY_SETTING: "2000"})
    assert joins.hot_keys(skewed, "key", distinct=True) == {}
    unique_df = skewed.withColumn("value", monotonically_increasing_id())
    assert list(joins.hot_keys(unique_df, "key", distinct=True)) == [0]


def test_distinct_right_deduplicates_and_distributes_hot_key(
    spark, sixteen_tasks, lookup
):
    right_df = spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id DIV 6 AS value"
    )
    joined_df = joins.skew_join_many_to_many(
        lookup, right_df, "key", distinct_right=True
    )
    assert_same_rows(joined_df, lookup.join(right_df.distinct(), "key"))
    assert largest_partition_share(joined_df) < 1 / 5


def test_distributes_null_keys_when_keys_come_from_another_table(
    spark, sixteen_tasks, skewed, lookup
):
    key_source_df = spark.range(3).toDF("key")
    joined_df = joins.skew_join_lookup(
        skewed.filter("value > 0"), lookup, "key", keys_from=key_source_df
    )
    assert largest_partition_share(joined_df) < 1 / 8


def test_preserves_existing_column_named_salt(as_if_large, skewed, lookup):
    df = skewed.withColumn("_salt", lit("mine"))
    assert_same_rows(
        joins.skew_join_lookup(df, lookup, "key"), df.join(lookup, "key", "left")
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(2, True), (1, False)])
def test_broadcasts_lookup_only_within_row_limit(
    spark, as_if_large, skewed, capsys, limit, broadcast
):
    keys_df = spark.range(2).toDF("key")
    filtered_df = joins.broadcast_join_if_small(
        skewed, keys_df, "key", "left_semi", max_broadcast_rows=limit
    )
    filtered_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast
    assert_same_rows(filtered_df, skewed.filter("key < 2"))


@pytest.mark.parametrize(("limit", "broadcast"), [(2, True), (1, False)])
def test_broadcast_limit_applies_to_precomputed_row_count(
    spark, as_if_large, skewed, capsys, limit, broadcast
):
    keys_df = spark.range(2).toDF("key")
    filtered_df = joins.broadcast_join_if_small(
        skewed, keys_df, "key", "left_semi", limit, lookup_rows=2
    )
    filtered_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast
    assert_same_rows(filtered_df, skewed.filter("key < 2"))
