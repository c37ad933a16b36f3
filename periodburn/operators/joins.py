"""Skew-resistant equi-joins.

Adaptive query execution (AQE) cannot split a skewed join whose other side was just aggregated on the
join key, which is true of nearly every join here. Instead, hot keys are detected by sampling and salted:
their rows are spread across tasks in proportion to their count, and only the few matching rows on the
other side are replicated. Sampling affects only partitioning, never the join result.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    element_at,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from periodburn.session import run_concurrently
from periodburn.sources.folders import materialize

# Approximate row count at which a key is considered hot.
HOT_KEY_SETTING = "spark.periodburn.skew.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Keys outside the 1,000 most frequent each hold under 0.1% of the rows. They are joined unsalted,
# in a plan that AQE can split.
MAX_HOT_KEYS = 1000

SAMPLED_ROWS_PER_HOT_KEY = 50
SALTS_PER_PARTITION = 4
MAX_BROADCAST_ROWS = 1_000_000


def hot_keys(frame: DataFrame, key: str, distinct: bool = False) -> dict:
    """Detect non-null hot keys by sampling and map each to the number of salts it needs.

    Set ``distinct`` to count duplicate rows once, for a DataFrame that is deduplicated before the join.
    """
    conf = frame.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    max_salts = SALTS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sampled = (
        (frame if distinct else frame.select(key))
        .dropna(subset=key)
        .sample(fraction, seed=0)
    )
    key_counts = (sampled.distinct() if distinct else sampled).groupBy(key).count()
    hot_key_counts = key_counts.filter(col("count") >= threshold * fraction).orderBy(
        desc("count")
    )
    return {
        value: min(max_salts, ceil(2 * count / fraction / threshold))
        for value, count in hot_key_counts.take(MAX_HOT_KEYS)
    }


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str, salt_counts: dict
) -> DataFrame:
    """Join using precomputed ``salt_counts`` from ``hot_keys``. Null keys are salted as well."""
    keeps_null_keys = how in ("left", "left_anti")
    if not (salt_counts or keeps_null_keys):
        return df.join(lookup, key, how)
    salted_df, replicated_lookup, salt_col = _salt(df, lookup, key, salt_counts)
    return salted_df.join(replicated_lookup, [key, salt_col], how).drop(salt_col)


def skew_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size that has few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If ``df`` is expensive to
    compute, pass the source table of its keys as ``keys_from`` to sample that instead.
    """
    salt_counts = hot_keys(df if keys_from is None else keys_from, key)
    return salted_join(df, lookup, key, how, salt_counts)


def skew_join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, distinct_right: bool = False
) -> DataFrame:
    """Inner-join two DataFrames, salting hot keys on either side.

    ``distinct_right`` deduplicates the right side here, so it can be sampled before that shuffle.
    """
    left_salt_counts, right_salt_counts = run_concurrently(
        left.sparkSession,
        lambda: hot_keys(left, key),
        lambda: hot_keys(right, key, distinct_right),
    )
    if distinct_right:
        right = right.distinct()
    salt_cols = []
    if left_salt_counts:
        left, right, salt_col = _salt(left, right, key, left_salt_counts)
        salt_cols.append(salt_col)
    if right_salt_counts:
        right, left, salt_col = _salt(right, left, key, right_salt_counts)
        salt_cols.append(salt_col)
    return left.join(right, [key, *salt_cols]).drop(*salt_cols)


def broadcast_join_if_small(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join to a narrow lookup table, broadcasting it if it has at most ``max_broadcast_rows`` rows.

    The lookup is materialized and counted first. A small one is broadcast to avoid shuffling ``df``; a
    large one falls back to ``skew_join_lookup``. If the row count is known, pass ``lookup_rows`` to skip
    the count and, for a small lookup, the materialization.
    """
    if lookup_rows is not None and lookup_rows <= max_broadcast_rows:
        return df.join(broadcast(lookup), key, how)
    materialized_lookup = materialize(lookup)
    if lookup_rows is None and materialized_lookup.count() <= max_broadcast_rows:
        return df.join(broadcast(materialized_lookup), key, how)
    return skew_join_lookup(df, materialized_lookup, key, how)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, key_count: int | None = None
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``. Intended for selecting a few keys from a large table.

    ``key_count`` is the number of distinct keys, if known.
    """
    return broadcast_join_if_small(
        df, keys_df.select(key).distinct(), key, "left_semi", lookup_rows=key_count
    )


def _salt(
    skewed_df: DataFrame, other_df: DataFrame, key: str, salt_counts: dict
) -> tuple[DataFrame, DataFrame, str]:
    """Add a salt column to both sides, replicating the hot-key rows of ``other_df`` once per salt.

    The salt is derived from the row's partition ID. This reads no extra column, so column pruning still
    works, and a task retried after an executor loss assigns the same salts.
    """
    salt_col = "_salt"
    while salt_col in map(str.lower, skewed_df.columns + other_df.columns):
        salt_col += "_"
    num_salts = lit(1)
    if salt_counts:
        salt_count_map = create_map(
            *(lit(entry) for pair in salt_counts.items() for entry in pair)
        )
        num_salts = when(
            col(key).isin(list(salt_counts)), element_at(salt_count_map, col(key))
        ).otherwise(1)
    row_salt = when(isnull(key), spark_partition_id()).otherwise(
        spark_partition_id() % num_salts
    )
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        skewed_df.withColumn(salt_col, row_salt),
        other_df.withColumn(salt_col, exploded_salts),
        salt_col,
    )
