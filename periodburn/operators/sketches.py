"""Approximate aggregations that use mergeable sketches to avoid shuffling the largest tables by key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    trunc,
)

from periodburn.functions.numbers import is_finite
from periodburn.operators.proposals import normalize_labels, with_channel

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

HEAVY_HITTER_SHARE = 0.001

SKETCHING_TASKS_PER_CORE = 4


def estimate_paying_contracts(ledger: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct contracts with a booking.

    The cumulative estimate merges one fixed-size sketch per month, so no contract is counted twice.
    """
    monthly_sketches = (
        _coalesce_for_sketching(
            ledger.filter("contract_id IS NOT NULL AND booked_at IS NOT NULL")
        )
        .groupBy(trunc("booked_at", "month").alias("booked_month"))
        .agg(
            count("*").alias("posting_count"),
            hll_sketch_agg("contract_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("booked_month"))
    return monthly_sketches.select(
        "booked_month",
        "posting_count",
        hll_sketch_estimate("sketch").alias("contracts_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_estimate"),
    )


def estimate_turnaround_quantiles(proposals: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of turnaround per product and channel."""
    valid_proposals = normalize_labels(
        with_channel(proposals.filter(is_finite("turnaround_days")))
    )
    summary = (
        _coalesce_for_sketching(valid_proposals)
        .groupBy("product_group", "channel")
        .agg(
            count("*").alias("measured_count"),
            percentile_approx(
                "turnaround_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("at"),
        )
    )
    return summary.selectExpr(
        "product_group",
        "channel",
        "measured_count",
        "at[0] AS p50",
        "at[1] AS p90",
        "at[2] AS p99",
    )


def find_heavy_hitter_contracts(
    ledger: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return contracts that account for at least ``min_share`` of the postings, with their row counts.

    A frequent-items sketch selects candidates, with no false negatives. A second pass counts
    each candidate exactly and aggregates all other postings into one group.
    """
    postings = ledger.select("contract_id").dropna()
    sketch = (
        _coalesce_for_sketching(postings)
        .freqItems(["contract_id"], min_share)
        .toDF("items")
    )
    # The sketch holds at most 1 / min_share contracts, which bounds the broadcast and window sizes.
    candidates = sketch.select(explode("items").alias("candidate"))
    joined = postings.join(
        broadcast(candidates), expr("contract_id = candidate"), "left"
    )
    candidate_counts = joined.groupBy("candidate").count()
    shares = candidate_counts.withColumn("share", expr("count / sum(count) OVER ()"))
    return shares.filter(
        isnotnull("candidate") & (col("share") >= min_share)
    ).selectExpr("candidate AS contract_id", "count AS postings_estimate")


def _coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce partitions so that each task reads multiple splits of a very large input.

    Each task emits one sketch per group, and a single reducer merges a group's sketches. Coalescing makes
    the number of sketches scale with cluster size instead of table size.
    """
    spark = df.sparkSession
    parallelism = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.coalesce(SKETCHING_TASKS_PER_CORE * parallelism)
