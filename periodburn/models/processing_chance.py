"""Estimate the probability of being processed by treating observed status transitions as a Markov chain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    expr,
    from_json,
    posexplode,
    to_json,
)

from periodburn.operators.joins import hot_keys, salted_join
from periodburn.rules import PROCESSED_STATUS_GROUP
from periodburn.sources.folders import materialize

POLLS_AHEAD = 10


def processing_chance(
    transitions: DataFrame, polls_ahead: int = POLLS_AHEAD
) -> DataFrame:
    """Return each unprocessed state's probability of being processed within 1 to ``polls_ahead`` polls.

    ``transitions`` is the output of ``status_transitions``. Each iteration joins the transitions to their
    target states' current probabilities, so the number of states is not limited. A state's probabilities
    for all horizons are stored in one array, which keeps the query plan linear.
    """
    pending = transitions.filter(~col("from_group").eqNullSafe(PROCESSED_STATUS_GROUP))
    is_target_processed = col("to_group").eqNullSafe(PROCESSED_STATUS_GROUP)
    edges = materialize(
        pending.select(
            _state_key("from_group", "from_status").alias("state"),
            _state_key("to_group", "to_status").alias("target"),
            "share",
            # Default probabilities for a target with no outgoing transitions: 1 if processed, otherwise 0.
            array_repeat(is_target_processed.cast("double"), polls_ahead).alias(
                "settled"
            ),
        )
    )
    # Index k holds the probability within k polls, computed from the targets' probabilities within k - 1.
    horizon_sums = ", ".join(
        f"sum(share * chances[{polls}])" for polls in range(polls_ahead)
    )
    step_expr = expr(f"array(0D, {horizon_sums}) AS chances")
    hot_targets = hot_keys(edges, "target")

    states = (
        edges.withColumnRenamed("settled", "chances").groupBy("state").agg(step_expr)
    )
    for _ in range(polls_ahead - 1):
        joined = salted_join(
            edges, states.toDF("target", "chances"), "target", "left", hot_targets
        )
        target_probabilities = joined.selectExpr(
            "state", "share", "coalesce(chances, settled) AS chances"
        )
        states = target_probabilities.groupBy("state").agg(step_expr)
    by_horizon = states.select(
        from_json("state", "array<string>").alias("labels"), posexplode("chances")
    )
    return by_horizon.filter("pos > 0").selectExpr(
        "labels[0] AS status_group",
        "labels[1] AS status",
        "pos AS polls_ahead",
        "least(col, 1) AS chance",
    )


def _state_key(group_col: str, status_col: str) -> Column:
    """Encode the group and status as a null-safe JSON join key."""
    return to_json(array(group_col, status_col))
