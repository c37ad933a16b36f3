"""Model expected turnaround as a product factor multiplied by a sales-unit factor.

Raw means make a unit look slow if it sells slow products. Iterative proportional fitting separates
the two effects: it alternately solves for the unit and product factors until both sets of marginal
totals match the data. The cells are materialized once; each iteration writes only the product factors.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, greatest, least

from periodburn.functions.numbers import is_finite
from periodburn.operators.joins import hot_keys, salted_join
from periodburn.operators.proposals import normalize_labels
from periodburn.sources.folders import materialize

FACTOR_COLUMNS = ("product_group", "channel_code")

# The fit has converged when no marginal total has a relative error above this tolerance.
TOLERANCE = 1e-11
MAX_ITERATIONS = 100_000

# Number of past iterations combined by Anderson acceleration (Anderson, 1965) to speed up convergence.
ACCELERATION_WINDOW = 8


def expected_turnaround(proposals: DataFrame) -> DataFrame:
    """Return the proposal count and the mean and expected turnaround days per product and channel code."""
    valid_proposals = proposals.dropna(subset=FACTOR_COLUMNS).filter(
        is_finite("turnaround_days") & (col("turnaround_days") > 0)
    )
    raw_totals = valid_proposals.groupBy(*FACTOR_COLUMNS).agg(
        expr("count(*) AS proposal_count"), expr("sum(turnaround_days) AS days")
    )
    cells = materialize(
        normalize_labels(raw_totals)
        .groupBy(*FACTOR_COLUMNS)
        .agg(expr("sum(proposal_count) AS proposal_count"), expr("sum(days) AS days"))
    )
    return _fit_factors(cells).selectExpr(
        *FACTOR_COLUMNS,
        "proposal_count",
        "days / proposal_count AS mean_days",
        "product_group_factor * channel_code_factor AS expected_days",
    )


def _fit_factors(cells: DataFrame) -> DataFrame:
    """Fit the product and sales-unit factors and join them to the cells."""
    product_col, unit_col = FACTOR_COLUMNS
    salt_counts = {key: hot_keys(cells, key) for key in FACTOR_COLUMNS}

    def join_factors(df: DataFrame, factors: DataFrame, key: str) -> DataFrame:
        return salted_join(
            df, factors.select(key, f"{key}_factor"), key, "inner", salt_counts[key]
        )

    def solve_factors(target_col: str, fixed_col: str, factors: DataFrame) -> DataFrame:
        factor = expr(
            f"sum(days) / sum(proposal_count * {fixed_col}_factor) AS {target_col}_factor"
        )
        return join_factors(cells, factors, fixed_col).groupBy(target_col).agg(factor)

    # Per product, ``solutions`` holds the recent log factors and ``moved`` their residuals, newest first.
    initial_exprs = [
        "1D AS product_group_factor",
        "array() AS solutions",
        "array() AS moved",
    ]
    product_factors = (
        cells.select(product_col).distinct().selectExpr(product_col, *initial_exprs)
    )
    depth, prev_max_residual = 0, None
    for _ in range(MAX_ITERATIONS):
        unit_factors = solve_factors(unit_col, product_col, product_factors)
        log_factors = solve_factors(product_col, unit_col, unit_factors).selectExpr(
            product_col, "ln(product_group_factor) AS solution"
        )
        depth = min(depth + 1, ACCELERATION_WINDOW)
        state = materialize(
            log_factors.join(product_factors, product_col).selectExpr(
                product_col,
                f"slice(array(solution) || solutions, 1, {depth}) AS solutions",
                f"slice(array(solution - ln(product_group_factor)) || moved, 1, {depth}) AS moved",
            )
        )
        dot_products = (
            f"sum(moved[{i}] * moved[{j}])" for i in range(depth) for j in range(depth)
        )
        max_residual, *dot_products = state.selectExpr(
            "coalesce(max(abs(moved[0])), 0)", *dot_products
        ).first()
        if max_residual <= TOLERANCE:
            product_factors = state.withColumn(
                "product_group_factor", expr("exp(solutions[0])")
            )
            return join_factors(
                join_factors(cells, product_factors, product_col),
                unit_factors,
                unit_col,
            )
        if depth > 2 and max_residual > prev_max_residual:
            next_log_factor, depth = expr("solutions[1]"), 0
        else:
            next_log_factor = _anderson_mix(np.reshape(dot_products, (depth, depth)))
            prev_max_residual = max_residual
        product_factors = state.withColumn("product_group_factor", exp(next_log_factor))
    raise ArithmeticError("the turnaround factors do not settle")


def _anderson_mix(gram_matrix: np.ndarray) -> Column:
    """Return the residual-minimizing weighted mean of ``solutions``, clamped to within 1 of the latest."""
    weights = np.linalg.solve(
        gram_matrix + 1e-10 * np.diag(gram_matrix.diagonal()), np.ones(len(gram_matrix))
    )
    solutions = col("solutions")
    weighted_mean = sum(
        solutions[i] * float(weight) for i, weight in enumerate(weights / weights.sum())
    )
    return least(greatest(weighted_mean, solutions[0] - 1), solutions[0] + 1)
