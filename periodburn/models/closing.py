"""Models that predict whether a new proposal will miss its period and when it will close.

Both use only features known on arrival. Training rows are pre-aggregated by feature combination,
so the optimizer iterates over a table that barely grows with the number of proposals.
Categorical features are hashed, so no vocabulary is needed and unseen or null values can be scored.
"""

from datetime import date, datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    weekday,
    when,
)

from periodburn.functions.calendar import ClosingCalendar
from periodburn.functions.labels import fold_ascii, sales_channel
from periodburn.functions.times import (
    SECONDS_PER_DAY,
    date_literal,
    seconds_between,
    wall_clock,
)
from periodburn.operators.proposals import with_periods
from periodburn.sources.folders import materialize

HASHED_FEATURES = 1 << 14

# Training stops when the relative loss improvement falls below this, with no iteration limit.
TOLERANCE = 1e-6
_NO_ITERATION_LIMIT = 2**31 - 1

# L2 regularization shrinks each coefficient towards zero with roughly the weight of this many proposals.
RIDGE_WEIGHT = 3.0

# Added before the log transform so that proposals closed within minutes do not dominate the fit.
MIN_DURATION_DAYS = 0.05

# Proposals arriving from Friday onwards are delayed by the weekend.
FRIDAY = 4

# Scores are rounded to this many decimals before ranking, which bounds the size of the ROC curve.
SCORE_DECIMALS = 4

_ARRIVAL_FEATURES = ["product", "channel_code", "channel", "before_weekend"]


def with_miss_outcome(
    proposals: DataFrame, calendar: ClosingCalendar, open_period: date
) -> DataFrame:
    """Keep proposals with an ``arrival_period`` and add ``missed``, which is null until that period ends."""
    is_period_closed = col("arrival_period") < date_literal(open_period)
    missed = expr("closing_period IS NULL OR closing_period > arrival_period")
    with_arrival_period = with_periods(proposals, calendar).filter(
        "arrival_period IS NOT NULL"
    )
    return with_arrival_period.withColumn("missed", when(is_period_closed, missed))


def fit_miss_model(outcomes: DataFrame, calendar: ClosingCalendar) -> PipelineModel:
    """Fit a logistic regression of ``missed`` on the arrival features and the time left until the cut-off."""
    features = [*_ARRIVAL_FEATURES, "time_left"]
    labeled = _with_time_left(_with_arrival_features(outcomes), calendar).filter(
        "missed IS NOT NULL"
    )
    aggregated = labeled.groupBy(*features, expr("double(missed) AS label")).count()
    return _fit_pipeline(
        LogisticRegression(), aggregated, features, prior_labels=[0.0, 1.0]
    )


def score_miss(
    model: PipelineModel, proposals: DataFrame, calendar: ClosingCalendar
) -> DataFrame:
    """Add each proposal's ``miss_probability``."""
    scored = model.transform(
        _normalize_product(_with_time_left(_with_arrival_features(proposals), calendar))
    )
    probability = vector_to_array(col("probability"))[1]
    return scored.select(*proposals.columns, probability.alias("miss_probability"))


def evaluate_miss_model(scored: DataFrame) -> DataFrame:
    """Return one row with the count, ROC AUC and Brier score of the rows with a known outcome."""
    score = F.round("miss_probability", SCORE_DECIMALS).alias("score")
    score_bins = (
        scored.filter("missed IS NOT NULL")
        .groupBy(score)
        .agg(
            expr("double(count_if(missed)) AS misses"),
            expr("double(count_if(NOT missed)) AS hits"),
            expr("sum(pow(miss_probability - double(missed), 2)) AS squared_error"),
        )
    )
    negatives_below = F.sum("hits").over(Window.orderBy("score")) - col("hits") / 2
    return score_bins.withColumn("outranked", negatives_below).selectExpr(
        "bigint(coalesce(sum(misses + hits), 0)) AS held_out_rows",
        "try_divide(sum(misses * outranked), sum(misses) * sum(hits)) AS area_under_roc",
        "sum(squared_error) / sum(misses + hits) AS brier_score",
    )


def with_days_to_close(proposals: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``actual_days``, which is null unless the proposal closed between its arrival and ``run_time``."""
    arrived_at = col("arrived_at")
    closed_at = col("closed_at")
    days = seconds_between(arrived_at, closed_at) / SECONDS_PER_DAY
    has_valid_close_time = closed_at.between(arrived_at, wall_clock(run_time))
    return proposals.withColumn("actual_days", when(has_valid_close_time, days))


def fit_days_model(outcomes: DataFrame) -> PipelineModel:
    """Fit a linear regression on log-transformed ``actual_days``.

    Effects are multiplicative, and predictions reflect a typical duration rather than a mean skewed
    by a few stalled proposals.
    """
    labeled = _with_arrival_features(outcomes).filter("actual_days IS NOT NULL")
    aggregated = labeled.groupBy(_ARRIVAL_FEATURES).agg(
        avg(log(col("actual_days") + MIN_DURATION_DAYS)).alias("label"),
        count("*").alias("count"),
    )
    return _fit_pipeline(
        LinearRegression(solver="l-bfgs"),
        aggregated,
        _ARRIVAL_FEATURES,
        prior_labels=[1.0, 2.0],
    )


def score_days(model: PipelineModel, proposals: DataFrame) -> DataFrame:
    """Add each proposal's ``predicted_days``."""
    scored = model.transform(_normalize_product(_with_arrival_features(proposals)))
    days = greatest(exp("prediction") - MIN_DURATION_DAYS, lit(0.0))
    return scored.select(*proposals.columns, days.alias("predicted_days"))


def evaluate_days_model(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a training-median baseline."""
    median = training.agg(percentile_approx("actual_days", 0.5)).first()[0]
    return scored.agg(
        count("actual_days").alias("held_out_rows"),
        expr("avg(abs(actual_days - predicted_days)) AS mean_absolute_error"),
        avg(F.abs(col("actual_days") - lit(median))).alias("baseline_error"),
    )


def with_iterations(metrics: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the number of ``iterations`` a freshly fitted model took to converge."""
    return metrics.withColumn(
        "iterations", lit(model.stages[-1].summary.totalIterations)
    )


def _with_arrival_features(proposals: DataFrame) -> DataFrame:
    return proposals.withColumns(
        {
            "product": col("product_group"),
            "channel": sales_channel(),
            "before_weekend": weekday("arrived_at") >= FRIDAY,
        }
    )


def _normalize_product(df: DataFrame) -> DataFrame:
    return df.withColumn("product", fold_ascii("product"))


def _with_time_left(proposals: DataFrame, calendar: ClosingCalendar) -> DataFrame:
    """Add ``time_left``, the log of the days until the closing deadline relative to a 30-day month."""
    days_left = datediff(calendar.closing_deadline().of("arrived_at"), "arrived_at")
    return proposals.withColumn(
        "time_left", log((greatest(days_left, lit(0)) + 1) / 30)
    )


def _fit_pipeline(
    estimator: Estimator,
    aggregated: DataFrame,
    features: list[str],
    prior_labels: list[float],
) -> PipelineModel:
    """Fit on count-weighted rows. Two featureless prior rows keep the fit well defined with little history."""
    prior = aggregated.sparkSession.range(1).select(
        explode(lit(prior_labels)).alias("label"), lit(1).alias("count")
    )
    training = materialize(
        _normalize_product(aggregated).unionByName(prior, allowMissingColumns=True)
    )
    total_weight = training.agg(F.sum("count")).first()[0]
    estimator.setParams(
        weightCol="count",
        regParam=RIDGE_WEIGHT / total_weight,
        standardization=False,
        tol=TOLERANCE,
        maxIter=_NO_ITERATION_LIMIT,
    )
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, estimator]).fit(training)
