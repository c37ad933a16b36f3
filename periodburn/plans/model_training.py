"""Jobs that train and save a model on earlier proposals and score a holdout set of later ones.

Each training job writes three outputs to its folder: ``model``, which ``score_open_proposals`` loads later,
the ``scores`` table, and the single-row ``quality`` table of holdout metrics.
"""

from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from periodburn.functions.times import date_literal, month_start_before, wall_clock
from periodburn.models import closing
from periodburn.sources.folders import scratch_space
from periodburn.sources.inputs import Sources
from periodburn.sources.tables import replace_table

# Number of months before the run month held out for evaluation. All earlier months are used for training.
MISS_HELD_OUT_MONTHS = 2
DAYS_HELD_OUT_MONTHS = 3


def train_miss_model(
    sources: Sources,
    run_day: date,
    folder: str,
    held_out_months: int = MISS_HELD_OUT_MONTHS,
) -> DataFrame:
    """Train a classifier for proposals that miss their period; score holdout periods through the run month."""
    open_period = run_day.replace(day=1)
    labeled_df = closing.with_miss_outcome(
        sources.proposals, sources.calendar, open_period
    )
    period = col("arrival_period")
    holdout_start = date_literal(month_start_before(run_day, held_out_months))
    with scratch_space(sources.spark):
        model = closing.fit_miss_model(
            labeled_df.filter(period < holdout_start), sources.calendar
        )
    model.write().overwrite().save(f"{folder}/model")
    holdout_df = labeled_df.filter(
        period.between(holdout_start, date_literal(open_period))
    )
    predictions_df = closing.score_miss(model, holdout_df, sources.calendar).select(
        "proposal_id", "arrived_at", "arrival_period", "missed", "miss_probability"
    )
    scores_df = replace_table(predictions_df, f"{folder}/scores")
    replace_table(
        closing.with_iterations(closing.evaluate_miss_model(scores_df), model),
        f"{folder}/quality",
    )
    return scores_df


def train_days_model(
    sources: Sources,
    run_time: datetime,
    folder: str,
    held_out_months: int = DAYS_HELD_OUT_MONTHS,
) -> DataFrame:
    """Train a regression model for days to close and score all arrivals after the training window."""
    labeled_df = closing.with_days_to_close(sources.proposals, run_time)
    is_training_row = col("arrived_at") < wall_clock(
        month_start_before(run_time, held_out_months)
    )
    train_df = labeled_df.filter(is_training_row)
    with scratch_space(sources.spark):
        model = closing.fit_days_model(train_df)
    model.write().overwrite().save(f"{folder}/model")
    predictions_df = closing.score_days(
        model, labeled_df.filter(~is_training_row)
    ).select("proposal_id", "arrived_at", "actual_days", "predicted_days")
    scores_df = replace_table(predictions_df, f"{folder}/scores")
    metrics_df = closing.evaluate_days_model(scores_df, train_df)
    replace_table(closing.with_iterations(metrics_df, model), f"{folder}/quality")
    return scores_df


def score_open_proposals(
    sources: Sources, miss_folder: str, days_folder: str
) -> DataFrame:
    """Score open proposals with the saved models, adding ``miss_probability`` and ``predicted_days``."""
    miss_model, days_model = (
        PipelineModel.load(f"{folder}/model") for folder in (miss_folder, days_folder)
    )
    open_df = sources.proposals.filter("closed_at IS NULL")
    return closing.score_days(
        days_model, closing.score_miss(miss_model, open_df, sources.calendar)
    )
