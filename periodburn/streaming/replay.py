"""Replay stored tables through a streaming job for backfills or testing."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from periodburn.functions.times import wall_clock
from periodburn.streaming.job import StreamJob


def split_by_time(
    df: DataFrame, column: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split ``df`` before each cutoff. The last split holds the remaining rows, including null timestamps."""
    splits, remaining_df = [], df
    for cutoff in cutoffs:
        is_before_cutoff = col(column) < wall_clock(cutoff)
        splits.append(remaining_df.filter(is_before_cutoff))
        remaining_df = remaining_df.filter(~is_before_cutoff | isnull(column))
    return [*splits, remaining_df]


def replay(
    job: StreamJob, batches_by_table: Mapping[str, Sequence[DataFrame]]
) -> DataFrame:
    """Write each table's batches to the landing directory in order and return the job's final output.

    The job stops after each round of batches and resumes from its checkpoint for the next.
    """
    for batch_dfs in zip(*batches_by_table.values(), strict=True):
        for table_name, df in zip(batches_by_table, batch_dfs):
            df.write.parquet(f"{job.landing}/{table_name}", mode="append")
        job.catch_up()
    return job.read()
