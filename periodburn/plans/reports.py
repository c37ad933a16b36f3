"""Jobs that write a report to a table and return the table's contents."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from periodburn.functions.times import date_literal
from periodburn.operators.backlog import daily_backlog
from periodburn.operators.extracts import filter_detail_scope, proposal_detail
from periodburn.sources.folders import scratch_space
from periodburn.sources.inputs import PREMIUM_INPUTS, Sources
from periodburn.sources.partitioned import PartitionedTable
from periodburn.sources.tables import replace_table


def build_detail_rows(sources: Sources, run_day: date, start_day: date) -> DataFrame:
    """Build the detail report rows without writing them."""
    sources.open(*PREMIUM_INPUTS)
    in_scope_df = filter_detail_scope(
        sources.proposals, sources.calendar, run_day, start_day
    )
    return proposal_detail(in_scope_df, sources.links, sources.ledgers)


def build_detail_report(
    sources: Sources, run_day: date, start_day: date, target: str
) -> DataFrame:
    """Overwrite the detail report. It is independent of the daily premium job's tables."""
    with scratch_space(sources.spark):
        return replace_table(build_detail_rows(sources, run_day, start_day), target)


def backfill_backlog(
    sources: Sources, first_day: date, last_day: date, path: str
) -> DataFrame:
    """Backfill the daily backlog for an inclusive date range, leaving rows outside the range unchanged."""
    backlog_df = daily_backlog(sources.proposals, sources.calendar, first_day, last_day)
    table = PartitionedTable.by_month(
        sources.spark, path, backlog_df.schema, "report_day"
    )
    days = (
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    )
    month_partitions = sorted({day.replace(day=1).isoformat() for day in days})
    in_range = col("report_day").between(
        date_literal(first_day), date_literal(last_day)
    )
    table.replace_where(in_range, month_partitions, backlog_df)
    return table.read()
