"""Incrementally maintained ledger aggregates used to compute first premium dates.

All aggregates are minimums, so out-of-order and duplicate rows do not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodburn.operators import premiums
from periodburn.sources.folders import materialize
from periodburn.sources.keyed import KeyedTable
from periodburn.sources.schemas import STRING, TIMESTAMP_NTZ, LONG, make_schema


def min_dates_table(
    spark: SparkSession, path: str, date_columns: tuple[str, ...], **key_types
) -> KeyedTable:
    """Return a table of the minimum of each date column, grouped by all keys. The first key is the lookup key."""

    def aggregate_min_dates(versions_df: DataFrame) -> DataFrame:
        return versions_df.groupBy(*key_types).agg(
            *(F.min(name).alias(name) for name in date_columns)
        )

    schema = make_schema(**key_types, **dict.fromkeys(date_columns, TIMESTAMP_NTZ))
    return KeyedTable(spark, path, schema, schema.names[0], aggregate_min_dates)


class LifeMatcher:
    """Incrementally joins life payments to their allocations, regardless of arrival order or delay.

    The state holds one row per payment and one per (payment, proposal) pair. Each load looks up only the
    stored allocations and payments that match its own rows, and adds the joined pairs to ``matches``.
    """

    def __init__(self, spark: SparkSession, folder: str, matches_path: str):
        allocation_keys = {"payment_id": LONG, "proposal_id": STRING}
        payment_date_columns = ("paid_at", "received_at")
        self._payments = min_dates_table(
            spark, f"{folder}/payments", payment_date_columns, payment_id=LONG
        )
        self._allocations = min_dates_table(
            spark, f"{folder}/allocations", ("booked_at",), **allocation_keys
        )
        self.matches = min_dates_table(
            spark, matches_path, premiums.LEDGER_DATES, **allocation_keys
        )

    def add(self, payments: DataFrame, allocations: DataFrame) -> None:
        """Ingest payments and allocations that have already passed the premium filters."""
        payments = materialize(
            self._payments.resolved(payments.dropna(subset="payment_id"))
        )
        allocations = allocations.dropna(subset=["payment_id", "proposal_id"])
        allocations = materialize(self._allocations.resolved(allocations))
        all_payments = payments
        all_allocations = allocations
        if self._payments.exists():
            all_payments = payments.unionByName(self._payments.look_up(allocations))
            all_allocations = materialize(
                allocations.unionByName(self._allocations.look_up(payments))
            )
        self.matches.add(
            self.matches.resolved(
                premiums.with_payment_dates(all_allocations, all_payments)
            )
        )
        self._payments.add(payments)
        self._allocations.add(allocations)
