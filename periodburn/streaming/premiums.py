"""Streaming jobs that update first premium dates and deduplicate payments as ledger files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, current_timestamp, expr
from pyspark.sql.types import StructType

from periodburn.operators import premiums
from periodburn.plans.ledger_state import LifeMatcher
from periodburn.sources.keyed import KeyedTable
from periodburn.sources.schemas import (
    LIFE_PAYMENTS_SCHEMA,
    PREMIUM_DATES_SCHEMA,
    STRING,
    LONG,
    make_schema,
)
from periodburn.streaming.job import ROCKSDB_STATE_STORE_CONFIG, BatchLog, StreamJob

CONTRACT_DATES_SCHEMA = StructType(
    [
        *make_schema(contract_id=STRING),
        *PREMIUM_DATES_SCHEMA,
        *make_schema(posting_count=LONG),
    ]
)


class NonlifeFirstPremiums(StreamJob):
    """Maintains the first premium dates and posting count for each non-life contract.

    Running aggregates are kept in Spark's state store, so each file is counted exactly once. Each
    micro-batch contains the full aggregates for the contracts it changed, which replace the stored rows.
    """

    settings = ROCKSDB_STATE_STORE_CONFIG

    def changes(self) -> DataFrame:
        postings_df = self.landed("nonlife_ledger").filter("contract_id IS NOT NULL")
        return postings_df.groupBy("contract_id").agg(
            *premiums.first_date_aggregates(), count("*").alias("posting_count")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table().add(batch_df)

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.table_path, CONTRACT_DATES_SCHEMA, "contract_id"
        )


class LifeFirstPremiums(StreamJob):
    """Maintains each proposal's first premium dates from independent life payment and allocation feeds.

    A stream-stream join would match every duplicate of a payment to all of its allocations in a single
    task. ``LifeMatcher`` pre-aggregates both sides instead. Each micro-batch stores new or updated
    matches, and ``read`` aggregates them per proposal.
    """

    def changes(self) -> DataFrame:
        payments_df = self.landed("life_payments").filter(premiums.is_premium_payment())
        allocations_df = self.landed("life_allocations").filter(
            premiums.is_premium_allocation()
        )
        return payments_df.selectExpr(
            "true AS is_payment", "payment_id", "paid_at", "received_at"
        ).unionByName(
            allocations_df.selectExpr(
                "false AS is_payment", "payment_id", "proposal_id", "booked_at"
            ),
            allowMissingColumns=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._matcher().add(
            batch_df.filter("is_payment"), batch_df.filter("NOT is_payment")
        )

    def read(self) -> DataFrame:
        matches_df = self._matcher().matches.read()
        return matches_df.groupBy("proposal_id").agg(
            *premiums.first_date_aggregates(), count("*").alias("payment_count")
        )

    def _matcher(self) -> LifeMatcher:
        return LifeMatcher(self.spark, self.folder, self.table_path)


class DistinctPayments(StreamJob):
    """Removes exact duplicates from the life payment feed, however late they arrive.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas an aggregation combines
    them map-side. A row is new if its earliest and latest batch timestamps are equal.
    """

    settings = ROCKSDB_STATE_STORE_CONFIG

    def changes(self) -> DataFrame:
        payments_df = self.landed("life_payments").withColumn(
            "batch_time", current_timestamp()
        )
        is_new = expr("min(batch_time) = max(batch_time) AS is_new")
        return payments_df.groupBy(LIFE_PAYMENTS_SCHEMA.names).agg(is_new)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table().add(batch_df.filter("is_new"), batch_id)

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> BatchLog:
        return BatchLog(self.spark, self.table_path, LIFE_PAYMENTS_SCHEMA)
