"""A job's input tables, each with its own configurable location."""

from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from periodburn import rules
from periodburn.functions.calendar import ClosingCalendar
from periodburn.session import map_concurrently
from periodburn.sources.schemas import INPUT_SCHEMAS
from periodburn.sources.tables import (
    empty_strings_to_null,
    conform_to_schema,
    is_path,
    read_validated_table,
)

LEDGER_INPUTS = ("nonlife_ledger", "payments", "allocations")
PREMIUM_INPUTS = ("calendar", "proposals", "links", *LEDGER_INPUTS)


class Ledgers(NamedTuple):
    """The premium ledgers: non-life premiums are recorded by contract, life premiums by payment."""

    nonlife: DataFrame
    payments: DataFrame
    allocations: DataFrame


class Sources:
    """Lazily loads and memoizes each input, so a job sees a consistent view of each table.

    A table can be a Parquet path, a catalog name or a DataFrame, such as a JDBC read.
    Empty strings are converted to null in the insurer's tables and in polls. The code columns used
    by the premium rules are left unchanged so that filters on them can be pushed down to the scan.
    A missing column raises an error.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, str | DataFrame]):
        unknown_tables = sorted(set(tables) - set(INPUT_SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown input table: {', '.join(unknown_tables)}")
        self.spark = spark
        self.tables = dict(tables)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, **overrides: str | DataFrame
    ) -> "Sources":
        """Create sources that read ``<data_dir>/<table>.parquet``, except for tables in ``overrides``."""
        tables = {name: f"{data_dir}/{name}.parquet" for name in INPUT_SCHEMAS}
        return cls(spark, {**tables, **overrides})

    def reopened(self) -> "Sources":
        """Refresh catalog tables and return a new instance for the next run of a recurring job."""
        for table in self.tables.values():
            if isinstance(table, str) and not is_path(table):
                self.spark.catalog.refreshTable(table)
        return Sources(self.spark, self.tables)

    def open(self, *input_names: str) -> None:
        """Load the given inputs concurrently, since each blocks on file listing and schema discovery."""
        unloaded_names = [name for name in input_names if name not in vars(self)]
        map_concurrently(self.spark, lambda name: getattr(self, name), unloaded_names)

    def stored(self, name: str) -> DataFrame:
        """Return the columns declared in a table's schema with their raw values."""
        table = self.tables[name]
        schema = INPUT_SCHEMAS[name]
        if isinstance(table, DataFrame):
            return conform_to_schema(table, schema, name)
        return read_validated_table(self.spark, table, schema)

    @cached_property
    def calendar(self) -> ClosingCalendar:
        return ClosingCalendar.from_table(self.stored("closing_calendar"))

    @cached_property
    def proposals(self) -> DataFrame:
        return empty_strings_to_null(self.stored("proposals"))

    @cached_property
    def links(self) -> DataFrame:
        return empty_strings_to_null(self.stored("contract_links"))

    @cached_property
    def nonlife_ledger(self) -> DataFrame:
        return empty_strings_to_null(self.stored("nonlife_ledger"))

    @cached_property
    def payments(self) -> DataFrame:
        return empty_strings_to_null(
            self.stored("life_payments"), keep=("payment_type",)
        )

    @cached_property
    def allocations(self) -> DataFrame:
        rule_columns = tuple(column for column, _ in rules.ALLOCATION_RULES.values())
        return empty_strings_to_null(self.stored("life_allocations"), keep=rule_columns)

    @property
    def ledgers(self) -> Ledgers:
        self.open(*LEDGER_INPUTS)
        return Ledgers(self.nonlife_ledger, self.payments, self.allocations)

    @cached_property
    def polls(self) -> DataFrame:
        return empty_strings_to_null(self.stored("proposal_polls"))

    @cached_property
    def history(self) -> DataFrame:
        return self.stored("snapshot_history")
