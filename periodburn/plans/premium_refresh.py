"""Daily job that maintains the table of first premium dates.

It supports three load modes: full rebuild, truncate and reload, and incremental merge of new ledger rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from periodburn.functions.labels import is_life
from periodburn.operators import premiums
from periodburn.operators.proposals import normalize_labels
from periodburn.plans.ledger_state import LifeMatcher, min_dates_table
from periodburn.sources.folders import scratch_space
from periodburn.sources.inputs import PREMIUM_INPUTS, Ledgers, Sources
from periodburn.sources.keyed import KeyedTable
from periodburn.sources.schemas import (
    FIRST_PREMIUMS_SCHEMA,
    PREMIUM_DATES_SCHEMA,
    STRING,
    make_schema,
)
from periodburn.sources.tables import (
    insert_rows,
    is_path,
    read_validated_table,
    reload_table,
    replace_table,
)

COHORT_SCHEMA = make_schema(
    proposal_id=STRING, product_group=STRING, contract_id=STRING, ledger=STRING
)

# The merged table has one row per proposal. ``before`` holds its dates prior to the load ``load_name``.
# A proposal that no longer has a premium keeps a tombstone row with null ``life`` and ``nonlife``.
MERGED_PREMIUMS_SCHEMA = make_schema(
    proposal_id=STRING,
    contract_id=STRING,
    life=PREMIUM_DATES_SCHEMA,
    nonlife=PREMIUM_DATES_SCHEMA,
    load_name=STRING,
    before=ArrayType(PREMIUM_DATES_SCHEMA),
)


def build_first_premium_rows(sources: Sources, run_day: date) -> DataFrame:
    """Build the first-premium rows for a run day without writing them."""
    sources.open(*PREMIUM_INPUTS)
    recent_df = premiums.filter_recent_proposals(
        sources.proposals, sources.calendar, run_day
    )
    routes = premiums.build_linked_routes(recent_df, sources.links)
    return premiums.first_premiums(
        routes,
        premiums.aggregate_ledger_dates(sources.ledgers),
        keys_from=sources.links,
    )


def read_first_premiums(spark: SparkSession, location: str) -> DataFrame:
    """Read the first-premium table, regardless of which load mode wrote it."""
    if is_path(location) and _merged_table(spark, location).exists():
        return _read_merged_rows(spark, location).select(FIRST_PREMIUMS_SCHEMA.names)
    return read_validated_table(spark, location, FIRST_PREMIUMS_SCHEMA)


def rebuild_first_premiums(sources: Sources, run_day: date, target: str) -> DataFrame:
    """Overwrite the first-premium table, including its schema, and return its contents."""
    return replace_table(build_first_premium_rows(sources, run_day), target)


def reload_first_premiums(sources: Sources, run_day: date, table: str) -> DataFrame:
    """Truncate and reload an existing catalog table. No rows from earlier runs are retained."""
    return reload_table(build_first_premium_rows(sources, run_day), table)


def load_premium_cohort(sources: Sources, run_day: date, table: str) -> DataFrame:
    """Reload the staging table that maps each recent proposal to the ledger used for its lookup.

    ``table`` must be a catalog table with at least the columns of ``COHORT_SCHEMA``.
    """
    key_columns = ["proposal_id", "product_group"]
    recent_df = premiums.filter_recent_proposals(
        sources.proposals, sources.calendar, run_day
    )
    staged_df = insert_rows(
        normalize_labels(recent_df.select(key_columns)).distinct(),
        table,
        empty_first=True,
    )
    ledger = when(is_life(), "life").when(isnotnull("product_group"), "nonlife")
    linked_df = premiums.attach_contract(staged_df.select(key_columns), sources.links)
    return reload_table(linked_df.withColumn("ledger", ledger), table)


def merge_first_premiums(
    sources: Sources, new_rows: Ledgers, run_day: date, path: str, load_name: str
) -> DataFrame:
    """Incrementally merge new ledger rows into the table at ``path``, creating it if it does not exist.

    State tables stored alongside it track the earliest dates of every contract, payment and allocation seen
    so far. The result therefore matches a full rebuild from all loads, even with a new proposal on an old
    contract, a payment arriving after its allocation, or a new period. Earlier ledger rows are not reread,
    and only changed proposals are written. Loads are idempotent.

    Returns the table's first-premium rows, each with its ``merge_action`` for this load.
    """
    spark = sources.spark
    life_matcher = LifeMatcher(spark, f"{path}/_ledgers", f"{path}/_ledgers/matches")
    contracts = min_dates_table(
        spark, f"{path}/_ledgers/contracts", premiums.LEDGER_DATES, contract_id=STRING
    )
    table = _merged_table(spark, path)
    recent_df = premiums.filter_recent_proposals(
        sources.proposals, sources.calendar, run_day
    )
    with scratch_space(spark):
        life_matcher.add(
            new_rows.payments.filter(premiums.is_premium_payment()),
            new_rows.allocations.filter(premiums.is_premium_allocation()),
        )
        contracts.add(contracts.resolved(new_rows.nonlife))
        ledger_dates = premiums.LedgerDates.of(
            life_matcher.matches.versions(), contracts.versions()
        )
        routes = premiums.build_linked_routes(recent_df, sources.links)
        computed_df = premiums.premiums_by_proposal(
            routes, ledger_dates, keys_from=sources.links
        )
        table.add(_compute_changes(table.read(), computed_df, load_name))
    is_from_other_load = col("load_name") != load_name
    action = (
        when(
            is_from_other_load
            | array_contains("before", struct(PREMIUM_DATES_SCHEMA.names)),
            "unchanged",
        )
        .when(isnull("before"), "inserted")
        .otherwise("updated")
    )
    return _read_merged_rows(spark, path).select(
        *FIRST_PREMIUMS_SCHEMA.names, action.alias("merge_action")
    )


def _merged_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, MERGED_PREMIUMS_SCHEMA, "proposal_id")


def _read_merged_rows(spark: SparkSession, path: str) -> DataFrame:
    return _filter_has_premium(_merged_table(spark, path).read()).select(
        "*", inline(premiums.distinct_date_sets())
    )


def _filter_has_premium(df: DataFrame) -> DataFrame:
    return df.filter("life IS NOT NULL OR nonlife IS NOT NULL")


def _compute_changes(
    stored_df: DataFrame, computed_df: DataFrame, load_name: str
) -> DataFrame:
    """Return the upserts and tombstones needed to make ``stored_df`` match ``computed_df``."""
    old_df = (
        _filter_has_premium(stored_df)
        .withColumn("dates", premiums.distinct_date_sets())
        .alias("old")
    )
    joined_df = old_df.join(computed_df.alias("new"), "proposal_id", "full")
    is_unchanged = "old.contract_id <=> new.contract_id AND old.life <=> new.life AND old.nonlife <=> new.nonlife"
    previous_dates = when(col("load_name") == load_name, col("before")).otherwise(
        col("dates")
    )
    return joined_df.filter(f"NOT ({is_unchanged})").select(
        "proposal_id",
        "new.contract_id",
        "new.life",
        "new.nonlife",
        lit(load_name).alias("load_name"),
        previous_dates.alias("before"),
    )
