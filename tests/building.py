"""Builders for small test tables. Timestamps without a year default to 2018."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema

from periodburn.operators import joins
from periodburn.sources.inputs import Sources
from periodburn.sources.schemas import INPUT_SCHEMAS

# Force the query plans used for large inputs: disable auto-broadcast and set the hot key threshold to five rows.
LARGE_DATA_CONFIG = {
    joins.HOT_KEY_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(
        text if text[:4].isdigit() else f"2018-{text}"
    )


def day(text: str) -> date:
    return at(text).date()


MAY = day("05-01")
JUNE = day("06-01")
JULY = day("07-01")
NOW = at("06-15 10:30")
TODAY = NOW.date()

CALENDAR_ROWS = [
    (MAY, day("05-10"), day("05-18")),
    (JUNE, day("06-08"), day("06-20")),
    (JULY, day("07-10"), day("07-19")),
]


def proposal(
    proposal_id,
    product="LAKÁS",
    arrived="06-01",
    closed=None,
    group="Függő",
    days=2.0,
    channel_code="U01",
):
    return (
        proposal_id,
        product,
        channel_code,
        group,
        "Díjra vár",
        at(arrived),
        at(closed),
        days,
    )


def make_posting(contract_id, paid="06-02", received="06-03", booked="06-04"):
    return (contract_id, at(paid), at(received), at(booked))


def payment(payment_id, paid="06-05", received="06-06", kind="propprem"):
    return (payment_id, "transfer", kind, "M1", at(paid), at(received))


def allocation(payment_id, proposal_id, booked="06-07", currency="HUF"):
    return (payment_id, proposal_id, at(booked), "Premium", "normal", "HU", currency)


def make_poll(
    row_id,
    polled,
    proposal_id,
    group="Függő",
    status="Díjra vár",
    arrived="2018-06-01",
    closed=None,
):
    return (
        row_id,
        at(polled),
        at(polled),
        proposal_id,
        "LAKÁS",
        "U01",
        group,
        status,
        arrived,
        closed,
        2.0,
    )


def history_row(
    stamp, count=1, group="Fuggo", product="ELET", status="Dijra var", mean=2.0
):
    return (
        at(stamp),
        product,
        "Halozat",
        status,
        group,
        "N",
        JUNE,
        "Aktualis",
        None,
        count,
        mean,
    )


def make_arrow_table(schema, rows) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_sources(spark, **tables) -> Sources:
    """Build ``Sources`` from the given rows, defaulting to a three-month calendar and otherwise empty tables."""
    tables = {"closing_calendar": CALENDAR_ROWS, **tables}
    return Sources(
        spark,
        {
            name: make_df(spark, schema, tables.get(name, []))
            for name, schema in INPUT_SCHEMAS.items()
        },
    )


def write_tables(directory: Path, **tables) -> str:
    """Write all input tables as Parquet; unspecified tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def values(df, column: str) -> list:
    """Collect one column as a sorted list, with nulls first."""
    column_values = [row[column] for row in df.collect()]
    return sorted(column_values, key=lambda value: (value is not None, value))


def with_read_counter(df, accumulator):
    """Wrap ``df`` so that ``accumulator`` is incremented every time a row is read."""

    def count_row() -> bool:
        accumulator.add(1)
        return True

    return df.where(udf(count_row, "boolean", useArrow=False).asNondeterministic()())


def list_data_files(directory) -> set[Path]:
    return {path for path in Path(directory).rglob("part-*") if path.is_file()}
