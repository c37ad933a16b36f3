"""Schemas for the input tables and the tables persisted between job runs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
LONG = LongType()
DOUBLE = DoubleType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CLOSING_CALENDAR_SCHEMA = make_schema(
    period=DATE, arrival_cutoff=DATE, dispatch_cutoff=DATE
)

PROPOSALS_SCHEMA = make_schema(
    proposal_id=STRING,
    product_group=STRING,
    channel_code=STRING,
    status_group=STRING,
    status=STRING,
    arrived_at=TIMESTAMP_NTZ,
    closed_at=TIMESTAMP_NTZ,
    turnaround_days=DOUBLE,
)

CONTRACT_LINKS_SCHEMA = make_schema(proposal_id=STRING, contract_id=STRING)

NONLIFE_LEDGER_SCHEMA = make_schema(
    contract_id=STRING,
    paid_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
    booked_at=TIMESTAMP_NTZ,
)

LIFE_PAYMENTS_SCHEMA = make_schema(
    payment_id=LONG,
    payment_mode=STRING,
    payment_type=STRING,
    movement_code=STRING,
    paid_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)

LIFE_ALLOCATIONS_SCHEMA = make_schema(
    payment_id=LONG,
    proposal_id=STRING,
    booked_at=TIMESTAMP_NTZ,
    entity_type=STRING,
    allocation_status=STRING,
    country=STRING,
    currency=STRING,
)

PROPOSAL_POLLS_SCHEMA = make_schema(
    poll_row_id=LONG,
    polled_at=TIMESTAMP_NTZ,
    landed_at=TIMESTAMP_NTZ,
    proposal_id=STRING,
    product_group=STRING,
    channel_code=STRING,
    status_group=STRING,
    status=STRING,
    arrived_text=STRING,
    closed_text=STRING,
    turnaround_days=DOUBLE,
)

HISTORY_SCHEMA = make_schema(
    snapshot_at=TIMESTAMP_NTZ,
    product_group=STRING,
    channel=STRING,
    status=STRING,
    status_group=STRING,
    premium_flag=STRING,
    arrival_period=DATE,
    arrival_vintage=STRING,
    closing_period=DATE,
    proposal_count=LONG,
    avg_turnaround_days=DOUBLE,
)
HISTORY_MEASURES = ["proposal_count", "avg_turnaround_days"]
HISTORY_KEYS = [name for name in HISTORY_SCHEMA.names if name not in HISTORY_MEASURES]

HISTORY_LINES_SCHEMA = make_schema(line_id=LONG, file_name=STRING, line_text=STRING)

PREMIUM_DATES_SCHEMA = make_schema(
    first_paid_at=TIMESTAMP_NTZ,
    first_received_at=TIMESTAMP_NTZ,
    first_booked_at=TIMESTAMP_NTZ,
)
FIRST_PREMIUMS_SCHEMA = StructType([*CONTRACT_LINKS_SCHEMA, *PREMIUM_DATES_SCHEMA])

# Tables from the insurer's source systems.
SOURCE_SCHEMAS = {
    "closing_calendar": CLOSING_CALENDAR_SCHEMA,
    "proposals": PROPOSALS_SCHEMA,
    "contract_links": CONTRACT_LINKS_SCHEMA,
    "nonlife_ledger": NONLIFE_LEDGER_SCHEMA,
    "life_payments": LIFE_PAYMENTS_SCHEMA,
    "life_allocations": LIFE_ALLOCATIONS_SCHEMA,
}

# Source tables plus the outputs of previous runs.
INPUT_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "proposal_polls": PROPOSAL_POLLS_SCHEMA,
    "snapshot_history": HISTORY_SCHEMA,
    "history_lines": HISTORY_LINES_SCHEMA,
}
