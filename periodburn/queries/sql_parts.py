"""DuckDB SQL fragments shared by the ``*_SQL`` statements.

Values are hard-coded rather than imported from ``rules`` so that the SQL remains an independent check.
"""


def fold_to_ascii(column: str) -> str:
    unaccented = (
        f"translate(nullif({column}, ''), 'áéíóöőúüűÁÉÍÓÖŐÚÜŰ', 'aeiooouuuAEIOOOUUU')"
    )
    return rf"regexp_replace({unaccented}, '[^\x00-\x7F]', '?', 'g')"


def parse_timestamp(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN try_cast({column} AS TIMESTAMP) END"


def lookup_period(
    timestamp: str, cutoff_column: str, calendar_table: str = "closing_calendar"
) -> str:
    return f"(SELECT min(k.period) FROM {calendar_table} k WHERE k.{cutoff_column} >= CAST({timestamp} AS DATE))"


def next_cutoff(timestamp: str) -> str:
    is_upcoming = f"k.dispatch_cutoff >= CAST({timestamp} AS DATE)"
    return (
        f"(SELECT min(k.dispatch_cutoff) FROM closing_calendar k WHERE {is_upcoming})"
    )


def truncate_to_month(timestamp: str) -> str:
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def half_even_percentage(numerator: str, denominator: str) -> str:
    hundredths = f"(10000 * {numerator}) // {denominator}"
    remainder = f"(10000 * {numerator}) % {denominator}"
    round_up = f"2 * ({remainder}) > {denominator} OR (2 * ({remainder}) = {denominator} AND ({hundredths}) % 2 = 1)"
    return f"CASE WHEN {denominator} <> 0 THEN ({hundredths} + ({round_up})::INT) / 100 END"


LABELLED_PROPOSALS = f"""
    SELECT nullif(proposal_id, '') AS proposal_id,
           {fold_to_ascii("product_group")} AS product_group,
           {fold_to_ascii("status_group")} AS status_group,
           {fold_to_ascii("status")} AS status,
           nullif(channel_code, '') AS channel_code,
           CASE WHEN left(channel_code, 1) IN ('U', 'O') THEN 'Halozat'
                WHEN channel_code = 'DUF' THEN 'Alfa'
                WHEN left(channel_code, 1) IN ('B', 'I', 'S') THEN 'Alkusz'
                WHEN channel_code IN ('PRF', 'WF') THEN 'Alternativ'
                WHEN channel_code = 'PSF' THEN 'Premium'
                ELSE 'Direkt' END AS channel,
           * EXCLUDE (proposal_id, product_group, status_group, status, channel_code)
    FROM proposals
"""

RUN_TIME = "TIMESTAMP '2018-06-15 10:30:00'"


def proposals_with_periods(run_time: str = RUN_TIME) -> str:
    """Return SQL for labelled proposals with their arrival, closing and current periods."""
    return f"""
        SELECT *, {lookup_period("arrived_at", "arrival_cutoff")} AS arrival_period,
               {lookup_period("closed_at", "dispatch_cutoff")} AS closing_period,
               {truncate_to_month(next_cutoff(run_time))} AS current_period
        FROM ({LABELLED_PROPOSALS})
    """


PROPOSALS_WITH_PERIODS = proposals_with_periods()

IN_CURRENT_CLOSING = "arrival_period <= current_period AND (closing_period IS NULL OR closing_period = current_period)"
IN_SCOPE = f"{IN_CURRENT_CLOSING} AND arrived_at >= current_period - INTERVAL 4 MONTH"

FIRST_DATE_AGGREGATES = (
    "min(paid_at) AS first_paid_at, min(received_at) AS first_received_at,"
    " min(booked_at) AS first_booked_at"
)

PAYMENT_ROWS = """
    SELECT payment_id, nullif(payment_mode, '') AS payment_mode,
           nullif(payment_type, '') AS payment_type, nullif(movement_code, '') AS movement_code,
           paid_at, received_at
    FROM life_payments
"""

OBSERVATIONS = f"""
    SELECT proposal_id, polled_at,
           {fold_to_ascii("status_group")} AS status_group, {fold_to_ascii("status")} AS status
    FROM proposal_polls WHERE proposal_id <> ''
    QUALIFY row_number() OVER (PARTITION BY proposal_id, polled_at ORDER BY poll_row_id DESC) = 1
"""

IN_OFFICE_HOURS = "isodow(polled_at) <= 5 AND hour(polled_at) BETWEEN 7 AND 17"

DASHBOARD_HISTORY = """
    SELECT * REPLACE (nullif(status, '') AS status, nullif(premium_flag, '') AS premium_flag,
                      nullif(arrival_vintage, '') AS arrival_vintage)
    FROM snapshot_history WHERE status_group <> '' AND product_group <> '' AND channel <> ''
"""

MAIN_BUSINESS_HISTORY = f"""
    {DASHBOARD_HISTORY} AND product_group IN ('ELET', 'GEPJARMU', 'LAKAS')
    AND channel IN ('Halozat', 'Alkusz', 'Direkt')
"""

IS_LATEST_SNAPSHOT = "snapshot_at = (SELECT max(snapshot_at) FROM snapshot_history)"
IS_LAST_SNAPSHOT_OF_DAY = "snapshot_at IN (SELECT max(snapshot_at) FROM snapshot_history GROUP BY snapshot_at::DATE)"

VOLUME = "coalesce(sum(proposal_count), 0)::BIGINT"
BACKLOG = (
    "coalesce(sum(proposal_count) FILTER (status_group <> 'Feldolgozott'), 0)::BIGINT"
)
PROCESSED_VOLUME = f"({VOLUME} - {BACKLOG})"
BACKLOG_RATE = f"{BACKLOG} / nullif({VOLUME}, 0)"
