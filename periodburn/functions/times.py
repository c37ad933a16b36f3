"""Helpers for timezone-naive (wall-clock) timestamps and office hours.

Values are never converted to timezone-aware timestamps, so they are unaffected by the session
time zone and by daylight saving transitions.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, make_dt_interval, to_date, weekday, when

from periodburn.rules import CLOSING_HOUR, OPENING_HOUR, WORKING_DAYS_PER_WEEK

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
OFFICE_HOURS_PER_DAY = CLOSING_HOUR - OPENING_HOUR

_FIRST_MONDAY = "DATE '0001-01-01'"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)?\z"


def wall_clock(moment: date | None) -> Column:
    """Return a ``timestamp_ntz`` literal; a plain date is interpreted as midnight."""
    if moment is None:
        return expr("CAST(NULL AS TIMESTAMP_NTZ)")
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def date_literal(day: date | None) -> Column:
    """Return a ``date`` literal, or a typed null if ``day`` is None."""
    return expr("CAST(NULL AS DATE)" if day is None else f"DATE '{day.isoformat()}'")


def parse_wall_clock(column: str) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss[.ffffff]]``; other formats and invalid timestamps return null."""
    text = col(column)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def hour_start(column: str) -> Column:
    """Truncate a timestamp column to the hour."""
    midnight = to_date(column).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=F.hour(column))


def truncate_to_hour(moment: datetime) -> datetime:
    """Truncate a run time to the hour, which is used as its snapshot timestamp."""
    return moment.replace(minute=0, second=0, microsecond=0)


def month_start_before(day: date, months: int) -> date:
    """Return the first day of the month ``months`` months before ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def is_office_time(moment: datetime) -> bool:
    """Return whether a run time falls within office hours. Holidays count as working days."""
    return (
        moment.weekday() < WORKING_DAYS_PER_WEEK
        and OPENING_HOUR <= moment.hour < CLOSING_HOUR
    )


def in_office_hours(column: str) -> Column:
    """Return whether a timestamp column falls within office hours. Holidays count as working days."""
    is_working_day = weekday(column) < WORKING_DAYS_PER_WEEK
    return is_working_day & F.hour(column).between(OPENING_HOUR, CLOSING_HOUR - 1)


def office_hour_number(column: str) -> Column:
    """Return the number of complete office hours between 0001-01-01 and the timestamp.

    Consecutive office hours get consecutive numbers, even across nights and weekends.
    """
    weeks = f"datediff(`{column}`, {_FIRST_MONDAY}) div 7"
    working_days = f"({weeks}) * {WORKING_DAYS_PER_WEEK} + least(weekday(`{column}`), {WORKING_DAYS_PER_WEEK})"
    hour = f"hour(CAST(`{column}` AS TIMESTAMP_NTZ))"
    hours_today = f"least(greatest({hour} - {OPENING_HOUR}, 0), {OFFICE_HOURS_PER_DAY})"
    return expr(
        f"({working_days}) * {OFFICE_HOURS_PER_DAY} + if(weekday(`{column}`) < {WORKING_DAYS_PER_WEEK}, {hours_today}, 0)"
    )


def office_hour_start(column: str) -> Column:
    """Return the start timestamp of a numbered office hour; the inverse of ``office_hour_number``."""
    working_days = f"(`{column}` div {OFFICE_HOURS_PER_DAY})"
    days = f"int({working_days} div {WORKING_DAYS_PER_WEEK} * 7 + {working_days} % {WORKING_DAYS_PER_WEEK})"
    hour = f"int({OPENING_HOUR} + `{column}` % {OFFICE_HOURS_PER_DAY})"
    return expr(
        f"CAST({_FIRST_MONDAY} AS TIMESTAMP_NTZ) + make_dt_interval({days}, {hour})"
    )
