"""The cut-off calendar, modelled as step functions that map a date to a period.

Looking up a date's period in the calendar table would require a non-equi join.
A step function is a plain column expression, so it avoids the join, the shuffle and any skew.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit


@dataclass(frozen=True)
class DaySteps:
    """A step function that maps dates in ``(last_days[i - 1], last_days[i]]`` to ``values[i]``.

    Both tuples are sorted ascending. Earlier dates map to the first value, and dates after the last
    step map to null.
    """

    last_days: tuple[date, ...]
    values: tuple[date, ...]

    @classmethod
    def smallest_ahead(cls, cutoffs: Iterable[tuple[date, date | None]]) -> "DaySteps":
        """Build from (cut-off, value) pairs, mapping a date to the minimum value with a cut-off on or after it."""
        last_days, values = [], []
        non_null_pairs = [(day, value) for day, value in cutoffs if value is not None]
        for day, value in sorted(
            non_null_pairs, key=lambda pair: (pair[1], -pair[0].toordinal())
        ):
            if not last_days or day > last_days[-1]:
                last_days.append(day)
                values.append(value)
        return cls(tuple(last_days), tuple(values))

    def on(self, day: date) -> date | None:
        """Return the value for a single date."""
        step = bisect_left(self.last_days, day)
        return self.values[step] if step < len(self.values) else None

    def of(self, column: str) -> Column:
        """Map a timestamp column to the value for its date; the entire cut-off day is included."""
        return expr(self._search(column, 0, len(self.values)))

    def same_as(self, column: str, day: date) -> Column:
        """Test whether a timestamp maps to the same value as ``day``, as a range predicate for data skipping."""
        step = bisect_left(self.last_days, day)
        if step == len(self.values):
            return lit(False)
        bounds = [f"`{column}` <= {_end_of_day_sql(self.last_days[step])}"]
        if step:
            bounds.append(f"`{column}` > {_end_of_day_sql(self.last_days[step - 1])}")
        return expr(" AND ".join(bounds))

    def _search(self, column: str, low: int, high: int) -> str:
        """Build a SQL binary search over steps ``low`` to ``high``. A null input falls past the last step."""
        if low == high:
            return (
                f"DATE '{self.values[low]}'"
                if low < len(self.values)
                else "CAST(NULL AS DATE)"
            )
        mid = (low + high) // 2
        left_sql = self._search(column, low, mid)
        right_sql = self._search(column, mid + 1, high)
        return f"if(`{column}` <= {_end_of_day_sql(self.last_days[mid])}, {left_sql}, {right_sql})"


@dataclass(frozen=True)
class ClosingCalendar:
    """Period and cut-off lookups for any date. Cut-offs need not increase monotonically with their periods."""

    periods: tuple[date, ...]
    """All periods in the calendar, in ascending order."""

    arrival_period: DaySteps
    """The earliest period still open for arrivals on a given date."""

    closing_period: DaySteps
    """The earliest period still open for closings on a given date."""

    next_cutoff: DaySteps
    """The earliest dispatch cut-off on or after a given date."""

    current_period: DaySteps
    """The month of the next cut-off, regardless of the period in its calendar row."""

    @classmethod
    def from_table(cls, calendar_df: DataFrame) -> "ClosingCalendar":
        """Aggregate the calendar table in Spark and collect the result to the driver.

        The aggregate has at most three rows per calendar date, regardless of the table's size.
        """
        dates_df = calendar_df.unpivot(
            col("period").alias("of_period"), calendar_df.columns, "kind", "day"
        )
        summary_df = (
            dates_df.filter("day IS NOT NULL")
            .groupBy("kind", "day")
            .agg(F.min("of_period"))
        )
        by_kind = {"period": [], "arrival_cutoff": [], "dispatch_cutoff": []}
        for kind, day, period in summary_df.collect():
            by_kind[kind].append((day, period))
        cutoffs = [day for day, _ in by_kind["dispatch_cutoff"]]
        return cls(
            periods=tuple(sorted(day for day, _ in by_kind["period"])),
            arrival_period=DaySteps.smallest_ahead(by_kind["arrival_cutoff"]),
            closing_period=DaySteps.smallest_ahead(by_kind["dispatch_cutoff"]),
            next_cutoff=DaySteps.smallest_ahead((day, day) for day in cutoffs),
            current_period=DaySteps.smallest_ahead(
                (day, day.replace(day=1)) for day in cutoffs
            ),
        )

    def closing_deadline(self) -> DaySteps:
        """Map an arrival date to the last date on which a closing still counts toward its arrival period."""
        closing = self.closing_period
        deadlines = []
        for day, period in zip(
            self.arrival_period.last_days, self.arrival_period.values
        ):
            num_on_time_steps = bisect_right(closing.values, period)
            deadlines.append(
                (
                    day,
                    (
                        closing.last_days[num_on_time_steps - 1]
                        if num_on_time_steps
                        else None
                    ),
                )
            )
        return DaySteps.smallest_ahead(deadlines)


def _end_of_day_sql(day: date) -> str:
    return f"TIMESTAMP_NTZ '{datetime.combine(day, time.max)}'"
