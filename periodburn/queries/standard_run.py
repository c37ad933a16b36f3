"""Default parameters for the predefined queries: a Friday morning run, five days before a dispatch cut-off."""

from datetime import date, datetime

from periodburn.operators.dashboard import Selection

RUN_TIME = datetime(2018, 6, 15, 10, 30)
RUN_DAY = RUN_TIME.date()

# The last run of the closing period containing RUN_TIME, and the first run of the next period.
LAST_RUN_OF_PERIOD = datetime(2018, 6, 20, 17)
FIRST_RUN_OF_NEXT_PERIOD = datetime(2018, 6, 21, 7)

# The three largest products in the three largest channels.
MAIN_BUSINESS_SELECTION = Selection(
    products=("ELET", "GEPJARMU", "LAKAS"), channels=("Halozat", "Alkusz", "Direkt")
)


def get_year_start(run_time: datetime) -> date:
    """Return January 1 of the run's year, the start date of the detail report and the daily backlog backfill."""
    return date(run_time.year, 1, 1)
