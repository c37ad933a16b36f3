"""Business constants for the commission closing.

Data values are the insurer's own Hungarian labels in ASCII-folded form.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class ChannelRule:
    """Maps sales-unit codes to a sales channel by prefix or exact match."""

    channel: str
    prefixes: tuple[str, ...] = ()
    codes: tuple[str, ...] = ()


# The product group covered by the life ledger, and the status group of processed proposals.
LIFE_PRODUCT = "ELET"
PROCESSED_STATUS_GROUP = "Feldolgozott"

# Sales channel mapping. The first matching rule applies, and matching is case-sensitive.
CHANNEL_RULES = (
    ChannelRule("Halozat", prefixes=("U", "O")),
    ChannelRule("Alfa", codes=("DUF",)),
    ChannelRule("Alkusz", prefixes=("B", "I", "S")),
    ChannelRule("Alternativ", codes=("PRF", "WF")),
    ChannelRule("Premium", codes=("PSF",)),
)
DEFAULT_CHANNEL = "Direkt"

# (premium booked, no premium booked) values: flags for snapshots, labels for the detail report.
PREMIUM_FLAGS = ("I", "N")
PREMIUM_LABELS = ("Van konyvelt dij", "Nincs konyvelt dij")

# Labels for proposals that arrived in an earlier period and in the current closing period.
EARLIER_VINTAGE = "Korabbi"
CURRENT_VINTAGE = "Aktualis"

# Conditions a life allocation must meet to count as premium: rule name -> (column, required value).
ALLOCATION_RULES = {
    "entity": ("entity_type", "Premium"),
    "status": ("allocation_status", "normal"),
    "country": ("country", "HU"),
    "currency": ("currency", "HUF"),
}
PREMIUM_PAYMENT_TYPES = ("propprem", "reguprem")

# Hungarian accented vowels and their ASCII equivalents.
ACCENTED_LETTERS = "áéíóöőúüűÁÉÍÓÖŐÚÜŰ"
UNACCENTED_LETTERS = "aeiooouuuAEIOOOUUU"

# Each job's lookback window for arrivals, in months before the current period.
STATUS_LOOKBACK_MONTHS = 4
PREMIUM_LOOKBACK_MONTHS = 9

# Office hours: Monday to Friday, from 07:00 (inclusive) to 18:00 (exclusive).
WORKING_DAYS_PER_WEEK = 5
OPENING_HOUR = 7
CLOSING_HOUR = 18
