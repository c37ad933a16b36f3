"""Column expressions that normalize and classify text labels."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    isnotnull,
    length,
    octet_length,
    regexp_replace,
    translate,
    when,
)

from periodburn import rules


def fold_ascii(column: str) -> Column:
    """Strip Hungarian accents and replace all other non-ASCII code points with ``?``."""
    unaccented = translate(column, rules.ACCENTED_LETTERS, rules.UNACCENTED_LETTERS)
    is_ascii = octet_length(unaccented) == length(unaccented)
    return when(is_ascii, unaccented).otherwise(
        regexp_replace(unaccented, r"[^\x00-\x7F]", "?")
    )


def matches_normalized_label(column: str, label: str) -> Column:
    """Return whether the text equals ``label`` after ASCII folding, or null for null input.

    A regex over the label's accented variants is several times cheaper than folding every row.
    """
    variants = {letter: re.escape(letter) for letter in label}
    for accented, unaccented in zip(rules.ACCENTED_LETTERS, rules.UNACCENTED_LETTERS):
        if unaccented in variants:
            variants[unaccented] += accented
    pattern = "".join(f"[{variants[letter]}]" for letter in label)
    return col(column).rlike(rf"\A{pattern}\z")


def is_life(column: str = "product_group") -> Column:
    """Return whether the product is life insurance, or null if the product is null."""
    return matches_normalized_label(column, rules.LIFE_PRODUCT)


def is_processed(column: str = "status_group") -> Column:
    """Return whether the status group is the processed group, or null if the status group is null."""
    return matches_normalized_label(column, rules.PROCESSED_STATUS_GROUP)


def sales_channel(
    column: str = "channel_code",
    channel_rules: Sequence[rules.ChannelRule] = rules.CHANNEL_RULES,
) -> Column:
    """Map a sales-unit code to its channel; unknown and null codes default to direct sales."""
    code = col(column)
    channel = when(code.isNull(), rules.DEFAULT_CHANNEL)
    for rule in channel_rules:
        for prefix in rule.prefixes:
            channel = channel.when(code.startswith(prefix), rule.channel)
        if rule.codes:
            channel = channel.when(code.isin(*rule.codes), rule.channel)
    return channel.otherwise(rules.DEFAULT_CHANNEL)


def booked_label(labels: tuple[str, str]) -> Column:
    """Return the first label if ``first_booked_at`` is not null, otherwise the second."""
    booked, unbooked = labels
    return when(isnotnull("first_booked_at"), booked).otherwise(unbooked)
