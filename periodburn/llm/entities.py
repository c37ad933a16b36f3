"""Detect mentions of personally identifiable information (PII) in a single text."""

import ipaddress
import re
from collections.abc import Container, Iterator
from typing import NamedTuple

import regex

# Honorifics, grouped by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Madame Mme Frau Señora Sra Госпожа Κυρία".split(),
    "male": "Mr Monsieur Herr Señor Sr Господин Κύριος".split(),
    None: "Dr Prof".split(),
}
_TITLE_GENDERS = {
    title: gender for gender, titles in TITLES.items() for title in titles
}

# Maps each identifier kind to (cheap prefilter regex, full pattern), most specific kind first. The first
# capture group is the span to replace, which excludes country codes and top-level domains.
_IDENTIFIER_PATTERNS = {
    "email": (
        "@",
        r"(?<![\w%+-])(\w[\w.%+-]{0,63}@[\w-]{1,63}(?:\.[\w-]{1,63}){0,8})\.[^\W\d_]{2,}",
    ),
    "iban": (
        r"[A-Z]{2}[0-9]",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
    ),
    "ipv6": (
        r":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4})(?![\w:]|\.\d)",
    ),
    "ipv4": (r"\.\d+\.", r"(?<!\w)(?<!\d\.)((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\w|\.\d)"),
    "card": (
        r"\d{4}",
        r"(?<![\w+])(?<!\d\.)(\d{13,19}|\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5}))(?!\w|\.\d)",
    ),
    "ssn": (r"-\d\d-", r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?!\w|-\d)"),
    "phone": (
        r"\d\d",
        r"(?<![\w+])(?:\+(?:[17]|\d\d)[ .-]?|(?=\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}))"
        r"(\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}|\(?\d(?:[ .()-]{0,2}\d){6,11})(?!\w|[.:-]\d)",
    ),
}
_DIGIT_OR_AT_SIGN = re.compile(r"[\d@]")
_CAPITALISED_WORD = regex.compile(
    r"\p{Lu}(?<!\w.)(?:'\p{Lu})?\p{Ll}[\p{L}\p{M}]{0,40}+(?!\w)"
)


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    gender: str | None = None


def find_mentions(text: str, given_names: Container[str]) -> list[Mention]:
    """Return non-overlapping mentions sorted by position. Identifiers take precedence over names."""
    covered, mentions = bytearray(len(text)), []
    for mention in [*_find_identifiers(text), *_find_names(text, given_names)]:
        if not any(covered[mention.start : mention.end]):
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a card number with a valid check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_identifiers(text: str) -> Iterator[Mention]:
    """Yield identifiers left to right, so the end of one number is never matched as the start of another."""
    if not _DIGIT_OR_AT_SIGN.search(text):
        return
    kinds = [
        kind
        for kind, (prefilter, _) in _IDENTIFIER_PATTERNS.items()
        if re.search(prefilter, text)
    ]
    candidates = [_find_next_identifier(text, kind, 0) for kind in kinds]
    while candidates := [mention for mention in candidates if mention]:
        first = min(candidates, key=lambda mention: mention.start)
        yield first
        candidates = [
            (
                mention
                if mention.start >= first.end
                else _find_next_identifier(text, mention.kind, first.end)
            )
            for mention in candidates
        ]


def _find_next_identifier(text: str, kind: str, position: int) -> Mention | None:
    for match in re.compile(_IDENTIFIER_PATTERNS[kind][1]).finditer(text, position):
        value = match[1]
        # The IBAN pattern can also match the words that follow, so trim trailing groups until it validates.
        while (
            kind == "iban"
            and value.count(" ") > 3
            and not _is_valid_identifier(kind, value)
        ):
            value = value.rpartition(" ")[0]
        if _is_valid_identifier(kind, value):
            return Mention(match.start(1), match.start(1) + len(value), kind)
    return None


def _is_valid_identifier(kind: str, value: str) -> bool:
    compact = "".join(filter(str.isalnum, value))
    if kind == "card":
        # Accept any 16-digit number: a mistyped one fails the Luhn check but still leaks card details.
        return len(compact) == 16 or (
            compact[0] in "3456" and luhn_remainder(compact) == 0
        )
    if kind == "iban":
        return iban_remainder(compact) == 1
    if kind == "ipv4":
        return all(int(octet) < 256 for octet in value.split("."))
    if kind == "ipv6":
        try:
            ipaddress.ip_address(value)
        except ValueError:
            return False
    return True


def _find_names(text: str, given_names: Container[str]) -> Iterator[Mention]:
    """Find names that start with a title or known given name, and yield every occurrence of their parts."""
    if not any(
        word in _TITLE_GENDERS or word.lower() in given_names
        for word in _CAPITALISED_WORD.findall(text)
    ):
        return
    words = list(_CAPITALISED_WORD.finditer(text))
    labels = {}
    for i, first_word in enumerate(words):
        has_title = first_word[0] in _TITLE_GENDERS
        if not has_title and first_word[0].lower() not in given_names:
            continue
        parts = [] if has_title else [first_word[0]]
        for previous, word in zip(words[i : i + 3], words[i + 1 : i + 4]):
            separators = (" ", ". ") if previous[0] in _TITLE_GENDERS else (" ", "-")
            if text[previous.end() : word.start()] not in separators or word[0] in (
                *parts,
                *_TITLE_GENDERS,
            ):
                break
            parts.append(word[0])
        if len(parts) > 1:
            labels.setdefault(
                parts[0], ("given_name", _TITLE_GENDERS.get(first_word[0]))
            )
        if len(parts) > 1 or has_title:
            for part in parts:
                is_given_name = part.lower() in given_names and part != parts[-1]
                labels.setdefault(
                    part, ("given_name" if is_given_name else "surname", None)
                )
    yield from (
        Mention(*word.span(), *labels[word[0]]) for word in words if word[0] in labels
    )
