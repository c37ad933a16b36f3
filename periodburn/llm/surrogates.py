"""Pseudonymize personal data with keyed surrogates of the same type, gender, script and format.

A secret key defines a cyclic permutation of all values of a format, and each value maps to its successor in
that cycle. The mapping is deterministic and one-to-one across the corpus, and needs no lookup table or
shuffle. Collisions are resolved per document: if a surrogate is already assigned or appears as a real value,
the next unused value in the cycle is chosen for that document only.
"""

import hashlib
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, islice
from math import prod
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from periodburn.llm.entities import (
    Mention,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from periodburn.llm.frames import (
    text_udf,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from periodburn.llm.texts import replace_spans

# Common given names by gender, in the Latin, Cyrillic and Greek scripts.
GIVEN_NAMES = {
    "female": """
        Alice Amanda Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel
        Jane Jennifer Jessica Julia Karen Laura Linda Lucia Maria Mary Monika Olivia Patricia Sarah Sophie
        Susan Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Αθηνά Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία
        """.split(),
    "male": """
        Ahmed Andrew Antonio Carlos Charles Daniel David Edward George Hans Henry Jacques James Javier John
        Joseph Juan Klaus Louis Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Steven Thomas
        William Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
        Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος
        """.split(),
}
# Surname suffixes that indicate gender, longest first. Surrogates preserve them.
GENDERED_ENDINGS = (
    "dóttir ская ский ова ева ина ová ska ski son ов ев ин ος ου ης".split()
)
# Letters are substituted within their class (vowels or consonants) so that names stay pronounceable.
LETTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûüőű",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_FEISTEL_ROUNDS = 8
_MAX_ATTEMPTS_PER_FORMAT = 100
_ENTITIES = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def replace_personal_data(
    docs: DataFrame, key: bytes, given_names: Mapping[str, Sequence[str]] = GIVEN_NAMES
) -> DataFrame:
    """Pseudonymize ``text`` and add ``entities`` with the ``kind``, ``start`` and ``end`` of each surrogate.

    Detects email and IP addresses, phone, card, bank account and social security numbers, and names that
    begin with a title or one of ``given_names``. Later partial mentions of a name are replaced consistently.
    Identifiers are matched regardless of case or grouping, and valid check digits stay valid. Anyone with
    the key can reverse the replacement.

    Each row is processed independently, using its full text. Null or empty text is left unchanged and has
    no entities.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    new_text_col = unique_column_name(docs, "changed")
    rewrite_udf = text_udf(
        _SurrogateRewriter(key, given_names),
        pa.struct({new_text_col: pa.string(), "entities": _ENTITIES}),
    )
    rewritten_df = with_struct_fields(docs, rewrite_udf(text_or_empty()))
    return rewritten_df.withColumn("text", coalesce(new_text_col, "text")).drop(
        new_text_col
    )


class _SurrogateRewriter:
    def __init__(self, key: bytes, given_names: Mapping[str, Sequence[str]]):
        self._key = hashlib.sha256(key).digest()
        self._genders = {
            name.lower(): gender
            for gender, names in given_names.items()
            for name in names
        }
        self._pools = {}
        for name, gender in sorted(self._genders.items()):
            self._pools.setdefault((gender, _unicode_script(name[0])), []).append(name)

    def __call__(self, text: str) -> tuple[str | None, list]:
        """Return the rewritten text (None if it has no personal data) and the surrogate spans."""
        mentions = find_mentions(text, self._genders)
        values = [_canonicalize(text[m.start : m.end], m.kind) for m in mentions]
        surrogates, used_values = {}, set(values)
        replacements, entities, offset = [], [], 0
        for mention, value in zip(mentions, values):
            if value not in surrogates:
                surrogates[value] = next(
                    c for c in self._candidates(value, mention) if c not in used_values
                )
                used_values.add(surrogates[value])
            start, end, kind, _ = mention
            formatted = _apply_original_format(text[start:end], surrogates[value])
            replacements.append((start, end, formatted))
            entities.append((kind, start + offset, start + offset + len(formatted)))
            offset += len(formatted) - (end - start)
        return replace_spans(text, replacements) if replacements else None, entities

    def _candidates(self, value: str, mention: Mention) -> Iterator[str]:
        """Yield surrogates in order of preference, using longer ones only if a document nearly exhausts a format."""
        kind = mention.kind
        if kind == "given_name":
            pool = self._pools.get(
                (self._genders.get(value, mention.gender), _unicode_script(value[0]))
            )
            if pool:
                name_hash = int.from_bytes(
                    hashlib.shake_256(self._key + value.encode()).digest(8)
                )
                yield from self._successors(
                    [value if value in pool else pool[name_hash % len(pool)]], [pool]
                )
        yield from islice(self._same_format(value, kind), _MAX_ATTEMPTS_PER_FORMAT)
        pad_char = value[-1] if len(_substitution_alphabet(value[-1])) > 1 else "a"
        for pad_length in count(1):
            yield from islice(
                self._scrambled(value + pad_char * pad_length), _MAX_ATTEMPTS_PER_FORMAT
            )

    def _same_format(self, value: str, kind: str) -> Iterator[str]:
        if kind == "card":
            for middle in self._scrambled(value[1:-1]):
                numbers = (value[0] + middle + check_digit for check_digit in digits)
                yield next(
                    number
                    for number in numbers
                    if luhn_remainder(number) == luhn_remainder(value)
                )
        elif kind == "iban":
            for account in self._scrambled(value[4:]):
                yield f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        elif kind == "ipv4":
            octets = value.split(".")
            alphabets = [
                [f".{n:0{len(octet)}}" for n in _OCTETS[len(str(int(octet)))]]
                for octet in octets
            ]
            yield from (
                address[1:]
                for address in self._successors(
                    [f".{octet}" for octet in octets], alphabets
                )
            )
        elif kind == "ipv6":
            hex_letters = ascii_lowercase[:6]
            yield from self._successors(
                value,
                [
                    hex_letters if c.isalpha() else _substitution_alphabet(c)
                    for c in value
                ],
            )
        elif kind == "surname":
            suffix = next(
                (ending for ending in GENDERED_ENDINGS if value[3:].endswith(ending)),
                "",
            )
            yield from (
                stem + suffix for stem in self._scrambled(value.removesuffix(suffix))
            )
        else:
            yield from self._scrambled(value)

    def _scrambled(self, value: str) -> Iterator[str]:
        return self._successors(value, [_substitution_alphabet(char) for char in value])

    def _successors(
        self, symbols: Sequence[str], alphabets: list[Sequence[str]]
    ) -> Iterator[str]:
        """Yield all combinations of one symbol per alphabet except ``symbols``, in keyed cycle order."""
        domain_size, rank = prod(map(len, alphabets)), 0
        for symbol, alphabet in zip(symbols, alphabets):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        key = hashlib.sha256(self._key + repr(alphabets).encode()).digest()
        position = _permute(rank, domain_size, key, range(_FEISTEL_ROUNDS))
        for step in range(1, domain_size):
            rank = _permute(
                (position + step) % domain_size,
                domain_size,
                key,
                range(_FEISTEL_ROUNDS)[::-1],
            )
            decoded = []
            for alphabet in reversed(alphabets):
                rank, index = divmod(rank, len(alphabet))
                decoded.append(alphabet[index])
            yield "".join(reversed(decoded))


def _permute(value: int, domain_size: int, key: bytes, rounds: range) -> int:
    """Permute ``range(domain_size)`` with a keyed, cycle-walking Feistel network. Reverse ``rounds`` to invert."""
    half_bits = (domain_size.bit_length() + 1) // 2
    while True:
        left, right = divmod(value, 1 << half_bits)
        for round_index in rounds:
            round_hash = hashlib.shake_256(
                key + b"%d:%x" % (round_index, right)
            ).digest(half_bits // 8 + 1)
            left, right = right, left ^ int.from_bytes(round_hash) % (1 << half_bits)
        value = right << half_bits | left
        if value < domain_size:
            return value


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _substitution_alphabet(char: str) -> str:
    """Return the substitutes for ``char``: its class, or else nearby letters of the same category and script."""
    for known_chars in (digits, *LETTER_CLASSES):
        if char in known_chars:
            return known_chars
    if not char.isalpha():
        return char
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    char_type, known_chars = (
        unicodedata.category(char),
        _unicode_script(char),
    ), "".join(LETTER_CLASSES)
    return "".join(
        c
        for c in block
        if (unicodedata.category(c), _unicode_script(c)) == char_type
        and c not in known_chars
    )


def _canonicalize(raw_value: str, kind: str) -> str:
    """Lowercase, convert digits to ASCII, and strip punctuation except in email and IP addresses."""
    normalized = "".join(
        str(int(char)) if char.isdecimal() else char.lower()[0] for char in raw_value
    )
    return (
        normalized
        if kind in ("email", "ipv4", "ipv6")
        else "".join(filter(str.isalnum, normalized))
    )


def _apply_original_format(original: str, surrogate: str) -> str:
    """Apply the original's punctuation, capitalization and digit script to the surrogate."""
    chars = filter(str.isalnum, surrogate)
    formatted = []
    for original_char in original:
        char = next(chars, "") if original_char.isalnum() else original_char
        if original_char.isdecimal() and char.isdecimal():
            char = chr(ord(original_char) - int(original_char) + int(char))
        formatted.append(
            char.upper() if original_char.isupper() and len(char.upper()) == 1 else char
        )
    return "".join([*formatted, *chars])
