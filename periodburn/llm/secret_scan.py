"""Find secrets by their known forms, and by how badly they compress.

A string that follows a word such as "token" or "bearer" is a candidate. Zstandard, primed with a dictionary
of identifier words, compresses the surrounding text with and without it. A name like ``DEFAULT_CLIENT_TOKEN``
adds few bytes, as its parts are in the dictionary or nearby; a random key adds as many as its shuffled
characters would. The scan needs no shuffle.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from periodburn.llm.frames import batch_udf, text_or_empty, with_struct_fields
from periodburn.llm.texts import replace_spans

# The known forms by kind: a pattern whose group is the secret, and the fewest characters it must have.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# What announces a credential: one of these words, or the user part of an address.
SENSITIVE_CONTEXT = (
    r"(?i:key|secret|token|passw|passphrase|pwd|credential|auth|bearer|signature|session|cookie)"
    r"|://[A-Za-z0-9_.-]+:"
)
# Words of which programmers commonly build names and placeholders.
IDENTIFIER_WORDS = tuple("""
    access account address admin application authentication authorization bucket buffer builder cache
    callback certificate change client config configuration connection context controller create credentials
    current database default delete development directory encoded encryption endpoint environment example
    expiration factory field file from generate handler header here identifier index insert instance internal
    length load local manager message method name number object options parameter password path placeholder
    private production property provider public read refresh replace request resource response result secret
    server service session settings signing source storage store string system test timeout token type update
    user username validate value variable version with your
    """.split())

_SECRET = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
        "match_start": pa.int64(),
    }
)
_SCAN_RESULT = pa.struct({"secrets": pa.list_(_SECRET), "redacted_text": pa.string()})


@dataclass(frozen=True)
class NoveltyRule:
    """When a string counts as an unknown kind of secret."""

    min_chars: int = 16
    max_gap: int = (
        40  # characters of the same line between the sensitive context and the string
    )
    surrounding_chars: int = 1024  # on either side, compressed along with it
    min_added_bytes: int = 14
    min_novelty: float = (
        0.9  # added bytes, as a share of those that its shuffled characters add
    )


def common_identifier_words(docs: DataFrame, top: int = 2000) -> list[str]:
    """The ``top`` words that occur in the most distinct snake-case and camel-case names of a corpus.

    Distinct names are counted, not uses, so a secret cannot get in by being leaked often.
    """
    text = text_or_empty()
    name = r"\b(?=[A-Za-z]*?(?:_|[a-z][A-Z]))[A-Za-z_]++\b"
    names = docs.filter(text.contains("_") | text.rlike("[A-Z](?<=[a-z].)")).select(
        explode(regexp_extract_all(text, lit(name), 0)).alias("name")
    )
    parts = regexp_extract_all("name", lit("[A-Z]?[a-z]{3,30}|[A-Z]{4,30}(?![a-z])"), 0)
    words = names.distinct().select(explode(array_distinct(parts)).alias("word"))
    counted = words.groupBy(lower("word").alias("word")).count().filter("count > 1")
    return [row.word for row in counted.orderBy(desc("count"), "word").take(top)]


def find_secrets(
    docs: DataFrame,
    identifier_words: Sequence[str] = IDENTIFIER_WORDS,
    rule: NoveltyRule = NoveltyRule(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add ``secrets`` and ``redacted_text``, in which they are masked.

    A secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points. They are ordered by start,
    then by kind as in ``KNOWN_FORMS``, and different kinds may overlap. A string that no known form covers
    and that passes the rule has the kind ``novel`` and its ``novelty``. ``match_start`` is where the whole
    match begins: at the keyword of an assignment, of which only the value is masked, and else at ``start``.

    Every row is judged by its whole text alone. A null or empty text has no secrets and stays as it is.
    """
    spellings = (str.upper, str.capitalize, str.lower)
    dictionary = "_".join(
        spell(word) for spell in spellings for word in identifier_words
    ).encode()
    any_sign = "|".join(
        [SENSITIVE_CONTEXT, *(pattern for pattern, _ in SECRET_PATTERNS.values())]
    )

    def on_batch(texts):
        meter = _NoveltyScorer(dictionary, rule)
        findings = [([], None)] * len(texts)
        encoded = texts.cast(pa.large_binary())
        for row in pc.indices_nonzero(
            pc.match_substring_regex(encoded, any_sign)
        ).to_pylist():
            text = encoded[row].as_py().decode(errors="replace")
            known = list(_find_known_secrets(text))
            secrets = sorted(
                [*known, *meter.novel_secrets(text, known)],
                key=lambda secret: secret[1],
            )
            if secrets:
                findings[row] = secrets, replace_spans(
                    text, [(start, end, mask) for _, start, end, *_ in secrets]
                )
        return pa.array(findings, _SCAN_RESULT)

    found = with_struct_fields(docs, batch_udf(on_batch, _SCAN_RESULT)(text_or_empty()))
    return found.withColumn("redacted_text", coalesce("redacted_text", "text"))


def _find_known_secrets(text: str) -> Iterator[tuple]:
    for kind, (pattern, min_chars) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_chars:
                yield kind, *match.span(1), None, match.start()


class _NoveltyScorer:
    def __init__(self, dictionary: bytes, rule: NoveltyRule):
        primer = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            level=15, dict_data=primer, write_content_size=False
        )
        self._candidate = re.compile(
            rf"[A-Za-z0-9+/_~-][A-Za-z0-9+/_.~-]{{{rule.min_chars - 1},}}(?<!\.)=*"
        )
        self._rule = rule

    def novel_secrets(self, text: str, known: list[tuple]) -> Iterator[tuple]:
        rule = self._rule
        covered = bytearray(len(text))
        for _, start, end, *_ in known:
            covered[start:end] = b"\1" * (end - start)
        for match in self._candidate.finditer(text):
            start, end = match.span()
            lead_in = text[max(0, start - rule.max_gap) : start].rpartition("\n")[2]
            if all(covered[start:end]) or not re.search(
                SENSITIVE_CONTEXT, lead_in, re.ASCII
            ):
                continue
            # Copies of the candidate are left out, or a key that is pasted twice would hide itself.
            around = text[
                max(0, start - rule.surrounding_chars) : end + rule.surrounding_chars
            ]
            added, novelty = self._measure(
                match[0].encode(), around.replace(match[0], "").encode()
            )
            if added >= rule.min_added_bytes and novelty >= rule.min_novelty:
                yield "novel", start, end, novelty, start

    def _measure(self, candidate: bytes, surroundings: bytes) -> tuple[int, float]:
        shuffled = bytes(random.Random(0).sample(candidate, len(candidate)))
        alone, with_it, with_noise = (
            len(self._compressor.compress(surroundings + tail))
            for tail in (b"", candidate, shuffled)
        )
        return with_it - alone, min(1.0, (with_it - alone) / max(1, with_noise - alone))
