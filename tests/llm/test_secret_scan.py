"""Test detection of known secret patterns and novel secrets. All credentials here are synthetic."""

import re
from hashlib import sha256
from random import Random
from string import ascii_letters, digits

from periodburn.llm import queries
from periodburn.llm.secret_scan import (
    IDENTIFIER_WORDS,
    common_identifier_words,
    find_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_by_doc_id

RANDOM_KEY = "q7Zk2VxP9mLw4RtY8bNc3HsJ"
CODE_TEMPLATE = """
def connect(settings):
    client = Client(settings.endpoint)
    client.authorize({})
    return client
"""


def find_known_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def count_novel_secrets(spark, texts, *args):
    secrets_per_doc = collect_by_doc_id(
        find_secrets(documents(spark, texts), *args), "secrets"
    )
    return [
        sum(secret.kind == "novel" for secret in secrets) for secrets in secrets_per_doc
    ]


def test_report_matches_reference_regexes_for_known_patterns(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "Token",
        "api_KEY",
        "ſecret",
        "to\N{KELVIN SIGN}en",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
    ]
    fragments += ["AKIA", "abc", "TESTTEST0000", "0123456789ab", "passwd='"]
    texts = [
        "".join(rng.choices(fragments, k=30)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    columns = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    report_rows = collect_by_doc_id(queries.secret_spans(spark, tmp_path), *columns)
    for text, (*counts, digest, spans) in zip(texts, report_rows, strict=True):
        expected_spans = [
            ":".join(map(str, span)) for span in find_known_spans(text or "")
        ]
        assert counts == [
            sum(kind in span for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("novel")
        ] == expected_spans


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    expected = {
        "🙂 Password: 'made-up'": "assign:2:20",
        f'token = "{"ab12" * 6}"': "assign:0:33,hex:9:33",
        f"AKIA{'TEST' * 4}TOKEN=made-up": "access:0:25,assign:20:33",
        f"bearer {RANDOM_KEY} secret=made-up": "novel:7:31,assign:32:46",
        "password = short": "",
    }
    documents(spark, list(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    report_rows = collect_by_doc_id(
        queries.secret_spans(spark, tmp_path), "spans", "base_sha256"
    )
    for spans, row in zip(expected.values(), report_rows, strict=True):
        known_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("novel")
        )
        assert row == (spans, sha256(known_spans.encode()).hexdigest())


def test_flags_random_keys_but_not_identifiers(spark):
    rng = Random(2)
    alphabets = [
        ascii_letters + digits,
        ascii_letters + digits + "+/",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 90)))
        for _ in range(300)
    ]
    case_styles = [
        "_".join,
        lambda parts: "_".join(parts).upper(),
        lambda parts: "".join(map(str.title, parts)),
    ]
    identifiers = [
        rng.choice(case_styles)(rng.sample(IDENTIFIER_WORDS, rng.randint(3, 5)))
        for _ in range(300)
    ]
    assert sum(
        count_novel_secrets(spark, [CODE_TEMPLATE.format(repr(key)) for key in keys])
    ) >= 0.97 * len(keys)
    assert sum(
        count_novel_secrets(spark, [CODE_TEMPLATE.format(name) for name in identifiers])
    ) <= 0.03 * len(identifiers)


def test_novel_secret_requires_incompressible_string_in_sensitive_context(spark):
    expected = {
        f"Authorization: Bearer {RANDOM_KEY}": 1,
        f"db://admin:{RANDOM_KEY}@host": 1,
        f"key {RANDOM_KEY}\nkey {RANDOM_KEY}": 2,
        f"picture {RANDOM_KEY}": 0,
        f"the key\n{RANDOM_KEY}": 0,
        f"token = {RANDOM_KEY}": 0,
        "Bearer " + "x" * 40: 0,
        "zugspitze_gletscher_bahn = 1\nkey(zugspitze_gletscher_hoehe)": 0,
    }
    assert count_novel_secrets(spark, list(expected)) == list(expected.values())


def test_learned_dictionary_includes_identifier_words_but_not_repeated_secrets(spark):
    corpus = [
        "kundenNummer rechnungs_nummer",
        "KUNDEN_ADRESSE rechnungsAdresse",
        *["zqxjkv_wpfgh"] * 50,
    ]
    learned_words = common_identifier_words(documents(spark, corpus))
    assert learned_words == ["adresse", "kunden", "nummer", "rechnungs"]
    assert count_novel_secrets(spark, ["sort_key(kunden_rechnungs_adresse)"]) == [1]
    assert count_novel_secrets(
        spark, ["sort_key(kunden_rechnungs_adresse)"], learned_words
    ) == [0]


def test_overlapping_secrets_are_redacted_once(spark):
    docs_df = documents(
        spark, [f"é token='{'ab12' * 8}x', bearer {RANDOM_KEY}.", "clean", None]
    )
    redacted_texts = collect_by_doc_id(find_secrets(docs_df), "redacted_text")
    assert redacted_texts == ["é token='[SECRET]', bearer [SECRET].", "clean", None]
