"""Test PII pseudonymization with surrogate values. All names, addresses, numbers and keys here are synthetic."""

import ipaddress
import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from periodburn.llm import queries, surrogates
from periodburn.llm.entities import iban_remainder, luhn_remainder
from periodburn.llm.surrogates import GIVEN_NAMES, replace_personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_by_doc_id

KEY = b"test key"
IDENTIFIERS = {
    "Jo.Roe+7@mail3.example.com": "email",
    "иван@пример.рф": "email",
    "+1 (425) 555-0184": "phone",
    "425.555.0199": "phone",
    "+36 30 555 0123": "phone",
    "192.0.2.17": "ipv4",
    "2001:db8:0:1::8a2e": "ipv6",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "٤١١١٢٢٢٢٣٣٣٣٤٤٤٤": "card",
    "000-12-3456": "ssn",
    "GB82 WEST 1234 5698 7654 32": "iban",
}


def pseudonymize_texts(spark, texts, key=KEY):
    return collect_by_doc_id(
        replace_personal_data(documents(spark, texts), key), "text"
    )


def get_char_classes(text):
    return [
        (unicodedata.category(char), unicodedata.name(char).split()[0]) for char in text
    ]


def test_surrogates_preserve_entity_type_script_and_format(spark):
    docs_df = documents(spark, [f"🙂 see {value}." for value in IDENTIFIERS])
    results = collect_by_doc_id(replace_personal_data(docs_df, KEY), "text", "entities")
    for (value, kind), (text, entities) in zip(IDENTIFIERS.items(), results):
        surrogate = text[6:-1]
        assert [entity.kind for entity in entities] == [kind]
        assert (
            text == f"🙂 see {surrogate}."
            and surrogate != value
            and get_char_classes(surrogate) == get_char_classes(value)
        )
        if kind == "card":
            assert luhn_remainder(surrogate.replace(" ", "")) == luhn_remainder(
                value.replace(" ", "")
            )
        elif kind == "iban":
            assert iban_remainder(surrogate.replace(" ", "")) == 1
        elif kind.startswith("ip"):
            ipaddress.ip_address(surrogate)


def test_adjacent_identifiers_are_all_replaced(spark):
    pairs = [(left, right) for left in IDENTIFIERS for right in IDENTIFIERS]
    surrogate_by_value = dict(
        zip(IDENTIFIERS, pseudonymize_texts(spark, list(IDENTIFIERS)))
    )
    actual = pseudonymize_texts(spark, [" ".join(pair) for pair in pairs])
    assert actual == [
        f"{surrogate_by_value[left]} {surrogate_by_value[right]}"
        for left, right in pairs
    ]


def test_name_surrogates_preserve_gender_and_script_and_are_consistent_across_mentions(
    spark,
):
    english, russian = pseudonymize_texts(
        spark,
        [
            "Mary Roe met John Roe and Mrs. Zelda Poe. Ms Roe left; Mary stayed.",
            "Анна Петрова, Иван Петров",
        ],
    )
    pattern = (
        r"(\w+) (\w+) met (\w+) \2 and Mrs\. (\w+) (\w+)\. Ms \2 left; \1 stayed\."
    )
    mary, roe, john, zelda, poe = re.fullmatch(pattern, english).groups()
    assert (
        {mary, zelda} <= set(GIVEN_NAMES["female"])
        and john in GIVEN_NAMES["male"]
        and english.isascii()
    )
    assert (
        len({mary, roe, john, zelda, poe, "Mary", "Roe", "John", "Zelda", "Poe"}) == 10
    )
    anna, stem, ivan = re.fullmatch(
        r"([А-я]+) ([А-я]+)ова, ([А-я]+) \2ов", russian
    ).groups()
    assert (
        anna in GIVEN_NAMES["female"] and ivan in GIVEN_NAMES["male"] and stem != "Петр"
    )


def test_surrogates_are_consistent_across_documents_and_formats_but_depend_on_key(
    spark,
):
    texts = ["+1 (425) 555-0184 jo@example.com", "425-555-0184 JO@EXAMPLE.COM"]
    first, second = (
        re.sub(r"\W", "", text).lower() for text in pseudonymize_texts(spark, texts)
    )
    assert first == "1" + second
    assert pseudonymize_texts(spark, texts, b"another key") != pseudonymize_texts(
        spark, texts
    )


def test_all_values_of_a_format_stay_distinct_across_documents(spark):
    addresses = [".".join(f"{i:04}") for i in range(10_000)]
    replaced = pseudonymize_texts(spark, addresses)
    assert sorted(replaced) == addresses and not any(
        map(str.__eq__, replaced, addresses)
    )


def test_avoids_collisions_when_document_exhausts_surrogate_pool(spark):
    names = [name for name in GIVEN_NAMES["male"] if name.isascii()]
    emails = [f"{user}@{domain}.org" for user in "aeiou" for domain in "aeiou"]
    replaced_names, replaced_emails = pseudonymize_texts(
        spark, [", ".join(f"{name} Roe" for name in names), " ".join(emails)]
    )
    assert len(
        {full_name.split()[0] for full_name in replaced_names.split(", ")} - set(names)
    ) == len(names)
    assert len(set(replaced_emails.split()) - set(emails)) == len(emails)


def test_replaces_zero_padded_ips_and_values_without_substitutable_characters(spark):
    padded_ip, email = pseudonymize_texts(spark, ["192.000.002.017", "_@_.org"])
    assert (
        re.fullmatch(r"\d{3}\.00\d\.00\d\.0\d\d", padded_ip)
        and padded_ip != "192.000.002.017"
    )
    assert re.fullmatch(r"_@_[a-z]\.org", email)


def test_texts_without_pii_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "On 2018-06-15 at 10:30:15, version 1.2.3.4.5 of the General Public License cost 1 234 567.",
        "Pi is 3.1415926535897932, 999.1.1.1 is no address, and Mary alone is no full name.",
    ]
    assert pseudonymize_texts(spark, texts) == texts


@given(
    st.lists(
        st.text(max_size=5)
        | st.sampled_from([*IDENTIFIERS, "@a.bc", " ", "Mr. ", "Anna A", "+1"])
    )
)
@settings(deadline=None, max_examples=300)
def test_entity_spans_are_sorted_and_within_output_text(fragments):
    text, entities = surrogates._SurrogateRewriter(KEY, GIVEN_NAMES)("".join(fragments))
    offsets = [
        0,
        *(offset for _, *span in entities for offset in span),
        len(text or ""),
    ]
    assert offsets == sorted(offsets)


def test_replaces_all_addresses_and_numbers_in_sample_data(spark, medium_dir):
    original_texts = collect_by_doc_id(
        queries.read(spark, medium_dir, "documents"), "text"
    )
    replaced_texts = collect_by_doc_id(
        queries.personal_data_surrogates(spark, medium_dir), "text"
    )
    pii_pattern = re.compile(r"\S+@\S+|\(\d+\)\W+\d+-\d+|\d+\.\d+\.\d+\.\d+|\b\d{16}\b")
    assert original_texts != replaced_texts
    for original, replaced in zip(original_texts, replaced_texts):
        matches = pii_pattern.findall(original)
        assert (
            not any(value in replaced for value in matches)
            if matches
            else replaced == original
        )
