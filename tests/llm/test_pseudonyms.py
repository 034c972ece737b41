"""Tests for PII pseudonymisation. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import re

import pytest

from kerbside.llm.entities import iban_check_digits, luhn_check_digit
from kerbside.llm.person_names import GENDER_OF_NAME, GIVEN_NAMES, script_of
from kerbside.llm.pseudonyms import find_mentions, pseudonymise
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents,
    random_words,
    text_of,
    with_clashing_columns,
)

KEY = b"a key for the tests"

# (mention, entity kind, regex that the surrogate must match)
PII_CASES = [
    (
        "Jo.Doe7@mail.example.com",
        "email",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.com",
    ),
    ("+1 (415) 555-0123", "phone", r"\+1 \([2-9]\d\d\) \d{3}-\d{4}"),
    ("+33 1 99 00 12 34", "phone", r"\+33 \d( \d\d){4}"),
    ("+442079460123", "phone", r"\+44\d{10}"),
    ("4111 1111 1111 1111", "card", r"4\d{3}( \d{4}){3}"),
    ("DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    ("078-05-1120", "ssn", r"\d{3}-\d\d-\d{4}"),
    ("198.51.100.27", "ipv4", r"\d{3}\.\d\d\.\d{3}\.\d\d"),
    ("2001:db8::8a2e:7334", "ipv6", r"[\da-f]{4}:[\da-f]{3}::[\da-f]{4}:[\da-f]{4}"),
    ("AKIA" + "EXAMPLE2" * 2, "secret", r"AKIA[A-Z\d]{16}"),
    ('token = "0123456789abcdef"', "secret", r'token = "[\da-f]{16}"'),
]

NON_PII_TEXTS = [
    "Version 2.0.1 of 2024-05-01 12:30:45 sold 1,234,567 copies; see 1.2.3.4.5 and 999.1.1.1.",
    "The order 4111111111111112 went to @handle. Mary had a lamb, and the password is a secret.",
    "a" * 200_000 + "@",
]


def pseudonymise_texts(spark, texts, key: bytes = KEY) -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            pseudonymise(make_documents(spark, texts), key), "doc_id", "text"
        )
    ]


def test_surrogates_preserve_entity_kind_and_format(spark):
    texts = [f"é😀 first line\nsee {mention}, then." for mention, *_ in PII_CASES]
    rows = sorted(pseudonymise(make_documents(spark, texts), KEY).collect())
    surrogates = {}
    for row, (mention, kind, pattern) in zip(rows, PII_CASES, strict=True):
        assert (
            re.fullmatch(f"é😀 first line\nsee {pattern}, then.", row.text)
            and mention not in row.text
        )
        assert [entity.kind for entity in row.entities] == [kind]
        surrogates[kind] = row.text[
            row.entities[0].start : row.entities[0].end
        ].replace(" ", "")
    assert luhn_check_digit(surrogates["card"][:-1]) == surrogates["card"][-1]
    assert iban_check_digits("DE", surrogates["iban"][4:]) == surrogates["iban"][2:4]
    assert [
        ipaddress.ip_address(surrogates[kind]).version for kind in ("ipv4", "ipv6")
    ] == [4, 6]


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Holm met Mr. Holm and John Vex. Vex thanked MARY.",
        "Ольга Петрова и Иван Петров",
        "Dr. Mary Holm",
    ]
    first, second, third = pseudonymise_texts(spark, texts)
    names = re.fullmatch(
        r"(\w+) (\w+) met Mr\. \2 and (\w+) (\w+)\. \4 thanked (\w+)\.", first
    )
    assert [GENDER_OF_NAME[name.lower()] for name in names.group(1, 3)] == [
        "female",
        "male",
    ]
    assert names[5] == names[1].upper() and third == f"Dr. {names[1]} {names[2]}"
    female_name, female_surname, _, male_name, male_surname = second.split()
    assert [GENDER_OF_NAME[female_name.lower()], GENDER_OF_NAME[male_name.lower()]] == [
        "female",
        "male",
    ]
    assert female_surname.endswith("ова") and male_surname.endswith("ов")
    assert {script_of(letter) for letter in second.replace(" ", "")} == {"CYRILLIC"}
    assert names[1] != "Mary" and not re.search("Holm|Vex|Петров", first + second)


def test_entity_variants_share_one_key_dependent_surrogate(spark):
    texts = ["ann@example.org +1 (415) 555-0123", "ANN@EXAMPLE.ORG 415.555.0123"]

    def get_normalised_texts(key: bytes) -> set[str]:
        return {
            re.sub(r"\+1|\W", "", text).lower()
            for text in pseudonymise_texts(spark, texts, key)
        }

    assert len(get_normalised_texts(KEY)) == 1 and get_normalised_texts(
        KEY
    ) != get_normalised_texts(b"another key")


def test_low_cardinality_formats_have_no_collisions_or_leaks(spark, as_if_large):
    addresses = [f"{user}@{host}.org" for user in "aeiou" for host in "aeio"]
    female_names = [*(name.title() for name in GIVEN_NAMES["female"]), "Zelda", "Yrsa"]
    texts = pseudonymise_texts(
        spark, [*addresses, *(f"Mrs. {name} Holm" for name in female_names)]
    )
    assert len(set(texts)) == len(texts) and not set(texts) & set(addresses)
    assert not any(
        text.split()[1] == name
        for text, name in zip(texts[len(addresses) :], female_names, strict=True)
    )


def test_detects_adjacent_names_next_to_invalid_utf8(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, string(X'FF') || ' John Vex John Vex' AS text"
    )
    assert re.fullmatch(
        r"\ufffd (?!John)(\w+ \w+) \1", pseudonymise(invalid_utf8_df, KEY).first().text
    )


def test_texts_without_pii_are_unchanged(spark):
    texts = [*EDGE_CASE_TEXTS, *NON_PII_TEXTS]
    assert find_mentions(make_documents(spark, texts)).isEmpty()
    assert pseudonymise_texts(spark, texts) == texts


@pytest.mark.parametrize("doc_id", [1, None])
def test_preserves_rows_with_duplicate_or_null_ids(spark, doc_id):
    long_text = text_of(random_words("long", 50_000))
    rows = [*[(doc_id, f"{long_text} ann@example.org")] * 2, (doc_id, "nothing")]
    result_df = pseudonymise(
        with_clashing_columns(make_df(spark, "doc_id long, text string", rows)), KEY
    )
    (_, non_pii_text), (_, first), (n_entities, second) = collect_sorted_rows(
        result_df, "n_entities", "text"
    )
    assert (non_pii_text, first, n_entities) == ("nothing", second, 1)
    assert first.startswith(long_text) and "ann@" not in first
    assert_clashing_columns_preserved(result_df)
