"""Tests that pseudonymization is format-preserving, consistent and reversible. All PII here is synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from wardlake.llm.corpus import read_table
from wardlake.llm.feistel import FeistelPermutation
from wardlake.llm.pii import (
    luhn_remainder,
    pseudonymize,
    replace_pii_values,
    depseudonymize,
)

KEY = b"made up for the tests"
VALUES = {
    "Ada.Example+7@mail.example.com": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "SC18 SSCB 1101 0000 0000 0000 1497 USD": "iban",
    "4111-1111-1111-1111": "card",
    "378282246310005": "card",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "1980-02-29": "date",
    "29.02.1980": "date",
    "1980/02/29": "date",
    "29/02/1980": "date",
    "29-02-1980": "date",
    "02-29-1980": "date",
}


def pseudonymize_text(text, key=KEY):
    return replace_pii_values(text, FeistelPermutation(key))[0]


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 256, 257, 1_000])
def test_feistel_network_is_invertible_permutation_for_any_domain_size(size):
    permuted = [
        FeistelPermutation(KEY).number(value, size, "test") for value in range(size)
    ]
    assert (
        sorted(permuted)
        == [
            FeistelPermutation(KEY, True).number(value, size, "test")
            for value in permuted
        ]
        == [*range(size)]
    )
    assert sum(value == mapped for value, mapped in enumerate(permuted)) < 8


@pytest.mark.parametrize("value, kind", VALUES.items())
def test_pseudonym_preserves_format_and_validity_for_any_key(value, kind):
    pseudonyms = set()
    for key in (bytes([i]) for i in range(50)):
        text, spans = replace_pii_values(f"😀 ({value}).", FeistelPermutation(key))
        assert spans == [(kind, 3, 3 + len(value))] and shape(text[3:-2]) == shape(
            value
        )
        assert replace_pii_values(text, FeistelPermutation(key, inverse=True)) == (
            f"😀 ({value}).",
            spans,
        )
        pseudonyms.add(text[3:-2])
    assert len(pseudonyms) == 50 and value not in pseudonyms


def test_pseudonyms_have_valid_check_digits_and_ranges():
    assert (
        luhn_remainder("4111111111111111")
        == luhn_remainder(pseudonymize_text("4111111111111111"))
        == 0
    )
    assert all(
        ip_address(pseudonymize_text(f"203.0.113.{host}")) for host in range(256)
    )


def test_pseudonym_is_consistent_across_formats():
    dates_by_format = {
        "%Y-%m-%d": "1980-05-17",
        "%m/%d/%Y": "5/17/1980",
        "%B %d, %Y": "May 17, 1980",
        "%d %B %Y": "17 May 1980",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonymize_text(text), fmt)
                for fmt, text in dates_by_format.items()
            }
        )
        == 1
    )
    assert pseudonymize_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymize_text("4111111111111111")
    assert re.sub(r"\D", "", pseudonymize_text("+1 (202) 555-0143"))[1:] == re.sub(
        r"\D", "", pseudonymize_text("202-555-0143")
    )
    assert pseudonymize_text("ADA@EXAMPLE.COM").lower() == pseudonymize_text(
        "ada@example.com"
    )


@pytest.mark.parametrize(
    "iban", ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332"]
)
@pytest.mark.parametrize("after", [" 100 EUR", " 2024", " BANK"])
def test_detects_iban_regardless_of_trailing_text(iban, after):
    assert (
        pseudonymize_text(iban + after)
        == pseudonymize_text(iban) + after
        != iban + after
    )


def test_day_first_and_month_first_date_pseudonyms_do_not_collide():
    dates = [date(1980, 1, 1) + timedelta(offset) for offset in range(3_000)]
    texts = {day.strftime(fmt) for day in dates for fmt in ("%d/%m/%Y", "%m/%d/%Y")}
    assert all(
        replace_pii_values(pseudonymize_text(text), FeistelPermutation(KEY, True))
        == (text, [("date", 0, 10)])
        for text in texts
    )
    assert pseudonymize_text("31/02/1980") == "31/02/1980"


@pytest.mark.parametrize(
    "text",
    [
        "2023-02-29",
        "1492-10-12",
        "666-45-6789",
        "192.0.2.256",
        "1.2.3.4.5",
        "DE88370400440532013000",
        "version 4.0",
    ]
    + [
        "4111111111111112",
        "9111111111111110",
        "f4111111111111111",
        "3.4111111111111111",
        "+12 345",
        "@handle",
        "a@b",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert replace_pii_values(text, FeistelPermutation(KEY)) == (text, [])


def test_pseudonyms_are_consistent_across_documents_and_edge_case_rows_are_preserved(
    spark,
):
    long_text = f"{prose(1, 400_000)} born May 7, 1980, mail ada@example.com"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (None, "ada@example.com"),
        (None, "ada@example.com"),
    ]
    result = pseudonymize(
        with_conflicting_columns(create_documents_df(spark, rows)), KEY
    ).collect()
    assert {row.doc_id: row.text for row in result if not row.spans} == dict(
        enumerate(EDGE_CASE_TEXTS)
    )
    emails = [
        row.text[start:end]
        for row in result
        for kind, start, end in row.spans
        if kind == "email"
    ]
    assert emails == [pseudonymize_text("ada@example.com")] * 3


def test_depseudonymize_restores_original_corpus(spark, samples):
    docs = read_table(spark, str(samples / "sf0.01"), "documents").select(
        "doc_id", "text"
    )
    pseudonymized_df = pseudonymize(docs, KEY)
    assert (
        docs.filter("text LIKE '%@%example.com%'").count()
        > pseudonymized_df.filter("text LIKE '%example.com%'").count()
        == 0
    )
    assert_same_rows(depseudonymize(pseudonymized_df, KEY).drop("spans"), docs)
    with pytest.raises(ValueError, match="key"):
        pseudonymize(docs, b"")
