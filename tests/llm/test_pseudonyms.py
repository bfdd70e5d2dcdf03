"""Tests for PII pseudonymization. All numbers, dates and addresses are synthetic."""

import re
import unicodedata
from datetime import date, datetime, timedelta
from hashlib import blake2b, shake_256
from ipaddress import IPv6Address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, rows_of
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    corpus,
    corpus_from_texts,
    edge_case_corpus,
)
from tillwise.llm import queries
from tillwise.llm.corpus import read_documents
from tillwise.llm.kernels.feistel import Permutation
from tillwise.llm.kernels.identifiers import replace_identifiers
from tillwise.llm.pseudonyms import derive_key_from_texts, pseudonymize, depseudonymize

FORTH = Permutation(b"test key")
BACK = Permutation(b"test key", backwards=True)
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "123-45-6789": "ssn",
    "123 45 6789": "ssn",
    "020 7946 0958": "phone",
    "03/04/85": "date",
    "415 555 0132": "phone",
    "(415) 555 0132": "phone",
    "+33.1.99.00.12.34": "phone",
    "2001:db8::8A2E:0370:7334": "ipv6",
    "03-05-1999": "date",
    "03-MAR-1999": "date",
    "+1 (415) 555-0132": "phone",
    "415.555.0132": "phone",
    "+44 20 7946 0958": "phone",
    "203.0.113.77": "ipv4",
    "2021-03-14": "date",
    "14.03.2021": "date",
    "25/12/1999": "date",
    "Zoé.Doe42@mail.example.com": "email",
}


def pseudonymize_text(text):
    return replace_identifiers(text, FORTH)[0]


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutation_is_invertible_and_has_no_fixed_points(size):
    outputs = [FORTH.number(value, size, "x") for value in range(size)]
    assert (
        sorted(outputs)
        == [BACK.number(output, size, "x") for output in outputs]
        == list(range(size))
    )
    assert size == 1 or all(output != value for value, output in enumerate(outputs))


@pytest.mark.parametrize(("value", "kind"), VALID_IDENTIFIERS.items())
def test_pseudonym_is_valid_and_preserves_format(value, kind):
    text = f"é🙂 {value}, or {value}."
    replaced, spans = replace_identifiers(text, FORTH)
    assert value not in replaced and shape(replaced) == shape(text)
    assert (
        spans[0] == (kind, 3, 3 + len(value))
        and len({replaced[start:end] for _, start, end in spans}) == 1
    )
    assert replace_identifiers(replaced, BACK) == (text, spans)
    assert replace_identifiers(text, Permutation(b"another key"))[0] != replaced


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE88 3704 0044 0532 0130 00",
        "666-45-6789",
        "115-555-0132",
        "256.1.1.1 127.0.0.1 1.2.3.4.5 10.01.1.1",
        "2021-02-30 1800-01-01",
        "a4111111111111111 0.4111111111111111",
        "version 3, CC BY 4.0, @home",
        "12 415 555 0132 and 415 555 0132 7, +3.14159265",
        "2021:03:14 rows[2000::3] 2001::db8::1 2000:0::0",
        "31st April 2020, 13-13-2020, Mayor 3 2020",
    ],
)
def test_invalid_identifiers_and_non_pii_numbers_are_unchanged(text):
    assert replace_identifiers(text, FORTH) == (text, [])


def test_permutation_matches_reference_feistel_network():
    size = 90
    modulus = 10
    secret = blake2b(b"test key").digest() + b"x:90:"
    pairs = [divmod(value, modulus) for value in range(modulus * modulus)]
    for round_index in range(10):
        digests = [
            shake_256(secret + f"{round_index}:{half}".encode()).digest(16)
            for half in range(modulus)
        ]
        masks = [int.from_bytes(digest, "big") for digest in digests]
        pairs = [(right, (left + masks[right]) % modulus) for left, right in pairs]
    feistel_table = [left * modulus + right for left, right in pairs]
    positions = feistel_table[:size]
    while max(positions) >= size:
        positions = [
            position if position < size else feistel_table[position]
            for position in positions
        ]
    successors = [positions.index((position + 1) % size) for position in positions]
    assert [FORTH.number(value, size, "x") for value in range(size)] == successors


@pytest.mark.parametrize(
    ("name", "host"),
    [
        pair.split("@")
        for pair in "张伟@例子 محمد@example Łukasz.żółć@poczta अनिल@डाकघर 김민준@Straße สมชาย@mail".split()
    ],
)
def test_email_pseudonym_preserves_unicode_script(name, host):
    address = f"{name}@{host}.com"
    replaced, spans = replace_identifiers(address, FORTH)
    assert (
        name not in replaced
        and host not in replaced
        and spans == [("email", 0, len(address))]
    )
    for old, new in zip(address.lower(), replaced.lower(), strict=True):
        assert (
            ord(old) // 128 == ord(new) // 128
            and unicodedata.category(old)[0] == unicodedata.category(new)[0]
        )
    pseudonyms = [
        replace_identifiers(address, Permutation(bytes([key])))[0] for key in range(20)
    ]
    assert all(
        len({pseudonym[i] for pseudonym in pseudonyms}) > 1
        for i, char in enumerate(name)
        if char != "."
    )
    assert replace_identifiers(replaced, BACK)[0] == address


def test_cjk_text_adjacent_to_email_is_unchanged():
    assert (
        pseudonymize_text("请联系ann@example.org获取")
        == f"请联系{pseudonymize_text('ann@example.org')}获取"
    )


def test_derived_key_depends_on_content_not_row_order(spark):
    keys = [
        derive_key_from_texts(corpus_from_texts(spark, texts))
        for texts in (["a", None, "b"], ["b", "a"], ["a", "c"], [])
    ]
    assert keys[0] == keys[1] != keys[2] and all(keys)


def test_pseudonyms_are_consistent_across_formats():
    date_formats = {
        "2021-03-04": "%Y-%m-%d",
        "4.3.2021": "%d.%m.%Y",
        "03/04/2021": "%m/%d/%Y",
    }
    date_formats |= {
        "March 4, 2021": "%B %d, %Y",
        "4 Mar 2021": "%d %b %Y",
        "2021-03-04T00": "%Y-%m-%dT%H",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonymize_text(text), fmt)
                for text, fmt in date_formats.items()
            }
        )
        == 1
    )
    assert pseudonymize_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymize_text("4111111111111111")
    assert re.sub(
        r"\D", "", pseudonymize_text("+1 (415) 555-0132")
    ) == "1" + pseudonymize_text("415-555-0132").replace("-", "")
    assert pseudonymize_text("020 7946 0958") == pseudonymize_text(
        "+44 20 7946 0958"
    ).replace("+44 ", "0")
    assert pseudonymize_text("03/04/85") == date.fromisoformat(
        pseudonymize_text("1985-03-04")
    ).strftime("%m/%d/%y")
    assert pseudonymize_text("ANN@EXAMPLE.ORG").lower() == pseudonymize_text(
        "ann@example.org"
    )


def test_date_pseudonyms_are_unique_and_independent_of_field_order():
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(366)]
    pseudonyms = [
        date.fromisoformat(pseudonymize_text(day.isoformat())) for day in days
    ]
    assert len(set(pseudonyms)) == len(days)
    for day, pseudonym in zip(days, pseudonyms):
        formats = [
            "%m/%d/%Y",
            "%m-%d-%Y",
            "%d.%m.%Y",
            *(["%d/%m/%Y", "%d-%m-%Y"] if day.day > 12 else []),
        ]
        assert all(
            pseudonymize_text(day.strftime(fmt)) == pseudonym.strftime(fmt)
            for fmt in formats
        )


@pytest.mark.parametrize(
    ("written", "notation"),
    [
        ("22nd March 1999", "%d %B %Y"),
        ("March 22nd, 1999", "%B %d, %Y"),
        ("22 MARCH 1999", "%d %B %Y"),
        ("Mar. 22 1999", "%b. %d %Y"),
        ("22-Mar-1999", "%d-%b-%Y"),
    ],
)
def test_dates_with_month_names_preserve_format(written, notation):
    parsed = datetime.strptime(
        re.sub(r"(?<=\d)(st|nd|rd|th)", "", pseudonymize_text(written)), notation
    )
    assert parsed.date().isoformat() == pseudonymize_text("1999-03-22")
    assert replace_identifiers(pseudonymize_text(written), BACK)[0] == written


@pytest.mark.parametrize("following", [" 2024", " THEN", " 15 EUR"])
def test_iban_match_ends_at_country_specific_length(following):
    iban = "BE68 5390 0754 7034"
    assert (
        pseudonymize_text(iban + following)
        == pseudonymize_text(iban) + following
        != iban + following
    )


def test_ipv6_pseudonym_is_consistent_across_formats():
    address = IPv6Address("2001:db8::8a2e:370:7334")
    pseudonyms = {
        IPv6Address(pseudonymize_text(text))
        for text in (address.compressed, address.exploded.upper())
    }
    assert len(pseudonyms) == 1 and address not in pseudonyms


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*VALID_IDENTIFIERS, *"0159 .-/+()@٣ǅ", "May ", "2020"])
        | st.text(max_size=3)
    ).map("".join)
)
def test_spans_are_sorted_and_within_bounds(text):
    replaced, spans = replace_identifiers(text, FORTH)
    offsets = [
        0,
        *(offset for _, start, end in spans for offset in (start, end)),
        len(replaced),
    ]
    assert offsets == sorted(offsets) and (replaced == text) == (not spans)


def test_pseudonyms_are_consistent_across_documents(spark):
    texts = dict(
        rows_of(
            pseudonymize(
                corpus_from_texts(spark, ["a 123-45-6789", "123-45-6789 b"]), "k"
            ),
            "doc_id",
            "text",
        )
    )
    assert texts[0][2:] == texts[1][:-2] != "123-45-6789"


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = pseudonymize(edge_case_corpus(spark), "k")
    assert_same_rows(
        rows_of(result_df, "doc_id", "text", "pii_spans"),
        [(*row, []) for row in EDGE_CASE_ROWS],
    )
    assert_keeps_clashing_columns(result_df)
    assert pseudonymize(corpus(spark, []), "k").isEmpty()


def test_pseudonymization_query_replaces_emails_and_phones_and_is_reversible(
    spark, medium_dir
):
    docs_df = read_documents(spark, medium_dir)
    result_df = queries.pseudonymized_texts(spark, medium_dir)
    before, after = (
        " ".join(text for (text,) in rows_of(df, "text")) for df in (docs_df, result_df)
    )
    pii_values = re.findall(r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+", before)
    assert pii_values and not any(value in after for value in pii_values)
    assert rows_of(
        depseudonymize(result_df, queries.resolve_pseudonym_key(docs_df)),
        "doc_id",
        "text",
    ) == rows_of(docs_df, "doc_id", "text")
