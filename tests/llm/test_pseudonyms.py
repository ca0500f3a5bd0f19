"""Test that pseudonyms are valid, format-preserving and one-to-one. All PII here is synthetic."""

import re
from datetime import date, datetime
from hashlib import sha256
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from dealprism.llm.pseudonyms import (
    PII_COUNT_COLUMNS,
    FEISTEL_STEPS,
    feistel_permute,
    pseudonymize,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_doc_id, documents
from tests.tables import make_df

PII_SAMPLES = {
    "email": ["Zoë.Test+42@mail.example.com", "someone@example.org"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "date": ["2016-02-29", "29.02.2016", "02/29/2016", "1900/01/01", "2099-12-31"],
    "ssn": ["123-45-6789", "899-99-9999"],
    "phone": [
        "+1 (212) 555-0142",
        "212.555.0142",
        "+1 (123) 555-0142",
        "+44 20 7946 0958",
    ],
    "ip": ["192.0.2.17", "203.0.113.255"],
}
NON_PII_TEXTS = [
    "4111111111111112 2015-02-29 1899-12-31 13/13/2015 666-12-3456 123-555-0142 256.1.1.1",
    "v1.2.3.4 1.2.3.4.5 id4111111111111111 CC BY 4.0, 12,345.67 @home a@b "
    + "1" * 5000,
]


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(sum(divmod(digit << (i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def shape(text):
    return [
        "9" if char.isdigit() else char.isupper() if char.isalpha() else char
        for char in text
    ]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [value for samples in PII_SAMPLES.values() for value in samples]
    return dict(
        zip(
            values,
            collect_sorted_by_doc_id(pseudonymize(documents(spark, values), "key")),
        )
    )


def test_feistel_network_is_bijective_and_invertible_with_key(spark):
    def invert_permutation(digits):
        for step in reversed(range(FEISTEL_STEPS)):
            digest = sha256(
                f"key:{step}:3:{digits[1 - step % 2 :: 2]}".encode()
            ).hexdigest()
            for position in range(step % 2, 3, 2):
                shift = int(
                    sha256(f"{digest}:{position}".encode()).hexdigest()[:14], 16
                )
                digits[position] = (digits[position] - shift) % radices[position]
        return digits

    radices = [3, 10, 7]
    domain = [list(digits) for digits in product(*map(range, radices))]
    digits_df = make_df(spark, "digits array<int>", *zip(domain))
    pairs = digits_df.select(
        "digits", feistel_permute(col("digits"), lit(radices), "key")
    ).collect()
    assert sorted(permuted for _, permuted in pairs) == domain
    assert all(invert_permutation(permuted) == original for original, permuted in pairs)


@pytest.mark.parametrize("kind", PII_SAMPLES)
def test_replaces_values_and_preserves_format(pseudonyms, kind):
    for value in PII_SAMPLES[kind]:
        row = pseudonyms[value]
        assert row.text != value and shape(row.text) == shape(value)
        assert {name: row[name] for name in PII_COUNT_COLUMNS if row[name]} == {
            f"n_{kind}": 1
        }


def test_pseudonyms_are_valid_and_consistent_across_formats(pseudonyms):
    replacements = {
        kind: [pseudonyms[value].text for value in samples]
        for kind, samples in PII_SAMPLES.items()
    }
    assert all(map(passes_luhn, replacements["card"])) and all(
        map(IPv4Address, replacements["ip"])
    )
    assert replacements["card"][0] == replacements["card"][1].replace(" ", "")
    assert re.findall(r"\d+", replacements["phone"][0]) == [
        "1",
        *replacements["phone"][1].split("."),
    ]
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]
    [parsed_date] = {
        datetime.strptime(text, fmt).date()
        for text, fmt in zip(replacements["date"], date_formats)
    }
    assert date(1900, 1, 1) <= parsed_date <= date(2099, 12, 31)


def test_equal_values_get_same_pseudonym_and_non_pii_is_unchanged(spark, pseudonyms):
    def build_text(values):
        return f"{EDGE_CASE_TEXTS[-1]} ({'), and, '.join(values)}."

    unchanged_texts = [*EDGE_CASE_TEXTS, *NON_PII_TEXTS]
    texts = [*unchanged_texts, *[build_text(pseudonyms)] * 2]
    rows = collect_sorted_by_doc_id(
        pseudonymize(documents(spark, texts, "n_card", "kind"), "key")
    )
    expected_text = build_text(row.text for row in pseudonyms.values())
    assert [row.text for row in rows] == [
        *unchanged_texts,
        expected_text,
        expected_text,
    ]
    assert [row.n_card for row in rows] == [0] * len(unchanged_texts) + [3, 3]


def test_different_key_produces_different_pseudonyms(spark, pseudonyms):
    rows = collect_sorted_by_doc_id(
        pseudonymize(documents(spark, list(pseudonyms)), "another key")
    )
    assert not {row.text for row in rows} & {row.text for row in pseudonyms.values()}


def test_accepts_empty_input_and_rejects_empty_key(spark):
    assert_rows_equal(pseudonymize(documents(spark, []), "key"), [])
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, []), "")
