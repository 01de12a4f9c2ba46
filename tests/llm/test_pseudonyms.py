"""Test that pseudonymisation is format-preserving, consistent, reversible and limited to PII.

All addresses, numbers, passwords and keys in this module are synthetic test data.
"""

import ipaddress
import re
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from roadflow.llm.feistel import Cipher
from roadflow.llm.pseudonyms import pseudonymise, depseudonymise_text
from tests.llm.samples import corpus, make_edge_case_rows, table

KEY = "made-up key"
PII_SAMPLES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["123-45-6789", "899-99-9999", "001-01-0001"],
    "ip": ["192.0.2.17", "255.100.10.0"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "(202) 555-0143",
        "+44 20 7946 0958",
    ],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024", "1900-01-01", "2099-12-31"],
    "email": [
        "jo.doe+1@mail.example.com",
        "Zoë_ß@mail.example.com",
        "иван@example.org",
    ],
    "secret": [
        'TOKEN = "0123abcd4567ef89"',
        "password=NotReal1",
        "AKIA" + "EXAMPLE0" * 2,
    ],
}
NON_PII_TEXTS = [
    "Order 4111111111111112 costs 0.4111111111111111 in all.",
    "DE88370400440532013000, 000-12-3456, 666-12-3456, 123-00-6789 and 900-12-3456",
    "Version 1.2.3.4.5, 256.1.1.1 and CC BY-NC 4.0.",
    "2023-02-29, 13/01/2024, 1899-12-31, 0000-00-00 and x2024-02-29",
    "The secret: patience. Meet @ noon, or write to me@home.",
]


def replaced(spark, texts: list, key: str = KEY) -> list:
    return (
        pseudonymise(corpus(spark, list(enumerate(texts))), key)
        .orderBy("doc_id")
        .collect()
    )


def shape(value: str) -> list:
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in value]


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, list[str]]:
    rows = iter(replaced(spark, sum(PII_SAMPLES.values(), [])))
    rows_by_kind = {
        kind: [next(rows) for _ in values] for kind, values in PII_SAMPLES.items()
    }
    assert all(
        row.pii_kinds == [kind]
        for kind, kind_rows in rows_by_kind.items()
        for row in kind_rows
    )
    return {
        kind: [row.text for row in kind_rows]
        for kind, kind_rows in rows_by_kind.items()
    }


def test_replaces_every_value_and_preserves_format(pseudonyms):
    for original, pseudonym in zip(
        sum(PII_SAMPLES.values(), []), sum(pseudonyms.values(), [])
    ):
        assert pseudonym != original and shape(pseudonym) == shape(original)
    assert re.fullmatch('TOKEN = "[0-9a-f]{16}"', pseudonyms["secret"][0])


def test_pseudonyms_pass_format_validation(pseudonyms):
    assert all(map(passes_luhn, pseudonyms["card"]))
    assert all(map(ipaddress.IPv4Address, pseudonyms["ip"]))
    for iban in (value.replace(" ", "") for value in pseudonyms["iban"]):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    for ssn in pseudonyms["ssn"]:
        assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert pseudonyms["card"][0] == pseudonyms["card"][1].replace(" ", "")
    assert (
        len({re.sub(r"\D", "", phone)[-10:] for phone in pseudonyms["phone"][:3]}) == 1
    )
    day = date.fromisoformat(pseudonyms["date"][0])
    assert pseudonyms["date"][1:3] == [f"{day:%m/%d/%Y}", f"{day:%d.%m.%Y}"]
    assert len({address.split("@")[1] for address in pseudonyms["email"][:2]}) == 1


def test_pseudonyms_in_free_text_are_consistent_and_reversible_with_key(
    spark, pseudonyms
):
    def build_texts(values_by_kind: dict) -> list[str]:
        values = sum(values_by_kind.values(), [])
        return [
            " ".join(values),
            f"漢 ({'), ('.join(values[::-1])}).",
            f"{values_by_kind['date'][0]}T08:30",
        ]

    result = pseudonymise(
        corpus(spark, list(enumerate(build_texts(PII_SAMPLES)))), KEY
    ).orderBy("doc_id")
    round_trip_rows = result.select("text", depseudonymise_text("text", KEY)).collect()
    assert round_trip_rows == list(
        zip(build_texts(pseudonyms), build_texts(PII_SAMPLES))
    )
    assert (
        replaced(spark, PII_SAMPLES["card"][:1], "another key")[0].text
        != pseudonyms["card"][0]
    )


def test_values_failing_validation_are_unchanged(spark):
    assert [(row.text, row.pii_kinds) for row in replaced(spark, NON_PII_TEXTS)] == [
        (t, []) for t in NON_PII_TEXTS
    ]


def test_date_pseudonyms_do_not_collide(spark):
    days = [str(date(1999, 12, 1) + timedelta(days=n)) for n in range(1500)]
    assert (
        len(
            set(
                map(
                    date.fromisoformat,
                    replaced(spark, [" ".join(days)])[0].text.split(),
                )
            )
        )
        == 1500
    )


def test_feistel_cipher_is_an_invertible_permutation(spark):
    domain = [
        list(digits) for digits in product(range(3), range(10), range(1), range(7))
    ]
    digits_df = table(spark, [*zip(domain)], "digits array<int>")
    radices = F.lit([3, 10, 1, 7])
    encrypted_col = Cipher(F.lit(KEY)).permute(F.col("digits"), radices)
    decrypted_col = Cipher(F.lit(KEY), inverse=True).permute(encrypted_col, radices)
    originals, encrypted, decrypted = zip(
        *digits_df.select("digits", encrypted_col, decrypted_col).collect()
    )
    assert sorted(encrypted) == domain and decrypted == originals
    assert sum(map(list.__eq__, originals, encrypted)) < 6


def test_edge_case_rows_and_other_columns_pass_through_without_python_udfs(spark):
    documents = corpus(
        spark, [*make_edge_case_rows(), (1, "a" * 300_000 + "@"), (2, "1 " * 100_000)]
    )
    result = pseudonymise(documents.repartition(2), KEY)
    assert result.drop("pii_kinds").exceptAll(documents).isEmpty()
    assert [row.pii_kinds for row in result.collect()] == [[]] * documents.count()
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )
    assert pseudonymise(corpus(spark, []), KEY).collect() == []
    with pytest.raises(ValueError):
        pseudonymise(documents, "")
