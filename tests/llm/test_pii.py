"""Tests for PII pseudonymization. All numbers, addresses, dates and keys are synthetic."""

import hashlib
import ipaddress
import re
import unicodedata
from datetime import date, datetime, timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.llm import feistel, queries
from eventlens.llm.pii import PII_KINDS, pseudonymize
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

KEY = "made-up test key"
PII_SAMPLES = {
    "password": ["password=made-up-123", "PWD = MadeUp!7"],
    "access_key": ["AKIA" + "MADEUP00" * 2, "ghp_" + "madeUp123" * 4],
    "email": ["Jo.Doe+7@mail.example.com", "jürgen.34@example.org"],
    "hex_secret": ["0a1b2c3d4e5f" * 3, "0A1B2C3D4E5F" * 3],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "card": ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"],
    "account": ["4111111111111112"],
    "social_security": ["078-05-1120", "899-99-9999"],
    "ip_address": ["192.0.2.17", "255.255.0.99"],
    "phone": ["(212) 555-0142", "+1 212-555-0142", "+12125550142", "+44 20 7946 0958"],
    "date": [
        "2020-02-29",
        "02/29/2020",
        "29.02.2020",
        "February 29, 2020",
        "29 February 2020",
        "29/02/2020",
    ],
}
NON_PII_SAMPLES = [
    "2021-02-29 2020-13-01 31/31/2020 1899-12-31",
    "000-12-3456 666-12-3456 900-12-3456 123-00-4567 123-45-0000",
    "256.1.1.1 1.2.3.4.5 version 2.0.1 01.2.3.4",
    "2019 2020 2021 2023, 1710028500001 and 3.4111111111111111",
    "GB83WEST12345698765432 x4111111111111111 a@b @handle",
    "the password is required, password = ? ASIA ASIANfoodandculturefestival",
]


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def layout(value: str) -> str:
    return "".join(
        "9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c
        for c in value
    )


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, list[str]]:
    samples = [
        (kind, value) for kind, values in PII_SAMPLES.items() for value in values
    ]
    result = collect_by_id(
        pseudonymize(
            documents(spark, [f"é 😀 <{value}>." for _, value in samples]), KEY
        )
    )
    pseudonyms_by_kind = {}
    for n, (kind, value) in enumerate(samples):
        (replacement,) = result[n].replaced
        assert replacement.kind == kind and replacement.pseudonym != value
        assert result[n].text == f"é 😀 <{replacement.pseudonym}>."
        pseudonyms_by_kind.setdefault(kind, []).append(replacement.pseudonym)
    return pseudonyms_by_kind


def test_pseudonyms_preserve_format(pseudonyms):
    assert set(pseudonyms) == set(PII_KINDS)
    for kind in set(PII_KINDS) - {"date", "hex_secret"}:
        assert list(map(layout, pseudonyms[kind])) == list(
            map(layout, PII_SAMPLES[kind])
        )
    assert re.fullmatch("[0-9a-f]{36}", pseudonyms["hex_secret"][0])


def test_pseudonyms_are_valid_values(pseudonyms):
    assert all(map(passes_luhn, pseudonyms["card"])) and not passes_luhn(
        pseudonyms["account"][0]
    )
    assert all(map(ipaddress.IPv4Address, pseudonyms["ip_address"]))
    iban = pseudonyms["iban"][0]
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert pseudonyms["card"][0] == pseudonyms["card"][1].replace("-", "")
    assert pseudonyms["iban"][0] == pseudonyms["iban"][1].replace(" ", "")
    assert pseudonyms["hex_secret"][0].upper() == pseudonyms["hex_secret"][1]
    assert (
        len({re.sub(r"\D", "", phone)[-10:] for phone in pseudonyms["phone"][:3]}) == 1
    )
    date_formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%B %d, %Y",
        "%d %B %Y",
        "%d/%m/%Y",
    ]
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1


def test_pseudonyms_match_across_documents_and_differ_across_keys(spark):
    docs = documents(
        spark,
        [
            "192.0.2.17 4111111111111111 192.0.2.17",
            f"{generate_text(1, 100_000)} 192.0.2.17",
        ],
    )
    first, second = (
        row.text.split()
        for _, row in sorted(collect_by_id(pseudonymize(docs, KEY)).items())
    )
    assert (
        first[0] == first[2] == second[-1] != "192.0.2.17"
        and second[:-1] == generate_text(1, 100_000).split()
    )
    with_other_key = collect_by_id(
        pseudonymize(docs, "another made-up key", kinds=["ip_address"])
    )[0].text.split()
    assert with_other_key[0] != first[0] and with_other_key[1] == "4111111111111111"


@pytest.mark.parametrize(
    "secret", ["password=madeup", "AKIA" + "MADEUPXY" * 2, "ghp_" + "madeUp" * 6]
)
def test_alphabetic_secret_is_replaced_in_text_with_or_without_digits(spark, secret):
    result = collect_by_id(
        pseudonymize(documents(spark, [f"use {secret}", f"use {secret} 7"]), KEY)
    )
    assert secret not in result[0].text and result[1].text == f"{result[0].text} 7"


def test_email_local_part_is_permuted_within_its_unicode_script(spark):
    def get_scripts(text: str) -> list[str]:
        return [unicodedata.name(letter).split()[0] for letter in text]

    names = ["Иван.Пример", "Δοκιμή", "Żółć"]
    result = collect_by_id(
        pseudonymize(documents(spark, [f"{name}@example.org" for name in names]), KEY)
    )
    for n, name in enumerate(names):
        pseudonym = result[n].text.removesuffix("@example.org")
        assert layout(pseudonym) == layout(name) and get_scripts(
            pseudonym
        ) == get_scripts(name)
        assert sum(a != b for a, b in zip(name, pseudonym)) > len(name) / 2


def test_texts_without_pii_are_unchanged(spark):
    texts = [*EDGE_CASE_TEXTS, *NON_PII_SAMPLES, "1" * 50_000, "a." * 50_000 + "@"]
    result = collect_by_id(pseudonymize(documents(spark, texts), KEY))
    assert [(result[n].text, result[n].replaced) for n in range(len(texts))] == [
        (text, []) for text in texts
    ]


def test_distinct_values_get_distinct_valid_pseudonyms(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(n))
        for n in (*range(400), *range(72_649, 73_049))
    ]
    ssns = [f"{area:03}-01-0001" for area in range(1, 900) if area != 666]
    result = collect_by_id(
        pseudonymize(documents(spark, [", ".join(dates), ", ".join(ssns)]), KEY)
    )
    new_dates, new_ssns = (set(result[n].text.split(", ")) for n in range(2))
    assert len(new_dates) == len(dates) and all(
        1900 <= date.fromisoformat(day).year <= 2099 for day in new_dates
    )
    assert len(new_ssns) == len(ssns)
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
        for ssn in new_ssns
    )


def test_feistel_permutation_is_invertible_over_full_domain(spark):
    radices = [3, 10, 7]
    domain = list(product(*map(range, radices)))
    fields_df = spark.createDataFrame(
        [(list(values),) for values in domain], "fields array<int>"
    )
    for original, state in fields_df.select(
        "fields", feistel.permute(F.col("fields"), F.lit(radices), KEY)
    ).collect():
        for round_num in range(feistel.ROUNDS, 0, -1):
            seed = hashlib.sha256(
                f"{KEY}|{round_num}|{radices}|{state[round_num % 2 :: 2]}".encode()
            ).hexdigest()
            for position in range(1 - round_num % 2, len(state), 2):
                offset = int(
                    hashlib.sha256(f"{seed}|{position}".encode()).hexdigest()[:15], 16
                )
                state[position] = (state[position] - offset) % radices[position]
        assert state == original


def test_sample_corpus_pii_is_replaced_without_python_udfs_or_shuffles(
    spark, sample_corpus, capsys, caplog
):
    result = queries.pseudonymized_documents(spark, sample_corpus)
    result.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    assert queries.PSEUDONYM_KEY_CONF in caplog.text

    pii_pattern = re.compile(
        r"(?i)[\w.]+@\w+\.\w+\.com|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+"
        r"|\b[0-9a-f]{40}\b|\bAKIA\w{16}|(?<=password=)\w+"
    )
    pseudonymized_docs = collect_by_id(result)
    for doc in pq.read_table(sample_corpus / "documents.parquet").to_pylist():
        pii_values, text = (
            pii_pattern.findall(doc["text"]),
            pseudonymized_docs[doc["doc_id"]].text,
        )
        assert not any(value in text for value in pii_values)
        assert pii_values or text == doc["text"]


@pytest.mark.parametrize(
    ("key", "kinds"), [("", None), (KEY, ["shoe_size"]), (KEY, [])]
)
def test_rejects_invalid_key_or_kinds(spark, key, kinds):
    with pytest.raises(ValueError, match="give a key"):
        pseudonymize(documents(spark, []), key, kinds)
