import hmac
import ipaddress
import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from lastro.llm.personal_data import GIVEN_NAMES
from lastro.llm.surrogates import hmac_sha256, replace_personal_data
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, evaluate_column_function, get_executed_plan

# The key and all people, addresses and numbers in this file are fictitious.
KEY = b"made-up key"
TEXTS = {
    1: "Write to Jane.Doe7@mail.example.com.",
    2: "jane.doe7@mail.example.com",
    3: "Call +1 (212) 555-0147!",
    4: "212.555.0147",
    5: "4111 1111 1111 1111",
    6: "Host 10.0.113.25, id 078-05-1120",
    7: "Maria Silva met Mr. Silva and Dr. John Weber",
    8: "Ольга Петрова",
    9: "иван@пример.рф",
    10: "Γεώργιος Παπαδόπουλος",
    11: f"{generate_text(0, 60_000)} 212-555-0147",
    12: "Version 1.2.3.4.5 of 2024-01-31 costs 1234567 at Johnson, see a1234567890123456b.",
    13: "Silva spoke first. Maria Silva's team thanked SILVA, in a silva near Silvana.",
    14: "John F. Quimby, Mrs. Oona Quimby-Weber and Prof. Dr. Ludo van Brakel; Brakel left.",
    15: "DE89 3704 0044 0532 0130 00 BANK",
    16: "DE89370400440532013000",
    17: "GB82 WEST 1234 5698 7654 32",
    18: "2001:db8:85a3::8a2e:370:7334",
    19: "2001:DB8:85A3::8A2E:370:7334",
    20: "A Weber grill at 2024:10:30, by dead::beef and Mr. Dr.",
}


def shape(text: str) -> str:
    masked_chars = ("A" if c.isupper() else "a" if c.isalpha() else c for c in text)
    return re.sub(r"\d", "9", "".join(masked_chars))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def collect_surrogate_texts(spark, texts: dict, key: bytes = KEY) -> dict:
    rows = collect_by_doc_id(
        replace_personal_data(make_corpus_df(spark, *texts.items()), key)
    )
    return {doc_id: row.text for doc_id, row in rows.items()}


@pytest.fixture(scope="module")
def new(spark):
    return collect_surrogate_texts(spark, TEXTS)


def test_replaces_pii_and_preserves_format(new):
    for doc_id in (1, 2, 3, 4, 5, 6, 9, 11):
        assert new[doc_id] != TEXTS[doc_id] and shape(new[doc_id]) == shape(
            TEXTS[doc_id]
        )
    assert re.fullmatch(r"Write to \S+\.com\.", new[1]) and new[3].startswith(
        "Call +1 ("
    )
    assert "078-05-1120" not in new[6] and int(new[6].split(".")[2]) < 256
    assert re.fullmatch("[а-я]+@[а-я]+.рф", new[9])
    assert new[11][:-12] == TEXTS[11][:-12] and new[12] == TEXTS[12]


def test_card_surrogate_preserves_network_and_passes_luhn_check(new):
    digits = [int(digit) for digit in reversed(extract_digits(new[5]))]
    assert digits[-1] == 4
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def test_entity_maps_to_same_surrogate_across_formats(new):
    assert new[1].lower() == f"write to {new[2]}."
    assert (
        extract_digits(new[3])[1:] == extract_digits(new[4]) == extract_digits(new[11])
    )


def test_name_surrogates_preserve_gender_script_titles_and_shared_surnames(new):
    female_name, female_surname, relative_surname, male_name, unrelated_surname = (
        re.fullmatch(
            r"(\w+) (\w+) met Mr\. (\w+) and Dr\. (\w+) (\w+)", new[7]
        ).groups()
    )
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert female_surname == relative_surname != unrelated_surname
    assert not {female_name, male_name, female_surname, unrelated_surname} & set(
        TEXTS[7].split()
    )
    assert new[8].split()[0] in GIVEN_NAMES["Cyrillic", "female"]
    assert (
        re.fullmatch("[А-Я][а-я]{3}ова", new[8].split()[1]) and "Петрова" not in new[8]
    )
    assert new[10].split()[0] in GIVEN_NAMES["Greek", "male"] and new[10].endswith("ος")


def test_replaces_all_mentions_of_detected_surname_within_document(new):
    given_name, surname = new[7].split()[:2]
    assert new[13] == (
        f"{surname} spoke first. {given_name} {surname}'s team thanked {surname.upper()}, "
        "in a silva near Silvana."
    )
    assert new[20] == TEXTS[20]


def test_replaces_names_with_initials_particles_hyphens_and_unknown_given_names(new):
    given_name, remainder = new[14].split(" ", 1)
    assert given_name in GIVEN_NAMES["Latin", "male"] and shape(
        f"John {remainder}"
    ) == shape(TEXTS[14])
    assert not re.search("John|Quimby|Oona|Weber|Ludo|Brakel", new[14])
    shared_surname_pattern = (
        r"\w+ F\. (\w+), Mrs\. \w+ \1-(\w+) and Prof\. Dr\. \w+ van (\w+); \3 left\."
    )
    assert re.fullmatch(shared_surname_pattern, new[14])[2] == new[7].split()[-1]


def test_replaces_thousands_of_names_in_one_document(spark):
    surnames = sorted({f"Z{word}" for word in generate_text("directory", 3000).split()})
    pseudonymized_text = collect_surrogate_texts(
        spark, {1: "\n".join(f"Ms. {name}: see {name}" for name in surnames)}
    )[1]
    results = re.findall(r"(?m)^Ms\. (\w+): see \1$", pseudonymized_text)
    assert len(set(results)) == len(surnames) and not set(results) & set(surnames)


def test_iban_surrogate_preserves_country_and_has_valid_check_digits(new):
    for doc_id in (16, 17):
        iban = new[doc_id].replace(" ", "")
        assert new[doc_id] != TEXTS[doc_id] and shape(new[doc_id]) == shape(
            TEXTS[doc_id]
        )
        assert iban[:2] == TEXTS[doc_id][:2]
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert new[15].replace(" ", "") == f"{new[16]}BANK"


def test_ipv6_surrogates_are_valid_and_unique_in_small_value_space(spark, new):
    assert ipaddress.IPv6Address(new[18]) != ipaddress.IPv6Address(TEXTS[18])
    assert shape(new[18]) == shape(TEXTS[18]) and new[19] == new[18].upper()
    texts = {n: f"fe80::{n}" for n in range(10)}
    results = set(collect_surrogate_texts(spark, texts).values())
    assert len(set(map(ipaddress.IPv6Address, results))) == 10 and not results & {
        *texts.values()
    }


def test_surrogates_are_deterministic_and_depend_on_key(spark, new):
    assert collect_surrogate_texts(spark, {2: TEXTS[2]})[2] == new[2]
    assert collect_surrogate_texts(spark, {2: TEXTS[2]}, b"another")[2] != new[2]


def test_surrogates_are_unique_and_exclude_originals_in_small_value_space(spark):
    # Use 60 of the 90 possible surnames with this format.
    surnames = ["".join(letters) for letters in product("BCDFGHJKLNPR", "aeiou")]
    texts = {n: f"Mr. {surname}" for n, surname in enumerate(surnames)}
    results = set(collect_surrogate_texts(spark, texts).values())
    assert len(results) == len(texts) and not results & set(texts.values())
    with pytest.raises(RuntimeError, match="no free surrogate"):
        replace_personal_data(
            make_corpus_df(spark, *texts.items()), KEY, max_attempts=1
        )


@pytest.mark.parametrize("key", [KEY, KEY * 9])
def test_hmac_sha256_matches_standard_library(spark, key):
    expected = [
        hmac.new(key, text.encode(), "sha256").hexdigest() for text in ("", "é")
    ]
    assert (
        evaluate_column_function(
            spark, lambda col_name: hmac_sha256(key, col(col_name)), ["", "é"]
        )
        == expected
    )


def test_handles_edge_cases_and_empty_input(spark, new):
    no_pii_df = make_corpus_df(spark, *make_edge_case_rows())
    documents_df = no_pii_df.union(
        make_corpus_df(spark, (4, TEXTS[4]), (4, TEXTS[4]), (None, TEXTS[4]))
    )
    result_df = replace_personal_data(
        documents_df.selectExpr("*", "'old' AS n_replaced"), KEY
    )
    assert result_df.columns == [*documents_df.columns, "n_replaced"]
    assert_same_rows(result_df.filter("n_replaced = 0").drop("n_replaced"), no_pii_df)
    assert [row.text for row in result_df.filter("n_replaced = 1").collect()] == [
        new[4]
    ] * 3
    assert "Python" not in get_executed_plan(result_df)
    assert replace_personal_data(make_corpus_df(spark), KEY).isEmpty()
