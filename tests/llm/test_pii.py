"""All names, addresses, numbers and keys in this module are synthetic test data."""

import ipaddress
import re
import unicodedata

import pytest

from cirrolake.llm.entities import GIVEN_NAMES, find_mentions, iban_remainder
from cirrolake.llm.pii import replace_personal_data
from cirrolake.llm.surrogates import luhn_remainder, surrogate
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    assert_columns_untouched,
    documents,
    make_numbered_docs,
    edge_case_rows,
    with_conflicting_columns,
)

KEY = b"made up for the tests"

IDENTIFIERS = [
    ("email", "Jo.Doe+7@mail.example.org"),
    ("email", "иван@почта.рф"),
    ("phone", "(202) 555-0143"),
    ("phone", "202 555 0143"),
    ("phone", "020 7946 0958"),
    ("phone", "01 99 00 12 34"),
    ("card", "4111 1111 1111 1111"),
    ("card", "9807915762804490"),
    ("ssn", "078-05-1120"),
    ("ipv4", "192.0.2.17"),
    ("ipv6", "2001:db8:0:0:0:ff00:42:8329"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
]


def replace_pii_in_texts(*texts: str, key: bytes = KEY) -> list[str]:
    return [
        row.text
        for row in replace_personal_data(make_numbered_docs(*texts), key)
        .orderBy("doc_id")
        .collect()
    ]


def shape(text: str) -> list[tuple[str, str]]:
    return [
        (unicodedata.category(char), unicodedata.name(char).split()[0]) for char in text
    ]


def test_surrogates_preserve_identifier_kind_script_and_format():
    texts = [f"\U0001f327 see {identifier}, then" for _, identifier in IDENTIFIERS]
    rows = (
        replace_personal_data(make_numbered_docs(*texts), KEY)
        .orderBy("doc_id")
        .collect()
    )
    for (kind, identifier), text, row in zip(IDENTIFIERS, texts, rows):
        assert row.surrogates == [(kind, 6, 6 + len(identifier))]
        assert [mention.kind for mention in find_mentions(row.text)] == [kind]
        assert identifier not in row.text and (
            kind == "ipv6" or shape(row.text) == shape(text)
        )


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0. on 2024-01-31 at 10:15:30",
        "1.2.3.4.5 and 999.1.1.1",
        "pi is 3.1415926535897932",
        "a@b",
    ],
)
def test_ignores_non_pii_numbers(text):
    assert find_mentions(text) == []


@pytest.mark.parametrize(
    "text",
    [
        "std::vector, a::b and dead::beef",
        "2001:1:2:3:4:5::6:7:8:9",
        "rows 100 200 300 4000 500 and 01 02 03 04 05 06",
        "Dear Customer, Hello World. My name is on the list.",
        "PAUL AND THE BAND",
    ],
)
def test_ignores_code_tables_and_generic_greetings(text):
    assert find_mentions(text) == []


def test_compressed_and_expanded_ipv6_forms_share_a_surrogate():
    forms = [
        "2001:db8::42:8329",
        "2001:db8:0:0:0:0:42:8329",
        "2001:0DB8:0000:0000:0000:0000:0042:8329",
    ]
    *surrogates, link_local, unspecified = replace_pii_in_texts(
        *forms, "fe80::1", "0:0:0:0:0:0:0:0"
    )
    (address,) = set(map(ipaddress.ip_address, surrogates))
    assert (
        address != ipaddress.ip_address(forms[0])
        and int(ipaddress.ip_address(unspecified)) > 0
    )
    assert [re.sub(r"\w", "x", text) for text in surrogates] == [
        re.sub(r"\w", "x", text) for text in forms
    ]
    assert re.fullmatch(r"(?!fe80::1)\w{4}::\w", link_local)


def test_detects_names_with_context_cues_particles_and_uppercase():
    cases = {
        "My name is Ingrid Holm. Ask Holm.": r"My name is (?!Ingrid)\w+ (?!Holm)(\w+)\. Ask \1\.",
        "Dear Olivia, thanks": r"Dear (?!Olivia)[A-Z][a-z]+, thanks",
        "Dear Olivia Lund": r"Dear (?!Olivia)\w+ (?!Lund)\w+",
        "JOHN Q. SMITH signed": r"(?!JOHN)[A-Z]+ Q\. (?!SMITH)[A-Z]{5} signed",
        "Mr. van der Berg": r"Mr\. van der (?!Berg)[A-Z][a-z]{3}",
        "Maria de la Cruz": r"(?!Maria)\w+ de la (?!Cruz)[A-Z][a-z]{3}",
        "г-жа Петрова и Петров, о Петровой": r"г-жа (?!Петров)([А-Я][а-я]{3}ов)а и \1, о \1ой",
    }
    for text, pattern in zip(replace_pii_in_texts(*cases), cases.values(), strict=True):
        assert re.fullmatch(pattern, text)


def test_surrogates_have_valid_check_digits():
    assert all(
        luhn_remainder(surrogate(KEY, "card", "4111111111111111", n)) == 0
        for n in range(8)
    )
    assert all(
        iban_remainder(surrogate(KEY, "iban", "GB82WEST12345698765432", n)) == 1
        for n in range(8)
    )


def test_given_names_are_permuted_within_gender_and_script():
    for names in GIVEN_NAMES.values():
        surrogates = [surrogate(KEY, "given_name", name) for name in names]
        assert sorted(surrogates) == sorted(names) and all(
            map(str.__ne__, names, surrogates)
        )


def test_name_surrogates_are_consistent_within_and_across_documents():
    first, second, third = replace_pii_in_texts(
        "Anna Berg met John Berg. Later BERG thanked Anna.",
        "Ask Mrs. Berg today.",
        "Ольга Петрова пришла.",
    )
    female_name, surname, male_name = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2\. Later (?i:\2) thanked \1\.", first
    ).groups()
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert (
        surname != "Berg"
        and surname.upper() in first
        and second == f"Ask Mrs. {surname} today."
    )
    assert re.fullmatch(
        r"(?!Ольга)[А-Я][а-я]+ (?!Петрова)[А-Я][а-я]{3}ова пришла\.", third
    )


def test_surrogates_are_consistent_across_formats_and_depend_on_key():
    formats = [
        "+1 (202) 555-0143",
        "202.555.0143",
        "+12025550143",
        "jo@example.org",
        "JO@EXAMPLE.ORG",
    ]
    spaced, dotted, plain, lower, upper = replace_pii_in_texts(*formats)
    assert (
        re.sub(r"\D", "", spaced) == "1" + dotted.replace(".", "") == plain[1:]
        and upper == lower.upper()
    )
    assert (
        replace_pii_in_texts(formats[0])
        == [spaced]
        != replace_pii_in_texts(formats[0], key=b"another made-up key")
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(
    any_plan,
):
    originals = [f"{i:02}@10.01" for i in range(60)]
    originals += [f"1.1.{a}.{b}" for a in range(10) for b in range(10)]
    originals += [
        f"Mr. {consonant}{vowel}"
        for consonant in "BCDFGHJKLMNPRSTVWZ"
        for vowel in "eiou"
    ]
    surrogates = replace_pii_in_texts(*originals, *originals)
    assert surrogates[: len(originals)] == surrogates[len(originals) :]
    assert len(set(surrogates)) == len(originals) and set(surrogates).isdisjoint(
        originals
    )


def test_preserves_edge_case_rows_and_replaces_pii_at_end_of_long_text():
    long_row = (None, "1 a. " * 100_000 + "jo@example.org")
    replaced_df = replace_personal_data(
        with_conflicting_columns(documents([*edge_case_rows(), long_row, long_row])),
        KEY,
    )
    assert_same_rows(
        replaced_df.where("size(surrogates) = 0").select("doc_id", "text"),
        edge_case_rows(),
    )
    changed_texts = [
        row.text for row in replaced_df.where("size(surrogates) = 1").collect()
    ]
    assert (
        changed_texts
        == [long_row[1][:-14] + surrogate(KEY, "email", "jo@example.org")] * 2
    )
    assert_columns_untouched(replaced_df)


def test_rejects_empty_key():
    with pytest.raises(ValueError, match="key"):
        replace_personal_data(make_numbered_docs(), b"")
