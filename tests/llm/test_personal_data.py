"""Test anchor-based PII detection against reference regexes. All addresses, numbers and secrets are synthetic."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    read_table,
    write_tables,
)
from tests.support import rows
from wicketworks.llm import queries
from wicketworks.llm.pii import (
    BASE_KINDS,
    build_anchor_automaton,
    find_spans,
    redact_pii,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- ()_aZ019İ😀٣",
    "x@y.z",
    "1.2",
    ".255",
    ".256",
    ".007",
    "4111 1111 1111 1111",
    "+1 555",
    "555-0100",
]
REPEATED_FRAGMENTS = [
    "a",
    "@",
    "a@",
    "1",
    "1.",
    "+1",
    ":",
    "a://b:",
    "token=",
    "[at]",
    "1 A Street ",
    "4111 ",
    "4111-1111 ",
]


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    if kind == "card":
        luhn_digits = [
            2 * digit - 9 * (digit > 4) if i % 2 else digit
            for i, digit in enumerate(reversed(digits))
        ]
        return 14 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def find_spans_with_regex(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_regex_reference(text):
    assert [
        span
        for span in find_spans(build_anchor_automaton(), text)
        if span[0] in BASE_KINDS
    ] == find_spans_with_regex(text)


@pytest.mark.parametrize(
    "kind, before, value, after",
    [
        ("spelled_email", "write to ", "jo.doe [at] example [dot] org", " today"),
        ("ipv6", "from ", "2001:db8::8a2e:370:7334", ", twice"),
        ("cued_phone", "Phone: ", "(555) 010-0199", "."),
        ("cued_phone", "<tel:", "555-0100", ">"),
        ("credentials", "ftp://", "jo:hunter2", "@localhost/x"),
        ("iban", "IBAN: ", "GB82 WEST 1234 5698 7654 32", " please"),
        ("account", "Account no. ", "00-123456", "!"),
        ("account", "SSN: ", "000-12-3456", ""),
        ("secret", 'AUTH_TOKEN = "', "made4up0token", '";'),
        ("address", "lives at ", "12B Made Up Street", ", upstairs"),
    ],
)
def test_detects_pii_from_context_cues(kind, before, value, after):
    assert find_spans(build_anchor_automaton(), before + value + after) == [
        (kind, len(before), len(before + value))
    ]


@pytest.mark.parametrize(
    "kind, before, value, after",
    [
        ("run_on_card", "pay with ", "4111 1111 1111 1111", " 12/29"),
        ("run_on_card", "order 2024 ", "4111-1111-1111-1111", "."),
        ("run_on_card", "", "3782 822463 10005", " 10.0.0.1"),
        ("run_on_card", "10.0.0.1 ", "4111111111111111", ""),
        ("run_on_card", "+1 (555) 010-0199 ", "4111 1111 1111 1111", ""),
        ("run_on_card", "both ", "4111 1111 1111 1111 5500 0000 0000 0004", " work"),
        ("run_on_phone", "call ", "+1 (555) 010-0199", " 192.0.2.17"),
        ("run_on_phone", "call ", "+44 20 7946 0958", ". 2024 was long"),
    ],
)
def test_detects_cards_and_phones_adjacent_to_other_numbers(kind, before, value, after):
    actual = [
        span
        for span in find_spans(build_anchor_automaton(), before + value + after)
        if span[0] == kind
    ]
    assert actual == [(kind, len(before), len(before + value))]


def test_standalone_numbers_are_reported_once():
    text = "4111 1111 1111 1111 or +1 555 010 0199 22 will do"
    assert find_spans(build_anchor_automaton(), text) == find_spans_with_regex(text)


@pytest.mark.parametrize(
    "text",
    [
        "IBAN GB83 WEST 1234 5698 7654 3X has a wrong checksum",
        "a password: required; the hotel 5550100; take into account 12 things",
        "at 12:30:45 see https://example.org/a and std::vector, or dead::beef",
        "we crossed 2 wide roads and one street, version 1.2.3",
        "a table of 7310 4111 1111 1111 1111 9020 3355, and 4111 1111 1111 1112 2029/12 with a wrong check digit",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert find_spans(build_anchor_automaton(), text) == []


@pytest.mark.parametrize("unit", REPEATED_FRAGMENTS)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(build_anchor_automaton(), unit * 100_000 + "@")
    assert time.process_time() - start_time < 10


def test_redaction_replaces_pii_with_tags(spark):
    documents = [
        (1, "é jo@example.org, 4111 1111 1111 1111 or 1.2.3.4@a.b."),
        (2, None),
        (3, ""),
        (4, "Clean."),
    ]
    actual = rows(
        create_documents_df(spark, documents).select(
            "doc_id", redact_pii(col("text")).alias("text")
        )
    )
    assert actual == [(1, "é <EMAIL>, <CARD> or <EMAIL>."), *documents[1:]]


def test_query_matches_regex_reference(spark, sample, tmp_path):
    documents = read_table(sample, "documents") + edge_case_rows()
    expected = []
    for doc_id, text in documents:
        spans = find_spans_with_regex(text or "")
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in BASE_KINDS),
                digest,
            )
        )
    actual = rows(
        queries.personal_data_spans(spark, write_tables(tmp_path, documents=documents))
    )
    assert [row[:-1] for row in actual] == sort_rows(expected)
    assert any("secret:" in row[-1] for row in actual)


def test_empty_input(spark, tmp_path):
    assert (
        rows(queries.personal_data_spans(spark, write_tables(tmp_path, documents=[])))
        == []
    )
