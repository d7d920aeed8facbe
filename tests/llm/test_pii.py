"""PII detection and redaction tests. All addresses, numbers and credentials in this file are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrec.llm import queries
from tallyrec.llm.pii import BASE_KINDS, find_personal_data, redact, build_span_finder
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    read_fixture_rows,
    add_extra_columns,
)
from tests.support import assert_rows, data_dir

FIND_SPANS = build_span_finder()


def find_spans_with_regex(text: str) -> list[tuple]:
    """Find spans of the base PII kinds by running one regex per kind over the full text."""

    def extract_digits(value):
        return [int(char) for char in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = [
        (m.start(), i, m.end())
        for i, (pattern, is_valid) in enumerate(rules)
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return [
        (BASE_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


TEXT_FRAGMENTS = [
    *"@.-+ ()aé😀01",
    "25",
    "256",
    "0007",
    "4111",
    "1111",
    "1.2.3",
    "x.org",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "4111 1111 1111 1111", "+1 (555) 010", "٣"]),
        max_size=30,
    ).map("".join)
)
def test_anchor_expansion_matches_full_text_regex(text):
    assert [
        span for span in FIND_SPANS(text) if span[0] in BASE_KINDS
    ] == find_spans_with_regex(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 a@b.example@c.example", [("email", "a@b.example")]),
        ("999.1.2.3.4 and 10.0.0.1.", [("ip", "10.0.0.1")]),
        ("4111 1111 1111 1112, 4111-1111-1111-1111", [("card", "4111-1111-1111-1111")]),
        (
            "write to ann [at] mail [dot] example",
            [("spelled_email", "ann [at] mail [dot] example")],
        ),
        ("db://ann:pa$$@localhost/x", [("url_login", "ann:pa$$")]),
        (
            "from 2001:db8::8a2e:370:7334 at 10:20:30 in std::vector",
            [("ipv6", "2001:db8::8a2e:370:7334")],
        ),
        ("Tel.: (555) 010-9999; hotel 1234567", [("local_phone", "(555) 010-9999")]),
        (
            "IBAN GB82 WEST 1234 5698 7654 32, IBAN GB83WEST12345698765432",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        (
            "Account no. 12345678, account 4111111111111111",
            [("account", "12345678"), ("card", "4111111111111111")],
        ),
        ("SSN: 123-45-6789, SSN 000-45-6789", [("ssn", "123-45-6789")]),
        (
            "at 12 Made Up Street, past 12 streets",
            [("street_address", "12 Made Up Street")],
        ),
        (
            'API_KEY = "madeup12345678", token: punctuation',
            [("secret", "madeup12345678")],
        ),
        ("version 3.1, 1 + 2, a@b, 12 345", []),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in FIND_SPANS(text)
    ] == expected


@pytest.mark.parametrize(
    "unit",
    ["1", "1.", "1 ", "a@", "+1", "a:", "token=", "a (at)", "://a:", "a.", "tel 1"],
)
def test_adversarial_input_takes_linear_time(unit):
    start_time = time.process_time()
    FIND_SPANS(unit * 40_000 + "@")
    assert time.process_time() - start_time < 3


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [*make_edge_case_documents(), (9, "x" * 2_000_000 + " a@b.example")]
    result = find_personal_data(add_extra_columns(documents(spark, rows), "spans"))
    expected = [
        (doc_id, [("email", 2_000_001, 2_000_012)] if doc_id == 9 else [])
        for doc_id, _ in rows
    ]
    assert_rows(result.select("doc_id", "spans"), expected)
    assert find_personal_data(documents(spark, [])).count() == 0


def test_redaction_merges_overlapping_spans(spark):
    pii_df = find_personal_data(
        documents(spark, ["é 1.2.3.4@x.example or +1 555 010 9999.", None, "clean"])
    )
    assert_rows(
        redact(pii_df).select("doc_id", "text"),
        [(0, "é [EMAIL] or [PHONE]."), (1, None), (2, "clean")],
    )


def test_query_matches_full_text_regex(spark):
    rows_by_id = collect_by_id(queries.personal_data(spark, data_dir("sf0.01")))
    for document in read_fixture_rows("sf0.01", "documents"):
        spans, row = find_spans_with_regex(document["text"]), rows_by_id.pop(
            document["doc_id"]
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            sum(s[0] == kind for s in spans) for kind in BASE_KINDS
        ]
        assert set(serialized_spans) <= set(row["spans"].split(","))
    assert not rows_by_id
