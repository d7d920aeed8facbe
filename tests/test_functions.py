from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyrec.functions import parsing, text
from tallyrec.functions.arrays import encode, factorize_keys
from tallyrec.functions.clock import batch_number, batch_start
from tallyrec.functions.numeric import floor_div, is_finite, truncate
from tallyrec.functions.tiles import top_k_per_probe
from tests import brute_force
from tests.support import assert_rows, timestamp_at, table


def assert_column_function(spark, function, input_type: str, cases: dict) -> None:
    df = table(spark, list(enumerate(cases)), f"place int, value {input_type}")
    assert_rows(
        df.select("place", function(col("value"))), list(enumerate(cases.values()))
    )


@pytest.mark.parametrize(
    "separator, split", [(" ", text.split_at_spaces), ("\t", text.split_at_tabs)]
)
def test_separator_split_drops_only_trailing_empty_tokens(spark, separator, split):
    cases = {
        "a__b_": ["a", "", "b"],
        "_a": ["", "a"],
        "": [""],
        "__": [],
        "a\n_": ["a\n"],
        "a_\n": ["a", "\n"],
    }
    assert_column_function(
        spark,
        split,
        "string",
        {line.replace("_", separator): words for line, words in cases.items()}
        | {None: None},
    )


def test_whitespace_split_matches_only_ascii_whitespace(spark):
    cases = {
        "\ta  b\t": ["a", "b"],
        "  ": [""],
        "\x00\x01a\x01b\x0b\x0cc\x1f": ["a\x01b", "c"],
        " a　b": [" a　b"],
    }
    assert_column_function(spark, text.split_at_whitespace, "string", cases)


def test_integer_parsing_is_strict(spark):
    valid = {"+007": 7, "-2147483648": -(2**31), "0" * 40 + "1": 1, "-0": 0}
    invalid = ["2147483648", " 1", "1 ", "1\n", "1.0", "", "+", "١", "1L"]
    assert_column_function(
        spark, parsing.int32, "string", valid | dict.fromkeys(invalid)
    )
    assert_column_function(
        spark,
        parsing.int64,
        "string",
        {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
    )


def test_decimal_parsing_is_strict(spark):
    invalid = ["3.", ".5", "3,5", "1e3", "NaN", "Infinity", "3.5d"]
    assert_column_function(
        spark,
        parsing.plain_decimal,
        "string",
        {"+03.50": 3.5, "-1": -1.0} | dict.fromkeys(invalid),
    )


def test_date_parsing_requires_valid_date_and_exact_format(spark):
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-2-03",
        " 2024-02-03",
        "2024-02-03 00:00:00",
        "2024-02-03\n",
        "",
    ]
    assert_column_function(
        spark,
        parsing.calendar_date,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_numeric_functions_handle_edge_cases(spark):
    assert_column_function(
        spark,
        lambda x: floor_div(x, 10),
        "bigint",
        {-1: -1, -10: -1, 9: 0, -(2**63): -(2**63) // 10},
    )
    assert_column_function(
        spark, truncate, "double", {0.5: 0.0, -1.5: -1.0, 4.5: 4.0, 1e30: 1e30}
    )
    assert_column_function(
        spark,
        is_finite,
        "double",
        {1.0: True, float("nan"): False, float("inf"): False, float("-inf"): False},
    )


def test_batch_interval_includes_start_and_excludes_end(spark):
    cases = {
        timestamp_at(0): timestamp_at(0),
        timestamp_at(4.999999): timestamp_at(0),
        timestamp_at(5): timestamp_at(5),
        timestamp_at(-0.000001): timestamp_at(-5),
    }
    assert_column_function(
        spark,
        lambda timestamp: batch_start(batch_number(timestamp, 5), 5),
        "timestamp",
        cases,
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.sampled_from([-2.0, 0.0, 0.5, 0.5 + 1e-12, 0.5 + 2e-9, 7e5]),
        )
    ),
    st.integers(1, 4),
)
def test_top_k_rounds_to_nine_decimals_and_breaks_ties_by_position(entries, k):
    entries.sort(key=lambda entry: entry[0])
    probes = np.array([e[0] for e in entries], dtype=np.int64)
    scores = np.array([e[1] for e in entries])
    expected = brute_force.rank_top_k(
        {(probe, position): score for position, (probe, score) in enumerate(entries)}, k
    )
    assert sorted(zip(*top_k_per_probe(probes, scores, k))) == sorted(
        (position, rank) for _, position, _, rank in expected
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 2), st.booleans()),
        min_size=1,
    )
)
def test_factorize_keys_assigns_one_code_per_distinct_key(keys):
    columns = zip(zip(*keys), (pa.string(), pa.int64(), pa.bool_()))
    codes = factorize_keys(
        pa.table([pa.array(*column) for column in columns], names=["a", "b", "c"])
    )
    assert len(set(keys)) == len(set(codes)) == len(set(zip(keys, codes)))


def test_encode_assigns_codes_in_ascending_id_order():
    ids, codes = encode(pa.array(["b", "a_b", "b", "B"]))
    assert ids.to_pylist() == ["B", "a_b", "b"] and codes.tolist() == [2, 1, 2, 0]
