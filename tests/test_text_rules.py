"""Tests for strict, per-value parsing of numbers, timestamps, CSV fields and JSON requests."""

import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import example, given
from hypothesis import strategies as st

from tests import awkward, plain
from tests.support import few_large_examples
from yardwatt.functions.delimited import split_fields
from yardwatt.functions.numbers import parse_number, format_decimal
from yardwatt.functions.times import floor_hour, format_iso_utc, parse_timestamp
from yardwatt.queries import ingestion


def batch_strategy(element_strategy):
    return st.lists(element_strategy, min_size=60, max_size=60)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame(pa.table({"value": values}), f"value {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def test_parse_number_accepts_decimal_comma_or_point_but_not_units(spark):
    texts = [" 1,5 ", "", "abc", "1.234,5", "1e3", "25F"]
    assert evaluate_expression(spark, parse_number("value"), texts) == [
        1.5,
        None,
        None,
        None,
        1000,
        None,
    ]


@few_large_examples
@given(batch_strategy(st.text("019 +-.,eEdf", max_size=6)))
@example(list(awkward.EDGE_CASE_NUMBERS))
def test_parse_number_matches_python_reference(spark, texts):
    assert evaluate_expression(spark, parse_number("value"), texts) == [
        plain.number(t) for t in texts
    ]


def test_offsets_are_converted_to_utc(spark):
    texts = ["2026-01-01T00:00:00Z", "2026-01-01 00:00:00+02:00", "junk"]
    expected = [
        datetime.datetime(2026, 1, 1),
        datetime.datetime(2025, 12, 31, 22),
        None,
    ]
    assert evaluate_expression(spark, parse_timestamp("value"), texts) == expected


TIME_PARTS = (
    "2024-02-29 2023-02-29 2024-03-10 1582-10-10 0001-01-01 0000-12-31 9999-12-31".split(),
    ["T02:30", " 00:00", "T23:59:59", " 23:00:00.9999999", "T24:00", "T1:00", ""],
    ["", "Z", "+00:00", "-01:30", "+23:59", "+24:00", "-05:60", "z"],
)


@few_large_examples
@given(batch_strategy(st.tuples(*map(st.sampled_from, TIME_PARTS)).map("".join)))
@example(list(awkward.EDGE_CASE_TIMESTAMPS))
def test_parse_timestamp_matches_python_reference(spark, texts):
    assert evaluate_expression(spark, parse_timestamp("value"), texts) == [
        plain.time(t) for t in texts
    ]


def test_preserves_timestamps_in_session_time_zone_dst_gap(spark):
    texts = ["2024-03-10 02:59:59.5", "1969-12-31 23:30"]
    floored = format_iso_utc(floor_hour(parse_timestamp("value")))
    assert evaluate_expression(spark, floored, texts) == [
        "2024-03-10T02:00:00Z",
        "1969-12-31T23:00:00Z",
    ]


def test_format_decimal_omits_exponent_and_trailing_zeros(spark):
    values = [2.0, 100.0, -0.0, -2.5, 0.001, 1.25e-5, 1.5e21, 12345678.5, None]
    expected = [
        "2",
        "100",
        "0",
        "-2.5",
        "0.001",
        "0.0000125",
        "15" + "0" * 20,
        "12345678.5",
        None,
    ]
    assert (
        evaluate_expression(spark, format_decimal("value"), values, "double")
        == expected
    )


@few_large_examples
@given(batch_strategy(st.text('ab;" ', max_size=9)))
def test_split_fields_matches_python_reference(spark, lines):
    assert evaluate_expression(spark, split_fields("value", ";"), lines) == [
        plain.fields(t) for t in lines
    ]


def test_split_fields_handles_very_long_quoted_fields(spark):
    field = 'x;"' * 100_000
    line = 'a;"' + field.replace('"', '""') + '";b'
    assert evaluate_expression(spark, split_fields("value", ";"), [line]) == [
        ["a", field, "b"]
    ]


def test_request_validation_matches_python_reference(result_of, data_dir):
    requests = pq.read_table(f"{data_dir}/scoring_requests.parquet").to_pylist()
    expected = {
        (r["request_id"], r["terminal_id"], *plain.parse_request(r["payload"]))
        for r in requests
    }
    actual = result_of(ingestion.validate_requests, data_dir).to_pylist()
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)
