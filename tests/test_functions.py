"""Tests for numeric, timestamp and JSON column expressions. Malformed timestamps and payloads are synthetic."""

import json
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from rainfare.functions import numbers, payloads, times
from rainfare.schemas import (
    BIGINT,
    DOUBLE,
    TIMESTAMP,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)
from tests.building import parse_naive_datetime, make_df, parse_utc_datetime, values

JSON_TEXT = st.text(alphabet='ab1-"\\:,{}[] \né', max_size=6)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**63), 2**63 - 1)
    | st.floats(-1e30, 1e30)
    | JSON_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_TEXT, children, max_size=3),
    max_leaves=6,
)
JSON_OBJECTS = st.lists(
    st.dictionaries(JSON_TEXT | st.just("_city"), JSON_VALUES, max_size=4), min_size=20
)


def apply_column_function(spark, function, data_type, inputs) -> list:
    df = make_df(spark, [{"x": value} for value in inputs], build_schema(x=data_type))
    return values(df.select(function(col("x"))))


def assert_function_outputs(spark, function, data_type, expected: dict) -> None:
    assert (
        dict(
            zip(
                expected,
                apply_column_function(spark, function, data_type, expected),
                strict=True,
            )
        )
        == expected
    )


def test_cents_rounds_half_away_from_zero(spark):
    expected = {
        19.99: 1999,
        0.005: 1,
        -0.005: -1,
        1.005: 101,
        2.675: 268,
        0.0049: 0,
        None: None,
        1e30: None,
    }
    assert_function_outputs(spark, numbers.cents, DOUBLE, expected)


def test_report_rounding_tolerates_floating_point_error(spark):
    assert_function_outputs(
        spark,
        numbers.round_half_away,
        DOUBLE,
        {2.3449999999999998: 2.35, -2.345: -2.35, 2.344999: 2.34},
    )
    assert_function_outputs(
        spark, numbers.round_half_even, DOUBLE, {2.3450000000000006: 2.34, 2.355: 2.36}
    )


def test_parses_only_valid_iso_timestamps(spark):
    valid_cases = {
        "2025-03-09T02:30:00": parse_utc_datetime("2025-03-09 02:30"),
        "2025-05-06T10:00:00.5Z": parse_utc_datetime("2025-05-06 10:00:00.5"),
        "2025-05-06T23:00:00.123456-05:00": parse_utc_datetime(
            "2025-05-07 04:00:00.123456"
        ),
    }
    invalid_inputs = [
        None,
        "now",
        "2025-05-06",
        "2025-05-06 10:00:00",
        " 2025-05-06T10:00:00",
        "2025-05-06T10:00:00\n",
        "2025-02-29T10:00:00",
        "2025-05-06T10:00:60",
        "2025-05-06T10:00:00.1234567",
        "2025-05-06T10:00:00+0100",
    ]
    assert_function_outputs(
        spark, times.parse_stamp, TEXT, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_epoch_seconds_only_from_1970_through_9999(spark):
    max_epoch = 253_402_300_799
    expected = {
        0: parse_utc_datetime("1970-01-01"),
        max_epoch: parse_utc_datetime("9999-12-31 23:59:59"),
        -1: None,
        max_epoch + 1: None,
    }
    assert_function_outputs(spark, times.parse_epoch, BIGINT, expected)


def test_iso_timestamps_round_trip(spark):
    timestamps = [
        parse_utc_datetime("2025-11-02 04:30"),
        parse_utc_datetime("2025-03-09 02:30:00.000120"),
    ]
    assert (
        apply_column_function(
            spark,
            lambda x: times.parse_stamp(times.format_iso_timestamp(x)),
            TIMESTAMP,
            timestamps,
        )
        == timestamps
    )


def test_time_functions_match_python_datetime_before_and_after_epoch(spark):
    starts = [
        parse_naive_datetime("1969-12-28 23:59:58.5"),
        parse_naive_datetime("2025-03-08 00:30"),
        parse_naive_datetime("2025-11-01 00:59:59.999999"),
    ]
    timestamps = [
        start + timedelta(hours=hours)
        for start in starts
        for hours in range(0, 170, 13)
    ]

    def extract_time_parts(x):
        seconds = times.epoch_seconds(x)
        derived_columns = (
            times.from_epoch_seconds(seconds),
            times.hour_of_day(seconds),
            times.day_of_week(seconds),
        )
        return struct(*derived_columns, times.hour_start(x), times.month_label(x))

    assert [
        tuple(parts.values())
        for parts in apply_column_function(
            spark, extract_time_parts, TIMESTAMP_NTZ, timestamps
        )
    ] == [
        (
            timestamp.replace(microsecond=0),
            timestamp.hour,
            timestamp.isoweekday() % 7 + 1,
            timestamp.replace(minute=0, second=0, microsecond=0),
            f"{timestamp:%Y-%m}",
        )
        for timestamp in timestamps
    ]


def test_local_time_is_null_for_out_of_range_utc_offset(spark):
    noon = lit(parse_utc_datetime("2025-05-06 12:00"))
    assert_function_outputs(
        spark,
        lambda x: times.to_local_ntz(noon, x),
        BIGINT,
        {-14_400: parse_naive_datetime("2025-05-06 08:00"), 2**62: None},
    )


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    valid = [
        "{}",
        ' \n{"a": 1, "a": 2}\t',
        '{"_end": {"x": [1]}}',
        '{"a": "' + "é" * 100_000 + '"}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
        '{},{"_end":"0"}]',
        "{} // note",
    ]
    assert_function_outputs(
        spark,
        payloads.is_json_object,
        TEXT,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_parses_only_finite_decimal_strings(spark):
    invalid_cases = dict.fromkeys(
        ["--", "", "NaN", "Infinity", "1e999", "5d", "0x10", "true", None]
    )
    assert_function_outputs(
        spark,
        payloads.decimal_number,
        TEXT,
        {"-7.25": -7.25, "3": 3.0, "1.0E2": 100.0} | invalid_cases,
    )


def reference_json_skeleton(value):
    if isinstance(value, dict):
        return {key: reference_json_skeleton(item) for key, item in value.items()}
    if isinstance(value, list):
        return [reference_json_skeleton(item) for item in value]
    return {str: "", int: 0, float: 0}.get(type(value), value)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(documents=JSON_OBJECTS, indent=st.sampled_from([None, 2]))
def test_json_transforms_match_python_reference(spark, documents, indent):
    json_strings = [json.dumps(document, indent=indent) for document in documents]
    upserted = apply_column_function(
        spark,
        lambda x: payloads.upsert_members(x, {"_city": lit('A "b"')}),
        TEXT,
        json_strings,
    )
    assert [json.loads(text) for text in upserted] == [
        document | {"_city": 'A "b"'} for document in documents
    ]
    assert all(text.count('"_city"') == 1 and "\n" not in text for text in upserted)
    assert [
        json.loads(text)
        for text in apply_column_function(spark, payloads.skeleton, TEXT, json_strings)
    ] == reference_json_skeleton(documents)
