"""Tests comparing Spark column functions to Python reference results."""

import csv
import io
import math
import random
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulcast.functions.csv_text import field_text, split_raw_fields, strict_cast
from haulcast.functions.names import fold_name
from haulcast.functions.numbers import plain_decimal, round_report
from haulcast.functions.wall_time import week_start, interval_to_seconds
from haulcast.functions.weather_api import weather_request_path
from haulcast.schemas import DATE, DOUBLE, INT, STRING, TIMESTAMP_NTZ
from tests.building import evaluate_column_function

EDGE_CASE_TEXT = st.text('a ,"\\\r\n\t#\x00é\N{BYTE ORDER MARK}\uffff', max_size=6)


def parse_record_fields(line, field_count):
    return F.transform(split_raw_fields(line, field_count), field_text)


def test_report_rounding_matches_numpy(spark):
    values = [28.125, 1.015, 10.075, *(np.arange(-2000, 2000) * 0.0025).tolist()]
    rounded = evaluate_column_function(
        spark, lambda value: round_report(value, 2), values, DOUBLE
    )
    assert rounded[:3] == [28.12, 1.01, 10.07]
    assert rounded == np.round(values, 2).tolist()


def test_plain_decimal_uses_shortest_form_without_exponent(spark):
    rng = random.Random(1)
    values = [12.5, 3.0, -0.0007, 0.0, 100.0, 1e-9, 2e23, 0.1 + 0.2]
    values += [round(rng.uniform(-180, 180), rng.randint(0, 17)) for _ in range(2000)]
    values += [rng.uniform(-1e-4, 1e-4) for _ in range(200)]
    expected = [np.format_float_positional(value + 0.0, trim="0") for value in values]
    assert evaluate_column_function(spark, plain_decimal, values, DOUBLE) == expected


def test_builds_weather_request_path_only_for_finite_coordinates(spark):
    coordinates = [(33.5898, -7.6038), (math.nan, 1.0), (1.0, -math.inf)]
    assert evaluate_column_function(
        spark, weather_request_path, coordinates, DOUBLE
    ) == [
        "/v1/forecast?latitude=33.5898&longitude=-7.6038&past_days=30&forecast_days=1"
        "&daily=precipitation_sum,wind_speed_10m_max,temperature_2m_max"
        "&timezone=Africa%2FCasablanca",
        None,
        None,
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=100),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_python_csv_writer_output_round_trips(spark, records, quoting):
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    fields = evaluate_column_function(
        spark, lambda line: parse_record_fields(line, 3), lines, STRING
    )
    assert fields == [[field or None for field in record] for record in records]


def test_malformed_records_parse_to_null(spark):
    # Synthetic, deliberately malformed CSV lines.
    malformed_lines = ['a"b,c', '"a"b,c', '"a,c', 'a, "c"', "a", "a,b,c", "a\nb,c"]
    assert set(
        evaluate_column_function(
            spark, lambda line: parse_record_fields(line, 2), malformed_lines, STRING
        )
    ) == {None}


def test_long_quoted_field_is_not_truncated(spark):
    line = '"' + 'x"",' * 50_000 + '",b'
    (fields,) = evaluate_column_function(
        spark, lambda text: parse_record_fields(text, 2), [line], STRING
    )
    assert fields == ['x",' * 50_000, "b"]


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            INT,
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", " 1", "1\n", "٣"],
        ),
        (DOUBLE, {"1.": 1.0, "-.5e1": -5.0}, ["nan", "inf", "1e999", "1d", "1,5", "."]),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-29", "2024-02-29T"],
        ),
        (
            TIMESTAMP_NTZ,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            ["2024-03-10 24:00:00", "2024-03-10 23:59:60", "2024-03-10T02:30:00"],
        ),
    ],
)
def test_strict_cast_parses_valid_values_and_nulls_invalid_ones(spark, kind, good, bad):
    values = evaluate_column_function(
        spark, lambda text: strict_cast(text, kind), [*good, *bad], STRING
    )
    assert values == [*good.values(), *[None] * len(bad)]


def test_timestamp_ntz_functions_ignore_dst_transitions(spark):
    timestamp_pairs = [
        (datetime(2024, 3, 10, 4), datetime(2024, 3, 10, 1)),
        (datetime(2024, 1, 1), datetime(2024, 1, 1, 0, 0, 0, 1)),
    ]
    assert evaluate_column_function(
        spark,
        lambda end, start: interval_to_seconds(end - start),
        timestamp_pairs,
        TIMESTAMP_NTZ,
    ) == [10_800, -1]
    sunday_night = [datetime(2024, 3, 10, 23, 59)]
    assert evaluate_column_function(spark, week_start, sunday_night, TIMESTAMP_NTZ) == [
        date(2024, 3, 4)
    ]


def test_fold_name_normalizes_accents_case_and_spaces(spark):
    names = ["  Béni   MELLAL ", "ЁЛКА", "a\tb", ""]
    assert evaluate_column_function(spark, fold_name, names, STRING) == [
        "beni mellal",
        "елка",
        "a\tb",
        "",
    ]
