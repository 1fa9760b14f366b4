"""Tests for column functions on synthetic strings, many of them deliberately malformed."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest
from pyspark.sql.functions import lit, transform

from millwright.functions.csv_fields import field_text, split_fields, parse_field
from millwright.functions.text import build_hash_key, list_entries, normalize_text
from millwright.functions.times import (
    parse_date,
    parse_timestamp,
    utc_date,
    utc_hour,
    format_utc,
)
from millwright.sources.schemas import BOOLEAN, DOUBLE, INT
from tests.awkward_plant import LOOK_ALIKE_TIMES
from tests.samples import at, make_df, values


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def any_zone(request, configure):
    configure("spark.sql.session.timeZone", request.param)


def assert_column_mapping(spark, column_fn, expected):
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(values(input_df.withColumn("result", column_fn("text")))) == expected


def test_normalize_text_lowercases_and_trims_only_spaces(spark):
    expected = {
        " Night  Shift ": "night  shift",
        "SPÄT": "spät",
        "A\t": "a\t",
        " ": "",
        None: None,
    }
    assert_column_mapping(spark, normalize_text, expected)


def test_list_entries_preserves_order_and_duplicates(spark):
    assert_column_mapping(
        spark, list_entries, {"B, a ,,b,": ["b", "a", "b"], " , ": [], None: None}
    )


def test_hash_key_skips_nulls_but_keeps_empty_strings(spark):
    hash_inputs = {"b": "a||b||c", "": "a||||c", None: "a||c"}
    expected = {
        part: hashlib.sha256(text.encode()).hexdigest()
        for part, text in hash_inputs.items()
    }
    assert_column_mapping(
        spark, lambda part: build_hash_key(lit("a"), part, lit("c")), expected
    )


@pytest.mark.usefixtures("any_zone")
def test_timestamps_parse_as_utc_unless_offset_is_given(spark):
    expected = {
        "2025-04-01": at("00:00"),
        "2025-04-01 08:15": at("08:15"),
        " 2025-04-01T08:15:30.25\t": at("08:15:30.250"),
        "2025-04-01T08:15:00Z": at("08:15"),
        "2025-04-01 08:15:00+01:00": at("07:15"),
        "2025-04-01 08:15:00.5-05:30": at("13:45:00.500"),
        "2025-03-30 02:30:00": at("2025-03-30T02:30"),
    }
    assert_column_mapping(spark, parse_timestamp, expected)


@pytest.mark.usefixtures("any_zone")
def test_invalid_timestamps_parse_to_null(spark):
    invalid_inputs = [
        "",
        "soon",
        "01/04/2025 08:00",
        "2025-02-30",
        "2025-04-01 25:00:00",
        "08:00",
        None,
    ]
    assert_column_mapping(
        spark,
        parse_timestamp,
        dict.fromkeys([*invalid_inputs, "08:00:00-05:00", "01-04-2025"]),
    )


@pytest.mark.usefixtures("any_zone")
@pytest.mark.parametrize("parse", [parse_timestamp, parse_date])
def test_malformed_timestamp_like_strings_parse_to_null(spark, parse):
    assert_column_mapping(spark, parse, dict.fromkeys(LOOK_ALIKE_TIMES))


def test_parse_date_ignores_time_and_offset(spark):
    valid_inputs = [
        "2025-04-01",
        " 2025-04-01 ",
        "2025-04-01 99:00",
        "2025-04-01T23:30:00-05:00",
    ]
    invalid_inputs = ["2025-02-30", "01.04.2025", "2025-04-01x", "", None]
    expected = {
        **dict.fromkeys(valid_inputs, date(2025, 4, 1)),
        **dict.fromkeys(invalid_inputs),
    }
    assert_column_mapping(spark, parse_date, expected)


@pytest.mark.usefixtures("any_zone")
def test_explicit_timestamp_format_parses_only_matching_strings(spark):
    expected = {"01.04.2025 08:15": at("08:15"), "2025-04-01 08:15": None}
    assert_column_mapping(
        spark, lambda text: parse_timestamp(text, "dd.MM.yyyy HH:mm"), expected
    )


@pytest.mark.usefixtures("any_zone")
def test_datetime_functions_use_utc_before_and_after_epoch(spark):
    timestamps_df = make_df(
        spark, "t timestamp", [(at("1969-12-31T23:59:59.5"),), (at("23:30"),)]
    )
    assert values(
        timestamps_df.select(utc_date("t"), utc_hour("t"), format_utc("t"))
    ) == [
        (date(1969, 12, 31), at("1969-12-31T23:00"), "1969-12-31 23:59:59.5"),
        (date(2025, 4, 1), at("23:00"), "2025-04-01 23:30:00"),
    ]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (INT, {"+7": 7, "-7": -7, "7.0": None, "12 pcs": None, "2147483648": None}),
        (
            DOUBLE,
            {
                ".5": 0.5,
                "1e3": 1000.0,
                "7": 7.0,
                "12,5": None,
                "70F": None,
                "0x1p3": None,
            },
        ),
        (BOOLEAN, {"TRUE": True, "false": False, "yes": None, "0": None}),
    ],
)
def test_parse_field_accepts_only_valid_literals_for_data_type(
    spark, data_type, expected
):
    assert_column_mapping(spark, lambda text: parse_field(text, data_type), expected)


def test_splits_fields_on_unquoted_commas(spark):
    expected = {
        'a,"b,c",,"", d ,': ["a", "b,c", None, None, " d ", None],
        '"5"" pin"': ['5" pin'],
    }
    assert_column_mapping(
        spark, lambda line: transform(split_fields(line), field_text), expected
    )
