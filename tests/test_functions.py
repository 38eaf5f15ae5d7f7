"""Edge-case tests for the column expression helpers."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, sqrt, zip_with

from hearthmark.functions import dates, geo, numbers, text
from hearthmark.sources.tables import create_small_df
from tests.support import parse_utc, configured


def assert_function_outputs(
    spark, function, expected: dict, input_type: str = "string"
) -> None:
    df = create_small_df(spark, [(value,) for value in expected], f"value {input_type}")
    assert df.select(function(col("value"))).toArrow()[0].to_pylist() == list(
        expected.values()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_decimal_and_scientific_notation(spark, ansi):
    valid = {"3": 3.0, "-3.": -3.0, "+.5": 0.5, "1.5E2": 150.0, "007": 7.0}
    invalid = [
        "3d",
        "3f",
        " 3",
        "3\n",
        "",
        ".",
        "1,200",
        "NaN",
        "Infinity",
        "1e400",
        "0x10",
        "٣",
        "on request",
        None,
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_outputs(
            spark, numbers.parse_number, valid | dict.fromkeys(invalid)
        )


def test_parse_whole_number_preserves_precision(spark):
    valid = {
        "12": 12,
        "12.0": 12,
        "1.2e1": 12,
        str(2**63 - 1): 2**63 - 1,
        "9007199254740993.0": 2**53 + 1,
    }
    assert_function_outputs(
        spark,
        numbers.parse_whole_number,
        valid | dict.fromkeys(["12.5", str(2**63), "12L", " 12", "1e99", None]),
    )


def test_non_finite_numbers_become_null(spark):
    assert_function_outputs(
        spark,
        numbers.finite,
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
        "double",
    )


def test_safe_divide_returns_default_for_undefined_ratios(spark):
    expected = {2.0: -3.0, 0.0: -1.0, None: -1.0, 5e-324: -1.0}
    assert_function_outputs(
        spark,
        lambda divisor: numbers.safe_divide(lit(-6.0), divisor, -1.0),
        expected,
        "double",
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_timestamps_use_utc_regardless_of_session_time_zone(spark, zone):
    valid = {
        "2020-02-29": parse_utc("2020-02-29"),
        "2020-03-08 02:30:00": parse_utc("2020-03-08 02:30"),
    }
    invalid = [
        "2019-02-29",
        "2020-1-1",
        "2020-01-01T00:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01 ",
        "0000-01-01",
        "never",
    ]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert_function_outputs(
            spark,
            dates.parse_log_time,
            valid | dict.fromkeys([*invalid, "2020-01-01 10:00:60", "", None]),
        )
        expected_days = {
            parse_utc("2021-01-01 00:00:01"): date(2021, 1, 1),
            parse_utc("1969-12-31 23:59"): date(1969, 12, 31),
            None: None,
        }
        assert_function_outputs(spark, dates.utc_day, expected_days, "timestamp")
        version_names = {
            parse_utc("2020-03-08 02:30:05"): "2020_03_08_02_30_05",
            None: None,
        }
        assert_function_outputs(
            spark,
            lambda timestamp: dates.format_utc(timestamp, dates.VERSION_TIME_FORMAT),
            version_names,
            "timestamp",
        )


def test_clean_cell_changes_only_question_marks_and_surrounding_spaces(spark):
    assert_function_outputs(
        spark, text.clean_cell, {" a?b? ": "a b", "??": "", "\tÉ\n": "\tÉ\n"}
    )


def test_place_and_address_keys_normalize_case_and_spaces(spark):
    assert_function_outputs(
        spark,
        text.place_key,
        {" Cañada ": "CAÑADA", "straße": "STRASSE", "  ": None, None: None},
    )
    assert_function_outputs(
        spark, text.address_key, {" 1  oak   st, Elm ": "1 OAK ST, ELM"}
    )


def test_is_email_validates_format(spark):
    valid = ["a@b.c", "a.b@c..d", "é@ü.ß"]
    invalid = [
        "@b.c",
        "a@.c",
        "a@b.",
        "a.b@c",
        "a@b@c.d",
        "a b@c.d",
        "a@b.c\n",
        "a @b.c",
        "",
    ]
    assert_function_outputs(
        spark, text.is_email, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_safe_folder_names_are_short_ascii_and_unique(spark):
    names = ["Elm", "Elm ", "Elm_", "Élm", "../x", "", "x" * 5000, "x" * 5001]
    df = create_small_df(spark, [(name,) for name in names], "name STRING")
    folders = df.select(text.safe_folder_name(col("name"))).toArrow()[0].to_pylist()
    assert folders[0] == "Elm" and len(set(folders)) == len(names)
    assert all(
        folder.isascii() and "/" not in folder and 0 < len(folder) < 100
        for folder in folders
    )


def test_chord_to_km_returns_great_circle_distance_across_date_line(spark):
    west, east = (geo.unit_vector(lit(lon), lit(0.0)) for lon in (179.5, -179.5))
    chord = sqrt(numbers.array_sum(zip_with(west, east, lambda a, b: (a - b) ** 2)))
    assert spark.range(1).select(geo.chord_to_km(chord)).first()[0] == pytest.approx(
        6371 * math.pi / 180
    )
