import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from sitewatch.functions import dates, text


def apply(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", column_fn("value")).collect())


def test_iso_day_returns_utc_date(spark):
    expected = {
        "2024-03-05": date(2024, 3, 5),
        "2024-02-29 23:59": date(2024, 2, 29),
        "2024-03-05T23:59:59.9999999999Z": date(2024, 3, 5),
        "2024-03-05T23:30:00-02:00": date(2024, 3, 6),
        "2024-03-05T23:30-00:30": date(2024, 3, 6),
        "2024-01-01 00:45:00.5+03:00": date(2023, 12, 31),
        "2024-03-05T22:00+23:00": date(2024, 3, 4),
        "0001-01-01": date(1, 1, 1),
    }
    assert apply(spark, dates.iso_day, expected) == expected


def test_iso_day_returns_null_for_invalid_dates(spark):
    invalid_values = [
        None,
        "",
        "2024",
        "45356",
        "2024-3-5",
        "05/03/2024",
        "2023-02-29",
        "0000-01-01",
    ]
    invalid_suffixes = [
        " ",
        "\n",
        " tbc",
        "Z",
        "T",
        " 24:00",
        " 12:60",
        " 12:00:60",
        " 12:00:00.",
        " 12:00+3",
    ]
    invalid_values += [
        " 2024-03-05",
        "２０２４-03-05",
        *("2024-03-05" + suffix for suffix in invalid_suffixes),
    ]
    assert apply(spark, dates.iso_day, invalid_values) == dict.fromkeys(invalid_values)


def test_day_first_dates_are_parsed_strictly(spark):
    invalid_values = [
        "30/02/2024",
        "5/3/2024",
        "05/03/24",
        "05/03/2024 ",
        "2024-03-05",
        None,
    ]
    expected = {"05/03/2024": date(2024, 3, 5)} | dict.fromkeys(invalid_values)
    assert apply(spark, dates.day_first_day, expected) == expected


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2024, 2, 29), 12, date(2023, 2, 28)),
        (date(2025, 1, 31), 2, date(2024, 11, 30)),
    ],
)
def test_subtract_months_clamps_to_month_end(day, months, expected):
    assert dates.subtract_months(day, months) == expected


def test_json_is_compact_and_keeps_nulls(spark):
    values = [None, "", "007", 'a "b" \\ / \n\t\x01', "é𠀋"]
    json_options = {"ensure_ascii": False, "separators": (",", ":")}
    expected = {value: json.dumps({"value": value}, **json_options) for value in values}
    assert apply(spark, text.json_object, values) == expected


def test_file_pattern_treats_only_asterisk_as_wildcard(spark):
    expected = {
        "a_%\\.x": True,
        "a_1\n2%\\.x": True,
        "ab%\\.x": False,
        "A_%\\.x": False,
    }
    actual = apply(
        spark, lambda name: text.matches_pattern(col(name), "a_*%\\.x"), expected
    )
    assert actual == expected


@pytest.mark.parametrize("value", ["it's", "back\\slash\\", "${env:HOME}", "", None])
def test_text_literal_round_trips(spark, value):
    assert spark.range(1).selectExpr(text.text_literal(value)).first()[0] == value
