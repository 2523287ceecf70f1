"""Tests for ID cleaning, timestamp and count parsing, and business rule boundaries."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import struct

from stallwatch.functions.text import (
    as_text,
    clean_id,
    is_junk_column,
    read_count,
    trimmed,
)
from stallwatch.functions.times import (
    read_log_time,
    read_time,
    seconds_between,
    week_of,
)
from stallwatch.rules import DEFAULT_RULES, Rules
from tests.support import create_df

PARSEABLE_TIMESTAMPS = {
    "2024-03-05 09:03:07": datetime(2024, 3, 5, 9, 3, 7),
    "2024/3/5 9:03": datetime(2024, 3, 5, 9, 3),
    "2024-03-05T23:59:59": datetime(2024, 3, 5, 23, 59, 59),
    "\u30002024/02/29\t": datetime(2024, 2, 29),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "9999-12-31 00:00:00": datetime(9999, 12, 31),
}
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "today",
    "2024",
    "2024-03",
    "24-03-05",
    "2023-02-29",
    "0000-01-01",
    "0000-00-00 00:00:00",
    "2024-03-05 24:00:00",
    "2024-03-05 23:59:60",
    "2024-03-05 9",
    "2024-03-05 9:3",
    "2024-03-05  09:03",
    "2024-03-05 09:03:07.5",
    "2024-03-05T09:03:07Z",
    "２０２４-03-05",
    "13/5/2024",
    "3/5/20245",
    "3/5/2024T09:03",
    "20240230",
    "20240305 09:03",
]
LOG_TIMESTAMPS = {
    "3/5/2024": datetime(2024, 3, 5),
    " 12/31/2023 9:03:07": datetime(2023, 12, 31, 9, 3, 7),
    "20240305\xa0": datetime(2024, 3, 5),
}


def apply_column_function(spark, column_fn, values) -> dict:
    df = create_df(spark, [(value,) for value in values], "`a.b` string")
    return dict(df.select("`a.b`", column_fn("a.b")).collect())


def test_clean_id_strips_only_surrounding_whitespace(spark):
    expected = {
        "007": "007",
        " \tH1\u3000": "H1",
        "H1\xa0": "H1",
        "H1\n": "H1",
        "~a b~": "~a b~",
        "ＮＥＷ\u2003": "ＮＥＷ",
        "à": "à",
        "\u200bH1": "\u200bH1",
        "": None,
        " \u3000": None,
        None: None,
    }
    assert apply_column_function(spark, clean_id, expected) == expected


def test_trimmed_distinguishes_blank_from_null(spark):
    assert apply_column_function(spark, trimmed, [" ", None, " D1"]) == {
        " ": "",
        None: None,
        " D1": "D1",
    }


def test_read_time_parses_only_supported_formats(spark):
    expected = {
        **PARSEABLE_TIMESTAMPS,
        **dict.fromkeys([*UNPARSEABLE_TIMESTAMPS, *LOG_TIMESTAMPS]),
    }
    assert apply_column_function(spark, read_time, expected) == expected


def test_read_log_time_parses_two_additional_formats(spark):
    expected = {
        **PARSEABLE_TIMESTAMPS,
        **LOG_TIMESTAMPS,
        **dict.fromkeys(UNPARSEABLE_TIMESTAMPS),
    }
    assert apply_column_function(spark, read_log_time, expected) == expected


def test_read_count_returns_integer_or_null(spark):
    expected = {
        "3": 3,
        " -12\u3000": -12,
        "3.0": None,
        "3件": None,
        "9" * 20: None,
        "": None,
    }
    assert apply_column_function(spark, read_count, expected) == expected


def test_as_text_formats_iso_dates_and_converts_null_to_empty_string(spark):
    df = spark.sql(
        "SELECT 3L n, DATE'2024-03-05' d, TIMESTAMP_NTZ'2024-03-05' t, int(NULL) z"
    )
    result = df.select([as_text(name) for name in df.columns]).first()
    assert tuple(result) == ("3", "2024-03-05", "2024-03-05 00:00:00", "")


def test_time_arithmetic_ignores_daylight_saving(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ'2024-03-10 01:30' a, TIMESTAMP_NTZ'2024-03-10 03:30' b"
    )
    result = df.select(seconds_between("a", "b"), week_of("b")).first()
    assert tuple(result) == (7200, date(2024, 3, 4))


def test_is_junk_column_matches_blank_and_autogenerated_names():
    assert all(map(is_junk_column, ["", "Unnamed: 0", "Column 12"]))
    assert not any(map(is_junk_column, ["Column", "Column 1a", "unnamed"]))


def test_purchase_windows_end_at_start_of_run_date(spark):
    expected = {
        "2024-02-28 23:59:59": (False, False),
        "2024-02-29 00:00:00": (True, False),
        "2024-03-15 23:59:59": (True, False),
        "2024-03-16 00:00:00": (True, True),
        "2024-03-31 00:00:00": (True, True),
        "2024-03-31 00:00:01": (False, False),
        None: (False, False),
    }
    df = create_df(spark, [(text,) for text in expected], "text string")
    flags = struct(DEFAULT_RULES.is_recent_purchase(), DEFAULT_RULES.is_new_purchase())
    result_df = df.withColumn("purchased_at", read_time("text")).select("text", flags)
    assert dict(result_df.collect()) == expected


@pytest.mark.parametrize("run_date", [None, "2024-03-31", datetime(2024, 3, 31, 9)])
def test_rules_reject_invalid_run_date_type(run_date):
    with pytest.raises(ValueError, match="run date"):
        Rules(run_date)
