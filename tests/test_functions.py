"""Edge-case tests for date, period and ratio functions."""

import math
from datetime import date, timedelta

import pytest

from ebbwatch import DatasetSettings
from ebbwatch.functions import (
    finite,
    money_total,
    parse_day,
    period_end,
    relative_change,
    to_day,
)
from ebbwatch.runtime.session import session_settings
from tests.odd_tables import MALFORMED_DAYS
from tests.support import table


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_day_accepts_only_valid_iso_dates(spark, ansi):
    valid_dates = ["2024-02-29", "1969-12-31", "0001-01-01", "1582-10-10", "9999-12-31"]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = table(
            spark,
            "text string",
            *[(text,) for text in [*valid_dates, *MALFORMED_DAYS, None]]
        )
        parsed = dict(df.select("text", parse_day("text")).collect())
    assert {text: day.isoformat() for text, day in parsed.items() if day} == dict(
        zip(valid_dates, valid_dates)
    )


def test_to_day_ignores_session_time_zone(spark):
    df = table(
        spark,
        "instant timestamp, wall timestamp_ntz",
        ("2022-03-31T23:59:59Z", "2022-03-31T23:59:59"),
        ("1969-12-31T23:59:59.5Z", "1969-12-31T23:59:59"),
    )
    days = df.select(to_day(df, "instant"), to_day(df, "wall")).collect()
    assert days == [(date(2022, 3, 31),) * 2, (date(1969, 12, 31),) * 2]


def month_index(day: date) -> int:
    return (day.year - 1970) * 12 + day.month - 1


PERIOD_STARTS = {
    "1d": lambda day: True,
    "30d": lambda day: (day - date(1970, 1, 1)).days % 30 == 0,
    "1w": lambda day: day.weekday() == 0,
    "2w": lambda day: (day - date(1970, 1, 5)).days % 14 == 0,
    "1mo": lambda day: day.day == 1,
    "3mo": lambda day: day.day == 1 and day.month in (1, 4, 7, 10),
    "5mo": lambda day: day.day == 1 and month_index(day) % 5 == 0,
    "1y": lambda day: (day.month, day.day) == (1, 1),
    "2y": lambda day: (day.month, day.day) == (1, 1) and day.year % 2 == 0,
}


@pytest.mark.parametrize("period", PERIOD_STARTS)
def test_period_end_returns_start_of_next_period(spark, period):
    starts = (date(1969, 6, 1), date(2023, 11, 1))
    days = [start + timedelta(n) for start in starts for n in range(400)]
    df = table(spark, "day date", *[(day,) for day in days])
    for day, end in df.select("day", period_end("day", period)).collect():
        following_days = (day + timedelta(n) for n in range(1, 800))
        assert end == next(filter(PERIOD_STARTS[period], following_days))


@pytest.mark.parametrize(
    "period", ["", "mo", "0d", "-1w", "1.5y", "3m", "3 mo", "1mo2d", "3MO"]
)
def test_rejects_invalid_period_strings(period):
    with pytest.raises(ValueError, match="period must be"):
        DatasetSettings(period=period)


@pytest.mark.parametrize("setting", [{"n_clients": 0}, {"churn_threshold": math.nan}])
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        DatasetSettings(**setting)


def test_relative_change_handles_zero_and_negative_baselines(spark):
    cases = {
        (50, 100): "-0.5",
        (100, -100): "-2.0",
        (-100, -100): "0.0",
        (3, 0): "inf",
        (-3, 0): "-inf",
        (0, 0): "nan",
        (None, 0): "None",
        (1, None): "None",
    }
    df = table(spark, "now bigint, before bigint", *cases)
    changes = df.select("*", relative_change("now", "before")).collect()
    assert {
        (current, previous): repr(change) for current, previous, change in changes
    } == cases


def test_finite_fills_missing_and_clips_out_of_range_values(spark):
    values = [math.nan, math.inf, -math.inf, 11.0, None, 2.5]
    df = table(spark, "x double", *[(value,) for value in values])
    actual = df.select(finite("x", 10, -1)).collect()
    assert [row[0] for row in actual] == [0, 10, -10, 10, -1, 2.5]


def test_money_totals_are_exact(spark):
    df = table(spark, "x double", (0.1,), (0.2,), (-0.3,), (None,))
    assert df.agg(money_total("x"), money_total("NULL")).first() == (0.0, 0.0)
