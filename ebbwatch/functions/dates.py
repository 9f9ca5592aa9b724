"""Strict date parsing and calendar periods, all independent of the session time zone."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, TimestampType

QUARTER = "3mo"

# Period suffix -> (base unit, multiplier, origin date that periods are aligned to).
# 1970-01-05 is a Monday.
_PERIOD_UNITS = {
    "d": ("days", 1, "1970-01-01"),
    "w": ("days", 7, "1970-01-05"),
    "mo": ("months", 1, "1970-01-01"),
    "y": ("months", 12, "1970-01-01"),
}


def parse_day(column: str) -> Column:
    """Parse a string column as a date, or null unless it is a valid date in exact ``yyyy-MM-dd``.

    A plain cast also accepts padding, single-digit months and a time component, so the date must
    round-trip to the same string. Signed years and year 0000 sort below ``0001`` and are rejected.
    """
    date_sql = f"try_cast({column} AS DATE)"
    return expr(
        f"if(string({date_sql}) = {column} AND {column} >= '0001', {date_sql}, NULL)"
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def unix_date_to_datetime64(epoch_days: int | None) -> np.datetime64 | None:
    """Convert a collected ``unix_date`` to ``datetime64``, since Python dates end at year 9999."""
    return None if epoch_days is None else np.datetime64(epoch_days, "D")


def to_day(df: DataFrame, column: str) -> Column:
    """Convert a string, date or timestamp column of ``df`` to a date."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, StringType):
        return parse_day(column)
    if isinstance(data_type, TimestampType):
        return utc_day(column)
    return col(column).cast("date")


def parse_period(period: str) -> tuple[int, str, str]:
    """Parse a period such as ``"2w"`` into length, unit (``"days"`` or ``"months"``) and origin."""
    match = re.fullmatch(r"([0-9]+)(d|w|mo|y)", period)
    if not match or int(match[1]) == 0:
        raise ValueError(
            f"period must be a positive whole number followed by d, w, mo or y, got {period!r}"
        )
    unit, multiplier, origin = _PERIOD_UNITS[match[2]]
    return int(match[1]) * multiplier, unit, origin


def period_end(date_col: str, period: str) -> Column:
    """Return the exclusive end date of the period containing ``date_col``, used as its key."""
    length, unit, origin = parse_period(period)
    if unit == "days":
        elapsed_days = f"pmod(datediff({date_col}, DATE'{origin}'), {length})"
        return expr(f"date_add({date_col}, {length} - {elapsed_days})")
    month_index = (
        f"(year({date_col}) - year(DATE'{origin}')) * 12 + month({date_col}) - 1"
    )
    return expr(
        f"add_months(DATE'{origin}', int(floor(({month_index}) / {length}) + 1) * {length})"
    )


def quarter_end(date_col: str) -> Column:
    """Return the exclusive end date of the calendar quarter containing ``date_col``."""
    return period_end(date_col, QUARTER)


def quarters_between(end: str, start: str) -> Column:
    """Return the number of whole quarters between two quarter boundaries."""
    return expr(
        f"(year({end}) - year({start})) * 4 + quarter({end}) - quarter({start})"
    )
