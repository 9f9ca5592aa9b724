"""Helpers for building projections and literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, inline, lit


def named(**columns: str | Column) -> list[Column]:
    """Alias each SQL expression or ``Column`` to its keyword, for use in ``select`` or ``agg``."""
    return [
        expr(f"{column} AS `{name}`") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def latest_day(df: DataFrame, column: str = "date") -> Column:
    """Return the max date in ``column`` as a literal, or null if empty. Runs one aggregation."""
    return lit(df.agg(F.max(column).cast("string")).first()[0]).cast("date")


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from records without starting Python workers to deserialize them."""
    rows_json = json.dumps(list(rows), default=str)
    records = from_json(
        lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(records))
