"""Read order lines, parse their date columns and detect malformed dates."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, isnotnull, isnull, when

from ebbwatch.functions import named, to_day
from ebbwatch.operators.skew import KeyStats, collect_key_stats
from ebbwatch.sources.schemas import DATE_COLUMNS, LINE_COLUMNS, require_columns

log = logging.getLogger(__name__)


class MalformedDateError(ValueError):
    """Raised when order lines contain date strings that are not valid ``yyyy-MM-dd`` dates."""


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw order lines from Parquet and validate the required columns."""
    return require_columns(spark.read.parquet(path), LINE_COLUMNS, path)


def type_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and the feature input columns, parsing dates. Malformed dates become null."""
    require_columns(raw, LINE_COLUMNS, "order lines")
    typed_columns = {
        name: to_day(raw, name) if name in DATE_COLUMNS else name
        for name in LINE_COLUMNS
    }
    return raw.select(*keep, *named(**typed_columns))


def deduplicate_feed(feed_df: DataFrame) -> DataFrame:
    """Drop redelivered rows by ``feed_id``. Otherwise identical rows with distinct IDs are kept."""
    return feed_df.dropDuplicates(["feed_id"])


def is_malformed(raw: DataFrame, column: str) -> Column:
    """Return a predicate for unparseable dates. Nulls count as missing, not malformed."""
    return isnotnull(column) & isnull(to_day(raw, column))


def find_malformed_lines(raw: DataFrame) -> DataFrame:
    """Return the raw lines with malformed dates, listing the invalid columns in ``reason``."""
    reasons = [
        when(is_malformed(raw, name), f"malformed {name}") for name in DATE_COLUMNS
    ]
    return raw.withColumn("reason", concat_ws(", ", *reasons)).filter("reason != ''")


def inspect_lines(raw: DataFrame, strict: bool = False) -> KeyStats:
    """Detect hot client keys, and count and log malformed dates per column, in a single pass.

    If ``strict`` is set, any malformed date raises ``MalformedDateError``.
    """
    malformed_predicates = {name: is_malformed(raw, name) for name in DATE_COLUMNS}
    key_stats = collect_key_stats(raw, "client_id", **malformed_predicates)
    report_malformed_dates(key_stats.counts, strict)
    return key_stats


def report_malformed_dates(counts: dict[str, int], strict: bool) -> None:
    """Warn about malformed dates that were counted, or raise if ``strict``."""
    if not any(counts.values()):
        return
    if strict:
        raise MalformedDateError(f"malformed dates in order lines: {counts}")
    log.warning("malformed dates in order lines are read as null: %s", counts)
