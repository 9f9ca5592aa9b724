"""Streaming ingestion and quarterly aggregation of the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff
from pyspark.sql.streaming import DataStreamWriter

from ebbwatch.functions import named, quarter_end, utc_day
from ebbwatch.sources.orders import (
    is_malformed,
    find_malformed_lines,
    deduplicate_feed,
    type_lines,
)
from ebbwatch.sources.schemas import FEED_SCHEMA, LINE_COLUMNS
from ebbwatch.sources.store import Draft
from ebbwatch.streaming.job import StreamingMergeJob, StreamJob

_FEED_COLUMNS = ("feed_id", "booked_at")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse feed lines, adding the quarter as ``date`` and a ``malformed`` flag for bad dates."""
    malformed = is_malformed(feed, "date_order") | is_malformed(feed, "date_invoice")
    typed_df = type_lines(
        feed.withColumn("malformed", malformed), [*_FEED_COLUMNS, "malformed"]
    )
    quarter = quarter_end("date_order").alias("date")
    return typed_df.select(*_FEED_COLUMNS, *LINE_COLUMNS, quarter, "malformed")


class FeedLanding(StreamJob):
    """Appends deduplicated, typed feed lines to a table partitioned by quarter.

    Lines with malformed dates are also written, unparsed, to a quarantine table.
    """

    def result(self) -> DataFrame:
        return self._appended("lines", parse_feed(self._no_rows(FEED_SCHEMA)))

    def quarantine(self) -> DataFrame:
        """Return the raw lines that have a malformed date, with a ``reason`` column."""
        return self._appended(
            "quarantine", find_malformed_lines(self._no_rows(FEED_SCHEMA))
        )

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        lines_writer = self._append_to("lines", parse_feed(deduplicate_feed(stream)))
        quarantine_writer = self._append_to(
            "quarantine", deduplicate_feed(find_malformed_lines(stream))
        )
        return {
            "lines": lines_writer.partitionBy("date"),
            "quarantine": quarantine_writer,
        }


class PeriodClose(StreamingMergeJob):
    """Aggregates the feed by quarter, with separate totals for lines booked after the close.

    A quarter closes at midnight UTC, ``grace_days`` after it ends. Lateness is determined by
    booking time, not arrival time.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 7) -> None:
        super().__init__(spark, folder)
        self.grace_days = grace_days

    def result(self) -> DataFrame:
        return self.store.table("totals")

    def late_lines(self) -> DataFrame:
        """Return the lines booked after their quarter closed."""
        return self._appended("late_lines", self._late(self._no_rows(FEED_SCHEMA)))

    def _timed(self, feed: DataFrame) -> DataFrame:
        booking_date = utc_day("booked_at")
        lateness_columns = named(
            late=datediff(booking_date, "date") >= self.grace_days,
            delay_days=datediff(booking_date, "date_order"),
        )
        return (
            parse_feed(feed).filter("date IS NOT NULL").select("*", *lateness_columns)
        )

    def _late(self, feed: DataFrame) -> DataFrame:
        return deduplicate_feed(self._timed(feed).filter("late")).drop("late")

    def _seed(self, draft: Draft) -> None:
        draft.replace("totals", self._prepare(self._no_rows(FEED_SCHEMA)))

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_feed(self._timed(stream))
            .groupBy("date")
            .agg(
                *named(
                    n_on_time="count_if(NOT late)",
                    on_time_sales="double(coalesce(sum(if(late, NULL, sales_net)), 0))",
                    n_late="count_if(late)",
                    late_sales="double(coalesce(sum(if(late, sales_net, NULL)), 0))",
                    max_delay_days="max(delay_days)",
                )
            )
        )

    def _merge(self, batch: DataFrame, draft: Draft) -> None:
        draft.replace("totals", batch)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": super()._writers(stream)["merge"].outputMode("complete"),
            "late_lines": self._append_to("late_lines", self._late(stream)),
        }
