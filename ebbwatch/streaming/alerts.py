"""Streaming alerts for clients whose sales dropped by more than half quarter over quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit

from ebbwatch.columns import KEY_COLUMNS
from ebbwatch.functions import named
from ebbwatch.operators.activity import aggregate_client_quarters
from ebbwatch.sources.orders import deduplicate_feed, type_lines
from ebbwatch.sources.store import Draft
from ebbwatch.streaming.job import StreamingMergeJob


def find_open_alerts(totals_df: DataFrame, quarter: str | None) -> DataFrame:
    """Return clients whose sales in ``quarter`` are below half of a positive prior-quarter total."""
    current_quarter = lit(quarter).cast("date")
    return (
        totals_df.filter(
            col("date").between(add_months(current_quarter, -3), current_quarter)
        )
        .withColumn("is_current", col("date") == current_quarter)
        .groupBy("client_id")
        .agg(
            *named(
                before="sum(if(is_current, 0, sales_net))",
                now="sum(if(is_current, sales_net, 0))",
            )
        )
        .filter("before > 0 AND 2 * now < before")
        .select(
            "client_id",
            *named(
                date=current_quarter,
                sales_before="double(before)",
                sales_now="double(now)",
                sales_change="double(now - before) / double(before)",
            ),
        )
    )


class SalesDropAlerts(StreamingMergeJob):
    """Publishes the open alerts after each micro-batch of the feed, seeded from ``history``.

    The latest order date seen determines the current quarter. Clients with no orders in it count
    as having zero sales. Each batch replaces the whole table, which clears resolved alerts.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame) -> None:
        super().__init__(spark, folder)
        self.history = history

    def result(self) -> DataFrame:
        return self.store.table("alerts")

    def _seed(self, draft: Draft) -> None:
        self._publish(aggregate_client_quarters(self.history).drop("n_lines"), draft)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return type_lines(deduplicate_feed(stream))

    def _merge(self, batch: DataFrame, draft: Draft) -> None:
        totals_df = draft.table("totals").unionByName(
            aggregate_client_quarters(batch).drop("n_lines")
        )
        if draft.notes["quarter"]:
            # The current quarter only advances, so totals before the prior quarter can be pruned.
            totals_df = totals_df.filter(
                f"date >= add_months(DATE'{draft.notes['quarter']}', -3)"
            )
        self._publish(
            totals_df.groupBy(*KEY_COLUMNS).agg(*named(sales_net="sum(sales_net)")),
            draft,
        )

    @staticmethod
    def _publish(totals_df: DataFrame, draft: Draft) -> None:
        totals_df = draft.replace("totals", totals_df)
        draft.notes["quarter"] = totals_df.selectExpr("string(max(date))").first()[0]
        draft.replace("alerts", find_open_alerts(totals_df, draft.notes["quarter"]))
