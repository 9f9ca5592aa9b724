"""Split the labelled panel into training rows and live rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from ebbwatch.columns import DATASET_COLUMNS
from ebbwatch.functions import latest_day, money_total, named
from ebbwatch.runtime.scratch import materialize


@dataclass(frozen=True)
class ChurnDataset:
    """Training and live rows in one materialized table, distinguished by the ``split`` column."""

    rows: DataFrame

    @classmethod
    def from_tables(cls, training: DataFrame, live: DataFrame) -> ChurnDataset:
        """Rebuild a dataset from the union of its ``training`` and ``live`` tables."""
        training = training.withColumn("split", lit("training"))
        live = live.withColumn("split", lit("live"))
        return cls(training.unionByName(live, allowMissingColumns=True))

    @property
    def training(self) -> DataFrame:
        """The labelled rows of all periods before the latest."""
        return self.rows.filter("split = 'training'").drop("split")

    @property
    def live(self) -> DataFrame:
        """The rows of the latest period, which have no label yet."""
        return self.rows.filter("split = 'live'").drop("split", "churn", "label_date")

    @property
    def has_label_dates(self) -> bool:
        """Whether rows record when their label became known, so backtests can avoid leakage."""
        return "label_date" in self.rows.columns

    def totals(self) -> DataFrame:
        """Return the row count, churn count and total sales per split and date."""
        return self.rows.groupBy("split", "date").agg(
            *named(
                n_rows="count(*)",
                n_churn="count_if(churn = 1)",
                sales_net=money_total("sales_net"),
            )
        )


def with_client_age(panel: DataFrame) -> DataFrame:
    """Add ``client_age``, the days from the client's first order to the row's date."""
    return panel.withColumn(
        "client_age", expr("bigint(datediff(date, date_order_first))")
    )


def is_recent(recency_days: int) -> Column:
    """Check that the client's last order overall is fewer than ``recency_days`` after ``date``."""
    return expr(f"datediff(date_order_last, date) < {recency_days}")


def split_dataset(panel: DataFrame, recency_days: int | None) -> ChurnDataset:
    """Add ``client_age``, apply the recency filter and split at the latest remaining date.

    Training rows require a label and a relationship code; live rows are always kept. Without the
    recency filter a label may become known many periods after its row, so ``label_date`` is kept.
    """
    extra_cols = ["label_date"] if recency_days is None else []
    if recency_days is not None:
        panel = panel.filter(is_recent(recency_days))
    filtered = materialize(with_client_age(panel).select(*DATASET_COLUMNS, *extra_cols))
    split = when(col("date") == latest_day(filtered), "live").otherwise("training")
    rows = filtered.select(*DATASET_COLUMNS, split.alias("split"), *extra_cols)
    return ChurnDataset(
        rows.filter(
            "split = 'live' OR (churn IS NOT NULL AND quali_relation IS NOT NULL)"
        )
    )
