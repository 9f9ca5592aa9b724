"""Backfill churn predictions for every past period, using only the orders placed by its end."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbwatch.columns import DATASET_COLUMNS, KEY_COLUMNS
from ebbwatch.functions import literal_rows
from ebbwatch.model.classifiers import Classifier
from ebbwatch.operators.labels import add_relative_changes, add_labels
from ebbwatch.operators.measures import compute_measures_since, with_lifetime
from ebbwatch.operators.ranking import top_clients
from ebbwatch.operators.ratings import rate_clients
from ebbwatch.operators.split import with_client_age
from ebbwatch.runtime.scratch import materialize
from ebbwatch.runtime.session import run_concurrently
from ebbwatch.settings import STANDARD, DatasetSettings

_PREDICTION_SCHEMA = "sales_net double, n_train bigint, predicted_churn int, predicted_churn_proba double, churn int"


def build_backfill_panel(
    lines: DataFrame, relations: DataFrame, settings: DatasetSettings = STANDARD
) -> DataFrame:
    """Build the rows of every historical dataset in a single pass over the order lines.

    Later orders change neither a period's features nor its top clients. They only determine a
    row's label, at ``label_date``, and cause the recency filter to drop it, at ``stale_date``.
    """
    periods_expr = (
        "collect_list(struct(date, last_order_day)) OVER (PARTITION BY client_id)"
    )
    recency_days = "NULL" if settings.recency_days is None else settings.recency_days
    stale_predicate = (
        f"period -> datediff(period.last_order_day, date) >= {recency_days}"
    )
    measures = (
        compute_measures_since(lines, rate_clients(relations), settings.period)
        .withColumn("periods", expr(periods_expr))
        .withColumn(
            "stale_date", expr(f"array_min(filter(periods, {stale_predicate}).date)")
        )
    )
    panel = add_labels(
        add_relative_changes(with_lifetime(measures)), settings.churn_threshold
    )
    panel = with_client_age(panel).select(*DATASET_COLUMNS, "label_date", "stale_date")
    if settings.n_clients is not None:
        panel = top_clients(panel, settings.n_clients).drop("sales_rank")
    return materialize(panel)


def get_training_rows_as_of(panel: DataFrame, as_of_date: str) -> DataFrame:
    """Return the training rows the feature job would have produced at the given period end."""
    is_trainable = f"label_date <= DATE'{as_of_date}' AND quali_relation IS NOT NULL"
    return panel.filter(
        f"{is_trainable} AND (stale_date IS NULL OR stale_date > DATE'{as_of_date}')"
    )


def replay_predictions(panel: DataFrame, classifier: Classifier) -> DataFrame:
    """Score each period with a model fitted as of its end, alongside the actual ``churn`` label.

    Periods with fewer than two training periods are skipped, as a real run would have failed.
    """

    def predict(as_of_date: str) -> list[DataFrame]:
        training = get_training_rows_as_of(panel, as_of_date)
        stats_exprs = "count(*)", "count_if(churn = 1)", "min(date) < max(date)"
        n_train, n_churn, has_multiple_periods = training.selectExpr(
            *stats_exprs
        ).first()
        if not has_multiple_periods:
            return []
        scorer = classifier.fit(training, (n_train, n_churn))
        scored = scorer.score(panel.filter(f"date = DATE'{as_of_date}'"))
        prediction_cols = (
            "predicted AS predicted_churn",
            "probability AS predicted_churn_proba",
        )
        return [
            scored.selectExpr(
                *KEY_COLUMNS,
                "sales_net",
                f"{n_train}L AS n_train",
                *prediction_cols,
                "churn",
            )
        ]

    spark = panel.sparkSession
    period_ends = [
        day for (day,) in panel.selectExpr("string(date)").distinct().collect()
    ]
    period_results = run_concurrently(
        spark, [partial(predict, day) for day in period_ends]
    )
    id_type = panel.schema["client_id"].dataType.simpleString()
    empty_df = literal_rows(
        spark, [], f"client_id {id_type}, date date, {_PREDICTION_SCHEMA}"
    )
    return reduce(
        DataFrame.unionByName, [df for dfs in period_results for df in dfs], empty_df
    )
