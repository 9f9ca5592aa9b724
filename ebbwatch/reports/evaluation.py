"""Evaluation reports for labelled predictions, usable with any classifier's backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbwatch.columns import KEY_COLUMNS
from ebbwatch.functions import money_total, named
from ebbwatch.functions.numbers import cast_money_sql
from ebbwatch.model.calibration import correct_for_class_weight
from ebbwatch.model.metrics import confusion_counts, with_rates
from ebbwatch.operators.ranking import with_running_totals
from ebbwatch.runtime.scratch import materialize

_Z_95 = 1.96


def compute_metrics_by_slice(scored: DataFrame) -> DataFrame:
    """Compute pooled metrics by date and relationship code, by each separately, and overall."""
    slice_sql = "array('both', 'date', 'relation', 'all')[int(grouping_id())]"
    counts = scored.cube("date", "quali_relation").agg(
        *named(slice=slice_sql), *confusion_counts()
    )
    output_cols = ["slice", *counts.drop("slice", "n_churn").columns]
    return with_rates(counts.filter("n_rows > 0").select(*output_cols))


def compute_confidence_intervals(scored: DataFrame) -> DataFrame:
    """Compute pooled accuracy, precision and recall with 95% confidence intervals to compare runs.

    A client's quarters are correlated, so standard errors are clustered by client: each metric is
    a ratio of two sums over clients, and its standard error is estimated with the delta method.
    """
    true_positives_sql = "count_if(churn = 1 AND predicted = 1)"
    ratios = {
        "accuracy": ("count_if(churn = predicted)", "count(*)"),
        "precision": (true_positives_sql, "count_if(predicted = 1)"),
        "recall": (true_positives_sql, "count_if(churn = 1)"),
    }
    count_exprs = {
        metric: f"named_struct('hits', double({numerator}), 'cases', double({denominator}))"
        for metric, (numerator, denominator) in ratios.items()
    }
    ratio_sql = "(sum(hits) / sum(cases))"
    variance_sql = f"""var_samp(hits) - 2 * {ratio_sql} * covar_samp(hits, cases)
                 + pow({ratio_sql}, 2) * var_samp(cases)"""
    return (
        scored.groupBy("client_id")
        .agg(*named(**count_exprs))
        .unpivot("client_id", list(ratios), "metric", "tally")
        .select("metric", "tally.*")
        .filter("cases > 0")
        .groupBy("metric")
        .agg(
            *named(
                n_clients="count(*)",
                estimate=ratio_sql,
                standard_error=f"sqrt(count(*) * abs({variance_sql})) / sum(cases)",
            )
        )
        .selectExpr(
            "*",
            f"greatest(estimate - {_Z_95}D * standard_error, 0) AS lower_bound",
            f"least(estimate + {_Z_95}D * standard_error, 1) AS upper_bound",
        )
    )


def compute_cutoff_curve(scored: DataFrame) -> DataFrame:
    """Compute metrics at each cutoff from 0% to 100%, flagging rows strictly above the cutoff."""
    # Multiplying a probability by 100 can cross an integer boundary through floating-point error.
    # Comparing it with the nearest cutoff divided by 100 avoids this.
    nearest_sql = "int(round(probability * 100))"
    bin_counts = scored.groupBy(
        *named(last_flagged=f"{nearest_sql} - int(probability <= {nearest_sql} / 100)")
    ).agg(*named(churners="count_if(churn = 1)", stayers="count_if(churn = 0)"))
    zero_count_row = scored.sparkSession.range(1, numPartitions=1).selectExpr(
        "-1", "0L", "0L"
    )
    counts = (
        bin_counts.union(zero_count_row)
        .selectExpr("*", "explode(sequence(0, 100)) AS cutoff_pct")
        .groupBy("cutoff_pct")
        .agg(
            *named(
                n_rows="sum(churners + stayers)",
                n_flagged="sum(if(cutoff_pct <= last_flagged, churners + stayers, 0))",
                true_positive="sum(if(cutoff_pct <= last_flagged, churners, 0))",
                false_positive="sum(if(cutoff_pct <= last_flagged, stayers, 0))",
                false_negative="sum(if(cutoff_pct <= last_flagged, 0, churners))",
            )
        )
    )
    return with_rates(counts).drop("n_rows")


def compute_calibration_curve(scored: DataFrame, churn_weight: float) -> DataFrame:
    """Compare churn rate with mean raw and class-weight-corrected probabilities in ten bins."""
    nearest_sql = "int(round(probability * 10))"
    return (
        scored.withColumn(
            "unweighted", correct_for_class_weight("probability", churn_weight)
        )
        .groupBy(
            *named(
                bin=f"least({nearest_sql} - int(probability < {nearest_sql} / 10), 9)"
            )
        )
        .agg(
            *named(
                n_rows="count(*)",
                churn_rate="avg(churn)",
                mean_probability="avg(probability)",
                mean_unweighted="avg(unweighted)",
                brier="avg(pow(probability - churn, 2))",
                brier_unweighted="avg(pow(unweighted - churn, 2))",
            )
        )
    )


def compute_cumulative_gains(scored: DataFrame) -> DataFrame:
    """Compute the cumulative share of churned sales captured by client decile for each date.

    Clients are ranked by descending probability times sales; negative sales count as 0.
    """
    client_values = materialize(
        scored.selectExpr(
            *KEY_COLUMNS, "churn", "probability", "greatest(sales_net, 0) AS value"
        )
    )
    order_by = [expr("probability * value").desc(), "client_id"]
    deciles = (
        with_running_totals(client_values, ["date"], order_by, n="1")
        .groupBy("date", *named(decile="int(1 + (10 * (n_so_far - 1)) DIV n_total)"))
        .agg(
            *named(
                n_clients="count(*)",
                n_churn="count_if(churn = 1)",
                churned=f"sum({cast_money_sql('churn * value')})",
            )
        )
    )
    return deciles.selectExpr(
        "* EXCEPT (churned)",
        "double(churned) AS churned_sales",
        """try_divide(double(sum(churned) OVER (PARTITION BY date ORDER BY decile)),
                      double(sum(churned) OVER (PARTITION BY date))) AS reached_share""",
    )


def summarise_prediction_outcomes(
    predictions: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Summarise clients by predicted class and actual outcome: churned, stayed or unlabelled.

    ``predictions`` must include ``date`` and ``sales_net``. ``actuals`` holds labelled rows built
    after more orders have arrived.
    """
    outcome_sql = (
        "CASE churn WHEN 1 THEN 'churned' WHEN 0 THEN 'stayed' ELSE 'unlabelled' END"
    )
    return (
        predictions.join(
            actuals.select(*KEY_COLUMNS, "churn"), list(KEY_COLUMNS), "left"
        )
        .groupBy("predicted_churn", *named(outcome=outcome_sql))
        .agg(
            *named(
                n_clients="count(*)",
                mean_probability="avg(predicted_churn_proba)",
                sales_net=money_total("sales_net"),
            )
        )
    )
