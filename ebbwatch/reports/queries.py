"""Every report as a query over a data folder.

Those that write something take ``out_dir``; without it they write to the scratch folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions import latest_day, money_total
from ebbwatch.model.backtest import format_predictions, backtest_or_empty, predict_live
from ebbwatch.model.classifiers import (
    CHURN_WEIGHT,
    Classifier,
    boosted_trees,
    cell_rate,
)
from ebbwatch.operators.activity import build_client_profiles
from ebbwatch.operators.labels import add_calendar_labels, labelled_panel
from ebbwatch.operators.measures import compute_period_measures
from ebbwatch.operators.ranking import top_clients
from ebbwatch.operators.ratings import build_codebook, count_listings, rate_clients
from ebbwatch.plans.dataset import build_dataset, build_dataset_from_folder
from ebbwatch.reports import (
    actions,
    churners,
    evaluation,
    features,
    labelling,
    quality,
    retention,
    sketches,
)
from ebbwatch.runtime.scratch import materialize, scratch_path
from ebbwatch.runtime.session import run_concurrently
from ebbwatch.settings import FULL_HISTORY, STANDARD
from ebbwatch.sources.data_folder import DataFolder
from ebbwatch.sources.store import TableStore

DROPS_PCT = (25, 50, 75)
CLIENT_COUNTS = (100, 1_000, 10_000)
# The retention budget where none is given, as a share of the live clients' sales.
BUDGET_SHARE = 0.002


def validate_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Each kind of defect in the order lines. Lines with a malformed date are quarantined."""
    data = DataFolder(spark, data_dir)
    store = TableStore(spark, out_dir or scratch_path(spark, "validation"))
    return quality.publish_validation(data.raw_lines, data.relations, store).table(
        "defects"
    )


def relation_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that are unlisted, listed more than once, or listed without any order."""
    data = DataFolder(spark, data_dir)
    return quality.audit_relation_join(data.lines, data.relations)


def dataset_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clients and sales at each stage of the feature job."""
    data = DataFolder(spark, data_dir)
    return quality.compute_stage_funnel(data.lines, data.relations)


def label_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter's churn rate under three thresholds and three numbers of top clients."""
    panel = _build_panel(DataFolder(spark, data_dir))
    return labelling.sweep_label_settings(panel, DROPS_PCT, CLIENT_COUNTS)


def label_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that the order feed adds, reveals or overturns."""
    data = DataFolder(spark, data_dir)
    return labelling.find_revised_labels(
        data.lines, data.feed_lines, count_listings(data.relations)
    )


def unfinished_quarter_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many more drops each quarter would show if it were as unfinished as the latest."""
    data = DataFolder(spark, data_dir)
    return labelling.count_partial_quarter_drops(
        data.lines, count_listings(data.relations)
    )


def recency_rule_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the churn rate of the rows that the recency rule keeps differs from all the others'."""
    top = top_clients(_build_panel(DataFolder(spark, data_dir)), STANDARD.n_clients)
    return labelling.measure_recency_rule_effect(top, STANDARD.recency_days)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile of each feature for churners, stayers and live clients."""
    return features.summarise_features(
        build_dataset_from_folder(spark, data_dir, FULL_HISTORY)
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature alone separates churners from stayers."""
    return features.compute_univariate_auc(
        build_dataset_from_folder(spark, data_dir, FULL_HISTORY).training
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank correlation of each pair of features, which shows the redundant ones."""
    return features.compute_rank_correlations(
        build_dataset_from_folder(spark, data_dir, FULL_HISTORY).training
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature in the live quarter has moved from the training history."""
    return features.compute_population_stability(
        build_dataset_from_folder(spark, data_dir, FULL_HISTORY)
    )


def backtest_metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline's backtest metrics by quarter and relationship code, with subtotals."""
    return evaluation.compute_metrics_by_slice(_run_baseline_backtest(spark, data_dir))


def backtest_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline's pooled accuracy, precision and recall, each with its 95% interval."""
    return evaluation.compute_confidence_intervals(
        _run_baseline_backtest(spark, data_dir)
    )


def decision_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision against recall in the baseline's backtest, for every cutoff in whole percent."""
    return evaluation.compute_cutoff_curve(_run_baseline_backtest(spark, data_dir))


def probability_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the baseline's probabilities lie from the churn rates that followed."""
    return evaluation.compute_calibration_curve(
        _run_baseline_backtest(spark, data_dir), CHURN_WEIGHT
    )


def backtest_value_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churners' sales reached by contacting clients in the baseline's order of value."""
    return evaluation.compute_cumulative_gains(_run_baseline_backtest(spark, data_dir))


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline's live predictions against the labels that the order feed then revealed."""
    data = DataFolder(spark, data_dir)
    predictions = _predict_live_rows(data, cell_rate())
    lines = data.lines.unionByName(data.feed_lines)
    labels = labelled_panel(lines, count_listings(data.relations), only=predictions)
    return evaluation.summarise_prediction_outcomes(predictions, labels)


def churner_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live clients, with the predicted churners ranked by the sales at stake."""
    predictions = _predict_live_rows(DataFolder(spark, data_dir), boosted_trees())
    return actions.prioritise_churners(predictions)


def retention_budget_plan(
    spark: SparkSession, data_dir: str, budget: float | None = None
) -> DataFrame:
    """Which predicted churners to contact with ``budget``, or 0.2% of the live clients' sales."""
    predictions = _predict_live_rows(DataFolder(spark, data_dir), boosted_trees())
    if budget is None:
        sales = predictions.agg(money_total("greatest(sales_net, 0)")).first()[0]
        budget = round(BUDGET_SHARE * sales, 2)
    return actions.plan_retention(predictions, budget, CHURN_WEIGHT)


def retention_action_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each kind of past retention action cost and how often it worked, by client size."""
    data = DataFolder(spark, data_dir)
    measures = compute_period_measures(data.lines, count_listings(data.relations))
    return actions.compute_action_rates(data.table("retention_actions"), measures)


def retention_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which action each predicted churner gets from the coming quarter's budget, at past rates."""
    data = DataFolder(spark, data_dir)
    steps = [
        partial(_predict_live_rows, data, boosted_trees()),
        partial(retention_action_rates, spark, data_dir),
    ]
    predictions, rates = run_concurrently(spark, steps)
    budget = actions.compute_quarter_budget(
        data.table("sales_budget"), latest_day(predictions)
    )
    return actions.plan_actions(predictions, rates, budget, CHURN_WEIGHT)


def churn_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rates and churners' sales by quarter and relationship, with subtotals."""
    data = DataFolder(spark, data_dir)
    codebook = build_codebook(data.relations)
    panel = labelled_panel(data.lines, rate_clients(data.relations, codebook))
    return churners.compute_churn_by_relation(panel, codebook)


def churn_by_branch_and_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rates by quarter and the branch, or channel, that clients mainly use."""
    data = DataFolder(spark, data_dir)
    return churners.compute_churn_by_main_outlet(data.lines, _build_panel(data))


def churner_lost_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products that churners stop buying, and the sales that go with them."""
    data = DataFolder(spark, data_dir)
    return churners.summarise_lost_products(data.lines, _build_panel(data))


def churner_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each quarter's churners later won their sales back."""
    return churners.summarise_recoveries(_build_panel(DataFolder(spark, data_dir)))


def overdue_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular clients who have been silent for longer than ever before, but not yet for 90 days."""
    return retention.find_overdue_clients(DataFolder(spark, data_dir).lines)


def lapsed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients silent for 90 days or more, whom a fall in sales never marks as churners."""
    return retention.find_lapsed_clients(DataFolder(spark, data_dir).lines)


def sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter's change in sales by new, returning, growing, shrinking and lost clients."""
    return retention.compute_sales_bridge(DataFolder(spark, data_dir).lines)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the clients who began in one quarter still order in each later one."""
    return retention.compute_cohort_retention(DataFolder(spark, data_dir).lines)


def client_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long clients of each relationship code keep ordering."""
    data = DataFolder(spark, data_dir)
    return retention.compute_survival_curves(
        build_client_profiles(data.lines, rate_clients(data.relations))
    )


def churn_state_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected steady, dropped and idle clients in each of the next eight quarters."""
    data = DataFolder(spark, data_dir)
    calendar = add_calendar_labels(
        compute_period_measures(data.lines, count_listings(data.relations))
    )
    return retention.forecast_states(calendar, rate_clients(data.relations))


def approx_client_breadth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimated products per client by quarter, year and ever, from stored quarterly sketches."""
    lines = DataFolder(spark, data_dir).lines
    with TableStore(
        spark, out_dir or scratch_path(spark, "sketches")
    ).update() as draft:
        stored = draft.replace(
            "product_sketches", sketches.build_product_sketches(lines)
        )
    return sketches.estimate_distinct_products(stored)


def approx_branch_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated clients of each branch who order there again in the next quarter."""
    return sketches.branch_retention(DataFolder(spark, data_dir).lines)


def approx_top_client_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated sales that put a client in a quarter's top 100, 1,000 or 10,000."""
    return sketches.estimate_top_client_cutoffs(
        _build_panel(DataFolder(spark, data_dir)), CLIENT_COUNTS
    )


def approx_timing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme order gaps and invoicing lags per quarter and channel."""
    data = DataFolder(spark, data_dir)
    return sketches.estimate_timing_quantiles(
        data.lines, count_listings(data.relations)
    )


def _build_panel(data: DataFolder) -> DataFrame:
    return labelled_panel(data.lines, count_listings(data.relations))


def _run_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_or_empty(
        build_dataset_from_folder(spark, data_dir, FULL_HISTORY), cell_rate()
    )


def _predict_live_rows(data: DataFolder, classifier: Classifier) -> DataFrame:
    scored = predict_live(build_dataset(data.lines, data.relations), classifier)
    return materialize(format_predictions(scored, "date", "sales_net"))
