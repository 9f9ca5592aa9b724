"""Tests for model training, scoring, persistence and explanations on synthetic data with a known signal."""

from dataclasses import replace
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ebbwatch import (
    FULL_HISTORY,
    ChurnDataset,
    Classifier,
    SavedModel,
    Scorer,
    backtest,
    boosted_trees,
    cell_rate,
    logistic,
    random_forest,
)
from ebbwatch.columns import FEATURES
from ebbwatch.model.calibration import calibrate, predict_calibrated
from ebbwatch.model.explanations import explain_scores
from ebbwatch.model.importance import (
    compute_permutation_importance,
    compute_permuted_aucs,
    with_donor_features,
)
from ebbwatch.model.linear import coefficients
from ebbwatch.model.metrics import compute_auc, compute_pooled_metrics
from ebbwatch.model.segments import segment_clients
from ebbwatch.runtime.scratch import materialize
from ebbwatch.runtime.session import run_concurrently
from tests.support import assert_same_rows, pairwise_auc, table, collect_sorted_tuples

N_ROWS = 1500
DATES = [date(2022, month, 1) for month in (1, 2, 3, 4, 5)]


def users_tree() -> Classifier:
    return Classifier(
        "users_tree", DecisionTreeClassifier(weightCol="weight", maxDepth=2)
    )


CLASSIFIERS = {
    "boosted_trees": partial(boosted_trees, trees=10, depth=3, step=0.3),
    **{
        factory.__name__: factory
        for factory in (random_forest, logistic, cell_rate, users_tree)
    },
}


@pytest.fixture(scope="module")
def dataset(spark) -> ChurnDataset:
    """Build a synthetic dataset where a positive sales change is the only predictor of churn."""
    rng = np.random.default_rng(1)
    columns = {name: rng.normal(size=N_ROWS).round(1) for name in FEATURES}
    columns["n_branches"] = np.full(N_ROWS, 3.0)
    columns["payment_time_change"] = rng.choice([np.nan, np.inf, -np.inf, 0.5], N_ROWS)
    period = np.arange(N_ROWS) % len(DATES)
    is_live = period == len(DATES) - 1
    is_unrated = is_live & (period.cumsum() % 7 == 0)
    columns["quali_relation"] = pa.array(rng.integers(2, size=N_ROWS), mask=is_unrated)
    churn = rng.random(N_ROWS) < np.where(columns["sales_change"] > 0, 0.7, 0.05)
    data = {
        "client_id": np.arange(N_ROWS),
        "date": [DATES[index] for index in period],
        **columns,
        "churn": pa.array(churn.astype("int32"), mask=is_live),
        "split": np.where(is_live, "live", "training"),
    }
    return ChurnDataset(materialize(spark.createDataFrame(pa.table(data)).coalesce(2)))


@pytest.fixture(scope="module")
def scorers(spark, dataset) -> dict[str, Scorer]:
    train_df = dataset.training.where(col("date") < DATES[3])
    fit_tasks = [partial(factory().fit, train_df) for factory in CLASSIFIERS.values()]
    return dict(zip(CLASSIFIERS, run_concurrently(spark, fit_tasks)))


def make_formula_scorer(probability_expr: str) -> Scorer:
    statement = f"SELECT *, {probability_expr} AS probability FROM __THIS__"
    return Scorer("formula", SQLTransformer(statement=statement), cutoff=0.5)


class Spy(Estimator):
    """Estimator that records the training data passed to each fit call."""

    def __init__(self) -> None:
        super().__init__()
        self.shown = []

    def _fit(self, dataset):
        self.shown.append(dataset.drop("features").toArrow())
        return make_formula_scorer("0D").model


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_learns_signal_and_scores_all_rows(dataset, scorers, name):
    holdout_df = dataset.rows.where(col("date") >= DATES[3])
    scored_df = scorers[name].score(holdout_df)
    assert_same_rows(scored_df.drop("probability", "predicted"), holdout_df)
    scored_pdf = scored_df.toArrow().to_pandas()
    assert scored_pdf.probability.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.probability > 0.5)).all()
    assert pairwise_auc(scored_pdf.churn, scored_pdf.probability) > 0.75


@pytest.mark.parametrize("name", ["boosted_trees", "logistic", "cell_rate"])
def test_saved_model_round_trip_preserves_scores(spark, dataset, scorers, store, name):
    codebook = table(spark, "label string, code int", ("loyal", 0))
    SavedModel(scorers[name], codebook, FULL_HISTORY).save(store)
    loaded = SavedModel.load(store)
    assert (loaded.settings, collect_sorted_tuples(loaded.codebook)) == (
        FULL_HISTORY,
        [("loyal", 0)],
    )
    columns = ("client_id", "probability", "predicted")
    before_df, after_df = (
        scorer.score(dataset.live) for scorer in (scorers[name], loaded.scorer)
    )
    assert collect_sorted_tuples(before_df, *columns) == collect_sorted_tuples(
        after_df, *columns
    )


def test_load_rejects_mismatched_feature_order(spark, store):
    SavedModel(
        make_formula_scorer("0D"), table(spark, "label string, code int"), FULL_HISTORY
    ).save(store)
    with store.update() as draft:
        draft.notes["features"].reverse()
    with pytest.raises(ValueError, match="other features"):
        SavedModel.load(store)


def test_fit_is_independent_of_row_order(dataset):
    forest = random_forest(trees=3, depth=3)
    shuffled_df = dataset.training.orderBy("order_time").repartition(5)
    first, second = (forest.fit(df) for df in (dataset.training, shuffled_df))
    assert_same_rows(first.score(dataset.live), second.score(dataset.live))


@pytest.mark.parametrize("churn", [0, 1])
def test_single_class_input_predicts_constant_without_fitting(dataset, churn):
    spy = Spy()
    scorer = Classifier("spy", spy).fit(dataset.training.where(f"churn = {churn}"))
    assert set(
        collect_sorted_tuples(scorer.score(dataset.live), "probability", "predicted")
    ) == {(churn, churn)}
    assert not spy.shown


def test_fit_rejects_empty_training_set(dataset):
    with pytest.raises(ValueError, match="no training rows"):
        boosted_trees().fit(dataset.training.limit(0))


@pytest.mark.parametrize(
    ("window", "fitted_months"), [(-1, [[1], [1, 2], [1, 2, 3]]), (2, [[1, 2], [2, 3]])]
)
def test_backtest_fits_only_on_training_window_without_key_columns(
    dataset, window, fitted_months
):
    spy = Spy()
    tagged_dataset = ChurnDataset(
        dataset.rows.withColumn("client_age", F.month("date"))
    )
    predictions_df = backtest(
        tagged_dataset, Classifier("spy", spy, churn_weight=3.2, cutoff=0.5), window
    )
    actual_months = [
        sorted(set(train_table["client_age"].to_pylist())) for train_table in spy.shown
    ]
    assert sorted(actual_months) == fitted_months
    assert spy.shown[0].column_names == [*FEATURES, "label", "weight"]
    weights = zip(spy.shown[0]["label"].to_pylist(), spy.shown[0]["weight"].to_pylist())
    assert set(weights) == {(0, 1), (1, 3.2)}
    assert collect_sorted_tuples(
        predictions_df.groupBy("client_age", "n_train").count()
    ) == [(months[-1] + 1, 300 * len(months), 300) for months in fitted_months]


@pytest.mark.parametrize("window", [0, -2, 3])
def test_backtest_rejects_invalid_window_before_fitting(dataset, window):
    spy = Spy()
    with pytest.raises(ValueError, match="window"):
        backtest(dataset, Classifier("spy", spy), window)
    assert not spy.shown


def test_logistic_regression_matches_newtons_method(dataset, scorers):
    scored_pdf = scorers["logistic"].score(dataset.rows).toArrow().to_pandas()
    train_mask = (scored_pdf.date < DATES[3]).to_numpy()
    x = (
        scored_pdf[list(FEATURES)]
        .fillna({"quali_relation": -1})
        .fillna(0)
        .clip(-1e12, 1e12)
        .to_numpy()
    )
    x = np.sign(x) * np.log1p(np.abs(x))
    has_variance = np.ptp(x[train_mask], axis=0) > 0
    x = (x - x[train_mask].mean(axis=0)) / np.where(
        has_variance, x[train_mask].std(axis=0), np.inf
    )
    x = np.column_stack([np.ones(len(x)), x])

    y = scored_pdf.churn.to_numpy()[train_mask]
    weights = (1 + 4 * y) / (1 + 4 * y).sum()
    ridge = np.diag([0] + [0.01] * len(FEATURES))
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x[train_mask] @ beta))
        hessian = (x[train_mask].T * weights * p * (1 - p)) @ x[train_mask] + ridge
        beta -= np.linalg.solve(
            hessian, x[train_mask].T @ (weights * (p - y)) + ridge @ beta
        )

    assert list(coefficients(scorers["logistic"].model).values()) == pytest.approx(
        beta, abs=1e-6
    )
    assert scored_pdf.probability.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-x @ beta)), abs=1e-6
    )


@pytest.mark.parametrize(
    ("counts", "rates"),
    [
        ((2, 3, 1, 4), (0.6, 0.4, 2 / 3)),
        ((0, 0, 1, 3), (0.75, None, 0.0)),
        ((0, 0, 0, 0), (None, None, None)),
    ],
)
def test_pooled_metrics(spark, counts, rates):
    outcomes = [(1, 1), (0, 1), (1, 0), (0, 0)]
    rows = [outcome for outcome, count in zip(outcomes, counts) for _ in range(count)]
    metrics_df = compute_pooled_metrics(table(spark, "churn int, predicted int", *rows))
    assert collect_sorted_tuples(metrics_df, "accuracy", "precision", "recall") == [
        rates
    ]


def test_auc_matches_pairwise_reference(dataset, large_table_plans):
    auc_df = compute_auc(dataset.training, ["date"], "sales_change")
    actual = dict(auc_df.select("date", "auc").collect())
    by_date = dataset.training.toArrow().to_pandas().groupby("date")
    assert actual == pytest.approx(
        {d: pairwise_auc(g.churn, g.sales_change) for d, g in by_date}
    )


def test_donor_features_are_permutation_of_all_rows(dataset, large_table_plans):
    tagged_df = dataset.rows.withColumn("client_age", col("client_id"))
    ids, donor_ids = np.array(
        collect_sorted_tuples(
            with_donor_features(tagged_df).select("client_id", "donor.client_age")
        )
    ).T
    assert sorted(donor_ids) == list(ids) == list(range(N_ROWS))
    assert (ids != donor_ids).all() and abs(np.corrcoef(ids, donor_ids)[0, 1]) < 0.1


def test_permutation_reduces_auc_only_for_used_features(dataset):
    base_auc, permuted_aucs = compute_permuted_aucs(
        make_formula_scorer("sales_change"), with_donor_features(dataset.training)
    )
    assert base_auc > 0.75 and permuted_aucs.pop("sales_change") == pytest.approx(
        0.5, abs=0.06
    )
    assert set(permuted_aucs.values()) == {base_auc}


def test_importance_is_empty_for_single_class_holdout(dataset):
    single_class_holdout = replace(
        dataset, rows=dataset.rows.where("month(date) != 4 OR churn = 0")
    )
    assert (
        compute_permutation_importance(single_class_holdout, cell_rate()).count() == 0
    )


def test_explanations_match_exact_shapley_values_for_quadratic_model(dataset):
    scorer = make_formula_scorer(
        "0.5 + 0.1 * sales_change + 0.02 * n_order * order_time"
    )
    baseline = dict.fromkeys(FEATURES, 0.0) | {"sales_change": -1.0}
    explanations_pdf = (
        explain_scores(scorer, dataset.live, baseline, 2).toArrow().to_pandas()
    )
    value, contribution, rank = (
        explanations_pdf.pivot(index="client_id", columns="feature", values=column)
        for column in ("value", "contribution", "contribution_rank")
    )
    expected = 0 * value
    expected["sales_change"] = 0.1 * (value.sales_change + 1)
    expected["n_order"] = expected["order_time"] = (
        0.01 * value.n_order * value.order_time
    )
    assert len(contribution) == dataset.live.count()
    assert contribution.to_numpy() == pytest.approx(expected.to_numpy(), abs=1e-12)
    assert (contribution[rank == 1].max(axis=1) == contribution.max(axis=1)).all()


def test_explanations_shuffle_only_once_before_explode(dataset, scorers, capsys):
    explain_scores(
        scorers["boosted_trees"], dataset.live, dict.fromkeys(FEATURES, 0.0)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )


def test_calibration_pools_scores_with_non_monotonic_rates(spark):
    labelled = [(0.2, 0), (0.2, 0), (0.5, 1), (0.7, 0), (0.7, 0), (0.7, 0), (0.9, 1)]
    df = table(
        spark, "probability double, churn int", *labelled, (0.0, None), (1.0, None)
    )
    calibrated_df = calibrate(df, df.where("churn IS NOT NULL"))
    actual = dict(
        collect_sorted_tuples(calibrated_df, "probability", "calibrated_proba")
    )
    assert actual == {0.0: 0, 0.2: 0, 0.5: 0.25, 0.7: 0.25, 0.9: 1, 1.0: 1}


@pytest.mark.parametrize("n_points", [0, 1, 3, 5, 6])
def test_segmentation_handles_few_distinct_points(spark, n_points):
    positions = [n_points - 1] * 50 * bool(n_points) + list(range(n_points))
    rows = [
        (client_id, 1.0, 2.0, float(position**2))
        for client_id, position in enumerate(positions)
    ]
    schema = "client_id bigint, recency double, frequency double, monetary double"
    segments = [
        row[-1]
        for row in collect_sorted_tuples(segment_clients(table(spark, schema, *rows)))
    ]
    assert list(dict.fromkeys(segments)) == list(range(min(n_points, 5)))


def test_calibration_scores_each_row_once(spark, dataset, monkeypatch):
    n_scored = spark.sparkContext.accumulator(0)

    def score_and_count(sales_change: float) -> float:
        n_scored.add(1)
        return 0.9 if sales_change > 0 else 0.2

    spark.udf.register("counted_score", score_and_count, "double")
    monkeypatch.setattr(
        Spy, "_fit", lambda *_: make_formula_scorer("counted_score(sales_change)").model
    )
    rows = predict_calibrated(dataset, Classifier("spy", Spy(), cutoff=0.5)).collect()
    assert n_scored.value == len(rows) == 600
    calibration_rows = [row for row in rows if row.split == "calibration"]
    assert sum(
        row.calibrated_proba - row.churn for row in calibration_rows
    ) == pytest.approx(0, abs=1e-9)
