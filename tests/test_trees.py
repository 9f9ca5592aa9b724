"""Tests for gradient-boosted trees: the node table, truncated ensembles and exact Shapley values."""

import math
import subprocess
import sys
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest

from ebbwatch import ChurnDataset, boosted_trees
from ebbwatch.columns import FEATURES
from ebbwatch.model.classifiers import build_constant_scorer
from ebbwatch.model.explanations import explain_trees
from ebbwatch.model.trees import TreeEnsemble, compare_ensemble_sizes
from ebbwatch.runtime.scratch import materialize
from tests.support import pairwise_auc, collect_sorted_tuples

INTERACTING_FEATURES = ("sales_net", "order_time", "n_order")
TYPICAL_FEATURE_VALUES = dict.fromkeys(FEATURES, 0.0) | dict(
    zip(INTERACTING_FEATURES, (0.1, 0.2, 0.9))
)


def make_synthetic_rows(spark, n_rows: int):
    """Generate clients that mostly churn if three features are all high; other features are zero."""
    feature_exprs = {
        name: f"pmod(xxhash64(id, '{name}'), 100000) / 1e5"
        for name in INTERACTING_FEATURES
    }
    all_high = " AND ".join(f"{name} > 0.4" for name in INTERACTING_FEATURES)
    return (
        spark.range(n_rows)
        .selectExpr(
            "id AS client_id",
            "add_months(DATE'2022-01-01', int(id % 3)) AS date",
            *[f"{feature_exprs.get(name, '0D')} AS {name}" for name in FEATURES],
        )
        .selectExpr("*", f"int(({all_high}) != (client_id % 11 = 0)) AS churn")
        .selectExpr("*", "'training' AS split")
    )


def digest_of_scores(spark) -> int:
    rows = make_synthetic_rows(spark, 50_000)
    scored_df = boosted_trees(trees=3, depth=3).fit(rows).score(rows)
    return scored_df.selectExpr("bit_xor(xxhash64(client_id, probability))").first()[0]


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(make_synthetic_rows(spark, 900).coalesce(2))


@pytest.fixture(scope="module")
def scorer(rows):
    return boosted_trees(trees=4, depth=4).fit(rows)


@pytest.fixture(scope="module")
def ensemble(spark, scorer) -> TreeEnsemble:
    return TreeEnsemble.of(spark, scorer.model)


@pytest.fixture(scope="module")
def nodes(ensemble, rows) -> dict:
    return {
        (node.tree_no, node.node_no): node for node in ensemble.table(rows).collect()
    }


def traverse_trees(nodes: dict, feature_values: dict):
    for tree_no in range(1, 5):
        node = nodes[tree_no, 1]
        yield node
        while node.feature:
            node = nodes[
                tree_no,
                2 * node.node_no + (feature_values[node.feature] > node.threshold),
            ]
            yield node


def log_odds(nodes: dict, feature_values: dict) -> float:
    return sum(node.value or 0 for node in traverse_trees(nodes, feature_values))


def test_default_hyperparameters():
    estimator = boosted_trees().estimator
    param_names = ("maxIter", "maxDepth", "stepSize", "maxBins", "minInstancesPerNode")
    assert [estimator.getOrDefault(name) for name in param_names] == [
        100,
        5,
        0.1,
        255,
        20,
    ]


def test_scores_are_independent_of_core_count(spark):
    script = (
        "import ebbwatch, tests.test_trees as trees;"
        "print(trees.digest_of_scores(ebbwatch.build_session('local[1]')))"
    )
    root = Path(__file__).parents[1]
    with subprocess.Popen(
        [sys.executable, "-c", script], cwd=root, stdout=subprocess.PIPE
    ) as proc:
        assert digest_of_scores(spark) == int(proc.communicate()[0])


def test_node_table_reproduces_scores_and_counts(scorer, nodes, rows):
    counts = {key: [0, 0] for key in nodes}
    for row in scorer.score(rows).collect():
        assert row.probability == pytest.approx(
            1 / (1 + math.exp(-log_odds(nodes, row)))
        )
        for node in traverse_trees(nodes, row):
            counts[node.tree_no, node.node_no][0] += 1
            counts[node.tree_no, node.node_no][1] += row.churn
    assert counts == {key: [node.n_rows, node.n_churn] for key, node in nodes.items()}
    assert min(node.n_rows for node in nodes.values()) >= 20


def test_contributions_match_brute_force_shapley_values(scorer, ensemble, nodes, rows):
    assert any(len(node.ranges) == 3 for node in ensemble.nodes)
    explanations = (
        explain_trees(scorer, ensemble.nodes, rows, TYPICAL_FEATURE_VALUES)
        .toArrow()
        .to_pandas()
    )
    for _, group in explanations.sort_values("contribution_rank").groupby("client_id"):
        feature_values = dict(zip(group.feature, group.value))
        expected = dict.fromkeys(FEATURES, 0.0)
        for permutation in permutations(INTERACTING_FEATURES):
            model_input = dict(TYPICAL_FEATURE_VALUES)
            for name in permutation:
                prev_log_odds = log_odds(nodes, model_input)
                model_input[name] = feature_values[name]
                expected[name] += (log_odds(nodes, model_input) - prev_log_odds) / 6
        assert dict(zip(group.feature, group.contribution)) == pytest.approx(
            expected, abs=1e-12
        )
        assert group.contribution.is_monotonic_decreasing
    assert np.allclose(
        explanations.typical_log_odds, log_odds(nodes, TYPICAL_FEATURE_VALUES)
    )


def test_constant_scorer_has_zero_contributions(rows):
    explanations = explain_trees(
        build_constant_scorer("all stay", 0), [], rows, TYPICAL_FEATURE_VALUES
    )
    assert set(collect_sorted_tuples(explanations, "contribution")) == {(0,)}


def test_truncated_ensemble_auc_matches_model_fitted_at_same_size(rows):
    comparison = (
        compare_ensemble_sizes(ChurnDataset(rows), (2, 5), (1, 3)).toArrow().to_pandas()
    )
    small_scorer = boosted_trees(trees=2, depth=3).fit(rows.where("month(date) < 3"))
    scored = small_scorer.score(rows).toArrow().to_pandas()
    train, holdout = (
        group for _, group in scored.groupby(scored.date == scored.date.max())
    )
    (actual,) = comparison.query(
        "n_trees == 2 and max_depth == 3 and n_train == 600"
    ).itertuples()
    assert actual.auc == pytest.approx(pairwise_auc(holdout.churn, holdout.probability))
    assert actual.fit_auc == pytest.approx(pairwise_auc(train.churn, train.probability))

    by_rank = comparison.groupby("size_rank")
    assert list(by_rank.max_depth.first()) == [3, 3, 1, 1]
    assert np.allclose(by_rank.mean_auc.first(), by_rank.auc.mean())
