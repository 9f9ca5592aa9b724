"""Per-client score explanations using Shapley values relative to a baseline.

The baseline (the typical client) is the training median of every feature. Features are switched
from the baseline value to the client's one at a time, and each change in score is attributed to
that feature. Averaging over all permutations distributes interaction effects. The average is exact
for boosted trees; for other classifiers it is estimated from a sample of permutations.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit

from ebbwatch.columns import FEATURES, KEY_COLUMNS
from ebbwatch.functions import named
from ebbwatch.model.classifiers import SEED, Scorer
from ebbwatch.model.matrix import get_finite_features
from ebbwatch.model.trees import TreeNode
from ebbwatch.operators.skew import get_shuffle_partitions

_PERMUTATION_WINDOW = "PARTITION BY client_id, date, walk ORDER BY step"
_FULL_PERMUTATION_WINDOW = (
    f"{_PERMUTATION_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)


def typical_client(training: DataFrame) -> dict[str, float]:
    """Return the approximate median of each finite feature, for use as the baseline."""
    medians = {name: f"percentile_approx({name}, 0.5)" for name in FEATURES}
    return (
        training.select(*get_finite_features()).agg(*named(**medians)).first().asDict()
    )


def explain_trees(
    scorer: Scorer, nodes: list[TreeNode], df: DataFrame, baseline: dict[str, float]
) -> DataFrame:
    """Compute each feature's exact ``contribution`` to each row's churn log-odds for boosted trees.

    A row's contributions sum to its log-odds minus ``typical_log_odds``, and
    ``contribution_rank`` 1 is the feature that raises its score most. Requires no shuffle.
    """
    leaves = [node for node in nodes if node.feature is None]
    baseline_log_odds = sum(
        leaf.value for leaf in leaves if not _find_out_of_range_features(leaf, baseline)
    )
    feature_array = array(get_finite_features())
    scored_df = scorer.score(df).select(
        *KEY_COLUMNS, "probability", *named(own=feature_array)
    )
    sort_keys_sql = (
        "transform(credits, (credit, position) -> struct(-credit AS debit, position))"
    )
    ranked_df = scored_df.withColumn(
        "credits", _compute_tree_shap(leaves, baseline, col("own"))
    ).selectExpr("*", f"posexplode(array_sort({sort_keys_sql})) AS (place, ranked)")
    feature_index = col("ranked.position")
    return ranked_df.select(
        *KEY_COLUMNS,
        *named(
            feature=lit(list(FEATURES))[feature_index],
            value=col("own")[feature_index],
            typical_value=lit([baseline[name] for name in FEATURES])[feature_index],
            contribution=col("credits")[feature_index],
            contribution_rank="place + 1",
            typical_log_odds=lit(float(baseline_log_odds)),
            predicted_churn_proba="probability",
        ),
    )


def _find_out_of_range_features(leaf: TreeNode, values: dict[str, float]) -> list[str]:
    return [
        name
        for name, (low, high) in leaf.ranges.items()
        if not low < values[name] <= high
    ]


def _compute_tree_shap(
    leaves: list[TreeNode], baseline: dict[str, float], feature_array: Column
) -> Column:
    """Compute the Shapley values of ``feature_array`` as a sum over leaves.

    A mix of baseline and client values reaches a leaf if the ``a`` features out of range for the
    baseline are switched and the ``b`` out of range for the client are not. A feature in the first
    group is pivotal in ``(a - 1)! b! / (a + b)!`` of all permutations, and likewise for the second.
    """
    leaf_regions = [
        (
            leaf.value,
            [FEATURES.index(name) for name in leaf.ranges],
            np.array(list(leaf.ranges.values())).reshape(-1, 2).T,
            np.isin(list(leaf.ranges), _find_out_of_range_features(leaf, baseline)),
        )
        for leaf in leaves
    ]
    subset_sizes = range(len(FEATURES) + 1)
    binomials = np.array(
        [[math.comb(a + b, a) for b in subset_sizes] for a in subset_sizes]
    )

    # Keep the UDF self-contained so that executors do not need this library installed.
    def compute_batch_shap(batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy().reshape(-1, len(subset_sizes) - 1)
        shap_values = np.zeros(values.shape)
        for leaf_value, columns, (low, high), baseline_out_of_range in leaf_regions:
            out_of_range = (values[:, columns] <= low) | (values[:, columns] > high)
            reachable = np.flatnonzero(
                ~out_of_range[:, baseline_out_of_range].any(axis=1)
            )
            a = baseline_out_of_range.sum()
            b = out_of_range[reachable].sum(axis=1, keepdims=True)
            weights = baseline_out_of_range / max(a, 1) - out_of_range[
                reachable
            ] / np.maximum(b, 1)
            shap_values[np.ix_(reachable, columns)] += (
                leaf_value * weights / binomials[a, b]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * values.shape[1], shap_values.ravel()
        )

    return arrow_udf(compute_batch_shap, "array<double>").asNondeterministic()(
        feature_array
    )


def _build_permutations_sql(n_pairs: int) -> str:
    """Build SQL that generates one row per step of each random feature permutation.

    Each permutation is paired with its reverse to cancel order effects (antithetic sampling).
    ``switched`` is a bitmask of the features set to the client's value at that step.
    """
    rng = random.Random(SEED)
    permutations = [
        rng.sample(range(len(FEATURES)), len(FEATURES)) for _ in range(n_pairs)
    ]
    steps = []
    for perm_id, perm in enumerate(
        permutations + [perm[::-1] for perm in permutations]
    ):
        steps.append(f"({perm_id}, 0, -1, 0)")
        for step, feature_index in enumerate(perm, start=1):
            steps.append(
                f"({perm_id}, {step}, {feature_index}, {sum(1 << i for i in perm[:step])})"
            )
    return f"inline(array({', '.join(steps)})) AS (walk, step, position, switched)"


def explain_scores(
    scorer: Scorer, df: DataFrame, baseline: dict[str, float], n_pairs: int = 32
) -> DataFrame:
    """Estimate each feature's ``contribution`` to each row's churn probability for any model.

    A row's contributions sum to ``predicted_churn_proba - typical_proba``, and
    ``contribution_rank`` 1 is the feature that raises its score most. Each row is scored
    ``32 * n_pairs`` times. Rows are exploded after the only shuffle, so the copies stay within
    their partition. The ``standard_error`` is proportional to ``1 / sqrt(n_pairs)``.
    """
    masked_features = {
        name: f"if(bit_get(switched, {feature_index}) = 1, own[{feature_index}], {baseline[name]!r}D)"
        for feature_index, name in enumerate(FEATURES)
    }
    steps_df = (
        df.select(*KEY_COLUMNS, array(get_finite_features()).alias("own"))
        .repartition(get_shuffle_partitions(df), *KEY_COLUMNS)
        .selectExpr("*", _build_permutations_sql(n_pairs))
        .select(
            *KEY_COLUMNS,
            "walk",
            "step",
            "position",
            *named(value="get(own, position)", **masked_features),
        )
    )
    contributions_df = scorer.score(steps_df).selectExpr(
        *KEY_COLUMNS,
        "position",
        "value",
        f"walk % {n_pairs} AS pair",
        f"probability - lag(probability) OVER ({_PERMUTATION_WINDOW}) AS credit",
        f"first(probability) OVER ({_FULL_PERMUTATION_WINDOW}) AS typical_proba",
        f"last(probability) OVER ({_FULL_PERMUTATION_WINDOW}) AS predicted_churn_proba",
    )
    group_cols = (
        *KEY_COLUMNS,
        "position",
        "value",
        "typical_proba",
        "predicted_churn_proba",
    )
    return (
        contributions_df.filter("position >= 0")
        .groupBy(*group_cols, "pair")
        .agg(*named(credit="avg(credit)"))
        .groupBy(*group_cols)
        .agg(
            *named(
                contribution="avg(credit)",
                standard_error="stddev(credit) / sqrt(count(*))",
            )
        )
        .select(
            *KEY_COLUMNS,
            *named(
                feature=lit(list(FEATURES))[col("position")],
                value="value",
                typical_value=lit([baseline[name] for name in FEATURES])[
                    col("position")
                ],
                contribution="contribution",
                contribution_rank="""row_number() OVER (
                    PARTITION BY client_id, date ORDER BY contribution DESC, position)""",
            ),
            "standard_error",
            "typical_proba",
            "predicted_churn_proba",
        )
    )
