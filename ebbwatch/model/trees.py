"""Extract the nodes of fitted boosted trees for auditing and staged prediction."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    from_json,
    lit,
    posexplode,
    transform,
)

from ebbwatch.columns import FEATURES
from ebbwatch.functions import literal_rows, named
from ebbwatch.model.backtest import fit_fold
from ebbwatch.model.classifiers import boosted_trees
from ebbwatch.model.folds import EXPANDING_WINDOW, Fold, Timeline
from ebbwatch.model.matrix import build_model_input
from ebbwatch.model.metrics import compute_auc
from ebbwatch.operators.split import ChurnDataset
from ebbwatch.runtime.scratch import materialize, scratch_path
from ebbwatch.runtime.session import run_concurrently

NODE_SCHEMA = (
    "tree_no int, node_no int, feature string, threshold double, value double, n_rows bigint,"
    " n_churn bigint"
)
_SIZE_COMPARISON_SCHEMA = (
    "n_trees int, max_depth int, date date, n_train bigint, n_holdout bigint, n_churn bigint,"
    " auc double, fit_auc double, mean_auc double, size_rank int"
)


class TreeNode(NamedTuple):
    """A split or leaf node of a decision tree.

    Split node ``k`` routes rows with ``feature <= threshold`` to node ``2k`` and the rest to
    ``2k + 1``. A leaf has a ``value`` instead: its contribution to the churn log-odds. ``ranges``
    maps each feature on the path to the node to its ``(lower, upper]`` bounds.
    """

    tree_no: int
    node_no: int
    feature: str | None
    threshold: float | None
    value: float | None
    ranges: dict[str, tuple[float, float]]


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted model and each tree's nodes in preorder. Hyperparameters bound the node count."""

    model: GBTClassificationModel
    nodes: list[TreeNode]

    @classmethod
    def of(cls, spark: SparkSession, model: GBTClassificationModel) -> TreeEnsemble:
        """Save the model and read its nodes back, as MLlib only exposes them in saved form."""
        path = scratch_path(spark, "trees")
        model.save(path)
        node_rows = (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
        )
        rows_by_id = {(row.treeID, row.id): row for row in node_rows}

        def traverse(
            tree_id: int, node_id: int, node_no: int, ranges: dict, weight: float
        ) -> Iterator[TreeNode]:
            row = rows_by_id[tree_id, node_id]
            if row.leftChild < 0:
                # MLlib's margin is half the log-odds.
                yield TreeNode(
                    tree_id + 1,
                    node_no,
                    None,
                    None,
                    2 * weight * row.prediction,
                    ranges,
                )
                return
            feature, (threshold,) = (
                FEATURES[row.split.featureIndex],
                row.split.leftCategoriesOrThreshold,
            )
            yield TreeNode(tree_id + 1, node_no, feature, threshold, None, ranges)
            low, high = ranges.get(feature, (-math.inf, math.inf))
            left = {feature: (low, min(high, threshold))}
            right = {feature: (max(low, threshold), high)}
            yield from traverse(
                tree_id, row.leftChild, 2 * node_no, ranges | left, weight
            )
            yield from traverse(
                tree_id, row.rightChild, 2 * node_no + 1, ranges | right, weight
            )

        trees = [
            traverse(tree_id, 0, 1, {}, weight)
            for tree_id, weight in enumerate(model.treeWeights)
        ]
        return cls(model, [node for tree in trees for node in tree])

    @property
    def leaves(self) -> list[list[TreeNode]]:
        """Each tree's leaves, ordered by MLlib leaf index."""
        leaves: list[list[TreeNode]] = [[] for _ in range(self.nodes[-1].tree_no)]
        for node in self.nodes:
            if node.feature is None:
                leaves[node.tree_no - 1].append(node)
        return leaves

    def table(self, training: DataFrame) -> DataFrame:
        """Return one row per node, counting the ``training`` rows and churners that reach it."""
        leaf_assignments = self._with_leaves(training, "churn").select(
            "churn", posexplode("leaves")
        )
        leaf_counts = leaf_assignments.groupBy("pos", "col").agg(
            count("*"), count_if(col("churn") == 1)
        )
        rows = {
            node[:2]: node._asdict() | {"n_rows": 0, "n_churn": 0}
            for node in self.nodes
        }
        leaves = self.leaves
        for tree_id, leaf_id, n_rows, n_churn in leaf_counts.collect():
            node_no = leaves[tree_id][leaf_id].node_no
            for levels_up in range(node_no.bit_length()):
                rows[tree_id + 1, node_no >> levels_up]["n_rows"] += n_rows
                rows[tree_id + 1, node_no >> levels_up]["n_churn"] += n_churn
        output_rows = [row | {"ranges": None} for row in rows.values()]
        return literal_rows(training.sparkSession, output_rows, NODE_SCHEMA)

    def staged_log_odds(
        self, df: DataFrame, tree_counts: Sequence[int], *keep_columns: str
    ) -> DataFrame:
        """Return ``keep_columns`` and ``log_odds`` from the first ``n_trees`` trees, per count."""
        leaf_values = json.dumps(
            [[leaf.value for leaf in tree_leaves] for tree_leaves in self.leaves]
        )
        leaf_values = from_json(lit(leaf_values), "array<array<double>>")
        contributions = transform(
            "leaves", lambda leaf_id, tree_id: leaf_values[tree_id][leaf_id]
        )
        prefix_sums = [
            f"({n}, aggregate(slice(parts, 1, {n}), 0D, (total, part) -> total + part))"
            for n in tree_counts
        ]
        staged_sql = f"inline(array({', '.join(prefix_sums)})) AS (n_trees, log_odds)"
        return (
            self._with_leaves(df, *keep_columns)
            .withColumn("parts", contributions)
            .selectExpr(*keep_columns, staged_sql)
        )

    def _with_leaves(self, df: DataFrame, *keep_columns: str) -> DataFrame:
        predictions = (
            self.model.copy()
            .setLeafCol("leaves")
            .transform(build_model_input(df, *keep_columns))
        )
        return predictions.select(
            *keep_columns, vector_to_array("leaves").cast("array<int>").alias("leaves")
        )


def compare_ensemble_sizes(
    dataset: ChurnDataset, tree_counts: Sequence[int], depths: Sequence[int]
) -> DataFrame:
    """Compute holdout and training AUC per model size and expanding-window backtest fold.

    Boosting only appends trees, so one fit per depth and fold covers every tree count.
    ``mean_auc`` weights folds by their holdout row count. ``size_rank`` 1 has the highest mean,
    with ties broken by fewer trees and then by lower depth.
    """
    spark = dataset.rows.sparkSession
    folds = Timeline.of(dataset).require(EXPANDING_WINDOW).backtest_folds()
    fit_tasks = [
        partial(_predict_staged, dataset, f, tree_counts, d)
        for d in depths[::-1]
        for f in folds[::-1]
    ]
    scores = reduce(DataFrame.unionByName, run_concurrently(spark, fit_tasks))
    group_keys = ["n_trees", "max_depth", "fold_no", "held_out"]
    aucs = {
        row[:4]: row.auc
        for row in compute_auc(scores, group_keys, "log_odds").collect()
    }

    def compute_mean_auc(size: tuple[int, int]) -> float | None:
        fold_aucs = [
            (aucs[(*size, fold.fold_no, True)], fold.n_predict) for fold in folds
        ]
        fold_aucs = [(auc, n) for auc, n in fold_aucs if auc is not None]
        return (
            sum(auc * n for auc, n in fold_aucs) / sum(n for _, n in fold_aucs)
            if fold_aucs
            else None
        )

    mean_aucs = {
        (n, depth): compute_mean_auc((n, depth))
        for n in tree_counts
        for depth in depths
    }
    ranked_sizes = sorted(
        mean_aucs,
        key=lambda size: (mean_aucs[size] is None, -(mean_aucs[size] or 0), size),
    )
    rows = [
        {
            "n_trees": size[0],
            "max_depth": size[1],
            "date": fold.predict_date,
            "n_train": fold.n_train,
            "n_holdout": fold.n_predict,
            "n_churn": fold.n_predict_churn,
            "auc": aucs[(*size, fold.fold_no, True)],
            "fit_auc": aucs[(*size, fold.fold_no, False)],
            "mean_auc": mean_aucs[size],
            "size_rank": rank,
        }
        for rank, size in enumerate(ranked_sizes, start=1)
        for fold in folds
    ]
    return literal_rows(spark, rows, _SIZE_COMPARISON_SCHEMA)


def _predict_staged(
    dataset: ChurnDataset, fold: Fold, tree_counts: Sequence[int], depth: int
) -> DataFrame:
    """Score the fold's training and holdout rows for each tree count at the given depth."""
    training = fold.fitted_rows(dataset).withColumn("held_out", lit(False))
    holdout = fold.predicted_rows(dataset).withColumn("held_out", lit(True))
    df = training.unionByName(holdout.select(*training.columns))
    if 0 < fold.n_train_churn < fold.n_train:
        scorer = fit_fold(
            dataset, boosted_trees(trees=max(tree_counts), depth=depth), fold
        )
        ensemble = TreeEnsemble.of(df.sparkSession, scorer.model)
        scored = ensemble.staged_log_odds(df, tree_counts, "churn", "held_out")
    else:
        constant_scores = named(n_trees=explode(lit(list(tree_counts))), log_odds="0D")
        scored = df.select("churn", "held_out", *constant_scores)
    return materialize(
        scored.select("*", *named(max_depth=str(depth), fold_no=str(fold.fold_no)))
    )
