"""Permutation feature importance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbwatch.columns import FEATURES, KEY_COLUMNS
from ebbwatch.functions import literal_rows, named
from ebbwatch.model.backtest import fit_fold
from ebbwatch.model.classifiers import SEED, Classifier, Scorer
from ebbwatch.model.folds import Timeline
from ebbwatch.model.metrics import compute_auc
from ebbwatch.operators.ranking import with_running_totals
from ebbwatch.operators.split import ChurnDataset
from ebbwatch.runtime.scratch import materialize
from ebbwatch.runtime.session import run_concurrently

_UNSHUFFLED = "none"
_IMPORTANCE_SCHEMA = (
    "feature string, n_train bigint, n_holdout bigint, base_auc double, shuffled_auc double,"
    " importance double, importance_rank int"
)


def with_donor_features(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``donor`` struct with another row's features, using each row as a donor once.

    Rows are ordered by a seeded hash and each takes the previous row's features, wrapping around.
    This gives a single permutation of the whole table that is deterministic across task retries.
    """
    hashed_df = df.selectExpr(
        *KEY_COLUMNS, "churn", *FEATURES, f"xxhash64(client_id, date, {seed}) AS draw"
    )
    indexed_df = materialize(
        with_running_totals(hashed_df, [], ["draw", *KEY_COLUMNS], seat="1")
    )
    donors_df = indexed_df.selectExpr(
        "pmod(seat_so_far, seat_total) + 1 AS seat_so_far",
        f"struct({', '.join(FEATURES)}) AS donor",
    )
    return indexed_df.join(donors_df, "seat_so_far").select(
        *KEY_COLUMNS, "churn", *FEATURES, "donor"
    )


def compute_permuted_aucs(
    scorer: Scorer, paired_df: DataFrame
) -> tuple[float, dict[str, float]]:
    """Return the base AUC and the AUC with each feature replaced by its donor value.

    ``paired_df`` is the output of ``with_donor_features``.
    """
    variants_sql = ", ".join(f"'{name}'" for name in (_UNSHUFFLED, *FEATURES))
    permuted_features = {
        name: f"if(shuffled = '{name}', donor.{name}, {name})" for name in FEATURES
    }
    permuted_df = paired_df.selectExpr(
        "*", f"explode(array({variants_sql})) AS shuffled"
    ).select("shuffled", "churn", *named(**permuted_features))
    auc_df = compute_auc(scorer.score(permuted_df), ["shuffled"], "probability")
    aucs = {row.shuffled: row.auc for row in auc_df.collect()}
    return aucs.pop(_UNSHUFFLED), aucs


def compute_permutation_importance(
    dataset: ChurnDataset, classifier: Classifier
) -> DataFrame:
    """Compute the drop in AUC on the held-out last training period when each feature is permuted.

    The result is empty unless the training and holdout sets each contain both classes.
    """
    spark = dataset.rows.sparkSession
    fold = Timeline.of(dataset).holdout_fold()
    if fold is None or not fold.has_both_classes:
        return literal_rows(spark, [], _IMPORTANCE_SCHEMA)
    scorer, paired_df = run_concurrently(
        spark,
        [
            lambda: fit_fold(dataset, classifier, fold),
            lambda: with_donor_features(fold.predicted_rows(dataset)),
        ],
    )
    base_auc, aucs = compute_permuted_aucs(scorer, paired_df)
    ranked_features = sorted(FEATURES, key=lambda name: (aucs[name] - base_auc, name))
    rows = [
        {
            "feature": name,
            "n_train": fold.n_train,
            "n_holdout": fold.n_predict,
            "base_auc": base_auc,
            "shuffled_auc": aucs[name],
            "importance": base_auc - aucs[name],
            "importance_rank": rank,
        }
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return literal_rows(spark, rows, _IMPORTANCE_SCHEMA)
