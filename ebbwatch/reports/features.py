"""Exact statistics for the model's features.

To avoid skew, each report first aggregates to one row count per distinct value, then runs a
distributed ranking over the aggregated rows.
"""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from ebbwatch.columns import FEATURES, KEY_COLUMNS
from ebbwatch.functions import is_finite, literal_rows, named
from ebbwatch.model.metrics import compute_auc
from ebbwatch.operators.ranking import with_running_totals
from ebbwatch.operators.skew import get_shuffle_partitions
from ebbwatch.operators.split import ChurnDataset
from ebbwatch.runtime.scratch import materialize

DRIFT_BINS = 10
# Minimum bin share, which keeps the logarithm finite when a bin is empty in either split.
DRIFT_FLOOR = 0.0001


def unpivot_features(df: DataFrame, *id_exprs: str) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with ``value`` cast to double."""
    pairs = ", ".join(f"'{name}', double({name})" for name in FEATURES)
    return df.selectExpr(
        *id_exprs, f"stack({len(FEATURES)}, {pairs}) AS (feature, value)"
    )


def summarise_features(dataset: ChurnDataset) -> DataFrame:
    """Profile each feature for the churn, stay and live populations.

    Reports null, NaN, infinite and finite counts, plus the range, mean and lower median.
    """
    population_sql = "CASE WHEN split = 'live' THEN split WHEN churn = 1 THEN 'churn' ELSE 'stay' END"
    group_cols = ["feature", "population"]
    value_counts = materialize(
        unpivot_features(dataset.rows, f"{population_sql} AS population")
        .groupBy(*group_cols, "value")
        .agg(*named(n="count(*)"))
        .withColumn("finite", is_finite("value"))
    )
    return (
        with_running_totals(value_counts, group_cols, ["value"], n="if(finite, n, 0)")
        .groupBy(*group_cols)
        .agg(
            *named(
                n_null="sum(if(value IS NULL, n, 0))",
                n_nan="sum(if(isnan(value), n, 0))",
                n_infinite="sum(if(abs(value) = double('Infinity'), n, 0))",
                n_finite="max(n_total)",
                min_value="min(value) FILTER (WHERE finite)",
                max_value="max(value) FILTER (WHERE finite)",
                mean_value="try_divide(sum(value * n) FILTER (WHERE finite), max(n_total))",
                median_value="min(value) FILTER (WHERE finite AND 2 * n_so_far >= n_total)",
            )
        )
    )


def compute_univariate_auc(training: DataFrame) -> DataFrame:
    """Compute the AUC of each feature used as a score, excluding NaN values."""
    values = unpivot_features(training, "churn").filter("NOT isnan(value)")
    return _fill_missing_features(
        compute_auc(values, ["feature"], "value"), "n_churn", "n_stay"
    )


def compute_rank_correlations(training: DataFrame) -> DataFrame:
    """Compute the Spearman correlation for each pair of features, treating NaN as 0."""
    product_exprs = {
        f"{a}__{b}": f"sum({a} * {b})"
        for a, b in combinations_with_replacement(FEATURES, 2)
    }
    sums = (
        _compute_centred_ranks(training)
        .agg(*named(n_rows="count(*)", **product_exprs))
        .first()
    )

    def compute_correlation(a: str, b: str) -> float | None:
        if not (sums[f"{a}__{a}"] and sums[f"{b}__{b}"]):
            return None
        coefficient = sums[f"{a}__{b}"] / (sums[f"{a}__{a}"] * sums[f"{b}__{b}"]) ** 0.5
        return max(-1.0, min(1.0, coefficient))

    pairs = [
        {
            "feature_a": a,
            "feature_b": b,
            "n_rows": sums.n_rows,
            "correlation": compute_correlation(a, b),
        }
        for a, b in combinations(FEATURES, 2)
    ]
    schema = "feature_a string, feature_b string, n_rows bigint, correlation double"
    return literal_rows(training.sparkSession, pairs, schema)


def compute_population_stability(dataset: ChurnDataset) -> DataFrame:
    """Compute each feature's population stability index (``psi``) between live and training rows.

    Bin edges are the distinct deciles of the finite training values. Bins are right-inclusive,
    and null and NaN values share a separate bin.
    """
    value_counts = materialize(
        unpivot_features(dataset.rows, "split")
        .groupBy("feature", "value")
        .agg(
            *named(
                n_training="count_if(split = 'training')",
                n_live="count_if(split = 'live')",
            )
        )
        .withColumn("n", when(is_finite("value"), col("n_training")).otherwise(0))
    )

    def count_deciles_sql(n_values: str) -> str:
        return f"least({DRIFT_BINS - 1}, ({DRIFT_BINS} * ({n_values})) DIV greatest(n_total, 1))"

    # Counting the deciles below a value gives the same binning as counting the distinct edges.
    n_below_sql = count_deciles_sql("n_so_far - n")
    n_at_or_below_sql = count_deciles_sql("n_so_far")
    bins = (
        with_running_totals(value_counts, ["feature"], ["value"], n="n")
        .groupBy(
            "feature",
            *named(bin=f"if(value IS NULL OR isnan(value), -1, {n_below_sql})"),
        )
        .agg(
            *named(
                n_edges=f"count_if({n_at_or_below_sql} > {n_below_sql})",
                n_training="sum(n_training)",
                n_live="sum(n_live)",
            )
        )
    )
    share_exprs = {
        alias: f"greatest(try_divide({n}, sum({n}) OVER (PARTITION BY feature)), {DRIFT_FLOOR}D)"
        for alias, n in (("t", "n_training"), ("v", "n_live"))
    }
    drift = (
        bins.select("*", *named(**share_exprs))
        .groupBy("feature")
        .agg(
            *named(
                n_edges="int(sum(n_edges))",
                n_training="sum(n_training)",
                n_live="sum(n_live)",
                psi="if(sum(n_training) > 0 AND sum(n_live) > 0, sum((v - t) * ln(v / t)), NULL)",
            )
        )
    )
    return _fill_missing_features(drift, "n_edges", "n_training", "n_live")


def _compute_centred_ranks(training: DataFrame) -> DataFrame:
    """Replace each feature value with its mean-centred rank, averaging ranks for ties.

    Ranks are joined back with a per-row salt to avoid skew, since most rows may share a value.
    Each rank is replicated only for the salts where its value occurs.
    """
    salt_sql = (
        f"pmod(xxhash64(client_id, date), {get_shuffle_partitions(training)}) AS salt"
    )
    values = unpivot_features(training, *KEY_COLUMNS, salt_sql).withColumn(
        "value", expr("nanvl(value, 0D)")
    )
    value_counts = (
        values.groupBy("feature", "value", "salt")
        .count()
        .groupBy("feature", "value")
        .agg(*named(n="sum(count)", salts="collect_list(salt)"))
    )
    ranks = with_running_totals(
        materialize(value_counts), ["feature"], ["value"], n="n"
    ).selectExpr(
        "feature",
        "value",
        "n_so_far - (n + n_total) / 2 AS rank",
        "explode(salts) AS salt",
    )
    pivot_exprs = {
        name: f"max(if(feature = '{name}', rank, NULL))" for name in FEATURES
    }
    return (
        values.join(materialize(ranks), ["feature", "value", "salt"])
        .groupBy(*KEY_COLUMNS)
        .agg(*named(**pivot_exprs))
    )


def _fill_missing_features(report: DataFrame, *count_cols: str) -> DataFrame:
    feature_rows = [{"feature": name} for name in FEATURES]
    features = literal_rows(report.sparkSession, feature_rows, "feature string")
    return features.join(report, "feature", "left").fillna(0, count_cols)
