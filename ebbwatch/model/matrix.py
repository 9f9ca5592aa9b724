"""Model input preparation: features as finite doubles, kept in the same row as their label."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from ebbwatch.columns import FEATURES, KEY_COLUMNS
from ebbwatch.functions import finite
from ebbwatch.operators.split import ChurnDataset

# MLlib rejects NaN and infinite values. NaN comes from a zero-to-zero change, so it maps to 0.
FEATURE_BOUND = 1e12
# Only the relationship code can be null, and only in live rows.
MISSING_CODE = -1


def get_finite_features() -> list[Column]:
    """Return the fifteen feature columns as unscaled finite doubles, keeping their names."""
    return [finite(name, FEATURE_BOUND, MISSING_CODE).alias(name) for name in FEATURES]


def build_feature_arrays(dataset: ChurnDataset) -> DataFrame:
    """Select each row's key, split and label, with its finite features as one array column."""
    return dataset.rows.select(
        *KEY_COLUMNS, "split", "churn", array(get_finite_features()).alias("features")
    )


def build_model_input(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the finite feature columns and ``extra_cols``, and add the ``features`` vector."""
    vector = array_to_vector(expr(f"array({', '.join(FEATURES)})"))
    return df.select(*get_finite_features(), *extra_cols).withColumn("features", vector)
