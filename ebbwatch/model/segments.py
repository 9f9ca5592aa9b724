"""Client segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
    to_json,
)

from ebbwatch.functions import latest_day, named
from ebbwatch.model.classifiers import SEED
from ebbwatch.operators.activity import aggregate_client_days
from ebbwatch.runtime.scratch import materialize
from ebbwatch.runtime.session import run_concurrently

RFM_COLUMNS = ("recency", "frequency", "monetary")


def compute_rfm(lines: DataFrame) -> DataFrame:
    """Compute each client's log-scaled days since last order, order day count and total sales."""
    totals = materialize(
        aggregate_client_days(lines)
        .groupBy("client_id")
        .agg(
            *named(
                last_day="max(date_order)",
                n_days="count(*)",
                sales="double(sum(sales_net))",
            )
        )
    )
    return totals.select(
        "client_id",
        *named(
            recency=log1p(datediff(latest_day(totals, "last_day"), "last_day")),
            frequency="log1p(n_days)",
            monetary="log1p(greatest(sales, 0))",
        ),
    )


def segment_clients(
    clients: DataFrame, n_segments: int = 5, n_init: int = 3
) -> DataFrame:
    """Add ``segment`` by running k-means on the RFM features scaled to unit variance.

    Segments are numbered in order of their smallest client id. If there are at most ``n_segments``
    distinct points, each point gets its own segment.
    """
    points = materialize(clients.groupBy(*RFM_COLUMNS).agg(*named(weight="count(*)")))
    if points.count() <= n_segments:
        clustered = clients.withColumn("cluster", to_json(struct(*RFM_COLUMNS)))
    else:
        clustered = _assign_kmeans_clusters(clients, points, n_segments, n_init)
    min_client_rows = (
        clustered.groupBy("cluster")
        .agg(*named(first_client="min(client_id)"))
        .collect()
    )
    sorted_clusters = [
        row.cluster for row in sorted(min_client_rows, key=lambda row: row.first_client)
    ]
    segment = array_position(lit(sorted_clusters), col("cluster")) - 1
    return clustered.select(*clients.columns, segment.cast("int").alias("segment"))


def _assign_kmeans_clusters(
    clients: DataFrame, points: DataFrame, n_segments: int, n_init: int
) -> DataFrame:
    """Cluster clients, fitting on weighted distinct points to avoid duplicate initial centroids."""
    stddevs = clients.agg(*[stddev_pop(column) for column in RFM_COLUMNS]).first()
    scaled = [
        col(column) / (stddev or 1.0) for column, stddev in zip(RFM_COLUMNS, stddevs)
    ]
    vector = array_to_vector(array(scaled)).alias("features")
    estimators = [
        KMeans(
            k=n_segments,
            weightCol="weight",
            predictionCol="cluster",
            maxIter=100,
            tol=1e-3,
            seed=SEED + seed_offset,
        )
        for seed_offset in range(n_init)
    ]
    fit_tasks = [
        partial(estimator.fit, points.select(vector, "weight"))
        for estimator in estimators
    ]
    best_model = min(
        run_concurrently(clients.sparkSession, fit_tasks),
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(clients.select("*", vector))
