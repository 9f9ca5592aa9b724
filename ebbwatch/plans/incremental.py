"""Incrementally update stored tables as new order lines and ratings arrive.

Every step is atomic (it publishes one store version or nothing) and idempotent, so an interrupted
call can simply be retried.
"""

from __future__ import annotations

import math
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from ebbwatch.columns import KEY_COLUMNS, PERIOD_COLUMNS
from ebbwatch.functions import QUARTER, named
from ebbwatch.operators.compare import diff_rows
from ebbwatch.operators.measures import compute_measures_since
from ebbwatch.operators.ratings import build_codebook, count_listings, extend_codebook
from ebbwatch.operators.skew import compute_hot_key_threshold
from ebbwatch.plans.dataset import build_dataset, save_dataset, read_stored_dataset
from ebbwatch.runtime.scratch import Workspace, materialize
from ebbwatch.runtime.session import run_concurrently
from ebbwatch.settings import STANDARD, DatasetSettings
from ebbwatch.sources.orders import deduplicate_feed, type_lines
from ebbwatch.sources.relations import parse_export
from ebbwatch.sources.store import Draft, Snapshot, TableStore

_MIN_BUCKETS = 4
_LINES_PER_BUCKET = 100_000_000
# Sorting is only fast when the first column has high cardinality, so the bucket comes last.
_CLIENT_KEY = ["client_id", "bucket"]
_FEATURE_KEY = [*KEY_COLUMNS, "bucket"]


def initialise_feature_tables(
    draft: Draft,
    history: DataFrame,
    clients: DataFrame,
    period: str,
    n_buckets: int | None = None,
) -> None:
    """Write the measures of the typed ``history`` and the tables needed for incremental updates.

    All three tables are partitioned by a hash ``bucket`` of the client id, and ``lines`` also by
    order quarter. The bucket count cannot be changed later; by default it is derived from the size
    of the history.
    """
    n_buckets = n_buckets or max(
        _MIN_BUCKETS, math.ceil(history.count() / _LINES_PER_BUCKET)
    )
    draft.notes.update(period=period, n_buckets=n_buckets)
    lines = _prepare_lines_for_write(
        draft, history.withColumn("feed_id", lit(None).cast("bigint"))
    )

    def write_clients_and_features() -> None:
        bucketed = clients.withColumn("bucket", _client_bucket(draft)).hint(
            "rebalance", "bucket"
        )
        stored_clients = draft.replace("clients", bucketed, partition_by=["bucket"])
        measures = compute_measures_since(history, stored_clients, period).hint(
            "rebalance", "bucket"
        )
        draft.replace("features", measures, partition_by=["bucket"])

    write_lines = partial(
        draft.replace, "lines", lines, partition_by=["bucket", "quarter_no"]
    )
    run_concurrently(draft.spark, [write_clients_and_features, write_lines])


def update_features(draft: Draft, new_lines: DataFrame) -> DataFrame:
    """Append the typed ``new_lines`` and upsert the measures they affect.

    A line can shorten an order gap in a later period or change the first order day, but it never
    changes an earlier period. Each affected client is therefore recomputed from the period of its
    earliest new line onward. Other buckets and earlier quarters are pruned from the scan. Hot
    clients are detected from the stored line counts. Returns all measures of the affected clients.
    """
    if "feed_id" not in new_lines.columns:
        new_lines = new_lines.withColumn("feed_id", lit(None).cast("bigint"))
    new_lines = draft.append("lines", _prepare_lines_for_write(draft, new_lines))
    buckets = [row.bucket for row in new_lines.select("bucket").distinct().collect()]
    in_affected_bucket = col("bucket").isin(buckets)
    affected_clients = new_lines.groupBy("bucket", "client_id").agg(
        *named(earliest="min(date_order)", n_fresh="count(*)")
    )
    starts = (
        affected_clients.join(
            draft.table("features").filter(in_affected_bucket), _CLIENT_KEY, "left"
        )
        .groupBy(*affected_clients.columns)
        .agg(
            *named(
                since="max(last_order_day) FILTER (WHERE date <= earliest)",
                n_lines="n_fresh + coalesce(sum(n_lines) FILTER (WHERE date > earliest), 0)",
            )
        )
    )
    # Write this out so Spark knows when a batch is small and can use it to filter the lines scan.
    starts = draft.replace("last_touched", starts)
    first_quarters, (hot_ids, n_lines) = run_concurrently(
        draft.spark,
        [
            partial(_get_first_quarter_by_bucket, starts, "since"),
            partial(_collect_workload_stats, starts),
        ],
    )
    lines = (
        draft.table("lines")
        .filter(_build_partition_filter(first_quarters))
        .drop("bucket")
    )
    clients = draft.table("clients").filter(in_affected_bucket)
    measures = compute_measures_since(
        lines, clients, draft.notes["period"], starts, hot_ids, n_lines
    )
    draft.upsert("features", measures.hint("rebalance", "bucket"), _FEATURE_KEY)
    updated_features = draft.table("features").filter(in_affected_bucket)
    return updated_features.join(starts, "client_id", "left_semi")


def _client_bucket(snapshot: Snapshot) -> Column:
    return expr(
        f"int(pmod(xxhash64(string(client_id)), {snapshot.notes['n_buckets']}))"
    )


def _quarter_index(day: str) -> Column:
    return expr(f"4 * year({day}) + quarter({day}) - 1")


def _prepare_lines_for_write(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    """Drop lines with no client or order date, rebalance for even file sizes and sort by client."""
    valid_lines = lines.filter("client_id IS NOT NULL AND date_order IS NOT NULL")
    partition_cols = {
        "bucket": _client_bucket(snapshot),
        "quarter_no": _quarter_index("date_order"),
    }
    rebalanced = valid_lines.withColumns(partition_cols).hint(
        "rebalance", *partition_cols
    )
    return rebalanced.sortWithinPartitions(*partition_cols, "client_id")


def _get_first_quarter_by_bucket(rows: DataFrame, day: str) -> dict[int, int]:
    """Map each bucket to the quarter index of its earliest ``day``, treating null as earliest."""
    first_quarter = F.min(coalesce(_quarter_index(day), lit(0)))
    return dict(rows.groupBy("bucket").agg(first_quarter).collect())


def _build_partition_filter(first_quarters: dict[int, int]) -> Column:
    """Build a filter that prunes ``lines`` to the given buckets, each from its first quarter on."""
    pairs = ", ".join(
        f"{bucket}, {quarter}" for bucket, quarter in first_quarters.items()
    )
    return expr(f"quarter_no >= map({pairs})[bucket]") if first_quarters else lit(False)


def _collect_workload_stats(starts: DataFrame) -> tuple[list, int]:
    """Return the hot client ids and the total line count for the clients being recomputed."""
    n_lines = starts.agg(F.sum("n_lines")).first()[0] or 0
    hot_clients = starts.filter(
        col("n_lines") >= compute_hot_key_threshold(starts, n_lines)
    ).select("client_id")
    return [row.client_id for row in hot_clients.collect()], n_lines


def read_stored_features(snapshot: Snapshot) -> DataFrame:
    """Read the seven measures per client and period from a store snapshot."""
    return snapshot.table("features").select(*PERIOD_COLUMNS)


def seed_features(
    store: TableStore,
    history: DataFrame,
    relations: DataFrame,
    period: str = QUARTER,
    n_buckets: int | None = None,
) -> Snapshot:
    """Initialise an empty store with the typed ``history`` and its measures."""
    clients = count_listings(relations)
    return store.seed(
        lambda draft: initialise_feature_tables(
            draft, history, clients, period, n_buckets
        )
    )


def merge_feed_batch(store: TableStore, batch: DataFrame) -> Snapshot:
    """Merge raw feed lines into a store from ``seed_features``.

    Lines are deduplicated by ``feed_id``, both within and across batches.
    """
    with store.update() as draft, Workspace(store.spark) as workspace:
        lines = type_lines(deduplicate_feed(batch), keep=["feed_id"])
        dated_lines = lines.filter("date_order IS NOT NULL")
        lines = workspace.table(dated_lines.withColumn("bucket", _client_bucket(draft)))
        # A redelivered line is identical to the original, so both map to the same partition.
        existing_lines = draft.table("lines").filter(
            _build_partition_filter(_get_first_quarter_by_bucket(lines, "date_order"))
        )
        update_features(draft, lines.join(existing_lines, "feed_id", "left_anti"))
    return draft


def build_initial_ratings(relations: DataFrame) -> DataFrame:
    """Return one row per client with its minimum non-empty label and a null export ``line_no``."""
    return (
        relations.filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(*named(quali_relation="min(nullif(quali_relation, ''))"))
        .withColumn("line_no", lit(None).cast("bigint"))
    )


def seed_ratings(store: TableStore, relations: DataFrame) -> Snapshot:
    """Initialise an empty store with the ``ratings`` table, which has one row per client."""
    return store.seed(
        lambda draft: draft.replace("ratings", build_initial_ratings(relations))
    )


def upsert_ratings_export(store: TableStore, export_lines: DataFrame) -> Snapshot:
    """Upsert the valid lines of a ratings export into a store from ``seed_ratings``.

    The record with the highest ``line_no`` is kept for each client, even if its label is null.
    ``line_no`` is stored with the rating, so duplicate and out-of-order batches are safe.
    """
    latest_ratings = (
        parse_export(export_lines)
        .filter("status = 'ok'")
        .groupBy("client_id")
        .agg(
            *named(
                quali_relation="max_by(quali_relation, line_no)", line_no="max(line_no)"
            )
        )
    )
    with store.update() as draft:
        applied = draft.table("ratings").selectExpr(
            "client_id", "line_no AS applied_line_no"
        )
        updates = latest_ratings.join(applied, "client_id", "left").filter(
            "applied_line_no IS NULL OR applied_line_no < line_no"
        )
        draft.upsert("ratings", updates.drop("applied_line_no"), ["client_id"])
    return draft


def seed_dataset(
    store: TableStore,
    lines: DataFrame,
    relations: DataFrame,
    settings: DatasetSettings = STANDARD,
) -> Snapshot:
    """Initialise an empty store with the ``training``, ``live`` and ``codebook`` tables."""

    def write_tables(draft: Draft) -> None:
        codebook = draft.replace("codebook", build_codebook(relations))
        save_dataset(build_dataset(lines, relations, settings, codebook), draft)
        draft.notes["settings"] = asdict(settings)

    return store.seed(write_tables)


def refresh_dataset(
    store: TableStore, lines: DataFrame, relations: DataFrame
) -> Snapshot:
    """Refresh a store from ``seed_dataset`` with new inputs, preserving existing label codes.

    One client's new sales can push any other out of the top clients, so all rows are recomputed.
    The ``changes`` table lists the keys that were inserted, updated or deleted. If there are no
    changes and no new labels, no version is published.
    """
    snapshot = store.latest()
    codebook = materialize(extend_codebook(snapshot.table("codebook"), relations))
    dataset = build_dataset(
        lines, relations, DatasetSettings(**snapshot.notes["settings"]), codebook
    )
    diff = diff_rows(read_stored_dataset(snapshot).rows, dataset.rows, KEY_COLUMNS)
    changes = materialize(
        diff.filter("action != 'unchanged'").select(*KEY_COLUMNS, "action")
    )
    if changes.isEmpty() and codebook.count() == snapshot.table("codebook").count():
        return snapshot
    with store.update() as draft:
        save_dataset(dataset, draft)
        draft.replace("codebook", codebook)
        draft.replace("changes", changes)
    return draft
