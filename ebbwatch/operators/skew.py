"""Hot key detection and skew joins, for keys too large for one task (e.g. a walk-in account).

A key is hot if its row count reaches a configured share of one shuffle partition, half by default.
This threshold scales with the table and allows at most twice as many hot keys as partitions. A
table too large for the session's partition count gets more partitions. The detected keys only
affect the query plan, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, isnotnull, rand, when

from ebbwatch.functions import named
from ebbwatch.runtime.scratch import materialize

HOT_KEY_SHARE_CONF = "spark.ebbwatch.hotKeyShare"
TASK_ROWS_CONF = "spark.ebbwatch.taskRows"

# Expected sample count for a key at the threshold, enough to estimate its size within about 10%.
_SAMPLE_HITS = 100


class KeyStats(NamedTuple):
    """The hot keys of a table, and exact row counts computed in the same pass."""

    hot: list
    counts: dict[str, int]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, which is also the number of useful salts."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_rows(rows: DataFrame) -> int:
    """Return the maximum number of narrow rows that one task may hold in memory."""
    return int(rows.sparkSession.conf.get(TASK_ROWS_CONF, "500000"))


def estimate_task_count(rows: DataFrame, n_rows: int) -> int:
    """Estimate the number of tasks needed to sort ``n_rows`` rows in memory."""
    return math.ceil(n_rows / task_rows(rows))


def repartition_for_size(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition ``rows`` by ``key`` if processing ``n_rows`` rows requires more tasks.

    Adaptive query execution (AQE) never adds partitions to a window or an aggregation, and it
    coalesces them by compressed size, down to one per core. If that would leave too few, the
    partition count is set explicitly.
    """
    n_tasks = estimate_task_count(rows, n_rows)
    n_partitions = get_shuffle_partitions(rows)
    if n_tasks <= min(n_partitions, rows.sparkSession.sparkContext.defaultParallelism):
        return rows
    return rows.repartition(max(n_tasks, n_partitions), key)


def prepare_lookup(rows: DataFrame, n_fact_rows: int) -> DataFrame:
    """Add a shuffle hash join hint to a lookup (one row per key) that is too large for one task.

    Spark broadcasts based on compressed size, and millions of ids fit in a few megabytes, so every
    task would hold them all. With the hint, each task hashes only its own keys and neither side is
    sorted. A lookup with more than ``n_fact_rows`` rows would not fit in the fact table's tasks,
    so its join strategy is left to Spark.
    """
    max_rows = task_rows(rows)
    return (
        rows.hint("shuffle_hash")
        if n_fact_rows > max_rows and max_rows < rows.count() <= n_fact_rows
        else rows
    )


def compute_hot_key_threshold(rows: DataFrame, n_rows: int) -> float:
    """Return the row count at which a key is hot in a table of ``n_rows`` rows (at least 2)."""
    share = float(rows.sparkSession.conf.get(HOT_KEY_SHARE_CONF, "0.5"))
    return max(
        2.0,
        share
        * n_rows
        / max(get_shuffle_partitions(rows), estimate_task_count(rows, n_rows)),
    )


def sample_keys(rows: DataFrame) -> DataFrame:
    """Sample a few hundred rows per partition, enough to identify the most frequent keys."""
    return rows.sample(
        min(1.0, _SAMPLE_HITS / compute_hot_key_threshold(rows, rows.count())), seed=0
    )


def collect_key_stats(rows: DataFrame, key: str, **conditions: Column) -> KeyStats:
    """Detect hot non-null values of ``key`` by sampling, and count rows matching each condition.

    Only the required columns are scanned, in a single pass. For Parquet input, the initial row
    count reads only the file footers.
    """
    threshold = compute_hot_key_threshold(rows, rows.count())
    fraction = min(1.0, _SAMPLE_HITS / threshold)
    with_sampled_key = rows.withColumn("_drawn", when(rand(0) < fraction, col(key)))
    count_exprs = {name: count_if(condition) for name, condition in conditions.items()}
    counts_by_key = with_sampled_key.groupBy("_drawn").agg(
        *named(_hits="count(*)", **count_exprs)
    )
    hot_values_expr = collect_list(
        when(col("_hits") >= threshold * fraction, col("_drawn"))
    )
    hot_values, *counts = counts_by_key.agg(
        hot_values_expr, *map(F.sum, conditions)
    ).first()
    return KeyStats(
        sorted(hot_values), {name: n or 0 for name, n in zip(conditions, counts)}
    )


def hot_keys(rows: DataFrame, key: str, known: Sequence | None = None) -> Sequence:
    """Return ``known`` if provided, otherwise detect the hot non-null values of ``key``."""
    return collect_key_stats(rows, key).hot if known is None else known


def split_hot_keys(
    rows: DataFrame, key: str, hot_values: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by ``key`` into non-hot and hot rows. Rows with a null key are dropped."""
    is_hot = col(key).isin(list(hot_values))
    return rows.filter(isnotnull(key) & ~is_hot), rows.filter(is_hot)


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    hot_values: Sequence | None = None,
) -> DataFrame:
    """Inner join ``facts`` to ``lookup``, handling skew in the first join key of ``facts``.

    The lookup rows for hot keys are materialized separately. Spark then knows their size and
    broadcasts them, so the hot fact rows are not shuffled. If they are still too large to
    broadcast, Spark falls back to a shuffle join and AQE splits the skewed partitions.
    """
    join_keys = list(join_keys)
    hot_values = hot_keys(facts, join_keys[0], hot_values)
    if not hot_values:
        return facts.join(lookup, join_keys)
    non_hot_facts, hot_facts = split_hot_keys(facts, join_keys[0], hot_values)
    _, hot_lookup = split_hot_keys(lookup, join_keys[0], hot_values)
    return non_hot_facts.join(lookup, join_keys).unionByName(
        hot_facts.join(materialize(hot_lookup), join_keys)
    )
