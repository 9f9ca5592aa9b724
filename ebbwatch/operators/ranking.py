"""Exact ranks and running totals within groups that are too large for one task.

A window function shuffles each group to a single task, and the groups here (a period, a feature,
the whole table) are few and very large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id, struct

from ebbwatch.functions import named
from ebbwatch.operators.skew import get_shuffle_partitions
from ebbwatch.runtime.scratch import materialize

# With this many hash buckets per rank, about 15% more rows than requested pass the cutoff.
_BUCKETS_PER_RANK = 4
# Equivalent to ordering by ``sales_net DESC, client_id``, with NaN first and null last.
_RANK_SORT_KEY = (
    "struct(sales_net IS NULL, NOT isnan(sales_net), -sales_net, client_id)"
)


def top_clients(panel: DataFrame, n_clients: int) -> DataFrame:
    """Return the top ``n_clients`` rows by sales for each date, ranked in ``sales_rank``.

    Ties go to the lower client id. Clients are hashed into buckets, and an aggregation finds the
    top row of each bucket. For each date, the ``n_clients``-th best of these sets a cutoff that
    every top client passes and few others do, regardless of ties. Only the rows that pass are
    shuffled and ranked.
    """

    def select_top_n(df: DataFrame, sort_expr: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy("date").orderBy(F.expr(sort_expr)))
        return df.withColumn("sales_rank", rank).filter(f"sales_rank <= {n_clients}")

    panel = materialize(panel)
    bucket = F.expr(f"pmod(xxhash64(client_id), {_BUCKETS_PER_RANK * n_clients})")
    top_per_bucket = panel.groupBy("date", bucket).agg(
        *named(bar=f"min({_RANK_SORT_KEY})")
    )
    cutoffs = (
        select_top_n(top_per_bucket, "bar")
        .filter(f"sales_rank = {n_clients}")
        .select("date", "bar")
    )
    # Safe to broadcast: there is at most one row per date.
    with_cutoffs = panel.join(broadcast(materialize(cutoffs)), "date", "left")
    candidates = with_cutoffs.filter(f"bar IS NULL OR {_RANK_SORT_KEY} <= bar").select(
        *panel.columns
    )
    return select_top_n(candidates, _RANK_SORT_KEY)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **value_exprs: str,
) -> DataFrame:
    """Add a running total ``<name>_so_far`` and a group total ``<name>_total`` per expression.

    ``value_exprs`` are non-null SQL expressions; ``n="1"`` numbers the rows. ``order_by`` must be
    unique within each ``group_by`` group. The input is range-partitioned evenly in that order.
    Each partition is summed independently and offset by the totals of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Materialize, since re-evaluation could sample different range boundaries. The struct join
    # key makes the join null-safe.
    sliced = materialize(partitioned.withColumn("_slice", struct(*group_by, "_range")))

    subtotals = sliced.groupBy("_slice").agg(
        *named(**{f"_{name}": f"sum({expr})" for name, expr in value_exprs.items()})
    )
    sum_types = dict(subtotals.dtypes)
    offsets = _with_window_totals(
        subtotals,
        [f"_slice.{column}" for column in group_by],
        ["_slice._range"],
        {f"_{name}": f"_{name}" for name in value_exprs},
    )
    slice_window = _cumulative_window(["_range", "_slice"], order_by)
    local_sums, output_cols = {}, {}
    for name, expr in value_exprs.items():
        dtype = sum_types[f"_{name}"]
        offset = F.expr(f"CAST(CAST(_{name}_so_far AS {dtype}) - _{name} AS {dtype})")
        local_sums[f"_{name}_here"] = F.expr(f"sum({expr})").over(slice_window)
        output_cols[f"{name}_so_far"] = offset + col(f"_{name}_here")
        output_cols[f"{name}_total"] = f"_{name}_total"
    summed = sliced.repartitionById(get_shuffle_partitions(df), "_range").withColumns(
        local_sums
    )
    return summed.join(offsets, "_slice").select(*df.columns, *named(**output_cols))


def _cumulative_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_window_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_exprs: dict[str, str],
) -> DataFrame:
    """Add running and group totals using a window. Expects one row per group and range."""
    if not group_by:
        # An explicit partition column avoids Spark's warning about an unpartitioned window.
        single_partition = df.repartition(1).withColumn("_task", spark_partition_id())
        return _with_window_totals(
            single_partition, ["_task"], order_by, value_exprs
        ).drop("_task")
    running_window = _cumulative_window(group_by, order_by)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            f"{name}_{suffix}": F.expr(f"sum({expr})").over(window)
            for name, expr in value_exprs.items()
            for suffix, window in (("so_far", running_window), ("total", full_window))
        }
    )
