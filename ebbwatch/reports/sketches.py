"""Reports built on bounded-size sketches that can be merged without rescanning the order lines.

Distinct counts use theta sketches, which are exact below their nominal size, support
intersection, and are unaffected by duplicates or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, percentile_approx

from ebbwatch.functions import latest_day, literal_rows, named, period_end, quarter_end
from ebbwatch.operators.lines import compute_order_gaps
from ebbwatch.runtime.scratch import materialize

# Log2 of each sketch's nominal entries, giving standard errors of 1.1% and 0.8% respectively.
PRODUCT_SKETCH_BITS = 13
CLIENT_SKETCH_BITS = 14
# Accuracy for percentile_approx: the relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 20_000
TIMING_PERCENTILES = (50, 90, 99)


def build_product_sketches(lines: DataFrame) -> DataFrame:
    """Return ``n_lines`` and a theta sketch of purchased products per client and quarter."""
    return _build_quarterly_sketches(
        lines, "client_id", "product_id", PRODUCT_SKETCH_BITS
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products per client for the ``quarter``, ``year`` and ``all`` time spans."""
    quarterly = sketches.selectExpr(
        "client_id",
        "'quarter' AS span",
        "date",
        "n_lines",
        "theta_sketch_estimate(sketch) AS n_products",
    )
    rollups = (
        sketches.withColumn("year_end", period_end("date_sub(date, 1)", "1y"))
        .selectExpr("*", "stack(2, 'year', year_end, 'all', NULL) AS (span, span_end)")
        .groupBy("client_id", "span", "span_end")
        .agg(
            *named(
                date="coalesce(span_end, max(date))",
                n_lines="sum(n_lines)",
                n_products=f"theta_sketch_estimate(theta_union_agg(sketch, {PRODUCT_SKETCH_BITS}))",
            )
        )
    )
    return quarterly.unionByName(rollups.drop("span_end"))


def branch_retention(lines: DataFrame) -> DataFrame:
    """Estimate clients per branch and quarter, and how many the branch retains the next quarter.

    The latest quarter is excluded because it has no following quarter yet.
    """
    sketches = materialize(
        _build_quarterly_sketches(lines, "branch_id", "client_id", CLIENT_SKETCH_BITS)
    )
    next_sketch_expr = (
        "lead(struct(date, sketch)) OVER (PARTITION BY branch_id ORDER BY date)"
    )
    overlap_expr = "theta_sketch_estimate(theta_intersection(sketch, next.sketch))"
    return (
        sketches.select(
            "*",
            *named(n_clients="theta_sketch_estimate(sketch)", next=next_sketch_expr),
        )
        .filter(col("date") < latest_day(sketches))
        .selectExpr(
            "branch_id",
            "date",
            "n_lines",
            "n_clients",
            f"if(next.date = add_months(date, 3), least({overlap_expr}, n_clients), 0) AS n_retained",
        )
    )


def estimate_top_client_cutoffs(
    panel: DataFrame, client_counts: Sequence[int]
) -> DataFrame:
    """Estimate the minimum sales needed to rank in each date's top ``n_clients``.

    The first pass counts rows per date to convert ranks to quantiles. The second looks them up
    in one mergeable quantile summary per date, which avoids sorting the clients.
    """
    sales = materialize(panel.select("date", "sales_net"))
    targets = [
        {
            "date": date,
            "n_clients": n,
            "n_rows": n_rows,
            "level": 1 - (min(n, n_rows) - 0.5) / n_rows,
        }
        for date, n_rows in sales.groupBy(col("date").cast("string")).count().collect()
        for n in client_counts
    ]
    levels = lit(sorted({1.0, *(target["level"] for target in targets)}))
    summaries = sales.groupBy("date").agg(
        percentile_approx("sales_net", levels, RANK_ACCURACY).alias("quantiles")
    )
    schema = "date string, n_clients int, n_rows bigint, level double"
    cutoff = map_from_arrays(levels, "quantiles")[col("level")]
    return (
        literal_rows(panel.sparkSession, targets, schema)
        .withColumn("date", col("date").cast("date"))
        .join(summaries, "date")
        .select("date", "n_clients", "n_rows", cutoff.alias("cutoff"))
    )


def estimate_timing_quantiles(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 of order gaps and invoicing lags per quarter and channel.

    Only lines after a client's first order date are included, weighted by ``n_listings``. Lines are
    counted map-side by client, order date, channel and invoice date, and gaps are derived from
    those aggregates, so raw lines are never shuffled, even for skewed clients. Both measures are
    whole days, so the histogram is exact and its size is bounded by the date range.
    """
    line_counts = lines.groupBy(
        "client_id", "date_order", "order_channel", "date_invoice"
    ).count()
    partition_cols = "date, order_channel, measure"
    histogram = (
        compute_order_gaps(line_counts)
        .join(clients, "client_id")
        .filter("order_channel IS NOT NULL")
        .withColumn("date", quarter_end("date_order"))
        .selectExpr(
            "*",
            """stack(2, 'order_time', order_time,
                        'payment_time', bigint(datediff(date_invoice, date_order))
            ) AS (measure, days)""",
        )
        .filter("days IS NOT NULL")
        .groupBy("date", "order_channel", "measure", "days")
        .agg(*named(n="sum(count * n_listings)"))
    )
    percentiles = {
        f"p{percent}": f"min(days) FILTER (WHERE 100 * n_so_far >= {percent} * n_values)"
        for percent in TIMING_PERCENTILES
    }
    return (
        histogram.selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY {partition_cols} ORDER BY days) AS n_so_far",
            f"sum(n) OVER (PARTITION BY {partition_cols}) AS n_values",
        )
        .groupBy("date", "order_channel", "measure", "n_values")
        .agg(*named(**percentiles))
    )


def _build_quarterly_sketches(
    lines: DataFrame, key_col: str, value_col: str, lg_nom_entries: int
) -> DataFrame:
    # Drop null dates after the aggregation: filtering in the scan would parse dates twice.
    return (
        lines.filter(f"{key_col} IS NOT NULL AND {value_col} IS NOT NULL")
        .groupBy(key_col, quarter_end("date_order").alias("date"))
        .agg(
            *named(
                n_lines="count(date_order)",
                sketch=f"theta_sketch_agg({value_col}, {lg_nom_entries})",
            )
        )
        .filter("n_lines > 0")
    )
