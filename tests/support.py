"""Helpers for building test DataFrames and checking results against SQL or brute force."""

from __future__ import annotations

import csv
import math
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ebbwatch import InputFiles
from ebbwatch.functions import literal_rows
from ebbwatch.operators.skew import HOT_KEY_SHARE_CONF
from ebbwatch.sources.schemas import FEED_SCHEMA

# Force small test inputs to use the same query plans as large, skewed tables.
LARGE_TABLE_SETTINGS = {
    HOT_KEY_SHARE_CONF: "0.08",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples. Dates and amounts may be passed as strings."""
    names = [column.split()[0] for column in schema.split(", ")]
    return literal_rows(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def make_order(client_id, order_date, sales, feed_id=0, **overrides) -> dict:
    """Build a raw feed record. Invoice and booking dates default to the order date."""
    return {
        "feed_id": feed_id,
        "booked_at": f"{order_date}T12:00:00Z",
        "client_id": client_id,
        "date_order": order_date,
        "date_invoice": order_date,
        "sales_net": sales,
        "order_channel": "web",
        "branch_id": 1,
        "product_id": 1,
        **overrides,
    }


def raw_lines(spark: SparkSession, *orders: dict) -> DataFrame:
    """Create a DataFrame of raw order lines from ``make_order`` records."""
    return literal_rows(spark, orders, FEED_SCHEMA)


def make_ratings(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame of client IDs and rating labels."""
    return table(spark, "client_id bigint, quali_relation string", *rows)


def make_text_lines(spark: SparkSession, *lines: str, first: int = 1) -> DataFrame:
    """Create a DataFrame of text lines, with line numbers starting at ``first``."""
    return table(spark, "line_no bigint, raw_line string", *enumerate(lines, first))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and dates cast to strings."""
    df = df.select(*columns) if columns else df
    exprs = [
        f"string({name})" if dtype == "date" else name for name, dtype in df.dtypes
    ]
    rows = map(tuple, df.selectExpr(*exprs).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def prepare_input_files(data_dir: str, output_dir: Path) -> InputFiles:
    """Export ratings to CSV in ``output_dir`` and return the order line and rating inputs."""
    rows = pq.read_table(f"{data_dir}/client_relations.parquet").to_pylist()
    with open(output_dir / "ratings.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, list(rows[0]), lineterminator="\n", quoting=csv.QUOTE_ALL
        )
        writer.writeheader()
        writer.writerows(rows)
    return InputFiles(
        f"{data_dir}/order_lines.parquet", str(output_dir / "ratings.csv")
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def run_selected_queries(
    request, spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> dict[str, Future]:
    """Concurrently run the queries given by the ``name`` parameter of a module's selected tests."""
    selected_names = {
        item.callspec.params.get("name")
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
            for name, query in queries.items()
            if name in selected_names
        }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(got, wanted), f"{got} differs from {wanted}"


def pairwise_auc(labels, scores) -> float:
    """Compute AUC by comparing the scores of every churned/retained pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))


def _get_column_types(arrow_table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in arrow_table.schema
    ]


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        exact_values = [value for value in row if not isinstance(value, float | list)]
        return [
            repr(v.timestamp() if isinstance(v, datetime) else v) for v in exact_values
        ]

    return sorted(
        zip(*[column.to_pylist() for column in arrow_table.columns]), key=sort_key
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
