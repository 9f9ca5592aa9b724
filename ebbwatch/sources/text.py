"""Read text files as numbered lines, for importing ratings exports and legacy logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.ranking import with_running_totals
from ebbwatch.runtime.scratch import materialize


def read_numbered_lines(
    spark: SparkSession, path: str, first_line_no: int = 1
) -> DataFrame:
    """Return ``line_no`` and ``raw_line`` for every line, numbered across files in path order.

    Carriage returns and empty lines are preserved. Higher line numbers are treated as newer, so
    set ``first_line_no`` above the last line number of the previous batch.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS position",
        "value AS raw_line",
    )
    # Positions increase within each file block. Materialize them so they are stable across reads.
    sort_columns = ["file_path", "file_block_start", "position"]
    numbered_df = with_running_totals(
        materialize(lines_df), [], sort_columns, lines="1"
    )
    return numbered_df.selectExpr(
        f"lines_so_far - 1 + {first_line_no} AS line_no", "raw_line"
    )
