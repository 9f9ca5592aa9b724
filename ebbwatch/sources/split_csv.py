"""Read large CSV files in parallel, even when quoted values span multiple lines.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell
whether it is inside a quoted value. This module scans each split under both initial quote states,
resolves the actual state from small per-split summaries, and reassembles the lines into records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat,
    expr,
    from_csv,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from ebbwatch.functions import csv_text, literal_rows, named
from ebbwatch.runtime.scratch import materialize

# Match lines that end inside a quoted value. A quote only opens a value at the start of a field.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A\uFEFF?+(?:(?:{_QUOTED_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PATTERN}\z'
)
_SPLIT_WINDOW = "PARTITION BY file_path, file_block_start ORDER BY position"


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files with a common header as string columns. Mismatched headers raise an error.

    Disabling ``multiline`` treats each line as a record and skips the scan for unclosed quotes.
    """
    single_line_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    lines_df = spark.read.text(path, lineSep="\n")
    if (
        not multiline
        or lines_df.filter(col("value").rlike(_UNCLOSED_QUOTE_PATTERN)).isEmpty()
    ):
        return single_line_df
    fields = from_csv("record", single_line_df.schema.toDDL(), {"escape": '"'})
    records_df = _assemble_records(lines_df).select("record_no", fields.alias("fields"))
    expected_header = struct(
        *(lit(name).alias(name) for name in single_line_df.columns)
    )
    header_error = raise_error(
        lit(f"CSV header does not conform to {single_line_df.columns} in {path}")
    )
    is_data_row = when(col("record_no") > 0, True).when(
        col("fields") == expected_header, False
    )
    return records_df.filter(is_data_row.otherwise(header_error)).select("fields.*")


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble lines into non-empty CSV records, numbered per file by ``record_no``."""
    quote_state_df = materialize(_with_quote_state(lines_df))
    by_split = quote_state_df.groupBy("file_path", "file_block_start")
    end_states = by_split.agg(
        max_by("inside", "position"), max_by("closed", "position")
    ).collect()
    start_states, state_by_file = [], {}
    for file_path, block_start, ends_in_quote, record_counts in sorted(end_states):
        initial_state, record_offset = state_by_file.get(file_path, (0, 0))
        split_key = {"file_path": file_path, "file_block_start": block_start}
        start_states.append(
            split_key | {"case_no": initial_state, "n_before": record_offset}
        )
        state_by_file[file_path] = (
            ends_in_quote[initial_state],
            record_offset + record_counts[initial_state],
        )

    schema = "file_path string, file_block_start bigint, case_no int, n_before bigint"
    start_states = broadcast(literal_rows(lines_df.sparkSession, start_states, schema))
    sorted_lines_expr = (
        "array_sort(collect_list(struct(file_block_start, position, value))).value"
    )
    return (
        quote_state_df.join(start_states, ["file_path", "file_block_start"])
        .groupBy(
            "file_path",
            *named(record_no="n_before + closed[case_no] - 1 + inside[case_no]"),
        )
        .agg(array_join(expr(sorted_lines_expr), "\n").alias("record"))
        .withColumn("record", csv_text.strip_carriage_return("record"))
        .filter("record != ''")
    )


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add the end-of-line quote state (``inside``) and per-split running record count (``closed``).

    Both are arrays indexed by the split's initial state: 0 for outside a quoted value, 1 for
    inside. Each line preserves the state, toggles it, or resets it regardless of the prior state.
    """
    value = col("value")
    transition_columns = named(
        from_outside=value.rlike(_UNCLOSED_QUOTE_PATTERN),
        from_inside=concat(lit('"'), value).rlike(_UNCLOSED_QUOTE_PATTERN),
        position=monotonically_increasing_id(),
    )
    reset_state_expr = "if(from_outside = from_inside, int(from_outside) + flips, NULL)"
    quote_state_expr = (
        "transform(array(0, 1), began -> (coalesce(settled, began) + flips) % 2)"
    )
    record_counts = array(
        [expr(f"sum(1 - inside[{state}]) OVER ({_SPLIT_WINDOW})") for state in (0, 1)]
    )
    return (
        lines_df.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "value",
            *transition_columns,
        )
        .selectExpr(
            "*",
            f"count_if(from_outside AND NOT from_inside) OVER ({_SPLIT_WINDOW}) AS flips",
        )
        .selectExpr(
            "*", f"last({reset_state_expr}, true) OVER ({_SPLIT_WINDOW}) AS settled"
        )
        .selectExpr(
            "file_path",
            "file_block_start",
            "position",
            "value",
            f"{quote_state_expr} AS inside",
        )
        .withColumn("closed", record_counts)
    )
