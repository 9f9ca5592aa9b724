"""Read client ratings from the main CSV file and from later exports that may have malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DataType

from ebbwatch.functions import csv_text, named
from ebbwatch.sources.schemas import RELATION_COLUMNS, TEXT_COLUMNS, require_columns
from ebbwatch.sources.split_csv import read_csv
from ebbwatch.sources.store import Snapshot, TableStore

_HEADER = ",".join(RELATION_COLUMNS)
_RECORD_PATTERN = csv_text.build_record_pattern(
    csv_text.FIELD_PATTERN, csv_text.FIELD_PATTERN
)
# Limit IDs to 18 digits so they always fit in a bigint.
_CLIENT_ID_PATTERN = r"\A[0-9]{1,18}\z"


def read_relations(
    spark: SparkSession,
    path: str,
    id_type: DataType | str = "bigint",
    multiline: bool = True,
) -> DataFrame:
    """Read ratings from CSV, selecting columns by header name and preserving labels verbatim.

    IDs that cannot be cast to ``id_type`` become null and match no orders. Mismatched headers
    across files raise an error. With ``multiline``, quoted labels may span lines. Large files are
    split across tasks in either mode.
    """
    relations_df = require_columns(
        read_csv(spark, path, multiline), RELATION_COLUMNS, path
    )
    return relations_df.select(col("client_id").try_cast(id_type), "quali_relation")


def parse_export(lines_df: DataFrame) -> DataFrame:
    """Parse and validate the numbered lines of a ratings export, skipping headers and empty lines.

    ``status`` is ``ok``, ``bad_shape`` (not two well-formed fields) or ``bad_id``. Only ``ok``
    rows have ``client_id`` and ``quali_relation`` populated. ``raw_line`` is unchanged.
    """
    require_columns(lines_df, TEXT_COLUMNS, "ratings export")
    client_id = csv_text.extract_field("line", _RECORD_PATTERN, 1)
    status = (
        when(~col("line").rlike(_RECORD_PATTERN), "bad_shape")
        .when(client_id.rlike(_CLIENT_ID_PATTERN), "ok")
        .otherwise("bad_id")
    )
    is_valid = col("status") == "ok"
    return (
        lines_df.withColumn("line", csv_text.strip_carriage_return("raw_line"))
        .filter(~col("line").isin("", _HEADER))
        .withColumn("status", status)
        .select(
            "line_no",
            "status",
            *named(
                client_id=when(is_valid, client_id).cast("bigint"),
                quali_relation=when(
                    is_valid, csv_text.extract_field("line", _RECORD_PATTERN, 2)
                ),
            ),
            "raw_line",
        )
    )


def land_export(lines_df: DataFrame, store: TableStore) -> Snapshot:
    """Publish an export's parsed rows to ``accepted`` and its malformed lines to ``quarantine``."""
    parsed_df = parse_export(lines_df)
    with store.update() as draft:
        draft.replace(
            "accepted", parsed_df.filter("status = 'ok'").drop("status", "raw_line")
        )
        quarantined_df = parsed_df.filter("status != 'ok'")
        draft.replace(
            "quarantine", quarantined_df.select("line_no", "status", "raw_line")
        )
    return draft
