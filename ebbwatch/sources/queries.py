"""Queries that parse a data folder's raw text tables into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.runtime.scratch import scratch_path
from ebbwatch.sources.data_folder import DataFolder
from ebbwatch.sources.relations import land_export
from ebbwatch.sources.run_log import import_history, summarise_runs
from ebbwatch.sources.store import TableStore


def read_relation_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each rating's validation status, saving accepted and quarantined rows to ``out_dir``."""
    store = TableStore(spark, out_dir or scratch_path(spark, "ratings"))
    snapshot = land_export(
        DataFolder(spark, data_dir).table("relation_csv_lines"), store
    )
    accepted_df = snapshot.table("accepted").selectExpr(
        "line_no", "'ok' AS status", "client_id", "quali_relation"
    )
    quarantined_df = snapshot.table("quarantine").drop("raw_line")
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)


def run_log_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise valid run log records by model, saving the parsed history to ``out_dir``."""
    store = TableStore(spark, out_dir or scratch_path(spark, "run-history"))
    snapshot = import_history(DataFolder(spark, data_dir).table("run_log_lines"), store)
    return summarise_runs(snapshot.table("runs"))
