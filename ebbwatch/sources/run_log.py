"""Append-only run log, stored as a directory of CSV files with one record per run.

Each record is written to its own file, named after the run ID. Appends therefore never modify
existing records, work on object stores, and are idempotent across restarts. A legacy single-file
log of ``model,accuracy,precision,recall`` can be placed in the directory unchanged.

In logs created by this module, every file has a header, so any CSV reader can load the directory.
Records appended to a legacy log are written without a header.
"""

from __future__ import annotations

import csv
import io
import logging
import re
import uuid
from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, lit, nanvl

from ebbwatch.functions import csv_text, named
from ebbwatch.runtime.files import Folder
from ebbwatch.settings import DatasetSettings
from ebbwatch.sources.schemas import TEXT_COLUMNS, require_columns
from ebbwatch.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

SCORES = ("accuracy", "precision", "recall")
RECORD_FIELDS = {
    "model": "string",
    **dict.fromkeys(SCORES, "double"),
    "period": "string",
    "churn_threshold": "double",
    "n_clients": "int",
    "train_window": "int",
    "recency_days": "int",
    "run_id": "string",
    "logged_at": "timestamp",
}

_HEADER = ",".join(RECORD_FIELDS)
# Marker file for logs whose files have headers. Readers skip underscore-prefixed files.
_HEADER_MARKER = "_HEADED"

# A score is a plain decimal from 0 to 1. Undefined scores are "nan" or empty.
_SCORE_PATTERN = r"0++(?:\.[0-9]++)?|0*+1(?:\.0++)?|nan|"
_SCORES_ONLY_PATTERN = csv_text.build_record_pattern(
    csv_text.FIELD_PATTERN, *[_SCORE_PATTERN] * len(SCORES)
)
_FULL_RECORD_PATTERN = csv_text.build_record_pattern(
    *[csv_text.FIELD_PATTERN] * len(RECORD_FIELDS)
)


def resolve_run_id(run_id: str | None) -> str:
    """Return ``run_id`` after checking it is filename-safe, or a new unique ID if it is ``None``."""
    if run_id is None:
        return uuid.uuid4().hex
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", run_id):
        raise ValueError(
            f"a run id may hold letters, digits, '_', '.' and '-', got {run_id!r}"
        )
    return run_id


class RunLog:
    """Reads and appends to the run log stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def append(
        self,
        metrics: Mapping[str, Any],
        settings: DatasetSettings,
        train_window: int,
        run_id: str | None = None,
    ) -> bool:
        """Log a run's model, scores and settings. Return ``False`` if it was already logged."""
        record = {
            **metrics,
            **asdict(settings),
            "model": " ".join(metrics["model"].splitlines()),
            "train_window": train_window,
            "run_id": resolve_run_id(run_id),
            "logged_at": datetime.now(timezone.utc).isoformat(timespec="seconds"),
        }
        if self.folder.last_name("[^_.]*") is None:
            self.folder.create_text(_HEADER_MARKER, "")
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, RECORD_FIELDS, extrasaction="ignore", lineterminator="\n"
        )
        if self.folder.has(_HEADER_MARKER):
            writer.writeheader()
        writer.writerow(record)
        return self.folder.create_text(f"run-{record['run_id']}.csv", buffer.getvalue())

    def lines(self) -> DataFrame:
        """Return every log line as ``raw_line``, including malformed and empty lines."""
        return self.spark.read.text(self.folder.path, lineSep="\n").toDF("raw_line")

    def records(self) -> DataFrame:
        """Return the logged runs as typed records. Legacy score-only records have null settings."""
        lines_df = self.lines()
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items()
        )
        full_records_df = (
            lines_df.filter(
                col("raw_line").rlike(_FULL_RECORD_PATTERN)
                & (col("raw_line") != _HEADER)
            )
            .select(from_csv("raw_line", schema, {"escape": '"'}).alias("record"))
            .select("record.*")
        )
        return full_records_df.unionByName(
            parse_runs(lines_df), allowMissingColumns=True
        )


def parse_runs(lines_df: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into model and score columns, dropping lines in any other format."""
    score_columns = {
        name: nanvl(
            csv_text.extract_field("raw_line", _SCORES_ONLY_PATTERN, position).cast(
                "double"
            ),
            lit(None),
        )
        for position, name in enumerate(SCORES, start=2)
    }
    return (
        lines_df.withColumn("raw_line", csv_text.strip_carriage_return("raw_line"))
        .withColumns(
            {
                "model": csv_text.extract_field("raw_line", _SCORES_ONLY_PATTERN, 1),
                **score_columns,
            }
        )
        .filter("model IS NOT NULL")
        .drop("raw_line")
    )


def import_history(lines_df: DataFrame, store: TableStore) -> Snapshot:
    """Parse numbered log lines and publish them as ``runs``, recording ``n_skipped`` in ``notes``."""
    require_columns(lines_df, TEXT_COLUMNS, "run log")
    with store.update() as draft:
        runs_df = draft.replace("runs", parse_runs(lines_df))
        draft.notes["n_skipped"] = lines_df.count() - runs_df.count()
    if draft.notes["n_skipped"]:
        log.warning("skipped %d log lines that are no runs", draft.notes["n_skipped"])
    return draft


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Return the run count, mean scores, best recall and last line number for each model."""
    return runs_df.groupBy("model").agg(
        *named(
            n_runs="count(*)",
            **{f"mean_{score}": f"avg({score})" for score in SCORES},
            best_recall="max(recall)",
            last_line_no="max(line_no)",
        )
    )
