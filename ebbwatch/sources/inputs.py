"""Input files for a run: order lines in Parquet and ratings in CSV."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.lines import join_ratings
from ebbwatch.operators.ratings import build_codebook
from ebbwatch.runtime.session import run_concurrently
from ebbwatch.sources.orders import inspect_lines, read_order_lines, type_lines
from ebbwatch.sources.relations import read_relations
from ebbwatch.sources.schemas import DATE_COLUMNS, LINE_COLUMNS, require_columns


@dataclass(frozen=True)
class InputFiles:
    """Input paths and parsing options. Each path may be a file, a directory or a glob pattern.

    Attributes:
        lines_path: Order lines in Parquet format.
        relations_path: Ratings in CSV format, with a header.
        strict_dates: Fail on a malformed date instead of reading it as null.
        multiline: Allow quoted labels to span lines. Disable to skip the scan for unclosed quotes.
        added_lines_path: Additional order lines in Parquet format, unioned with ``lines_path``.
    """

    lines_path: str
    relations_path: str
    strict_dates: bool = False
    multiline: bool = True
    added_lines_path: str | None = None

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the raw order lines and ratings, raising if a required column is missing."""
        raw_df = read_order_lines(spark, self.lines_path)
        if self.added_lines_path:
            added_df = read_order_lines(spark, self.added_lines_path)
            raw_df = raw_df.select(*LINE_COLUMNS).unionByName(
                _require_matching_date_types(raw_df, added_df)
            )
        id_type = raw_df.schema["client_id"].dataType
        return raw_df, read_relations(
            spark, self.relations_path, id_type, self.multiline
        )

    def load(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """The typed lines and the ratings, after a report on the malformed dates."""
        raw_df, relations_df = self.read(spark)
        inspect_lines(raw_df, self.strict_dates)
        return type_lines(raw_df), relations_df

    def rated_lines(self, spark: SparkSession) -> DataFrame:
        """Return the typed order lines joined with each client's relationship code."""
        raw_df, relations_df = self.read(spark)
        steps = [
            partial(build_codebook, relations_df),
            partial(inspect_lines, raw_df, self.strict_dates),
        ]
        codebook, key_stats = run_concurrently(spark, steps)
        return join_ratings(type_lines(raw_df), relations_df, codebook, key_stats.hot)

    def fingerprint(self, spark: SparkSession) -> str:
        """Fingerprint the file metadata and ``multiline`` option without reading file contents."""
        paths = filter(
            None, [self.lines_path, self.added_lines_path, self.relations_path]
        )
        files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
        digest_expr = "concat_ws('-', count(*), hex(bit_xor(xxhash64(path, length, modificationTime))))"
        return (
            f"{files_df.selectExpr(digest_expr).first()[0]}, multiline={self.multiline}"
        )


def _require_matching_date_types(
    history_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Return the added lines if their date types match the history's, avoiding coercion on union."""
    expected_types = {
        name: (type(history_df.schema[name].dataType),) for name in DATE_COLUMNS
    }
    return require_columns(added_df, expected_types, "added lines").select(
        *LINE_COLUMNS
    )
