"""Data folder layout used by the built-in queries: one ``<table>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources.orders import deduplicate_feed, read_order_lines, type_lines
from ebbwatch.sources.schemas import RELATION_COLUMNS, require_columns


@dataclass(frozen=True)
class DataFolder:
    """Parquet tables under ``path``, each stored as a single file or a directory."""

    spark: SparkSession
    path: str

    def table_path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.path}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table without transforming it."""
        return self.spark.read.parquet(self.table_path(name))

    @cached_property
    def raw_lines(self) -> DataFrame:
        """Historical order lines before date parsing."""
        return read_order_lines(self.spark, self.table_path("order_lines"))

    @cached_property
    def lines(self) -> DataFrame:
        """Historical order lines with parsed dates."""
        return type_lines(self.raw_lines)

    @cached_property
    def feed_lines(self) -> DataFrame:
        """Deduplicated, typed order lines delivered after the history cutoff."""
        return type_lines(deduplicate_feed(self.table("order_feed")))

    @cached_property
    def relations(self) -> DataFrame:
        """The sales team's client ratings, with string labels."""
        relations_df = require_columns(
            self.table("client_relations"), RELATION_COLUMNS, "ratings"
        )
        return relations_df.select(*RELATION_COLUMNS)
