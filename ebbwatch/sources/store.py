"""Versioned table store with atomic multi-table commits.

An update writes new data directories, then commits a numbered JSON manifest listing the active
ones. A job that fails before the commit leaves the previous version intact. Files are never
overwritten. A store assumes a single writer at a time.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ebbwatch.runtime.files import Folder

# Upserts are merged on read with a join. After this many, compact the table into one directory.
MAX_UPSERTS = 8
# Above this many appended directories, compact the smaller half of them into one.
MAX_APPENDS = 64

# Standard CSV: quotes are escaped by doubling, fields may span lines and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}


@dataclass
class Snapshot:
    """One version of a store: its tables and the writer's commit metadata (``notes``)."""

    spark: SparkSession
    folder: Folder
    version: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def paths(self, name: str) -> list[str]:
        """Return a table's data directories. Upserts are listed in write order."""
        return [
            f"{self.folder.path}/{part['folder']}"
            for part in self.tables[name]["parts"]
        ]

    def is_complete(self, *names: str) -> bool:
        """Return whether the tables exist and their sizes and success markers match the manifest."""
        return all(name in self.tables for name in names) and all(
            self._describe(part["folder"]) == part
            for name in names
            for part in self.tables[name]["parts"]
        )

    def table(self, name: str) -> DataFrame:
        """Read a table as of this version, merging any upserts."""
        if name not in self.tables:
            raise FileNotFoundError(
                f"{self.folder.path} holds no published table {name!r}"
            )
        key_columns = self.tables[name]["key"]
        base_path, *delta_paths = self.paths(name)
        if not (key_columns and delta_paths):
            return self._read(name, base_path, *delta_paths)
        delta_dfs = [
            self._read(name, path).withColumn("_part", lit(i))
            for i, path in enumerate(delta_paths)
        ]
        upserts_df = reduce(DataFrame.unionByName, delta_dfs)
        base_df = self._read(name, base_path)
        latest_part = F.max("_part").over(Window.partitionBy(key_columns))
        latest_df = upserts_df.withColumn("_newest", latest_part).filter(
            "_part = _newest"
        )
        unchanged_df = base_df.join(upserts_df, key_columns, "left_anti")
        return unchanged_df.select(*base_df.columns).unionByName(
            latest_df.select(*base_df.columns)
        )

    def _read(self, name: str, *paths: str) -> DataFrame:
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"])
        reader = self.spark.read.options(**_OPTIONS[metadata["format"]])
        # Spark's partition discovery supports only one root directory per read.
        path_groups = (
            [[path] for path in paths]
            if metadata.get("partition_by")
            else [list(paths)]
        )
        part_dfs = [
            reader.load(root_paths, metadata["format"], schema)
            for root_paths in path_groups
        ]
        return reduce(DataFrame.unionByName, part_dfs).select(*schema.names)

    def _describe(self, part_dir: str) -> dict[str, Any]:
        has_success_marker = self.folder.has(f"{part_dir}/_SUCCESS")
        return {
            "folder": part_dir,
            "bytes": self.folder.size(part_dir),
            "marked": has_success_marker,
        }


@dataclass
class Draft(Snapshot):
    """An uncommitted version. Each write returns the written rows, read back from storage."""

    written_folders: list[str] = field(default_factory=list)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace a table with ``rows``, stored as ``"parquet"`` or as ``"csv"`` with a header.

        Subsequent appends and upserts use the same partitioning.
        """
        metadata = {
            "format": file_format,
            "schema": rows.schema.jsonValue(),
            "partition_by": partition_by,
        }
        self.tables[name] = metadata | {
            "key": None,
            "parts": [self._write(name, rows, metadata)],
        }
        return self.table(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table, compacting small parts when needed."""
        written_df = self._extend(name, rows, None)
        parts = self.tables[name]["parts"]
        if len(parts) > MAX_APPENDS:
            parts.sort(key=lambda part: part["bytes"])
            smaller_half = slice(len(parts) // 2)
            compacted_df = self._read(name, *self.paths(name)[smaller_half])
            parts[smaller_half] = [self._write(name, compacted_df, self.tables[name])]
        return written_df

    def upsert(
        self, name: str, rows: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows that match on non-null ``key_columns``."""
        written_df = self._extend(name, rows, list(key_columns))
        metadata = self.tables[name]
        if len(metadata["parts"]) > MAX_UPSERTS:
            metadata["parts"] = [self._write(name, self.table(name), metadata)]
        return written_df

    def new_folder(self, name: str) -> str:
        """Return an unused directory name for this version, relative to the store root."""
        return self.folder.new_name(f"{name}/{self.version:08d}")

    def _extend(
        self, name: str, rows: DataFrame, key_columns: list[str] | None
    ) -> DataFrame:
        if name not in self.tables:
            return self.replace(name, rows)
        metadata = self.tables[name]
        if len(metadata["parts"]) > 1 and set(metadata["key"] or ()) != set(
            key_columns or ()
        ):
            raise ValueError(
                f"table {name!r} takes either appends or upserts on one key"
            )
        schema = StructType.fromJson(metadata["schema"]).toNullable()
        metadata["parts"].append(self._write(name, rows.to(schema), metadata))
        metadata["key"] = key_columns
        return self._read(name, self.paths(name)[-1])

    def _write(
        self, name: str, rows: DataFrame, metadata: dict[str, Any]
    ) -> dict[str, Any]:
        part_dir = self.new_folder(name)
        writer = rows.write.format(metadata["format"]).options(
            **_OPTIONS[metadata["format"]]
        )
        writer.partitionBy(*metadata.get("partition_by", ())).save(
            f"{self.folder.path}/{part_dir}"
        )
        self.written_folders.append(part_dir)
        return self._describe(part_dir)


class TableStore:
    """A directory of versioned tables that are committed together atomically.

    Writers that commit many versions can set ``keep_versions`` to limit retention. Files written
    by this instance are then deleted once no retained version references them. Files from earlier
    runs are never deleted automatically; ``expired_paths`` lists those that are safe to remove.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ) -> None:
        if keep_versions is not None and keep_versions < 1:
            raise ValueError(f"keep_versions must be at least 1, got {keep_versions}")
        self.spark = spark
        self.folder = Folder(spark, path)
        self._keep_versions = keep_versions
        self._published: deque[set[str]] = deque()

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 for a new store."""
        name = self.folder.last_name("versions/*.json")
        manifest = json.loads(self.folder.read_text(f"versions/{name}")) if name else {}
        return Snapshot(self.spark, self.folder, **manifest)

    def table(self, name: str) -> DataFrame:
        """Read a table's latest version. Use ``latest`` for consistent reads across tables."""
        return self.latest().table(name)

    def expired_paths(self, keep_versions: int) -> list[str]:
        """List directories referenced only by versions older than the latest ``keep_versions``."""
        if keep_versions < 1:
            raise ValueError(f"keep_versions must be at least 1, got {keep_versions}")
        dirs_by_version = []
        for name in self.folder.names("versions/*.json"):
            tables = json.loads(self.folder.read_text(f"versions/{name}"))[
                "tables"
            ].values()
            dirs_by_version.append(
                {part["folder"] for table in tables for part in table["parts"]}
            )
        expired = (
            set().union(*dirs_by_version).difference(*dirs_by_version[-keep_versions:])
        )
        return [
            f"{self.folder.path}/{name}"
            for name in sorted(expired)
            if self.folder.has(name)
        ]

    def seed(self, write_fn: Callable[[Draft], object]) -> Snapshot:
        """Return the latest snapshot, first seeding the store with ``write_fn`` if it has none."""
        if not self.latest().version:
            with self.update() as draft:
                write_fn(draft)
        return self.latest()

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Yield a draft of the next version and commit it if the block exits without an error."""
        snapshot = self.latest()
        draft = Draft(
            self.spark,
            self.folder,
            snapshot.version + 1,
            snapshot.tables,
            snapshot.notes,
        )
        yield draft
        manifest = {
            "version": draft.version,
            "notes": draft.notes,
            "tables": draft.tables,
        }
        name = f"versions/{draft.version:08d}.json"
        if not self.folder.create_text(name, json.dumps(manifest)):
            raise FileExistsError(
                f"another writer has published {self.folder.path}/{name}"
            )
        if self._keep_versions:
            parts = [part for table in draft.tables.values() for part in table["parts"]]
            self._retain(
                {name, *draft.written_folders, *(part["folder"] for part in parts)}
            )

    def _retain(self, version_paths: set[str]) -> None:
        self._published.append(version_paths)
        if len(self._published) > self._keep_versions:
            expired = self._published.popleft().difference(*self._published)
            for name in expired & self.folder.made:
                self.folder.discard(name)
