"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.runtime.files import Folder
from ebbwatch.runtime.session import session_settings

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()
_conf_restore_stacks: defaultdict[SparkSession, ExitStack] = defaultdict(ExitStack)


@cache
def _create_scratch_folder(spark: SparkSession, shared: str | None) -> str:
    """Create the session's scratch folder and use it as the checkpoint directory if none is set."""
    sc = spark.sparkContext
    shared = shared or sc.getCheckpointDir()
    if shared is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        shared = f"file://{tempfile.gettempdir()}"
    scratch_dir = Folder(spark, shared).temporary_child("ebbwatch")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def _get_scratch_folder(spark: SparkSession) -> str:
    with _lock:
        return _create_scratch_folder(spark, spark.conf.get(CHECKPOINT_DIR_CONF, None))


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that is deleted on application exit."""
    return f"{_get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so they can be reused without recomputation.

    This truncates the lineage, allows column pruning on each read, and gives the optimizer accurate
    size statistics, so the table is broadcast only when it is actually small.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "table"))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within a ``with`` block.

    Session settings are shared across threads, so only the last thread to exit restores them.
    """
    with _lock:
        _conf_restore_stacks[spark].enter_context(
            session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)
        )
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                _conf_restore_stacks.pop(spark).close()


class Workspace:
    """Context manager that stores a multi-step job's intermediate tables and deletes them on exit.

    Each step's shuffle files are deleted as soon as its table is written, so peak shuffle disk
    usage is that of the largest step rather than the sum of all steps.

    Set ``n_files`` when tables are much smaller than the session's partition count is tuned for.
    Steps still run at full parallelism, but their output is repartitioned into ``n_files`` files.
    """

    def __init__(self, spark: SparkSession, n_files: int | None = None) -> None:
        self._n_files = n_files
        self._folder = Folder(spark, scratch_path(spark, "work"))

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        for name in list(self._folder.made):
            self._folder.discard(name)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a temporary table that is valid only within the ``with`` block."""
        if self._n_files:
            rows = rows.repartition(self._n_files)
        with _shuffle_cleanup_enabled(rows.sparkSession):
            return _write_and_reload(
                rows, f"{self._folder.path}/{self._folder.new_name('table')}"
            )

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table that remains valid after the ``with`` block exits."""
        with _shuffle_cleanup_enabled(rows.sparkSession):
            return materialize(rows)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves partitioning and row order."""
    _get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
