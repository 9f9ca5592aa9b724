"""Shared streaming infrastructure: file sources, folder layout and exactly-once batch processing.

Orders can be backdated by years and lines redelivered at any time, so no job uses a watermark.
State is kept in stored tables or, for deduplication ids, in Spark's on-disk state store.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbwatch.functions import literal_rows
from ebbwatch.runtime.session import session_settings
from ebbwatch.sources.schemas import FEED_SCHEMA, LINE_SCHEMA
from ebbwatch.sources.store import Draft, TableStore

# A published version of the tables stays readable for this many batches.
RETAINED_BATCHES = 24

# On-disk state store, tuned to minimise the cost per new key. Session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def arriving_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw order lines from Parquet files as they arrive in ``path``."""
    return _read_file_stream(spark, path, LINE_SCHEMA, files_per_batch)


def arriving_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like ``arriving_lines``, for lines that also have a ``feed_id`` and a ``booked_at``."""
    return _read_file_stream(spark, path, FEED_SCHEMA, files_per_batch)


def _read_file_stream(
    spark: SparkSession, path: str, schema: str, max_files: int | None
) -> DataFrame:
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    # Raise maxFileAge: by default Spark skips files more than a week older than the newest file.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **options)
        .parquet(path)
    )


class StreamJob(ABC):
    """A job that stores its tables and checkpoints in ``folder``. Reuse the folder to resume."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the latest published version of the job's output table."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the job's streaming queries and return them.

        ``every`` is a trigger interval such as ``"5 minutes"``. If it is omitted, the queries
        process the available data and stop.

        State is stored in RocksDB unless the session configures another provider. The first run
        permanently fixes the state partition count to ``state_partitions``, which defaults to the
        session's shuffle partition count.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writers = self._writers(stream)
        session = stream.sparkSession
        state_conf = {
            name: session.conf.get(name, value)
            for name, value in _STATE_STORE_SETTINGS.items()
        }
        if state_partitions:
            state_conf["spark.sql.shuffle.partitions"] = str(state_partitions)
        # Each query copies the session configuration when it starts.
        with _start_lock, session_settings(session, state_conf):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def run(
        self,
        stream: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Start the job and block until it terminates. If any query fails, all are stopped."""
        queries = self.start(stream, every, state_partitions)
        try:
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()

    def _append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a Parquet file sink writer, whose metadata log ensures exactly-once appends."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def _appended(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the output of ``_append_to`` with the schema of ``template_df``, even if empty."""
        df = self.spark.read.schema(template_df.schema).parquet(f"{self.folder}/{name}")
        return df.select(*template_df.columns)

    def _no_rows(self, schema: str) -> DataFrame:
        return literal_rows(self.spark, [], schema).filter("false")


class StreamingMergeJob(StreamJob):
    """A job that merges each micro-batch into stored tables.

    The batch id is committed with the tables, which makes merges idempotent: if Spark replays an
    already merged batch after a restart, the merge is skipped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = TableStore(spark, f"{folder}/tables", RETAINED_BATCHES)

    @abstractmethod
    def _seed(self, draft: Draft) -> None:
        """Initialise the tables before the first batch."""

    @abstractmethod
    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def _merge(self, batch: DataFrame, draft: Draft) -> None:
        """Merge one micro-batch of the prepared stream into ``draft``."""

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self.store.seed(self._seed)
        return {"merge": self._prepare(stream).writeStream.foreachBatch(self._take)}

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.latest().notes.get("batch_id", -1):
            # Upstream stateful operators commit only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with self.store.update() as draft:
            self._merge(batch, draft)
            draft.notes["batch_id"] = batch_id
