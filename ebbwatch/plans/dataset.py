"""The feature job: build the training and live tables from order lines and ratings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.labels import labelled_panel
from ebbwatch.operators.ranking import top_clients
from ebbwatch.operators.ratings import rate_clients
from ebbwatch.operators.shortlist import select_candidate_clients
from ebbwatch.operators.skew import hot_keys
from ebbwatch.operators.split import ChurnDataset, split_dataset
from ebbwatch.runtime.scratch import materialize
from ebbwatch.runtime.session import run_concurrently
from ebbwatch.settings import STANDARD, DatasetSettings
from ebbwatch.sources.data_folder import DataFolder
from ebbwatch.sources.inputs import InputFiles
from ebbwatch.sources.orders import inspect_lines, report_malformed_dates, type_lines
from ebbwatch.sources.store import Draft, Snapshot, TableStore

log = logging.getLogger(__name__)

# With fewer clients per rank, the top clients hold too many of the lines for prefiltering to help.
_CLIENTS_PER_RANK = 50


def build_dataset(
    lines: DataFrame,
    relations: DataFrame,
    settings: DatasetSettings = STANDARD,
    codebook: DataFrame | None = None,
    hot: Sequence | None = None,
    n_lines: int | None = None,
) -> ChurnDataset:
    """Compute measures and labels, select the top clients and split into training and live rows.

    Runs eagerly and materializes the result. Labels are computed before the top clients are
    selected, and rows that the recency filter then drops are not replaced. Pass a fitted model's
    ``codebook`` to reuse its encoding, and the ``hot`` client ids and an approximate ``n_lines``
    if they are already known.
    """
    steps = [
        partial(rate_clients, relations, codebook),
        partial(hot_keys, lines, "client_id", hot),
    ]
    return _assemble_dataset(
        lines, *run_concurrently(lines.sparkSession, steps), settings, n_lines
    )


def _assemble_dataset(
    lines: DataFrame,
    clients: DataFrame,
    hot: Sequence,
    settings: DatasetSettings,
    n_lines: int | None = None,
) -> ChurnDataset:
    n_lines = lines.count() if n_lines is None else n_lines
    candidates = None
    if (
        settings.n_clients is not None
        and clients.count() > _CLIENTS_PER_RANK * settings.n_clients
    ):
        clients = materialize(clients)
        candidates = select_candidate_clients(
            lines, clients, settings.period, settings.n_clients, hot, n_lines
        )
        clients = materialize(clients.join(candidates, "client_id", "left_semi"))
    panel = labelled_panel(lines, clients, settings, candidates, hot, n_lines)
    if settings.n_clients is not None:
        panel = top_clients(panel, settings.n_clients)
    return split_dataset(panel, settings.recency_days)


def build_dataset_from_folder(
    spark: SparkSession, data_dir: str, settings: DatasetSettings = STANDARD
) -> ChurnDataset:
    """Run ``build_dataset`` on the order history and ratings in a data folder."""
    data = DataFolder(spark, data_dir)
    return build_dataset(data.lines, data.relations, settings)


def save_dataset(dataset: ChurnDataset, draft: Draft) -> None:
    """Write the ``training`` table (partitioned by date for the folds) and the ``live`` table."""
    writes = [
        partial(draft.replace, "training", dataset.training, partition_by=["date"]),
        partial(draft.replace, "live", dataset.live),
    ]
    run_concurrently(draft.spark, writes)


def read_stored_dataset(snapshot: Snapshot) -> ChurnDataset:
    """Read the training and live tables from a store snapshot."""
    return ChurnDataset.from_tables(snapshot.table("training"), snapshot.table("live"))


@dataclass(frozen=True)
class FeatureTables:
    """A dataset, the malformed dates in its input, and whether it came from an earlier run."""

    dataset: ChurnDataset
    malformed_dates: dict[str, int]
    reused: bool = False


def build_feature_tables(
    spark: SparkSession, inputs: InputFiles, settings: DatasetSettings = STANDARD
) -> FeatureTables:
    """Read and validate the input files and build the dataset, without saving it to a store."""
    raw_lines, relations = inputs.read(spark)
    steps = [
        partial(rate_clients, relations),
        partial(inspect_lines, raw_lines, inputs.strict_dates),
    ]
    clients, stats = run_concurrently(spark, steps)
    return FeatureTables(
        _assemble_dataset(type_lines(raw_lines), clients, stats.hot, settings),
        stats.counts,
    )


def load_or_build_feature_tables(
    store: TableStore, inputs: InputFiles, settings: DatasetSettings = STANDARD
) -> FeatureTables:
    """Reuse the tables in ``store`` if both are complete and match the settings and input files.

    Otherwise rebuild both and publish them atomically.
    """
    fingerprint = {
        "settings": asdict(settings),
        "inputs": inputs.fingerprint(store.spark),
    }
    snapshot = store.latest()
    reused = snapshot.notes.get("origin") == fingerprint and snapshot.is_complete(
        "training", "live"
    )
    if reused:
        log.info("reusing version %d of the feature tables", snapshot.version)
        report_malformed_dates(snapshot.notes["malformed_dates"], inputs.strict_dates)
    else:
        tables = build_feature_tables(store.spark, inputs, settings)
        with store.update() as snapshot:
            save_dataset(tables.dataset, snapshot)
            snapshot.notes = {
                "origin": fingerprint,
                "malformed_dates": tables.malformed_dates,
            }
    return FeatureTables(
        read_stored_dataset(snapshot), snapshot.notes["malformed_dates"], reused
    )
