"""Publish CSV output to a fixed path that downstream consumers can read directly."""

from __future__ import annotations

import posixpath
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from ebbwatch.runtime.files import Folder
from ebbwatch.sources.store import CSV_OPTIONS

_MARKER = "_PUBLISHED"


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Replace the contents of ``path`` with ``df`` as CSV with a header, and read it back.

    Data is written to a sibling staging directory and then renamed into place. Readers see the old
    data, the new data, or briefly no directory, but never a partial write. This requires a file
    system with atomic renames. Previous output is archived under ``<path>_earlier``. Raises
    ``FileExistsError`` if ``path`` contains data that this function did not publish.
    """
    parent, name = posixpath.split(str(path).rstrip("/"))
    folder = Folder(df.sparkSession, parent or ".")
    if folder.size(name) and not folder.has(f"{name}/{_MARKER}"):
        raise FileExistsError(
            f"{path} holds files that were not published by this library"
        )
    staging_dir = folder.new_name(f"_{name}-staged")
    try:
        df.write.options(**CSV_OPTIONS).csv(f"{folder.path}/{staging_dir}")
        folder.create_text(
            f"{staging_dir}/{_MARKER}", f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}"
        )
    except BaseException:
        folder.discard(staging_dir)
        raise
    if folder.has(name):
        has_marker = folder.has(f"{name}/{_MARKER}")
        published_at = (
            folder.read_text(f"{name}/{_MARKER}") if has_marker else staging_dir
        )
        folder.rename(name, f"{name}_earlier/{published_at}")
    folder.rename(staging_dir, name)
    return df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(str(path))
