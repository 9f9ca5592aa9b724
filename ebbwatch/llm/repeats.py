"""Exact substring deduplication using many small run-length indexes.

The corpus is too large for a single index, so it is partitioned by content. The anchor (minimizer)
of a window is its fixed-length substring with the smallest hash, and a segment is a run of
consecutive windows that share an anchor. Identical windows have identical anchors, so indexing all
segments of an anchor together finds every repeat. Segments whose anchor occurs once are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    least,
    lit,
    struct,
)

from ebbwatch.functions import named
from ebbwatch.llm import arrays
from ebbwatch.llm.rows import (
    SPANS_TYPE,
    prefilter_by_keys,
    build_row_key,
    get_shuffle_partitions,
    get_unused_column_name,
    text_bytes,
)
from ebbwatch.llm.run_index import RunLengthIndex
from ebbwatch.llm.tasks import flat_map, with_udf_columns
from ebbwatch.runtime.scratch import Workspace

MAX_LENGTH = 1 << 16
MAX_GROUP_BYTES = 1 << 19
# Anchor length as a fraction of the window, for the first pass and each pass over skewed anchors.
_ANCHOR_LENGTH_RATIOS = (0.16, 0.75, 0.96, 1)
_INDEX_BYTES = 1 << 19
_SCAN_BYTES = 1 << 15


def remove_repeats(
    docs: DataFrame, length: int = 400, group_bytes: int = MAX_GROUP_BYTES
) -> DataFrame:
    """Return ``docs`` with repeated byte ranges in ``spans`` and the remaining bytes in ``kept``.

    A byte is removed if it lies in a substring of ``length`` UTF-8 bytes that also occurs elsewhere
    in the input, in the same document or another. All occurrences are removed, including
    overlapping ones, and matches never cross document boundaries. ``spans`` holds the maximal
    removed ranges as half-open byte offsets. A span can split a character, so ``kept`` is binary.

    Text that is null, empty or shorter than ``length`` is unchanged. A duplicate row counts as
    another occurrence of its text, and rows with duplicate or missing ids are still separate
    documents. Anchor groups larger than ``group_bytes`` are repartitioned by longer anchors, which
    does not change the result.
    """
    if not (0 < length <= MAX_LENGTH and 0 < group_bytes <= MAX_GROUP_BYTES):
        raise ValueError(
            f"length must be 1 to {MAX_LENGTH}, group_bytes 1 to {MAX_GROUP_BYTES}"
        )
    key_col = get_unused_column_name(docs, "key")
    spans_col = get_unused_column_name(docs, "found")
    texts = docs.select(*named(text=text_bytes(), key=build_row_key(), copies="1"))
    anchor_lengths = sorted(
        {math.ceil(ratio * length) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    with Workspace(docs.sparkSession) as workspace:
        spans = _find_repeated_spans(
            workspace, texts, length, anchor_lengths, group_bytes
        )
        spans_by_key = spans.groupBy(col("key").alias(key_col))
        spans = workspace.result(
            spans_by_key.agg(collect_set(array("start", "end")).alias(spans_col))
        )
    docs_with_spans = docs.withColumn(key_col, build_row_key()).join(
        spans, key_col, "left"
    )
    deduplicated = with_udf_columns(
        docs_with_spans,
        _remove_spans,
        f"spans {SPANS_TYPE}, kept binary",
        text_bytes(),
        spans_col,
    )
    return deduplicated.drop(key_col, spans_col)


def _find_repeated_spans(
    workspace: Workspace,
    texts: DataFrame,
    length: int,
    anchor_lengths: list[int],
    group_bytes: int,
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of each repeat, counting each text ``copies`` times."""
    occurrences, segments = _find_shared_segments(
        workspace, texts, length, anchor_lengths[0]
    )
    group_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("bytes"))
    skewed_anchors = workspace.table(group_sizes.filter(col("bytes") > group_bytes))
    # An anchor as long as the window has a single distinct segment, so the recursion ends there.
    if len(anchor_lengths) == 1 or skewed_anchors.isEmpty():
        spans = _find_segment_repeats(segments, length)
    else:
        skewed_segments = segments.join(skewed_anchors, "anchor", "left_semi")
        skewed_segments = workspace.table(
            skewed_segments.select("text", col("digest").alias("key"), "copies")
        )
        skewed_spans = _find_repeated_spans(
            workspace, skewed_segments, length, anchor_lengths[1:], group_bytes
        )
        spans = _find_segment_repeats(
            segments.join(skewed_anchors, "anchor", "left_anti"), length
        )
        spans = spans.unionByName(skewed_spans.withColumnRenamed("key", "digest"))
    return occurrences.join(workspace.table(spans), "digest").selectExpr(
        "key", "offset + start AS start", "offset + end AS end"
    )


def _find_shared_segments(
    workspace: Workspace, texts: DataFrame, length: int, anchor: int
) -> tuple[DataFrame, DataFrame]:
    """Return occurrences of segments whose anchor recurs, and those distinct segments with text.

    Only hashes are shuffled until the segments are deduplicated, so even a very common passage has
    its text shuffled once. ``copies`` is capped at two, which is enough to identify a repeat.
    """
    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, copies int, offset int, size int, anchor bigint, digest binary, "
        "periodic boolean"
    )
    with Workspace(texts.sparkSession) as temp_workspace:
        all_segments = temp_workspace.table(
            flat_map(texts, partial(_split_into_segments, length, anchor), schema)
        )
        anchor_counts = all_segments.groupBy("anchor").agg(
            expr("sum(copies + int(periodic)) AS n")
        )
        occurrences = workspace.table(
            all_segments.join(
                temp_workspace.table(anchor_counts.filter("n > 1")),
                "anchor",
                "left_semi",
            )
        )

    distinct_segments = occurrences.groupBy("anchor", "digest", "size").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        F.min(struct("key", "offset")).alias("first"),
    )
    segment_struct = struct("anchor", "digest", "size", "copies", "first.offset")
    segments_by_key = workspace.table(
        distinct_segments.groupBy("first.key").agg(
            collect_list(segment_struct).alias("pieces")
        )
    )
    source_texts = (
        prefilter_by_keys(texts, segments_by_key, "key")
        .select("key", "text")
        .dropDuplicates(["key"])
    )
    segments = source_texts.join(segments_by_key, "key").select(
        "text", inline("pieces")
    )
    segments = segments.withColumn("text", expr("substring(text, offset + 1, size)"))
    return occurrences, workspace.table(segments.drop("offset"))


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets in ``data`` where the anchor changes, and the new anchor hashes."""
    window_offsets = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - length + 1, _SCAN_BYTES):
        hashes = arrays.window_hashes(
            data[start : start + _SCAN_BYTES + length - 1], anchor
        )
        min_hashes = arrays.reduce_sliding_windows(
            hashes, length - anchor + 1, np.minimum
        )
        changes = arrays.run_starts(min_hashes)
        window_offsets.append(start + changes)
        anchors.append(min_hashes[changes])
    window_offsets = np.concatenate(window_offsets)
    anchors = np.concatenate(anchors)
    changes = arrays.run_starts(anchors)
    return window_offsets[changes], anchors[changes].view(np.int64)


def _split_into_segments(
    length: int, anchor: int, texts: pa.Array, keys: pa.Array, copies: pa.Array
) -> tuple:
    """Split texts into segments of at most ``length`` windows, covering each window exactly once.

    A segment can contain duplicate windows only if it is ``periodic``, meaning that the substring
    where all its windows overlap occurs again within the segment.
    """
    data, bounds = arrays.to_utf8_buffer(texts)
    changes, anchors = _find_anchor_changes(data, length, anchor)
    run_bounds = np.union1d(changes, bounds)
    text_idx = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
    run_ends = np.minimum(run_bounds[1:], bounds[text_idx + 1] - length + 1)

    max_windows = length - anchor + 1
    run_idx, segment_idx = arrays.expand_counts(
        np.maximum(0, -((run_bounds[:-1] - run_ends) // max_windows))
    )
    text_idx = text_idx[run_idx]
    starts = run_bounds[run_idx] + segment_idx * max_windows
    ends = np.minimum(starts + max_windows, run_ends[run_idx]) + length - 1
    buffer, digests, periodic = data.tobytes(), [], []
    for start, end in zip(starts.tolist(), ends.tolist()):
        digests.append(xxhash.xxh3_128_digest(buffer[start:end]))
        overlap = buffer[end - length : start + length]
        periodic.append(buffer.find(overlap, end - length + 1, end) >= 0)
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    offsets = starts - bounds[text_idx]
    sizes = ends - starts
    return (
        keys.take(text_idx),
        copies.take(text_idx),
        offsets,
        sizes,
        anchors,
        digests,
        periodic,
    )


def _find_segment_repeats(segments: DataFrame, length: int) -> DataFrame:
    """Return ``digest``, ``start`` and ``end`` of each repeat, with segment-relative offsets."""
    partitioned = segments.repartition(
        get_shuffle_partitions(segments), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        partial(_find_partition_repeats, length),
        "digest binary, start bigint, end bigint",
    )


def _find_partition_repeats(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in _rebatch_by_anchor(batches):
        data, bounds = arrays.to_utf8_buffer(segments["text"])
        index = RunLengthIndex(data, bounds, segments["copies"].to_numpy())
        starts, ends = arrays.find_true_runs(
            index.matching_statistics() >= length, bounds
        )
        segment_idx = np.searchsorted(bounds, starts, "right") - 1
        spans = {
            "digest": segments["digest"].take(segment_idx),
            "start": starts - bounds[segment_idx],
            "end": ends - bounds[segment_idx] + length - 1,
        }
        yield pa.record_batch(spans)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted segments to the target index size without splitting an anchor group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = arrays.run_starts(batch["anchor"].to_numpy())
        group_bounds = [*group_starts.tolist(), len(batch)]
        chunks = arrays.iter_chunk_slices(
            np.add.reduceat(batch["size"].to_numpy(), group_starts), _INDEX_BYTES
        )
        *complete, last = (
            batch[group_bounds[chunk.start] : group_bounds[chunk.stop]]
            for chunk in chunks
        )
        yield from complete
        pending = [last]
    yield from pending


def _remove_spans(texts: pa.Array, found: pa.Array) -> tuple:
    spans = [arrays.merge_spans(doc_spans or ()) for doc_spans in found.to_pylist()]
    return spans, list(map(arrays.without_spans, texts.to_pylist(), spans))
