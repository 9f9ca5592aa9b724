"""Cluster similar documents using locality-sensitive hashing (LSH) and exact verification.

Two texts are linked if they share a band key and pass an exact comparison, and each connected
component is a cluster. Every such pair ends up in one cluster, without enumerating all pairs:

1. Identical texts are deduplicated into one node.
2. The band keys are joined, and overlapping buckets are merged into candidate groups.
3. A text with too many shingles unique to it cannot match any other member and is pruned from its
   group. This breaks up the large groups caused by shared boilerplate.
4. Groups are hash-partitioned into blocks of bounded size, and each block is linked in one task.
5. A group that still has many blocks outside its largest cluster is split by its members' rarest
   shingles and partitioned again, as long as each iteration halves the remaining work.
6. Members that are still unresolved are compared against every block of their group.

Per-bucket and per-group statistics are partially aggregated before the shuffle and materialized
before being joined back, because only then can adaptive query execution split a skewed join. These
intermediate tables are numerous and hold only keys, so their file count scales with the number of
texts rather than the session's partition count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from ebbwatch.llm import arrays
from ebbwatch.llm.components import find_component_roots
from ebbwatch.llm.prefix_filter import ROUNDING_TOLERANCE, split_groups
from ebbwatch.llm.rows import (
    KEY_TYPE,
    extract_doc_id,
    prefilter_by_keys,
    build_row_key,
    get_unused_column_name,
    valid_text,
)
from ebbwatch.llm.shingles import hash_words
from ebbwatch.llm.tasks import flat_map
from ebbwatch.operators.skew import estimate_task_count
from ebbwatch.runtime.scratch import Workspace

# A text's weight in its block increases by one for every this many shingles.
_SHINGLES_PER_MEMBER = 2_000
# With more unresolved blocks than this, splitting a group is cheaper than pairing its blocks.
_SMALL_GROUP_MAX_BLOCKS = 4
_MATRIX_COLUMNS = 1 << 14


class SimilarityMeasure(Protocol):
    """Interface for sketching and comparing texts, given as arrays of word hashes."""

    threshold: float

    def elements(self, words: np.ndarray) -> np.ndarray:
        """Return the set whose Jaccard similarity must meet ``threshold``. It is never empty."""

    def sketches(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return band keys per text. Similar texts very likely share one at the same position."""

    def sequence(self, words: np.ndarray) -> np.ndarray:
        """Return the representation of a text used by ``confirms``, as 32-bit integers."""

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two texts that meet the Jaccard threshold pass final verification."""


def cluster_documents(
    docs: DataFrame, similarity: SimilarityMeasure, block_size: int
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and their row keys ``node`` and ``root`` per input row."""
    keyed_docs = docs.select(valid_text().alias("text"), build_row_key().alias("node"))
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        schema = f"node {KEY_TYPE}, digest binary, bands array<bigint>"
        sketches = workspace.table(
            flat_map(keyed_docs, partial(_sketch_batch, similarity), schema)
        )
        dedup_aggs = F.min("node").alias("node"), first("bands").alias("bands")
        texts = workspace.table(sketches.groupBy("digest").agg(*dedup_aggs))

        n_files = max(
            spark.sparkContext.defaultParallelism,
            estimate_task_count(texts, texts.count()),
        )
        with Workspace(spark, n_files) as key_workspace:
            groups = key_workspace.table(_find_candidate_groups(key_workspace, texts))
            profiles = workspace.table(
                _build_candidate_profiles(keyed_docs, groups, similarity)
            )
            members = key_workspace.table(
                _filter_matchable_members(
                    groups, profiles, similarity.threshold, block_size
                )
            )
            roots = _find_cluster_roots(
                key_workspace, members, profiles, similarity, block_size
            )

            root = coalesce("root", "node").alias("root")
            clusters = texts.join(roots, "node", "left").select("digest", root)
            assignments = workspace.result(
                sketches.join(clusters, "digest").select("node", "root")
            )
    return assignments.select(
        extract_doc_id("node").alias("doc_id"),
        extract_doc_id("root").alias("class_id"),
        "*",
    )


def keep_cluster_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one representative row per cluster from ``cluster_documents``."""
    key_col = get_unused_column_name(docs, "key")
    duplicate_keys = clusters.filter("node != root").select(col("node").alias(key_col))
    distinct_docs = docs.withColumn(key_col, build_row_key()).dropDuplicates([key_col])
    return distinct_docs.join(duplicate_keys.distinct(), key_col, "left_anti").drop(
        key_col
    )


def _sketch_batch(
    similarity: SimilarityMeasure, texts: pa.Array, nodes: pa.Array
) -> tuple:
    words = hash_words(texts)
    bands = similarity.sketches(words)
    return nodes, list(map(xxhash.xxh3_128_digest, words)), arrays.lists(bands)


def _find_candidate_groups(workspace: Workspace, texts: DataFrame) -> DataFrame:
    """Return ``group`` and ``node`` pairs such that nodes sharing a band key share a group.

    Near-duplicates collide in many buckets. Labeling each bucket with its smallest node, and then
    with the smallest node that one collides with, merges most of these buckets, so each text is
    assigned to few groups.
    """
    banded = texts.select("node", posexplode("bands"))
    banded = banded.select("node", xxhash64("pos", "col").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        count("*").alias("n"), F.min("node").alias("first")
    )
    shared_buckets = workspace.table(buckets.filter("n > 1"))
    edges = workspace.table(
        banded.join(shared_buckets, "bucket").select("first", "node").distinct()
    )
    labels = workspace.table(
        edges.groupBy("node").agg(F.min("first")).toDF("first", "group")
    )
    return edges.join(labels, "first").select("group", "node").distinct()


def _build_candidate_profiles(
    keyed_docs: DataFrame, groups: DataFrame, similarity: SimilarityMeasure
) -> DataFrame:
    """Compute the features needed for exact comparison, for candidate documents only."""
    texts = prefilter_by_keys(keyed_docs, groups, "node").dropDuplicates(["node"])
    texts = texts.join(groups.select("node").distinct(), "node").select("text", "node")
    schema = f"node {KEY_TYPE}, bands array<bigint>, elements array<bigint>, sequence array<int>"
    profiles = flat_map(texts, partial(_profile_batch, similarity), schema)
    return profiles.withColumn("size", size("elements"))


def _profile_batch(
    similarity: SimilarityMeasure, texts: pa.Array, nodes: pa.Array
) -> tuple:
    words = hash_words(texts)
    elements = [similarity.elements(doc_words) for doc_words in words]
    bands = similarity.sketches(words)
    sequences = [similarity.sequence(doc_words) for doc_words in words]
    return nodes, *map(arrays.lists, (bands, elements, sequences))


def _filter_matchable_members(
    groups: DataFrame, profiles: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Keep members that overlap enough with all other candidates combined, and add ``weight``."""
    by_element = profiles.select("node", explode("elements").alias("element")).groupBy(
        "element"
    )
    singletons = by_element.agg(
        count("*").alias("n"), first("node").alias("node")
    ).filter("n = 1")
    sizes = profiles.select("node", "size").join(
        singletons.groupBy("node").count(), "node", "left"
    )
    n_shared = col("size") - coalesce("count", lit(0))
    weight = least(
        expr(f"1 + size div {_SHINGLES_PER_MEMBER}"), lit(max(1, block_size // 4))
    )
    matchable = sizes.filter(n_shared >= threshold * col("size") - ROUNDING_TOLERANCE)
    return groups.join(matchable.select("node", weight.alias("weight")), "node")


def _find_cluster_roots(
    workspace: Workspace,
    members: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityMeasure,
    block_size: int,
) -> DataFrame:
    def merge_clusters(roots: DataFrame, cells: DataFrame) -> DataFrame:
        schema = f"node {KEY_TYPE}, root {KEY_TYPE}"
        cells = cells.select("members").filter("size(members) > 1")
        links = workspace.table(
            flat_map(cells, partial(_link_cells, similarity), schema)
        )
        return (
            roots
            if links.isEmpty()
            else find_component_roots(workspace, roots.unionByName(links))
        )

    members = members.withColumns({"root": col("node"), "close": lit(True)})
    roots, cost = members.select("node", "root").limit(0), math.inf
    is_large_group = col("n_open") > _SMALL_GROUP_MAX_BLOCKS
    while True:
        roots = merge_clusters(
            roots, _build_initial_cells(workspace, members, profiles, block_size)
        )
        members = workspace.table(
            _find_unresolved_members(workspace, members, roots, block_size)
        )
        if members.isEmpty():
            return roots
        previous_cost = cost
        cost = members.filter(is_large_group).agg(F.sum("n_open")).first()[0]
        if cost is None or cost > previous_cost / 2:
            return merge_clusters(roots, _paired_cells(members, profiles))
        roots = merge_clusters(
            roots, _paired_cells(members.filter(~is_large_group), profiles)
        )
        subgroups = split_groups(
            workspace, members.filter(is_large_group), profiles, similarity.threshold
        )
        members = workspace.table(subgroups)


def _count_blocks(weight: Column, block_size: int) -> Column:
    return ceil(weight / block_size)


def _collect_members() -> Column:
    return collect_list(struct("root", "bands", "elements", "sequence")).alias(
        "members"
    )


def _build_initial_cells(
    workspace: Workspace, members: DataFrame, profiles: DataFrame, block_size: int
) -> DataFrame:
    """Hash-partition each group into blocks.

    Large groups are partitioned twice with different salts to link near-duplicates across blocks.
    """
    block_counts = members.groupBy("group").agg(
        _count_blocks(F.sum("weight"), block_size).alias("n_blocks")
    )
    return (
        members.join(workspace.table(block_counts), "group")
        .withColumn("deal", explode(expr("sequence(1, least(n_blocks, 2))")))
        .withColumn("block", expr("pmod(xxhash64(deal, `group`, node), n_blocks)"))
        .join(profiles, "node")
        .groupBy("group", "deal", "block")
        .agg(_collect_members())
    )


def _find_unresolved_members(
    workspace: Workspace, members: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Return the members of groups that may be missing links, each assigned to a ``block``.

    No comparisons are needed within a cluster, or among members that are not ``close``. The largest
    such set fills a group's last ``n_main`` blocks, and the other members its first ``n_open``.
    """
    members = members.select("group", "node", "weight", "close").join(
        roots, "node", "left"
    )
    members = workspace.table(members.withColumn("root", coalesce("root", "node")))
    distant_members = members.filter("NOT close").withColumn("root", lit(None))
    resolved_sets = members.unionByName(distant_members).groupBy("group", "root")
    group_stats = (
        resolved_sets.agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max(struct("weight", "root")).alias("main"),
            expr("sum(weight) FILTER (WHERE root IS NOT NULL) AS total"),
        )
    )
    layout = group_stats.filter(
        col("total") > greatest("main.weight", lit(block_size))
    ).select(
        "group",
        col("main.root").alias("main_root"),
        _count_blocks(expr("total - main.weight"), block_size).alias("n_open"),
        _count_blocks(col("main.weight"), block_size).alias("n_main"),
    )
    is_main = expr("coalesce(root = main_root, NOT close)")
    node_hash = xxhash64("node")
    block = when(is_main, col("n_open") + pmod(node_hash, "n_main"))
    block = block.otherwise(pmod(node_hash, "n_open"))
    return members.join(workspace.table(layout), "group").withColumn("block", block)


def _paired_cells(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pair each unresolved block with every block in its group.

    A block with many pairings is salted into several replicas (``relay``), each handling a subset
    of them, so that no single task writes all of its copies.
    """
    replicas = (
        members.join(profiles, "node")
        .withColumn("last", expr("n_open - 1 + if(block < n_open, n_main, 0)"))
        .withColumn("n_relays", 1 + floor(sqrt(col("last") / _SMALL_GROUP_MAX_BLOCKS)))
        .withColumn("relay", explode(expr("sequence(0, n_relays - 1)")))
        .groupBy("group", "block", "relay", "n_relays", "last")
        .agg(_collect_members())
    )
    return (
        replicas.withColumn("partner", explode(F.sequence("relay", "last", "n_relays")))
        .groupBy("group", least("block", "partner"), greatest("block", "partner"))
        .agg(flatten(collect_list("members")).alias("members"))
    )


def _link_cells(similarity: SimilarityMeasure, cells: pa.Array) -> tuple:
    """Return the links that merge clusters within each cell, at most one per member."""
    links = [_link_cell(similarity, cell.values) for cell in cells]
    return tuple(pa.concat_arrays(side) for side in zip(*links))


def _link_cell(
    similarity: SimilarityMeasure, members: pa.StructArray
) -> tuple[pa.Array, pa.Array]:
    bands = np.stack(_parts(members.field("bands")))
    elements = _parts(members.field("elements"))
    sequences = _parts(members.field("sequence"))
    roots = members.field("root").unique().sort()
    root_idx = pc.index_in(members.field("root"), roots).to_numpy()

    n_shared = _compute_intersection_sizes(elements)
    sizes = np.array([len(doc_elements) for doc_elements in elements])
    is_similar = (
        n_shared
        >= similarity.threshold * (sizes[:, None] + sizes - n_shared)
        - ROUNDING_TOLERANCE
    )
    left, right = np.nonzero(is_similar & (root_idx[:, None] < root_idx))
    shares_band = (bands[left] == bands[right]).any(axis=1)

    labels = np.arange(len(roots))
    for a, b in zip(left[shares_band].tolist(), right[shares_band].tolist()):
        label_a = labels[root_idx[a]]
        label_b = labels[root_idx[b]]
        if label_a != label_b and similarity.confirms(sequences[a], sequences[b]):
            labels[labels == max(label_a, label_b)] = min(label_a, label_b)
    merged_idx = np.flatnonzero(labels != np.arange(len(roots)))
    return roots.take(merged_idx), roots.take(labels[merged_idx])


def _parts(lists: pa.ListArray) -> list[np.ndarray]:
    values = lists.values.to_numpy()
    return [values[start:end] for start, end in pairwise(lists.offsets.to_pylist())]


def _compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) as a product of 0/1 matrices."""
    set_idx = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    _, element_idx, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[element_idx] > 1
    chunk_idx, column_idx = np.divmod(
        (np.cumsum(counts > 1) - 1)[element_idx[is_shared]], _MATRIX_COLUMNS
    )
    set_idx = set_idx[is_shared]
    intersection_sizes = np.zeros((len(sets), len(sets)))
    for chunk in range(chunk_idx.max(initial=-1) + 1):
        in_chunk = chunk_idx == chunk
        incidence = np.zeros((len(sets), column_idx[in_chunk].max() + 1), np.float32)
        incidence[set_idx[in_chunk], column_idx[in_chunk]] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes
