"""Split large candidate groups by prefix filtering, without separating any similar pair.

Sort the elements of all sets in one global order, most frequent first. If two sets share ``n``
elements, the last of those is at position ``n`` or later in both. At Jaccard similarity ``t``,
``n`` is at least ``t`` of either set and ``2t / (1 + t)`` of the smaller one. Only the rare
elements from those positions on are needed to generate candidate pairs, and they seldom include
boilerplate. See Xiao et al., "Efficient similarity joins for near duplicate detection" (2008).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    row_number,
    xxhash64,
)

from ebbwatch.llm.components import find_component_roots
from ebbwatch.runtime.scratch import Workspace

ROUNDING_TOLERANCE = 1e-9


def split_groups(
    workspace: Workspace, members: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Split ``members`` into subgroups, dropping those that cannot match outside their cluster.

    ``members`` has ``group``, ``node`` and the ``root`` of its current cluster. ``profiles`` has
    each node's ``elements`` and their ``size``. Two similar members of the same group but different
    clusters still share a group afterwards, and at least one of them is flagged as ``close``.
    """
    prefixes = workspace.table(
        _select_prefix_elements(workspace, members, profiles, threshold)
    )
    hubs = prefixes.filter("close").groupBy("element").agg(F.min("node").alias("hub"))
    edges = prefixes.join(workspace.table(hubs), "element").select(
        "node", "hub", "close"
    )
    edges = workspace.table(edges.distinct())

    endpoints = greatest("node", "hub").alias("node"), least("node", "hub").alias(
        "root"
    )
    components = find_component_roots(
        workspace, edges.filter("node != hub").select(*endpoints)
    ).toDF("node", "part")
    nodes = (
        edges.groupBy("node")
        .agg(bool_or("close").alias("close"))
        .join(components, "node", "left")
    )
    subgroup_id = xxhash64("group", coalesce("part", "node"))
    return (
        members.drop("close")
        .join(nodes, "node")
        .withColumn("group", subgroup_id)
        .drop("part")
    )


def _select_prefix_elements(
    workspace: Workspace, members: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Select each node's prefix elements; ``close`` flags those also within the smaller-set bound.

    Frequencies are counted per cluster, so elements found only in a node's own cluster are dropped.
    """
    elements = members.select("node", "root").distinct().join(profiles, "node")
    elements = elements.select(
        "node", "root", "size", explode("elements").alias("element")
    )
    cluster_counts = elements.groupBy("element").agg(
        count_distinct("root").alias("n_classes")
    )
    shared = elements.join(
        workspace.table(cluster_counts.filter("n_classes > 1")), "element"
    )

    frequency_window = Window.partitionBy("node").orderBy(desc("n_classes"), "element")
    ranked = shared.withColumn(
        "place", row_number().over(frequency_window) / col("size")
    )
    position = col("place") + ROUNDING_TOLERANCE
    is_close = position >= 2 * threshold / (1 + threshold)
    return ranked.filter(position >= threshold).select(
        "node", "element", is_close.alias("close")
    )
