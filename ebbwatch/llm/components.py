"""Connected components of an edge list, computed with iterative aggregations and joins."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from ebbwatch.llm.tasks import ship_library
from ebbwatch.operators.skew import task_rows, estimate_task_count
from ebbwatch.runtime.scratch import Workspace


def find_component_roots(workspace: Workspace, edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` has the same two columns, with ``node > root``. As in a partial aggregation, each
    task first contracts its own edges into star graphs, in batches of bounded size. Shuffles are
    then needed only for components that span partitions.
    """
    ship_library(edges_df.sparkSession)
    edges_df = edges_df.select("node", "root")
    n_partitions = max(1, estimate_task_count(edges_df, edges_df.count()))
    contract_edges = partial(_contract_partition_edges, task_rows(edges_df))
    stars_df = workspace.table(
        edges_df.coalesce(n_partitions).mapInArrow(contract_edges, edges_df.schema)
    )
    return (
        _merge_components_across_partitions(workspace, stars_df)
        if n_partitions > 1
        else stars_df
    )


def _contract_partition_edges(
    n_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, buffer)) >= n_links:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer = []
        buffer.append(batch)
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node of its batch-local component."""
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    endpoints = np.stack(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    roots = np.arange(len(nodes))
    while np.diff(endpoint_roots := roots[endpoints], axis=0).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(roots[non_roots])], edges.schema
    )


def _merge_components_across_partitions(
    workspace: Workspace, edges_df: DataFrame
) -> DataFrame:
    """Merge star graphs that share a node.

    In each iteration a node keeps only its smallest neighbour, reconnects its other neighbours to
    it, and advances to that neighbour's smallest neighbour (pointer jumping). Path lengths halve,
    so the iteration count is logarithmic in the component size. Minima are partially aggregated
    before the shuffle and then materialized, which lets adaptive query execution split the skewed
    join partitions of a large star.
    """
    while True:
        min_neighbour_df = workspace.table(
            edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
        )
        next_hop_df = min_neighbour_df.toDF("root", "onward")
        updated_df = edges_df.join(min_neighbour_df, "node").join(
            next_hop_df, "root", "left"
        )
        updated_df = updated_df.selectExpr(
            "if(root = smallest, node, smallest) AS a",
            "coalesce(onward, root) AS b",
            "root != smallest OR onward IS NOT NULL AS changed",
        )
        endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
        merged_df = (
            updated_df.filter("a != b")
            .groupBy(*endpoints)
            .agg(F.max("changed").alias("changed"))
        )
        merged_df = workspace.table(merged_df)
        edges_df = merged_df.drop("changed")
        if merged_df.filter("changed").isEmpty():
            return edges_df
