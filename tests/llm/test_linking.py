"""Tests that large buckets of similar, distinct texts are fully linked without listing pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from ebbwatch.llm import linking
from ebbwatch.llm.components import find_component_roots
from ebbwatch.llm.fingerprints import MinHash, cluster_similar_documents
from ebbwatch.llm.prefix_filter import split_groups
from ebbwatch.operators.skew import TASK_ROWS_CONF
from ebbwatch.runtime.scratch import Workspace
from ebbwatch.runtime.session import session_settings
from tests.llm.corpus import cluster_by_brute_force, documents
from tests.support import table

BLOCK_SIZE = 4
# With one-word shingles and one row per band, shared boilerplate produces one large LSH bucket.
LOOSE_MINHASH = MinHash(shingle_words=1, band_rows=1)


def words(prefix: str, n: int) -> str:
    return "".join(f"{prefix}-{i} " for i in range(n))


def are_similar(left: set, right: set) -> bool:
    return 5 * len(left & right) >= 4 * len(left | right)


@pytest.fixture
def paired_members(monkeypatch) -> list[int]:
    """Record how many members each ``_paired_cells`` call emits for comparison."""
    counts = []
    original_paired_cells = linking._paired_cells

    def paired_cells_spy(*args):
        cells = original_paired_cells(*args)
        counts.append(cells.agg(F.sum(size("members"))).first()[0] or 0)
        return cells

    monkeypatch.setattr(linking, "_paired_cells", paired_cells_spy)
    return counts


@pytest.fixture
def written(monkeypatch) -> list[tuple[list[str], int]]:
    """Record the columns and file count of each intermediate table."""
    tables, original_table = [], Workspace.table

    def table_spy(workspace, df):
        stored_df = original_table(workspace, df)
        tables.append((stored_df.columns, len(stored_df.inputFiles())))
        return stored_df

    monkeypatch.setattr(Workspace, "table", table_spy)
    return tables


def test_large_buckets_are_fully_linked_without_pairing_blocks(spark, paired_members):
    near_duplicates = [
        words("menu", 60) + words(f"page{n // 2}", 30) + f"t{n}" for n in range(120)
    ]
    editions = [
        words("law", 85) + words(f"edition{n % 2}", 15) + f"e{n}" for n in range(120)
    ]
    filled_forms = [words("form", 85) + words(f"answer{n}", 15) for n in range(120)]
    rows = list(
        enumerate([*near_duplicates, *editions, *filled_forms, words("form", 85)])
    )

    actual = cluster_similar_documents(
        documents(spark, rows), LOOSE_MINHASH, BLOCK_SIZE
    ).collect()
    expected = cluster_by_brute_force(
        rows, lambda *pair: are_similar(*({*t.split()} for t in pair))
    )
    assert Counter(map(tuple, actual)) == expected
    assert len({row.class_id for row in actual}) == 60 + 2 + 1
    assert sum(paired_members) < 4 * len(rows)


def test_unsplittable_group_is_fully_linked(spark, paired_members):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.sample(words("w", 24).split(), 18))) for n in range(60)]
    actual = cluster_similar_documents(
        documents(spark, rows), LOOSE_MINHASH, BLOCK_SIZE
    ).collect()
    expected = cluster_by_brute_force(
        rows, lambda *pair: are_similar(*({*t.split()} for t in pair))
    )
    assert Counter(map(tuple, actual)) == expected
    assert sum(paired_members) > 4 * len(rows)


def test_split_keeps_similar_members_of_different_clusters_together(spark):
    rng = random.Random(0)
    pools = [rng.sample(range(400), rng.randint(5, 30)) for _ in range(40)]
    sets = [
        set(rng.sample(pool, len(pool) - rng.randint(0, 4)))
        | {1000 + n} - {1000 + n // 2 * 2}
        for n, pool in enumerate(pools * 8)
    ]
    roots = [n % 40 if n < 120 else n for n in range(len(sets))]
    members = [(0, node, root) for node, root in enumerate(roots)]
    profiles = [
        (node, sorted(elements), len(elements)) for node, elements in enumerate(sets)
    ]
    with Workspace(spark) as workspace:
        split_df = split_groups(
            workspace,
            table(spark, "group int, node int, root int", *members),
            spark.createDataFrame(
                profiles, "node int, elements array<bigint>, size int"
            ),
            0.8,
        )
        by_node = {row.node: row for row in split_df.collect()}

    pairs = [
        (a, b) for a, b in combinations(range(len(sets)), 2) if roots[a] != roots[b]
    ]
    similar_pairs = [
        (by_node[a], by_node[b]) for a, b in pairs if are_similar(sets[a], sets[b])
    ]
    assert (
        len(similar_pairs) > 100 and len({row.group for row in by_node.values()}) > 20
    )
    assert all(a.group == b.group and (a.close or b.close) for a, b in similar_pairs)


@pytest.mark.parametrize("task_rows", [20, 1000])
def test_extra_passes_run_only_when_components_span_tasks(spark, written, task_rows):
    nodes = random.Random(0).sample(range(120), 120)
    chains = [nodes[:100], nodes[100:]]
    edges = [
        sorted(pair, reverse=True) for chain in chains for pair in zip(chain, chain[1:])
    ]
    settings = {
        TASK_ROWS_CONF: str(task_rows),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings), Workspace(spark) as workspace:
        actual = find_component_roots(
            workspace, table(spark, "node int, root int", *edges)
        ).collect()
    expected = [(n, min(chain)) for chain in chains for n in chain if n != min(chain)]
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert (len(written) > 1) == (len(edges) > task_rows)


def test_key_tables_avoid_one_file_per_shuffle_partition(spark, written):
    cores = spark.sparkContext.defaultParallelism
    rows = [(n, words(f"page{n // 2}", 30) + f"t{n}") for n in range(40 * cores)]
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(3 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_settings):
        actual = cluster_similar_documents(
            documents(spark, rows), LOOSE_MINHASH
        ).collect()
    assert dict(actual) == {n: n - n % 2 for n, _ in rows}
    assert max(n_files for columns, n_files in written if "group" in columns) <= cores
