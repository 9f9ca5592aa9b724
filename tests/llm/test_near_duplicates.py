"""Tests for Order MinHash, banded alignment and clustering against brute-force comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm.alignment import is_within_edit_distance
from ebbwatch.llm.components import find_component_roots
from ebbwatch.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ebbwatch.runtime.scratch import Workspace
from tests.llm.corpus import (
    MANY_EXAMPLES,
    EDGE_CASE_ROWS,
    cluster_by_brute_force,
    documents,
    edit_distance,
    apply_random_edits,
    make_near_duplicate_rows,
    generate_text,
    records,
    count_shingles,
)
from tests.support import table

SYMBOLS = st.lists(st.integers(0, 2), max_size=25)


def are_near(left: str, right: str) -> bool:
    left_tokens = count_shingles(left)
    right_tokens = count_shingles(right)
    if (
        5 * (left_tokens & right_tokens).total()
        < 4 * (left_tokens | right_tokens).total()
    ):
        return False
    left_tokens = left.lower().split()
    right_tokens = right.lower().split()
    return 5 * edit_distance(left_tokens, right_tokens) <= max(
        len(left_tokens), len(right_tokens)
    )


@MANY_EXAMPLES
@given(SYMBOLS, SYMBOLS)
def test_banded_alignment_matches_full_edit_distance(left, right):
    distance = edit_distance(left, right)
    for limit in range(26):
        assert is_within_edit_distance(
            np.array(left, int), np.array(right, int), limit
        ) == (distance <= limit)


def test_alignment_widens_initial_band_for_moved_passage():
    words = np.arange(5000)
    assert is_within_edit_distance(words, np.roll(words, 300), 600)
    assert not is_within_edit_distance(words, np.roll(words, 300), 599)


def test_sketches_are_sensitive_to_order_and_repetition():
    sketch = OrderMinHash(n_sketches=500)
    words = np.random.default_rng(0).integers(2**63, size=2000, dtype=np.uint64)

    def band_match_rate(other: np.ndarray) -> float:
        return np.mean(
            sketch.bands(sketch.elements(words)) == sketch.bands(sketch.elements(other))
        )

    assert band_match_rate(words[:1600]) == pytest.approx(0.8**4, abs=0.07)
    assert band_match_rate(words.reshape(10, -1)[::-1].ravel()) < 0.02
    assert band_match_rate(np.tile(words, 2)) == pytest.approx(0.5**4, abs=0.04)


@pytest.mark.parametrize("block_size", [4, 100])
def test_clusters_match_brute_force(spark, block_size):
    rows = make_near_duplicate_rows()
    actual = cluster_near_duplicates(documents(spark, rows), block_size=block_size)
    assert Counter(map(tuple, actual.collect())) == cluster_by_brute_force(
        rows, are_near
    )


def test_keeps_one_row_per_cluster(spark):
    docs = documents(
        spark,
        [(1, apply_random_edits(generate_text(9010, 60_000), 1, 500)), *EDGE_CASE_ROWS],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    ids = Counter(row["doc_id"] for row in records(deduplicated_df))
    assert ids == Counter([1, 9001, 9004, 9005, 9005, None, None, -(2**63), 9011])


def test_long_shuffled_chains_resolve_to_minimum_node(spark):
    nodes = random.Random(0).sample(range(120), 120)
    chains = [nodes[:100], nodes[100:]]
    edges = [
        sorted(pair, reverse=True) for chain in chains for pair in zip(chain, chain[1:])
    ]
    with Workspace(spark) as workspace:
        actual = find_component_roots(
            workspace, table(spark, "node int, root int", *edges)
        ).collect()
    assert dict(actual) == {
        n: min(chain) for chain in chains for n in chain if n != min(chain)
    }
    assert len(actual) == 118
