"""Tests for data mixing: source targets, shard quotas, block permutation and the resulting mix."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm.mixing import (
    compute_capped_targets,
    permute_indices,
    plan_mix,
    compute_shard_quotas,
)
from tests.llm.corpus import (
    MANY_EXAMPLES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    records,
)

SOURCES = ["hot", "hot", "hot", "a", "é", None]
ROWS = [(n, generate_text(n, 5 + n % 23), SOURCES[n % 6]) for n in range(900)]
SMALL_MIX_SETTINGS = {"scale": 1.5, "shard_words": 3000, "block_words": 20}


def count_words_by_source(rows) -> Counter:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len((text or "").split())
    return word_counts


def test_redistributes_excess_from_capped_sources():
    assert compute_capped_targets(
        [10, 100, 90, 0], [5, 2, 1, 5], 1.5, 2
    ) == pytest.approx([20, 560 / 3, 280 / 3, 0])
    assert compute_capped_targets([10, 20, 170], [5, 2, 1], 1.5, 2) == [20, 40, 240]
    assert compute_capped_targets([10, 20], [1, 0], 5, 2) == [20, 0]


@MANY_EXAMPLES
@given(st.lists(st.integers(0, 50), min_size=1, max_size=6), st.integers(1, 13))
def test_shards_are_balanced_disjoint_and_meet_quotas(quotas, n_shards):
    allocated = np.zeros(len(quotas), np.int64)
    for shard in range(n_shards):
        offsets, counts = compute_shard_quotas(
            np.array(quotas), n_shards, shard, seed=3
        )
        assert (offsets == allocated).all() and abs(
            counts.sum() - sum(quotas) / n_shards
        ) < 1
        allocated += counts
    assert allocated.tolist() == quotas


def test_shard_quotas_match_hypergeometric_mean_and_variance():
    counts = [
        compute_shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(1500)
    ]
    assert np.mean(counts) == pytest.approx(60, abs=0.6)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_blocks_are_permuted(size):
    permutation = permute_indices(
        np.arange(size), np.full(size, size), np.full(size, 7)
    )
    assert sorted(permutation) == list(range(size))
    assert size < 1000 or abs(np.corrcoef(permutation, np.arange(size))[0, 1]) < 0.1


def test_sources_meet_exact_word_targets_regardless_of_partitioning(spark):
    plans = [
        plan_mix(
            documents(spark, rows, partitions),
            (5, 2, 1),
            whole_documents=False,
            **SMALL_MIX_SETTINGS
        )
        for rows, partitions in [(ROWS, 2), (ROWS[::-1], 5)]
    ]
    first, second = (sorted(plan.draws.collect()) for plan in plans)
    assert first == second

    input_words = count_words_by_source(ROWS)
    source_order = ["a", "hot", "é", None]
    targets = compute_capped_targets(
        [input_words[source] for source in source_order], [5, 2, 1, 5], 1.5, 2
    )
    source_by_key = {
        row.key: SOURCES[row.doc_id % 6] for row in plans[0].documents.collect()
    }
    sampled_words = Counter()
    for draw in first:
        sampled_words[source_by_key[draw.key]] += draw.taken
    assert [sampled_words[source] for source in source_order] == [
        round(target) for target in targets
    ]


def test_whole_documents_are_sampled_evenly_and_shards_mix_sources(spark):
    docs = documents(spark, ROWS)
    actual = records(
        plan_mix(docs, {"hot": 1, "a": 1, "é": 1}, **SMALL_MIX_SETTINGS).apply(docs)
    )
    sampled_words = count_words_by_source(
        (None, row["text"], row["source"]) for row in actual
    )
    input_words = count_words_by_source(ROWS)
    assert (sampled_words["a"], sampled_words["é"], sampled_words[None]) == (
        2 * input_words["a"],
        2 * input_words["é"],
        0,
    )
    assert sampled_words.total() == pytest.approx(1.5 * input_words.total(), abs=14)
    doc_counts = Counter(row["doc_id"] for row in actual if row["source"] == "hot")
    assert len(doc_counts) == 450 and set(doc_counts.values()) == {1, 2}

    shards = defaultdict(list)
    for row in actual:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["position"] for row in shard_rows) == list(
            range(len(shard_rows))
        )
        assert sum(row["taken"] for row in shard_rows) == pytest.approx(
            sampled_words.total() / len(shards), 0.1
        )
        assert 0.4 < np.mean([row["source"] == "hot" for row in shard_rows]) < 0.7


def test_mix_keeps_duplicate_rows_and_skips_empty_documents(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mix = plan_mix(docs, (1,), scale=2)
    assert mix.documents.count() == len(EDGE_CASE_ROWS)
    actual = Counter(
        (row["doc_id"], row["text"], row["source"]) for row in records(mix.apply(docs))
    )
    assert actual == Counter(
        2 * [row for row in EDGE_CASE_ROWS if (row[1] or "").split()]
    )


def test_handles_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    docs = documents(spark, [])
    assert plan_mix(docs, (1,)).apply(docs).count() == 0
    monkeypatch.setattr("ebbwatch.llm.mixing.MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        plan_mix(documents(spark, ROWS), (1,))
