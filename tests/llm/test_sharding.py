"""Tests for virtual-slot sharding: load balance, row positions and data movement on rebalance."""

from collections import Counter, defaultdict

import pytest

from ebbwatch.llm.sharding import SlotMap, assign_shards, shard_corpus, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    generate_text,
    records,
)

HOT_TEXT = generate_text(0, 40)
ROWS = [
    (n, HOT_TEXT if n % 3 == 0 else generate_text(n // 4, 10 + n // 4 % 60))
    for n in range(1500)
]


def shard_bytes(rows: list[dict]) -> list[int]:
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += row["size"]
    return [sizes[shard] for shard in range(max(sizes) + 1)]


@pytest.fixture(scope="module")
def first(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("slots"))
    return path, records(shard_corpus(documents(spark, ROWS), 8, path))


def test_shards_are_balanced_despite_hot_key(first):
    sizes = shard_bytes(first[1])
    assert len(sizes) == 8 and max(sizes) < 1.01 * min(sizes)


def test_duplicate_texts_are_colocated_except_hot_keys(first):
    shards = defaultdict(set)
    for row in first[1]:
        shards[row["text"]].add(row["shard"])
    assert len(shards.pop(HOT_TEXT)) == 8 and {len(ids) for ids in shards.values()} == {
        1
    }


def test_adding_shard_rebalances_with_minimal_data_movement(spark, first):
    path, before = first
    after = records(shard_corpus(documents(spark, ROWS), 9, path))
    old_shard = {row["doc_id"]: row["shard"] for row in before}
    moved_bytes = sum(
        row["size"] for row in after if row["shard"] != old_shard[row["doc_id"]]
    )
    sizes = shard_bytes(after)
    assert max(sizes) < 1.05 * min(sizes) and moved_bytes <= sum(sizes) / 9

    versions = SlotMap.load(spark, path, 1), SlotMap.load(spark, path)
    assert [(slot_map.version, slot_map.n_shards) for slot_map in versions] == [
        (1, 8),
        (2, 9),
    ]
    with pytest.raises(FileExistsError):
        versions[0].save(spark, path)


def test_removing_shard_moves_only_its_rows(spark, first):
    path, before = first
    new_map = SlotMap.load(spark, path, 1).rebalanced(documents(spark, ROWS), 7)
    source_shards = {
        row["shard"]
        for row in before
        if new_map.owners[row["virtual_slot"]] != row["shard"]
    }
    assert source_shards == {7} and set(new_map.owners) == set(range(7))


def test_saved_slot_map_reproduces_assignments_without_python_udfs(
    spark, first, tmp_path, capsys
):
    path, before = first
    sharded_df = assign_shards(
        documents(spark, reversed(ROWS), 7), SlotMap.load(spark, path, 1)
    )
    sharded_df.explain()
    assert "Python" not in capsys.readouterr().out
    write_shards(sharded_df.select("doc_id", "shard", "position"), f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards").select(
        "doc_id", "shard", "position"
    )
    assert set(written_df.collect()) == {
        (r["doc_id"], r["shard"], r["position"]) for r in before
    }


def test_edge_case_rows_get_contiguous_positions(spark, tmp_path):
    result = records(shard_corpus(documents(spark, EDGE_CASE_ROWS), 3, str(tmp_path)))
    assert_rows_preserved(result, EDGE_CASE_ROWS, "size", "shard", "position")
    assert all(row["size"] == len((row["text"] or "").encode()) + 8 for row in result)
    for shard in range(3):
        positions = sorted(row["position"] for row in result if row["shard"] == shard)
        assert positions == list(range(len(positions)))


def test_handles_empty_input_and_rejects_zero_shards(spark, tmp_path):
    assert shard_corpus(documents(spark, []), 3, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="n_shards"):
        SlotMap.balanced(documents(spark, []), 0)
