"""Tests for late, duplicate, out-of-order and interrupted batches of order lines and ratings."""

import re
from pathlib import Path

import pytest

from ebbwatch import type_lines
from ebbwatch.columns import KEY_COLUMNS
from ebbwatch.definitions import expand_placeholders
from ebbwatch.operators.skew import HOT_KEY_SHARE_CONF
from ebbwatch.plans import incremental
from ebbwatch.runtime.session import session_settings
from ebbwatch.sources.data_folder import DataFolder
from ebbwatch.sources.store import Draft
from tests.support import (
    assert_same_rows,
    make_order,
    make_ratings,
    raw_lines,
    run_sql,
    make_text_lines,
    collect_sorted_tuples,
)


def test_overlapping_batches_match_full_rebuild(
    spark, store, odd_dir, large_table_plans
):
    data = DataFolder(spark, odd_dir)
    incremental.seed_features(store, data.lines, data.relations)
    for batch_filter in ("feed_id >= 100", "feed_id < 200"):
        incremental.merge_feed_batch(
            store, data.table("order_feed").filter(batch_filter)
        )
    expected = run_sql(
        expand_placeholders("FROM {{period_features raw_lines=lines_with_feed}}"),
        odd_dir,
    )
    assert_same_rows(incremental.read_stored_features(store.latest()), expected)


def test_late_batch_is_idempotent_and_rewrites_only_affected_client(
    spark, store, monkeypatch
):
    days = ("2022-05-01", "2022-07-10")
    history_df = type_lines(
        raw_lines(spark, *[make_order(c, day, 10) for c in (1, 2) for day in days])
    )
    batch_df = raw_lines(
        spark, make_order(1, "2022-04-21", 99, 1), make_order(1, "2022-06-30", 5, 2)
    )
    incremental.seed_features(
        store, history_df, make_ratings(spark, (1, "a"), (2, "a"))
    )

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "upsert", raise_interrupted)
        incremental.merge_feed_batch(store, batch_df)
    for _ in range(2):
        merged = incremental.merge_feed_batch(store, batch_df)

    assert collect_sorted_tuples(
        merged.table("features"), *KEY_COLUMNS, "sales_net", "order_time"
    ) == [
        (1, "2022-07-01", 15, 35),
        (1, "2022-10-01", 10, 10),
        (2, "2022-10-01", 10, 70),
    ]
    rewritten_df = spark.read.parquet(
        *merged.paths("features")[1:], recursiveFileLookup=True
    )
    assert collect_sorted_tuples(rewritten_df, "client_id") == [(1,), (1,)]


@pytest.mark.parametrize(
    "hot_share", ["1000", "0"], ids=["ordinary client", "hot client"]
)
def test_merge_does_not_rewrite_earlier_periods(spark, store, hot_share):
    days = ("2022-01-01", "2022-02-01", "2022-03-22", "2022-10-05")
    history_df = type_lines(raw_lines(spark, *[make_order(1, day, 10) for day in days]))
    incremental.seed_features(store, history_df, make_ratings(spark, (1, "a")))
    with session_settings(spark, {HOT_KEY_SHARE_CONF: hot_share}):
        batch_df = raw_lines(spark, make_order(1, "2022-07-01", 7))
        merged = incremental.merge_feed_batch(store, batch_df)
    rewritten_df = spark.read.parquet(merged.paths("features")[-1])
    actual = collect_sorted_tuples(rewritten_df, "date", "sales_net", "order_time")
    assert actual == [("2022-10-01", 7, 101), ("2023-01-01", 10, 96)]


def test_merge_reads_only_affected_partitions(spark, store):
    days = ("2022-01-05", "2022-02-05", "2022-05-05", "2022-08-05", "2022-11-05")
    history_df = type_lines(
        raw_lines(spark, *[make_order(c, day, 10) for c in range(40) for day in days])
    )
    relations_df = make_ratings(spark, *[(client_id, "a") for client_id in range(40)])
    seeded = incremental.seed_features(store, history_df, relations_df, n_buckets=8)
    bucket = seeded.table("clients").filter("client_id = 7").first().bucket

    # Corrupt the files that partition pruning should skip, so reading any of them fails.
    files = list(Path(store.folder.path).rglob("*.parquet"))
    pruned_partitions = {f"quarter_no={4 * 2022}", f"quarter_no={4 * 2022 + 1}"}
    required_files = [
        f
        for f in files
        if f"bucket={bucket}" in f.parts and pruned_partitions.isdisjoint(f.parts)
    ]
    for file in set(files).difference(required_files):
        file.write_bytes(b"not to be read")
    assert len(required_files) < len(files) / 10

    merged = incremental.merge_feed_batch(
        store, raw_lines(spark, make_order(7, "2022-11-15", 5))
    )
    client_df = merged.table("features").filter(f"bucket = {bucket} AND client_id = 7")
    latest_df = client_df.filter("year(date) = 2023")
    assert collect_sorted_tuples(latest_df, "sales_net", "order_time") == [
        (15, (92 + 10) // 2)
    ]


def test_upsert_keeps_latest_rating_regardless_of_arrival_order(spark, store):
    incremental.seed_ratings(
        store, make_ratings(spark, (1, "b"), (1, "a"), (1, ""), (2, "c"), (3, "d"))
    )
    older_df = make_text_lines(spark, "2,stale", "4,first", "5,only", first=1)
    newer_df = make_text_lines(spark, "2,", "4,second", '3,"damaged', first=10)
    for export_df in (newer_df, older_df, newer_df):
        incremental.upsert_ratings_export(store, export_df)
    actual = collect_sorted_tuples(
        store.table("ratings"), "client_id", "quali_relation"
    )
    assert actual == [(1, "a"), (2, None), (3, "d"), (4, "second"), (5, "only")]


def test_refresh_applies_changes_preserves_codes_and_is_idempotent(spark, store):
    days = ("2022-01-10", "2022-02-10", "2022-05-10", "2022-08-10")
    history = [make_order(1, day, 100) for day in days]
    seeded = incremental.seed_dataset(
        store,
        type_lines(raw_lines(spark, *history)),
        make_ratings(spark, (1, "old"), (2, "kept")),
    )
    lines_df = type_lines(raw_lines(spark, *history, make_order(1, "2022-11-10", 10)))
    relations_df = make_ratings(
        spark, (3, "another"), (1, "new"), (2, "kept"), (4, None)
    )
    refreshed = incremental.refresh_dataset(store, lines_df, relations_df)

    assert collect_sorted_tuples(refreshed.table("changes"), "date", "action") == [
        ("2022-07-01", "deleted"),
        ("2022-10-01", "updated"),
        ("2023-01-01", "inserted"),
    ]
    codes = dict(collect_sorted_tuples(refreshed.table("codebook")))
    assert codes == {"old": 0, "kept": 1, "new": 2, "another": 3}
    training_rows = collect_sorted_tuples(
        refreshed.table("training"), "date", "churn", "quali_relation"
    )
    assert training_rows == [("2022-10-01", 1, 2)]
    assert collect_sorted_tuples(seeded.table("live"), "date") == [("2022-10-01",)]
    assert (
        incremental.refresh_dataset(store, lines_df, relations_df).version
        == refreshed.version
    )


def test_updated_features_use_client_id_as_leading_sort_key(spark, store, capsys):
    history_df = type_lines(
        raw_lines(
            spark, make_order(1, "2022-05-01", 10), make_order(1, "2022-05-09", 10)
        )
    )
    incremental.seed_features(store, history_df, make_ratings(spark, (1, "a")))
    with store.update() as draft:
        incremental.update_features(
            draft, type_lines(raw_lines(spark, make_order(1, "2022-06-01", 5)))
        )
    features_df = incremental.read_stored_features(draft)
    features_df.explain()
    assert set(re.findall(r"Sort \[(\w+)", capsys.readouterr().out)) == {"client_id"}
    assert collect_sorted_tuples(features_df, "sales_net") == [(15,)]
