"""Tests for streaming jobs under restarts, duplicate deliveries and late-arriving data."""

import os
import time
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.feature import SQLTransformer

from ebbwatch import STANDARD, SavedModel, Scorer, streaming, type_lines
from ebbwatch.columns import KEY_COLUMNS
from ebbwatch.model.classifiers import build_constant_scorer
from ebbwatch.streaming.job import StreamingMergeJob
from tests.support import (
    make_order,
    make_ratings,
    raw_lines,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Append order lines to the input directory and run a job until all available data is processed."""
    input_dir = str(tmp_path / "inbox")

    def run(job: streaming.StreamJob, *orders: dict) -> streaming.StreamJob:
        if orders:
            raw_lines(spark, *orders).write.mode("append").parquet(input_dir)
        job.run(streaming.arriving_feed(spark, input_dir), state_partitions=2)
        return job

    return run


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like ``deliver``, but fail the job after the given step, before Spark commits the batch."""

    def run(job: StreamingMergeJob, step: str, *orders: dict) -> None:
        original = getattr(job, step)

        def run_step_then_crash(*args):
            original(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(job, step, run_step_then_crash)
            deliver(job, *orders)

    return run


def make_history(spark, *orders):
    return type_lines(raw_lines(spark, *orders))


def test_feed_landing_deduplicates_and_partitions_by_quarter(
    spark, folder, deliver, tmp_path
):
    valid = make_order(1, "2023-12-31", 5, feed_id=1)
    malformed = make_order(None, "2024-01-01", 6, feed_id=2, date_order="1/1/24")
    deliver(streaming.FeedLanding(spark, folder), valid, valid, malformed)
    job = deliver(
        streaming.FeedLanding(spark, folder), malformed, valid, {**valid, "feed_id": 3}
    )

    assert collect_sorted_tuples(job.result(), "feed_id", "date", "malformed") == [
        (1, "2024-01-01", False),
        (2, None, True),
        (3, "2024-01-01", False),
    ]
    assert collect_sorted_tuples(job.quarantine(), "feed_id", "date_order") == [
        (2, "1/1/24")
    ]
    assert (tmp_path / "job" / "lines" / "date=2024-01-01").is_dir()
    rocksdb_files = (tmp_path / "job" / "checkpoints" / "lines" / "state").rglob(
        "*.changelog"
    )
    assert any(rocksdb_files)


def test_quarter_closes_at_midnight_utc_a_week_after_its_end(
    spark, folder, deliver, deliver_and_crash
):
    on_time = make_order(
        None, "2023-12-30", 5, feed_id=1, booked_at="2024-01-07T23:59:59Z"
    )
    late = make_order(1, "2023-12-30", 7, feed_id=2, booked_at="2024-01-08T00:00:00Z")
    early = make_order(
        1, "2024-01-03", None, feed_id=3, booked_at="2024-01-01T23:00:00Z"
    )
    deliver_and_crash(streaming.PeriodClose(spark, folder), "_take", late, early)
    job = deliver(streaming.PeriodClose(spark, folder), late, on_time)

    assert collect_sorted_tuples(job.result()) == [
        ("2024-01-01", 1, 5, 1, 7, 9),
        ("2024-04-01", 1, 0, 0, 0, -2),
    ]
    assert collect_sorted_tuples(job.late_lines(), "feed_id") == [(2,)]


def test_profiles_update_first_and_last_order_dates(spark, folder, deliver):
    history = make_history(
        spark, make_order(1, "2023-05-01", 1), make_order(2, "2023-06-01", 1)
    )
    relations = make_ratings(spark, (1, "a"), (2, "b"), (3, None))

    def make_job():
        return streaming.ClientProfiles(spark, folder, history, relations)

    deliver(
        make_job(),
        make_order(1, "2024-01-01", 1),
        make_order(3, "2024-01-01", 1, date_order="soon"),
    )
    resumed_job = deliver(
        make_job(), make_order(1, "2021-01-01", 1), make_order(9, "2024-01-01", 1)
    )
    assert collect_sorted_tuples(resumed_job.result()) == [
        (1, 0, "2021-01-01", "2024-01-01"),
        (2, 1, "2023-06-01", "2023-06-01"),
        (3, None, None, None),
    ]


@pytest.mark.parametrize(
    "step", ["_merge", "_take"], ids=["before publishing", "after publishing"]
)
def test_late_lines_merge_activity_spells_exactly_once_after_crash(
    spark, folder, deliver, deliver_and_crash, step
):
    # From 1 January to 1 April 2023 is exactly 90 days.
    orders_with_gap = [
        make_order(client, day, 10)
        for client in (1, 2)
        for day in ("2023-01-01", "2023-04-01")
    ]
    assert (
        deliver(streaming.ActivitySpells(spark, folder), *orders_with_gap)
        .result()
        .count()
        == 4
    )

    late_orders = [make_order(1, "2023-01-02", None), make_order(1, "2023-01-01", -3)]
    deliver_and_crash(streaming.ActivitySpells(spark, folder), step, *late_orders)
    assert collect_sorted_tuples(
        deliver(streaming.ActivitySpells(spark, folder)).result()
    ) == [
        (1, "2023-01-01", "2023-04-01", 4, 17),
        (2, "2023-01-01", "2023-01-01", 1, 10),
        (2, "2023-04-01", "2023-04-01", 1, 10),
    ]


def test_published_features_are_corrected_by_late_lines(spark, folder, deliver):
    def make_job():
        return streaming.PeriodFeatures(
            spark, folder, make_ratings(spark, (1, "a"), (1, "b"))
        )

    columns = (*KEY_COLUMNS, "sales_net", "order_time")
    first_run = deliver(
        make_job(), make_order(1, "2022-05-01", 10), make_order(1, "2022-07-10", 10)
    )
    assert collect_sorted_tuples(first_run.result(), *columns) == [
        (1, "2022-10-01", 20, 70)
    ]
    second_run = deliver(
        make_job(), make_order(1, "2022-04-21", 99), make_order(1, "2022-06-30", 5)
    )
    assert collect_sorted_tuples(second_run.result(), *columns) == [
        (1, "2022-07-01", 30, 35),
        (1, "2022-10-01", 20, 10),
    ]


def test_sales_drop_alerts_are_raised_in_new_quarter_and_retracted(
    spark, folder, deliver, deliver_and_crash
):
    history = make_history(
        spark, *[make_order(client, "2023-11-01", 100) for client in (1, 2, 3)]
    )

    def make_job():
        return streaming.SalesDropAlerts(spark, folder, history)

    new_quarter_orders = [
        make_order(1, "2024-01-05", 30, feed_id=1),
        make_order(2, "2024-01-05", 30, feed_id=2),
    ]
    deliver_and_crash(make_job(), "_take", *new_quarter_orders)
    assert collect_sorted_tuples(make_job().result(), "client_id", "sales_change") == [
        (1, -0.7),
        (2, -0.7),
        (3, -1),
    ]

    order_reaching_threshold = make_order(1, "2024-02-01", 20, feed_id=3)
    refund = make_order(3, "2023-11-02", -100, feed_id=4)
    alerts = deliver(
        make_job(), *new_quarter_orders, order_reaching_threshold, refund
    ).result()
    assert collect_sorted_tuples(alerts) == [(2, "2024-04-01", 100, 30, -0.7)]


def test_live_scores_use_latest_quarter_and_initial_model(spark, folder, deliver):
    days = ("2023-07-01", "2023-08-01", "2023-11-01")
    history = make_history(
        spark, *[make_order(client, day, 100) for client in (1, 2) for day in days]
    )
    relations = make_ratings(spark, (1, "a"), (2, "a"))
    codebook = table(spark, "label string, code int", ("a", 0))
    sales_transformer = SQLTransformer(
        statement="SELECT *, sales_net / 200 AS probability FROM __THIS__"
    )
    feed_ids = count()

    def run_and_collect_scores(scorer: Scorer, *orders: tuple) -> list[tuple]:
        model = SavedModel(scorer, codebook, STANDARD)
        job = streaming.LiveScores(spark, folder, history, relations, model)
        return collect_sorted_tuples(
            deliver(
                job, *[make_order(*line, next(feed_ids)) for line in orders]
            ).result()
        )

    initial_scorer = Scorer("by sales", sales_transformer, 0.5)
    other_scorer = build_constant_scorer("other", 0)
    assert run_and_collect_scores(initial_scorer, (1, "2023-12-20", 50)) == [
        (1, "2024-01-01", 150, 1, 0.75),
        (2, "2024-01-01", 100, 0, 0.5),
    ]
    latest_scores = [(2, "2024-04-01", 20, 0, 0.1)]
    assert run_and_collect_scores(other_scorer, (2, "2024-01-10", 20)) == latest_scores
    assert run_and_collect_scores(other_scorer, (1, "2023-12-21", 50)) == latest_scores


def test_file_with_old_modification_time_is_ingested(spark, folder, deliver, tmp_path):
    deliver(streaming.ActivitySpells(spark, folder), make_order(1, "2023-01-01", 10))
    delayed_file = tmp_path / "inbox" / "delayed.parquet"
    pq.write_table(
        raw_lines(spark, make_order(1, "2023-01-02", 10)).toArrow(), delayed_file
    )
    a_year_ago = time.time() - 365 * 86400
    os.utime(delayed_file, (a_year_ago, a_year_ago))
    assert collect_sorted_tuples(
        deliver(streaming.ActivitySpells(spark, folder)).result(), "n_lines"
    ) == [(2,)]


def test_running_job_processes_files_as_they_arrive(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = streaming.ActivitySpells(spark, folder)
    (query,) = job.start(
        streaming.arriving_lines(spark, str(input_dir), 1), every="200 milliseconds"
    )
    try:
        assert job.result().count() == 0
        for day in ("2023-01-01", "2023-02-01"):
            raw_lines(spark, make_order(1, day, 10)).write.mode("append").parquet(
                str(input_dir)
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result()) == [
        (1, "2023-01-01", "2023-02-01", 2, 20)
    ]
