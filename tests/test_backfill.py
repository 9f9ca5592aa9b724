"""Tests that backfilled predictions match running the job on point-in-time order data."""

from functools import partial

from ebbwatch import DatasetSettings, build_dataset, cell_rate
from ebbwatch.model.folds import Timeline
from ebbwatch.plans.backfill import replay_predictions, build_backfill_panel
from ebbwatch.runtime.session import run_concurrently
from ebbwatch.sources.data_folder import DataFolder
from tests.support import collect_sorted_tuples

SETTINGS = DatasetSettings(n_clients=25)


def test_backfill_matches_point_in_time_runs(spark, odd_dir):
    data = DataFolder(spark, odd_dir)
    panel = build_backfill_panel(data.lines, data.relations, SETTINGS)

    def run_as_of(day: str) -> list[tuple]:
        dataset = build_dataset(
            data.lines.filter(f"date_order < '{day}'"), data.relations, SETTINGS
        )
        timeline = Timeline.of(dataset)
        if len(timeline.periods) < 2:
            return []
        scored_df = cell_rate().fit(dataset.training).score(dataset.live)
        predictions = collect_sorted_tuples(
            scored_df, "date", "client_id", "probability"
        )
        return [(*row, timeline.live_fold().n_train) for row in predictions]

    run_dates = [
        day for (day,) in collect_sorted_tuples(panel.select("date").distinct())
    ]
    runs = run_concurrently(spark, [partial(run_as_of, day) for day in run_dates])
    backfill_df = replay_predictions(panel, cell_rate())
    assert sum(map(bool, runs)) > 2
    assert collect_sorted_tuples(
        backfill_df, "date", "client_id", "predicted_churn_proba", "n_train"
    ) == [row for run in runs for row in run]
