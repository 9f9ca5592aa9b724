"""Tests for planning walk-forward folds from per-period row counts."""

from datetime import date

import pytest

from ebbwatch.model.folds import EXPANDING_WINDOW, RowCount, Timeline

# Unevenly spaced because windows count only non-empty periods. The last entry is the live period.
PERIODS = [date(2020, month, 1) for month in (1, 2, 5, 6, 9, 10)]


def make_timeline(n_periods: int = 5) -> Timeline:
    counts = [RowCount("training", day, None, 10, 3) for day in PERIODS[:n_periods]]
    return Timeline([RowCount("live", PERIODS[-1], None, 7, 0), *reversed(counts)])


@pytest.mark.parametrize(
    ("window", "spans"),
    [
        (EXPANDING_WINDOW, [(0, 0, 1), (0, 1, 2), (0, 2, 3), (0, 3, 4), (0, 4, 5)]),
        (1, [(0, 0, 1), (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5)]),
        (2, [(0, 1, 2), (1, 2, 3), (2, 3, 4), (3, 4, 5)]),
        (3, [(0, 2, 3), (1, 3, 4), (2, 4, 5)]),
    ],
)
def test_plans_backtest_and_live_folds(window, spans):
    timeline = make_timeline().require(window)
    folds = [*timeline.backtest_folds(window), timeline.live_fold(window)]
    fold_dates = [(fold.train_from, fold.train_to, fold.predict_date) for fold in folds]
    assert fold_dates == [tuple(PERIODS[index] for index in span) for span in spans]
    assert [fold.n_train for fold in folds] == [
        10 * (last - first + 1) for first, last, _ in spans
    ]
    assert [fold.fold_no for fold in folds] == list(range(1, len(spans) + 1))
    assert (folds[-1].kind, folds[-1].n_predict) == ("live", 7)


@pytest.mark.parametrize(
    ("n_periods", "window"),
    [(5, 0), (5, -2), (5, 4), (3, 2), (1, EXPANDING_WINDOW), (0, EXPANDING_WINDOW)],
)
def test_rejects_invalid_windows(n_periods, window):
    with pytest.raises(ValueError, match="window"):
        make_timeline(n_periods).require(window)


def test_folds_exclude_labels_unavailable_at_prediction_date():
    first, second, third, fourth, *_, live = PERIODS
    counts = [
        RowCount("training", first, third, 1, 0),
        RowCount("training", second, third, 10, 0),
        RowCount("training", second, live, 100, 0),
        RowCount("training", third, fourth, 1000, 0),
        RowCount("training", fourth, live, 10_000, 0),
        RowCount("live", live, None, 5, 0),
    ]
    folds = Timeline(counts).backtest_folds()
    assert [(fold.predict_date, fold.n_train) for fold in folds] == [
        (third, 11),
        (fourth, 1011),
    ]
    assert Timeline(counts).live_fold().n_train == 11_111
