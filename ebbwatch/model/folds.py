"""Walk-forward splits that define the training and prediction periods of each fold."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from numpy import datetime64
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions import literal_rows, named
from ebbwatch.functions.dates import unix_date_to_datetime64
from ebbwatch.operators.split import ChurnDataset

EXPANDING_WINDOW = -1


def validate_window(window: int) -> None:
    """Raise ``ValueError`` unless ``window`` is positive or ``EXPANDING_WINDOW``."""
    if window != EXPANDING_WINDOW and window < 1:
        raise ValueError(
            f"window must be {EXPANDING_WINDOW} (all periods) or at least 1, got {window}"
        )


@dataclass(frozen=True)
class Fold:
    """A training date range and its prediction period. ``kind`` is ``backtest`` or ``live``."""

    train_window: int
    fold_no: int
    kind: str
    train_from: datetime64
    train_to: datetime64
    predict_date: datetime64
    n_train: int
    n_train_churn: int
    n_predict: int
    n_predict_churn: int
    known_by: datetime64 | None

    @property
    def train_filter(self) -> str:
        """The SQL predicate that selects this fold's rows from the training table."""
        date_filter = f"date BETWEEN DATE'{self.train_from}' AND DATE'{self.train_to}'"
        return (
            f"{date_filter} AND label_date <= DATE'{self.known_by}'"
            if self.known_by
            else date_filter
        )

    @property
    def has_both_classes(self) -> bool:
        """Whether the training and prediction sets each contain churners and non-churners."""
        return (
            0 < self.n_train_churn < self.n_train
            and 0 < self.n_predict_churn < self.n_predict
        )

    def fitted_rows(self, dataset: ChurnDataset) -> DataFrame:
        """Return this fold's training rows."""
        return dataset.training.filter(self.train_filter)

    def predicted_rows(self, dataset: ChurnDataset) -> DataFrame:
        """Return the rows in this fold's prediction period."""
        return dataset.rows.filter(f"date = DATE'{self.predict_date}'")


class RowCount(NamedTuple):
    """Row and churner counts for one combination of split, date and label date."""

    split: str
    date: datetime64
    label_date: datetime64 | None
    n_rows: int
    n_churn: int


class Timeline:
    """A dataset's periods and their row counts, used to plan folds.

    Window sizes count periods that have training rows, not calendar periods.
    """

    def __init__(self, counts: Iterable[RowCount]) -> None:
        self._counts = list(counts)
        self.periods = sorted({c.date for c in self._counts if c.split == "training"})
        self.live_date = next((c.date for c in self._counts if c.split == "live"), None)

    @classmethod
    def of(cls, dataset: ChurnDataset) -> Timeline:
        """Build a timeline in one pass, collecting only date-level counts to the driver."""
        label_date_sql = (
            "label_date" if dataset.has_label_dates else "CAST(NULL AS DATE)"
        )
        day_cols = named(
            day="unix_date(date)", label_day=f"unix_date({label_date_sql})"
        )
        counts_df = dataset.rows.groupBy("split", *day_cols).agg(
            *named(n_rows="count(*)", n_churn="count_if(churn = 1)")
        )
        return cls(
            RowCount(
                split,
                unix_date_to_datetime64(day),
                unix_date_to_datetime64(label_day),
                *counts,
            )
            for split, day, label_day, *counts in counts_df.collect()
        )

    def allowed_windows(self) -> list[int]:
        """List valid windows: an expanding window needs one fold, and a sliding window two."""
        return (
            [EXPANDING_WINDOW, *range(1, len(self.periods) - 1)]
            if len(self.periods) > 1
            else []
        )

    def require(self, window: int) -> Timeline:
        """Return this timeline, or raise if it has too few periods for ``window``."""
        validate_window(window)
        if window not in self.allowed_windows():
            min_periods = 2 if window == EXPANDING_WINDOW else window + 2
            raise ValueError(
                f"window {window} needs {min_periods} training periods, found {len(self.periods)}"
            )
        return self

    def backtest_folds(self, window: int = EXPANDING_WINDOW) -> list[Fold]:
        """Return a fold for each period preceded by a full window with usable training rows.

        If rows have label dates, a fold trains only on labels known by its prediction date.
        """
        folds: list[Fold] = []
        for index in range(max(window, 1), len(self.periods)):
            predict_date = self.periods[index]
            train_counts = [
                count
                for count in self._in_window(self.periods[:index], window)
                if count.label_date is None or count.label_date <= predict_date
            ]
            if train_counts:
                folds.append(
                    self._fold(
                        window, len(folds) + 1, "backtest", train_counts, predict_date
                    )
                )
        return folds

    def holdout_fold(self) -> Fold | None:
        """Return the fold that predicts the last training period, or ``None`` if there is none."""
        folds = self.backtest_folds()
        return folds[-1] if folds else None

    def live_fold(self, window: int = EXPANDING_WINDOW) -> Fold:
        """Return the fold that predicts the live rows from all or the last ``window`` periods."""
        if not self.periods:
            raise ValueError("there are no training rows to fit on")
        fold_no = len(self.backtest_folds(window)) + 1
        train_counts = self._in_window(self.periods, window)
        return self._fold(window, fold_no, "live", train_counts, self.live_date)

    def _in_window(self, periods: Sequence[datetime64], window: int) -> list[RowCount]:
        window_periods = set(
            periods if window == EXPANDING_WINDOW else periods[-window:]
        )
        return [count for count in self._counts if count.date in window_periods]

    def _fold(
        self,
        window: int,
        fold_no: int,
        kind: str,
        train_counts: Sequence[RowCount],
        predict_date: datetime64,
    ) -> Fold:
        predict_counts = [count for count in self._counts if count.date == predict_date]
        return Fold(
            train_window=window,
            fold_no=fold_no,
            kind=kind,
            train_from=min(count.date for count in train_counts),
            train_to=max(count.date for count in train_counts),
            predict_date=predict_date,
            n_train=sum(count.n_rows for count in train_counts),
            n_train_churn=sum(count.n_churn for count in train_counts),
            n_predict=sum(count.n_rows for count in predict_counts),
            n_predict_churn=sum(count.n_churn for count in predict_counts),
            known_by=predict_date if train_counts[0].label_date else None,
        )


def build_fold_table(
    spark: SparkSession, timeline: Timeline, windows: Iterable[int]
) -> DataFrame:
    """Return each window's folds and row counts, or one ``rejected`` row for an invalid window."""
    rows = []
    for window in windows:
        if window in timeline.allowed_windows():
            rows += map(
                asdict, [*timeline.backtest_folds(window), timeline.live_fold(window)]
            )
        else:
            rows.append({"train_window": window, "fold_no": 0, "kind": "rejected"})
    schema = (
        "train_window int, fold_no int, kind string, train_from date, train_to date,"
        " predict_date date, n_train bigint, n_train_churn bigint, n_predict bigint"
    )
    return literal_rows(spark, rows, schema)
