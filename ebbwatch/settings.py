"""Settings for building the training and live tables."""

from __future__ import annotations

import math
from dataclasses import dataclass

from ebbwatch.functions.dates import QUARTER, parse_period


@dataclass(frozen=True)
class DatasetSettings:
    """Parameters for building a labelled dataset from order lines.

    Attributes:
        period: Period length: an integer followed by ``d``, ``w``, ``mo`` or ``y``.
        churn_threshold: A row is labelled as churn if the client's next sales change is below this.
        n_clients: Number of top clients by sales to keep per period; ``None`` keeps all.
        recency_days: Keep a row only if the client's latest order is fewer than this many days
            after the period end, retaining each client's most recent periods; ``None`` keeps all.
    """

    period: str = QUARTER
    churn_threshold: float = -0.5
    n_clients: int | None = 10_000
    recency_days: int | None = 90

    def __post_init__(self) -> None:
        parse_period(self.period)
        if not math.isfinite(self.churn_threshold):
            raise ValueError(
                f"churn_threshold must be finite, got {self.churn_threshold}"
            )
        if self.n_clients is not None and self.n_clients < 1:
            raise ValueError(f"n_clients must be at least 1, got {self.n_clients}")


STANDARD = DatasetSettings()
FULL_HISTORY = DatasetSettings(n_clients=None, recency_days=None)
