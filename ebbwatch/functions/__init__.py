"""Column expressions for dates, periods, ratios, monetary amounts and CSV fields."""

from ebbwatch.functions.dates import (
    QUARTER,
    parse_day,
    period_end,
    quarter_end,
    quarters_between,
    to_day,
    utc_day,
)
from ebbwatch.functions.frames import latest_day, literal_rows, named
from ebbwatch.functions.numbers import finite, is_finite, money_total, relative_change

__all__ = [
    "QUARTER",
    "finite",
    "is_finite",
    "latest_day",
    "literal_rows",
    "money_total",
    "named",
    "parse_day",
    "period_end",
    "quarter_end",
    "quarters_between",
    "relative_change",
    "to_day",
    "utc_day",
]
