"""Column expressions shared by the jobs."""

from caudal.functions.exact import mean2, mean6, mean_half_up, plain_double, plain_number
from caudal.functions.periods import (
    date_literal,
    in_last_days,
    in_range,
    since_midnight,
    ts_literal,
)

__all__ = [
    "date_literal",
    "in_last_days",
    "in_range",
    "mean2",
    "mean6",
    "mean_half_up",
    "plain_double",
    "plain_number",
    "since_midnight",
    "ts_literal",
]
