"""Column expressions: built-in Spark functions composed into trip semantics."""

from cabmeter.functions.labels import day_type, payment_label
from cabmeter.functions.rounding import (
    cents,
    exact_mean,
    grouped_exact_means,
    rounded_ratio,
)
from cabmeter.functions.time import (
    duration_minutes,
    duration_seconds,
    epoch_seconds,
    in_range,
    ntz_literal,
    utc_wall_clock,
)

__all__ = [
    "cents",
    "day_type",
    "duration_minutes",
    "duration_seconds",
    "epoch_seconds",
    "exact_mean",
    "grouped_exact_means",
    "in_range",
    "ntz_literal",
    "payment_label",
    "rounded_ratio",
    "utc_wall_clock",
]
