"""Cleaning and audit rules, shared by the filters, the funnel and the audits."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class CleaningRules:
    """Bounds that decide which raw trips are kept.

    A trip is kept when its pickup lies in ``[start, end)``, its drop-off in
    ``[start, end + dropoff_grace_days)``, its duration in
    ``(0, max_duration_minutes]``, every column of ``positive_columns`` is
    strictly positive (null fails), and no column exceeds its cap in ``caps``
    (NaN fails a cap).
    """

    start: dt.datetime = dt.datetime(2024, 1, 1)
    end: dt.datetime = dt.datetime(2025, 1, 1)
    dropoff_grace_days: int = 1
    max_duration_minutes: float = 180.0
    positive_columns: tuple[str, ...] = (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
    )
    # Upper caps, inclusive: distance in miles, money in dollars, minutes.
    caps: tuple[tuple[str, float], ...] = (
        ("trip_distance", 100.0),
        ("fare_amount", 500.0),
        ("total_amount", 600.0),
        ("trip_duration_minutes", 180.0),
    )

    @property
    def dropoff_end(self) -> dt.datetime:
        return self.end + dt.timedelta(days=self.dropoff_grace_days)

    @classmethod
    def for_year(cls, year: int, **overrides) -> "CleaningRules":
        return cls(start=dt.datetime(year, 1, 1), end=dt.datetime(year + 1, 1, 1), **overrides)


DEFAULT_RULES = CleaningRules()

# Candidate caps examined before choosing the outlier rule (column, thresholds).
CANDIDATE_CAPS: tuple[tuple[str, tuple[float, ...]], ...] = (
    ("trip_distance", (50.0, 100.0, 200.0)),
    ("fare_amount", (200.0, 500.0, 1000.0)),
    ("total_amount", (300.0, 600.0, 1000.0)),
    ("trip_duration_minutes", (120.0, 180.0)),
)

# Columns and probabilities of the tail-quantile profile used to pick caps.
QUANTILE_COLUMNS: tuple[str, ...] = (
    "trip_distance",
    "fare_amount",
    "total_amount",
    "trip_duration_minutes",
)
TAIL_PROBABILITIES: tuple[float, ...] = (0.25, 0.5, 0.75, 0.95, 0.99, 0.999)


@dataclass(frozen=True)
class AuditThresholds:
    """Durations (minutes) above which a raw trip is flagged as too long."""

    long_minutes: float = 180.0
    very_long_minutes: float = 360.0


DEFAULT_AUDIT = AuditThresholds()
