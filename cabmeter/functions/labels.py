"""Label expressions used by the dashboard breakdowns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabmeter.schema import PICKUP

# Payment method codes and their display labels; every other code, null
# included, is shown as "Other".
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
OTHER_PAYMENT = "Other"

# Day-of-week numbers (1 Sunday ... 7 Saturday) that count as weekend.
WEEKEND_DAYS = (1, 7)


def payment_label(code="payment_type") -> Column:
    col = F.col(code) if isinstance(code, str) else code
    expr = None
    for value, label in PAYMENT_LABELS.items():
        expr = (F.when(col == value, label) if expr is None else expr.when(col == value, label))
    return expr.otherwise(OTHER_PAYMENT)


def is_weekend_day(day_of_week) -> Column:
    """1 when the day-of-week number is Saturday or Sunday, else 0 (null included)."""
    col = F.col(day_of_week) if isinstance(day_of_week, str) else day_of_week
    return F.when(col.isin(*WEEKEND_DAYS), F.lit(1)).otherwise(F.lit(0))


def day_type(ts=PICKUP) -> Column:
    """'Weekend' when the wall-clock date is a Saturday or Sunday, else 'Weekday'."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.when(F.dayofweek(col).isin(*WEEKEND_DAYS), F.lit("Weekend")).otherwise(F.lit("Weekday"))
