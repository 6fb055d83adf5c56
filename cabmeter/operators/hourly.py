"""Month-by-hour profile and its window functions.

The input is :func:`cabmeter.operators.stats.month_hour_stats` (at most 288
rows: month x hour-of-day), so every window here runs over a handful of rows
per month after the trip table has been aggregated away.  Windows are
partitioned by month, and only hours that had trips exist: the previous hour
is the previous hour present, with no wrap at midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.operators.stats import MONTH_HOUR_STATS_SQL



def _by_volume() -> Window:
    return Window.partitionBy("pickup_month").orderBy(F.desc("trip_count"))


def _by_hour() -> Window:
    return Window.partitionBy("pickup_month").orderBy("pickup_hour")


def rank_hours(stats: DataFrame) -> DataFrame:
    """Add rank_by_trips: equal counts share a rank and the next rank skips."""
    return stats.withColumn("rank_by_trips", F.rank().over(_by_volume()).cast("int"))


def previous_hour_fare(stats: DataFrame) -> DataFrame:
    """Add prev_hour_avg_fare from the previous hour present in the month."""
    return stats.withColumn("prev_hour_avg_fare", F.lag("avg_fare", 1).over(_by_hour()))


def next_hour_fare(stats: DataFrame) -> DataFrame:
    """Add next_hour_avg_fare from the next hour present in the month."""
    return stats.withColumn("next_hour_avg_fare", F.lead("avg_fare", 1).over(_by_hour()))


def fare_change(stats: DataFrame) -> DataFrame:
    """Add fare_change_from_prev = avg_fare - the previous present hour's avg_fare."""
    return stats.withColumn(
        "fare_change_from_prev", F.col("avg_fare") - F.lag("avg_fare", 1).over(_by_hour())
    )


def month_profile(stats: DataFrame, month: int = 1) -> DataFrame:
    """One month's hours with rank, neighbouring fares and fare change, by hour."""
    one = stats.where(F.col("pickup_month") == month)
    return (
        one.transform(rank_hours)
        .withColumn("prev_hour_avg_fare", F.lag("avg_fare", 1).over(_by_hour()))
        .withColumn("next_hour_avg_fare", F.lead("avg_fare", 1).over(_by_hour()))
        .withColumn("fare_change_from_prev", F.col("avg_fare") - F.col("prev_hour_avg_fare"))
        .orderBy("pickup_hour")
    )


def busiest_hours(stats: DataFrame) -> DataFrame:
    """Each month's rank-1 hours, ties kept, by month and hour.

    Spark plans the rank filter with a WindowGroupLimit, so each month keeps
    only its top rows before the window is finished.
    """
    return (
        stats.transform(rank_hours)
        .where(F.col("rank_by_trips") == 1)
        .select("pickup_month", "pickup_hour", "trip_count", "avg_fare")
        .orderBy("pickup_month", "pickup_hour")
    )


# SQL statements of the same results, over the plain tables (DuckDB dialect).

_STATS = "WITH stats AS (" + MONTH_HOUR_STATS_SQL + ")\n"

RANK_HOURS_SQL = _STATS + (
    "SELECT *, CAST(rank() OVER (PARTITION BY pickup_month ORDER BY trip_count DESC) AS INTEGER) "
    "AS rank_by_trips FROM stats"
)
PREVIOUS_HOUR_FARE_SQL = _STATS + (
    "SELECT *, lag(avg_fare) OVER (PARTITION BY pickup_month ORDER BY pickup_hour) "
    "AS prev_hour_avg_fare FROM stats"
)
NEXT_HOUR_FARE_SQL = _STATS + (
    "SELECT *, lead(avg_fare) OVER (PARTITION BY pickup_month ORDER BY pickup_hour) "
    "AS next_hour_avg_fare FROM stats"
)
FARE_CHANGE_SQL = _STATS + (
    "SELECT *, avg_fare - lag(avg_fare) OVER (PARTITION BY pickup_month ORDER BY pickup_hour) "
    "AS fare_change_from_prev FROM stats"
)
MONTH_PROFILE_SQL = _STATS + (
    "SELECT *, CAST(rank() OVER (PARTITION BY pickup_month ORDER BY trip_count DESC) AS INTEGER) "
    "AS rank_by_trips, lag(avg_fare) OVER w AS prev_hour_avg_fare, "
    "lead(avg_fare) OVER w AS next_hour_avg_fare, avg_fare - lag(avg_fare) OVER w "
    "AS fare_change_from_prev FROM stats WHERE pickup_month = 1 "
    "WINDOW w AS (PARTITION BY pickup_month ORDER BY pickup_hour) ORDER BY pickup_hour"
)
BUSIEST_HOURS_SQL = _STATS + (
    "SELECT pickup_month, pickup_hour, trip_count, avg_fare FROM ("
    "SELECT *, rank() OVER (PARTITION BY pickup_month ORDER BY trip_count DESC) AS r FROM stats) "
    "WHERE r = 1 ORDER BY pickup_month, pickup_hour"
)
