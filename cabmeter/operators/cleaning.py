"""Cleaning: duration, time/positivity/outlier rules, derived features, funnel.

Every step is a narrow projection or filter, so cleaning never shuffles.  The
time bounds and positivity tests on stored columns are pushed down to the
Parquet scan; only the duration test runs after the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.labels import day_type, is_weekend_day, payment_label
from cabmeter.functions.time import duration_minutes, in_range
from cabmeter.operators.trip_sql import (
    DURATION_SQL,
    OUTLIER_RULE_SQL,
    POSITIVE_RULE_SQL,
    TIME_RULE_SQL,
    WITH_CLEANED,
    WITH_RAW,
)
from cabmeter.rules import DEFAULT_RULES, CleaningRules
from cabmeter.schema import DROPOFF, PICKUP

DURATION = "trip_duration_minutes"


def with_duration(raw: DataFrame) -> DataFrame:
    """Append trip_duration_minutes = (whole drop-off seconds - whole pickup seconds) / 60."""
    return raw.withColumn(DURATION, duration_minutes())


def _duration(df: DataFrame) -> Column:
    return F.col(DURATION) if DURATION in df.columns else duration_minutes()


def time_rule(rules: CleaningRules = DEFAULT_RULES, duration: Column | None = None) -> Column:
    """Pickup in [start, end), drop-off in [start, end + grace), 0 < duration <= max."""
    d = F.col(DURATION) if duration is None else duration
    return (
        in_range(PICKUP, rules.start, rules.end)
        & in_range(DROPOFF, rules.start, rules.dropoff_end)
        & (d > 0)
        & (d <= F.lit(rules.max_duration_minutes))
    )


def positive_rule(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Every positivity column strictly above zero; a null fails."""
    cond = None
    for c in rules.positive_columns:
        term = F.col(c) > 0
        cond = term if cond is None else cond & term
    return cond


def outlier_rule(rules: CleaningRules = DEFAULT_RULES, duration: Column | None = None) -> Column:
    """No capped column above its cap; NaN fails (NaN compares above every number)."""
    cond = None
    for c, cap in rules.caps:
        col = (F.col(DURATION) if duration is None else duration) if c == DURATION else F.col(c)
        term = col <= F.lit(cap)
        cond = term if cond is None else cond & term
    return cond


def filter_time(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return df.where(time_rule(rules, _duration(df)))


def filter_positive(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return df.where(positive_rule(rules))


def filter_outliers(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return df.where(outlier_rule(rules, _duration(df)))


def with_calendar(df: DataFrame) -> DataFrame:
    """Append pickup_hour (0-23), pickup_day (1 Sunday ... 7 Saturday), pickup_month (1-12)."""
    return (
        df.withColumn("pickup_hour", F.hour(PICKUP))
        .withColumn("pickup_day", F.dayofweek(PICKUP))
        .withColumn("pickup_month", F.month(PICKUP))
    )


def with_weekend(df: DataFrame) -> DataFrame:
    """Append is_weekend: 1 for day 1 or 7, otherwise 0."""
    return df.withColumn("is_weekend", is_weekend_day("pickup_day"))


def with_fare_per_mile(df: DataFrame) -> DataFrame:
    """Append fare_per_mile = fare / distance, unrounded (null for zero distance)."""
    return df.withColumn("fare_per_mile", F.try_divide(F.col("fare_amount"), F.col("trip_distance")))


def valid_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw trips with their duration, passing the time and positivity rules but not the caps."""
    return raw.transform(with_duration).transform(filter_time, rules).transform(filter_positive, rules)


def clean_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw trips -> cleaned trips: the three rules, then six derived columns.

    Kept rows are unchanged, repeats included; cleaning the output again keeps
    every row.
    """
    base = raw.drop(DURATION, "pickup_hour", "pickup_day", "pickup_month", "is_weekend", "fare_per_mile")
    return (
        base.transform(with_duration)
        .where(time_rule(rules) & positive_rule(rules) & outlier_rule(rules))
        .transform(with_calendar)
        .transform(with_weekend)
        .transform(with_fare_per_mile)
    )


FUNNEL_STAGES = ("time", "positive", "outliers")


def cleaning_funnel(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows in, out and removed per cleaning stage, in one scan.

    A row is charged to the first stage it fails.  Stage rows are computed
    from cumulative ``count_if`` sums, so the whole funnel is one aggregate.
    """
    d = duration_minutes()
    t = F.coalesce(time_rule(rules, d), F.lit(False))
    p = F.coalesce(positive_rule(rules), F.lit(False))
    o = F.coalesce(outlier_rule(rules, d), F.lit(False))
    counts = raw.agg(
        F.count(F.lit(1)).alias("n0"),
        F.count_if(t).alias("n1"),
        F.count_if(t & p).alias("n2"),
        F.count_if(t & p & o).alias("n3"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("stage_order"),
                F.lit(name).alias("stage"),
                F.col(f"n{i}").alias("rows_in"),
                F.col(f"n{i + 1}").alias("rows_out"),
            )
            for i, name in enumerate(FUNNEL_STAGES)
        ],
        F.struct(
            F.lit(4).alias("stage_order"),
            F.lit("overall").alias("stage"),
            F.col("n0").alias("rows_in"),
            F.col("n3").alias("rows_out"),
        ),
    )
    return (
        counts.select(F.inline(rows))
        .withColumn("stage_order", F.col("stage_order").cast("int"))
        .withColumn("rows_removed", F.col("rows_in") - F.col("rows_out"))
        .select("stage_order", "stage", "rows_in", "rows_out", "rows_removed")
    )


# SQL statements of the same results, over the plain tables (DuckDB dialect).
RAW_TRIPS_SQL = WITH_RAW + "SELECT * FROM raw_trips"
CLEANED_TRIPS_SQL = WITH_CLEANED + "SELECT * FROM cleaned_trips"
READ_MONTH_SQL = WITH_RAW + "SELECT * FROM raw_trips WHERE source_file = 'yellow_tripdata_2024-01.parquet'"
CLEANED_JANUARY_SQL = WITH_CLEANED + "SELECT * FROM cleaned_trips WHERE pickup_month = 1"
MODEL_FRAME_SQL = WITH_CLEANED + (
    "SELECT trip_distance, trip_duration_minutes, passenger_count, pickup_hour, pickup_day, "
    "pickup_month, is_weekend, payment_type, PULocationID, DOLocationID, fare_amount FROM cleaned_trips"
)
CLEANING_FUNNEL_SQL = (
    WITH_RAW
    + f", t AS (SELECT *, {DURATION_SQL} AS trip_duration_minutes FROM raw_trips), "
    + "c AS (SELECT count(*) AS n0, "
    + f"count(*) FILTER (WHERE coalesce({TIME_RULE_SQL}, false)) AS n1, "
    + f"count(*) FILTER (WHERE coalesce({TIME_RULE_SQL}, false) AND coalesce({POSITIVE_RULE_SQL}, false)) AS n2, "
    + f"count(*) FILTER (WHERE coalesce({TIME_RULE_SQL}, false) AND coalesce({POSITIVE_RULE_SQL}, false) "
    + f"AND coalesce({OUTLIER_RULE_SQL}, false)) AS n3 FROM t) "
    + "SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(rows_in AS BIGINT) AS rows_in, "
    + "CAST(rows_out AS BIGINT) AS rows_out, CAST(rows_in - rows_out AS BIGINT) AS rows_removed FROM ("
    + "SELECT 1 AS stage_order, 'time' AS stage, n0 AS rows_in, n1 AS rows_out FROM c UNION ALL "
    + "SELECT 2, 'positive', n1, n2 FROM c UNION ALL SELECT 3, 'outliers', n2, n3 FROM c UNION ALL "
    + "SELECT 4, 'overall', n0, n3 FROM c) ORDER BY stage_order"
)


def with_payment_label(df: DataFrame) -> DataFrame:
    """Append payment_label: Credit Card, Cash, No Charge, Dispute, else Other."""
    return df.withColumn("payment_label", payment_label())


def with_day_type(df: DataFrame) -> DataFrame:
    """Append day_type: Weekend for a Saturday or Sunday pickup, else Weekday."""
    return df.withColumn("day_type", day_type())
