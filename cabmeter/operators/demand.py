"""Demand over time: taxis under way, forecasts per zone, and lasting shifts of demand.

Trips are reduced to counts per minute, hour or week before anything is
compared over time, so what follows is bounded by zones and time, not by trips.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.time import epoch_seconds, ntz_literal
from cabmeter.operators.trip_sql import WITH_CLEANED
from cabmeter.rules import DEFAULT_RULES, CleaningRules
from cabmeter.schema import DROPOFF, PICKUP

HOURS_A_WEEK = 168
HISTORY_WEEKS, FADE = 8, 0.8
SHORTEST_RUN = 4  # weeks
TOLERANCE = 1e-9


def _since(column: str, start: dt.datetime, seconds: int) -> Column:
    """Whole steps of ``seconds`` from ``start`` to a wall-clock time."""
    return F.floor((epoch_seconds(column) - epoch_seconds(ntz_literal(start))) / seconds)


def _after(start: dt.datetime, unit: str, n: Column) -> Column:
    return F.timestamp_add(unit, n, ntz_literal(start))


def trips_under_way(clean: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips with a passenger on board at every full minute of the study period.

    Each trip adds one at the first minute it covers and takes it away at the
    first that it no longer does; the running sum is taken within each day, on
    top of the days before.  Minutes run until the longest trip can have ended.
    """

    def first_minute(time: str):
        begun = _since(time, rules.start, 60)
        return (begun + (F.col(time) > _after(rules.start, "MINUTE", begun)).cast("int")).alias("at")

    ends = F.inline(F.array(F.struct(first_minute(PICKUP), F.lit(1).alias("n")), F.struct(first_minute(DROPOFF), F.lit(-1).alias("n"))))
    changes = clean.select(ends).groupBy("at").agg(F.sum("n").alias("n"))
    n_minutes = int((rules.end - rules.start).total_seconds() // 60 + rules.max_duration_minutes)
    minutes = clean.sparkSession.range(n_minutes).withColumnRenamed("id", "at").join(changes, "at", "left").na.fill(0, ["n"]).withColumn("day", F.floor(F.col("at") / 1440))
    # One row for each day.
    earlier = F.sum("n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = minutes.groupBy("day").agg(F.sum("n").alias("n")).select("day", F.coalesce(earlier, F.lit(0)).alias("before"))
    within = F.sum("n").over(Window.partitionBy("day").orderBy("at"))
    return minutes.withColumn("within", within).join(days, "day").select(_after(rules.start, "MINUTE", F.col("at")).alias("minute"), (F.col("before") + F.col("within")).alias("trips_under_way"))


def zone_demand_forecast(clean: DataFrame, start: dt.datetime = dt.datetime(2024, 12, 4), weeks: int = 4, history: int = HISTORY_WEEKS, fade: float = FADE) -> DataFrame:
    """Each zone's trips per hour of ``weeks`` weeks from ``start``, beside what the weeks before foretold.

    The forecast is the mean of the same hour in the ``history`` weeks before,
    each week back weighing ``fade`` times as much.  No forecast looks at a trip
    of its own week or later.
    """
    n_hours = weeks * HOURS_A_WEEK
    hourly = clean.groupBy("PULocationID", _since(PICKUP, start, 3600).alias("hour")).agg(F.count("*").alias("n"))
    weight = lambda back: F.pow(F.lit(fade), back - 1) / sum(fade**k for k in range(history))
    back = F.explode(F.sequence(F.lit(0), F.lit(history)))
    seen = hourly.where(F.col("hour").between(-history * HOURS_A_WEEK, n_hours - 1)).select("PULocationID", "n", "hour", back.alias("back"))
    seen = seen.withColumn("hour", F.col("hour") + F.col("back") * HOURS_A_WEEK)
    counted = seen.groupBy("PULocationID", "hour").agg(
        F.sum(F.when(F.col("back") == 0, F.col("n"))).alias("trip_count"),
        F.sum(F.when(F.col("back") == 1, F.col("n"))).alias("week_before_count"),
        F.sum(F.when(F.col("back") > 0, F.col("n") * weight(F.col("back")))).alias("forecast"),
    )
    grid = hourly.select("PULocationID").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_hours - 1).cast("bigint"))))
    filled = grid.join(counted, ["PULocationID", "hour"], "left").na.fill(0)
    return filled.select("PULocationID", _after(start, "HOUR", F.col("hour")).alias("hour_start"), "trip_count", "week_before_count", "forecast")


def forecast_errors(forecast: DataFrame, start: dt.datetime = dt.datetime(2024, 12, 4)) -> DataFrame:
    """Root mean squared errors of the forecast and of the week before, for each week from ``start``."""
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("trip_count")) ** 2))
    week = _after(start, "WEEK", _since("hour_start", start, 3600 * HOURS_A_WEEK)).alias("week_start")
    return forecast.groupBy(week).agg(error("forecast").alias("forecast_rmse"), error("week_before_count").alias("week_before_rmse")).orderBy("week_start")


def level_runs(counts: Sequence[float], shortest: int = SHORTEST_RUN) -> list[int]:
    """Where the runs start that ``counts`` are best cut into.

    The squared distances from each run's mean, plus 3 * ln(n) * noise for each
    run, are smallest; noise is half the mean squared step between neighbours.
    Equally good cuts: fewer runs first, then earlier ones.
    """
    n = len(counts)
    sums, squares = [0.0], [0.0]
    for x in counts:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    spread = lambda i, j: squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)
    price = 3 * math.log(n) * sum((a - b) ** 2 for a, b in zip(counts, counts[1:])) / (2 * (n - 1))
    # rest[r][i]: least squared distances of the weeks from i in r runs.
    rest = [[math.inf] * n + [0.0]]
    for _ in range(n // shortest):
        before = rest[-1]
        rest.append([min((spread(i, j) + before[j] for j in range(i + shortest, n + 1)), default=math.inf) for i in range(n + 1)])
    totals = [r * price + cost[0] for r, cost in enumerate(rest)]
    limit = min(totals) * (1 + TOLERANCE) + 1e-12
    runs = next(r for r, total in enumerate(totals) if total <= limit)
    starts, so_far, at = [], runs * price, 0
    for left in range(runs - 1, -1, -1):
        starts.append(at)
        end = next(j for j in range(at + shortest, n + 1) if so_far + spread(at, j) + rest[left][j] <= limit)
        so_far, at = so_far + spread(at, end), end
    return starts


def demand_level_shifts(clean: DataFrame, start: dt.date = dt.date(2024, 1, 1), weeks: int = 52) -> DataFrame:
    """Runs of weeks in which a zone's weekly trips keep one level, for each pickup zone.

    Weeks without trips count as 0; trips outside the ``weeks`` weeks from
    ``start`` only show that their zone exists.
    """
    midnight = dt.datetime.combine(start, dt.time())
    weekly = clean.groupBy("PULocationID", _since(PICKUP, midnight, 7 * 86400).cast("int").alias("week")).agg(F.count("*").alias("n"))

    def runs(zone: pd.DataFrame) -> pd.DataFrame:
        counts = [0] * weeks
        for week, n in zip(zone["week"].tolist(), zone["n"].tolist()):
            if 0 <= week < weeks:
                counts[week] = n
        starts = level_runs(counts)
        rows = [(zone["PULocationID"].iloc[0], start + dt.timedelta(weeks=a), b - a, sum(counts[a:b]) / (b - a)) for a, b in zip(starts, [*starts[1:], weeks])]
        return pd.DataFrame(rows, columns=["PULocationID", "first_day", "weeks", "weekly_trips"])

    # A group is one zone's weeks.
    return weekly.groupBy("PULocationID").applyInPandas(runs, "PULocationID int, first_day date, weeks int, weekly_trips double")


# SQL statements of the same results, over the plain tables (DuckDB dialect).
TRIPS_UNDER_WAY_SQL = WITH_CLEANED + (
    ", m AS (SELECT unnest(range(date_trunc('minute', tpep_pickup_datetime + INTERVAL '59.999999 seconds'), tpep_dropoff_datetime, INTERVAL 1 MINUTE)) AS minute FROM cleaned_trips), "
    "n AS (SELECT minute, count(*) AS n FROM m GROUP BY minute) "
    "SELECT x AS minute, coalesce(n, 0) AS trips_under_way FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01 03:00:00', INTERVAL 1 MINUTE) r(x) LEFT JOIN n ON minute = x"
)
