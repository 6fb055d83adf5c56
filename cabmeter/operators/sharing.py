"""How many trips between two zones could have shared a taxi.

Ordered by pickup time, the trips of a route fall into runs without a gap
longer than the allowed wait.  Trips of different runs never meet, and within a
run neighbours can be paired from its start on, so a run of n trips gives at
most n / 2 pairs, rounded down, and that many can be had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.rows import row_hashes
from cabmeter.operators.trip_sql import WITH_CLEANED
from cabmeter.schema import PICKUP, RAW_COLUMNS

ROUTE = ("PULocationID", "DOLocationID")
MAX_WAIT_SECONDS = 300


def shared_ride_potential(clean: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS) -> DataFrame:
    """Trips of each route and the most pairs of them that could share a taxi.

    Two trips can share if their pickups are at most ``max_wait_seconds`` apart;
    each trip is in one pair at most.  Repeated rows are one trip.

    Runs are found within each day first, so a route that holds a large part of
    all trips is ordered by many tasks; then a day's runs, which the wait keeps
    few, are joined over midnight.
    """

    def starts_run(time: str, before: Column) -> Column:
        far = F.col(time) > F.timestamp_add("SECOND", F.lit(max_wait_seconds), before)
        return F.coalesce(far, F.lit(True)).cast("int")

    trips = clean.select(*ROUTE, PICKUP, *row_hashes(RAW_COLUMNS)).distinct()
    times = trips.groupBy(*ROUTE, PICKUP).agg(F.count("*").alias("n")).withColumn("day", F.to_date(PICKUP))
    within = Window.partitionBy(*ROUTE, "day").orderBy(PICKUP)
    times = times.withColumn("starts", starts_run(PICKUP, F.lag(PICKUP).over(within))).withColumn("run", F.sum("starts").over(within))
    parts = times.groupBy(*ROUTE, "day", "run").agg(F.min(PICKUP).alias("first"), F.max(PICKUP).alias("last"), F.sum("n").alias("n")).drop("run")
    along = Window.partitionBy(*ROUTE).orderBy("first")
    parts = parts.withColumn("starts", starts_run("first", F.lag("last").over(along))).withColumn("run", F.sum("starts").over(along))
    runs = parts.groupBy(*ROUTE, "run").agg(F.sum("n").alias("n"))
    return runs.groupBy(*ROUTE).agg(F.sum("n").alias("trip_count"), F.sum(F.floor(F.col("n") / 2)).alias("shared_rides"))


# SQL statement of the same result, over the plain tables (DuckDB dialect).
SHARED_RIDE_POTENTIAL_SQL = WITH_CLEANED + (
    f", d AS (SELECT DISTINCT {', '.join(RAW_COLUMNS)} FROM cleaned_trips), "
    "s AS (SELECT PULocationID AS a, DOLocationID AS b, tpep_pickup_datetime AS t, coalesce(t > lag(t) OVER w + INTERVAL 5 MINUTE, true) AS starts "
    "FROM d WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)), "
    "r AS (SELECT a, b, sum(starts::INT) OVER (PARTITION BY a, b ORDER BY t) AS run FROM s), "
    "n AS (SELECT a, b, count(*) AS n FROM r GROUP BY a, b, run) "
    "SELECT a AS PULocationID, b AS DOLocationID, CAST(sum(n) AS BIGINT) AS trip_count, CAST(sum(n // 2) AS BIGINT) AS shared_rides FROM n GROUP BY a, b"
)
