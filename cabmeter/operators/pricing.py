"""Fares that riders can expect, and trips whose meter disagrees with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.operators.model import PREDICTION, assemble_features, fit_fare_model, regression_metrics
from cabmeter.operators.trip_sql import WITH_CLEANED
from cabmeter.schema import DROPOFF, PICKUP

MIN_TRIPS = 10
FAR_OFF = 3.0  # root mean squared errors


def _fare_range(counts: DataFrame, *keys: str) -> DataFrame:
    """Quartiles of the fares of each group, from trips (n) per group and fare."""
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    ranked = counts.withColumn("up_to", F.sum("n").over(group.orderBy("fare"))).withColumn("all", F.sum("n").over(group))
    reached = lambda share: F.min(F.when(F.col("up_to") >= share * F.col("all"), F.col("fare")))
    quote = F.struct(F.coalesce(F.sum("n"), F.lit(0)).alias("trip_count"), reached(0.25).alias("low_fare"), reached(0.5).alias("typical_fare"), reached(0.75).alias("high_fare"))
    return ranked.groupBy(*keys).agg(quote.alias("quote"))


def upfront_fare_quotes(clean: DataFrame, zones: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Typical fare and its usual range (quartiles) for every ordered pair of zones.

    A pair with fewer than ``min_trips`` trips is quoted from the trips between
    its boroughs, and failing that from those of the whole city.  Trips are
    counted per zone pair and fare before anything is ranked or joined.
    """
    counts = clean.groupBy(F.col("PULocationID").cast("bigint").alias("up"), F.col("DOLocationID").cast("bigint").alias("off"), F.col("fare_amount").alias("fare")).agg(F.count("*").alias("n"))
    places = zones.where(F.col("LocationID").isNotNull()).groupBy(F.col("LocationID").cast("bigint").alias("id")).agg(F.min(F.trim("Borough")).alias("borough"))
    up, off = [places.select(F.col("id").alias(side), F.col("borough").alias(f"{side}_borough")) for side in ("up", "off")]

    known = counts.join(up, "up").join(off, "off").where(F.col("up_borough").isNotNull() & F.col("off_borough").isNotNull())
    by_borough = _fare_range(known.groupBy("up_borough", "off_borough", "fare").agg(F.sum("n").alias("n")), "up_borough", "off_borough")
    city = _fare_range(counts.groupBy("fare").agg(F.sum("n").alias("n")))

    # Every pair of the zone lookup, and the one row of the city.
    every = F.collect_list(F.struct(F.col("id").alias("off"), F.col("borough").alias("off_borough"))).over(Window.partitionBy(F.lit(0)))
    pairs = places.select(F.col("id").alias("up"), F.col("borough").alias("up_borough"), every.alias("every")).select("up", "up_borough", F.inline("every"))
    pairs = pairs.join(_fare_range(counts, "up", "off").withColumnRenamed("quote", "zones"), ["up", "off"], "left")
    pairs = pairs.join(by_borough.withColumnRenamed("quote", "boroughs"), ["up_borough", "off_borough"], "left")
    pairs = pairs.crossJoin(F.broadcast(city.withColumnRenamed("quote", "city")))

    enough = lambda basis: F.col(f"{basis}.trip_count") >= min_trips
    pick = lambda zone, borough, whole: F.when(enough("zones"), zone).when(enough("boroughs"), borough).otherwise(whole)
    basis = pick(F.lit("zones"), F.lit("boroughs"), F.lit("city")).alias("basis")
    quote = pick(F.col("zones"), F.col("boroughs"), F.col("city")).alias("quote")
    return pairs.select(F.col("up").alias("PULocationID"), F.col("off").alias("DOLocationID"), basis, quote).select("PULocationID", "DOLocationID", "basis", "quote.*")


def metering_anomalies(clean: DataFrame, threshold: float = FAR_OFF) -> DataFrame:
    """Trips whose fare is further from the fare model than ``threshold`` times its usual error.

    The model is fitted on all of ``clean``; without trips there are no rows.
    """
    trip = ["VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance", "trip_duration_minutes", "fare_amount"]
    if clean.isEmpty():
        nothing = F.lit(None).cast("double")
        return clean.select(*trip, nothing.alias("prediction"), nothing.alias("residual"))
    scored = fit_fare_model(clean).transform(assemble_features(clean))
    rmse = regression_metrics(scored).first()["rmse"]
    residual = F.col("fare_amount") - F.col(PREDICTION)
    return scored.select(*trip, F.col(PREDICTION).alias("prediction"), residual.alias("residual")).where(F.abs("residual") > threshold * rmse)


# SQL statement of the same result, over the plain tables (DuckDB dialect).
_RANKED = "row_number() OVER (PARTITION BY {0} ORDER BY f) AS i, count(*) OVER (PARTITION BY {0}) AS n"
_PICK = "CASE WHEN x.n >= 10 THEN x.{0} WHEN y.n >= 10 THEN y.{0} ELSE t.{0} END"
UPFRONT_FARE_QUOTES_SQL = WITH_CLEANED + (
    ", p AS (SELECT LocationID AS id, min(trim(Borough)) AS b FROM taxi_zones WHERE LocationID IS NOT NULL GROUP BY LocationID), "
    "c AS (SELECT PULocationID AS u, DOLocationID AS o, a.b AS ub, z.b AS ob, fare_amount AS f FROM cleaned_trips "
    "LEFT JOIN p a ON a.id = PULocationID LEFT JOIN p z ON z.id = DOLocationID), "
    f"r AS (SELECT 'zones' AS s, CAST(u AS VARCHAR) AS k, CAST(o AS VARCHAR) AS l, f, {_RANKED.format('u, o')} FROM c "
    f"UNION ALL SELECT 'boroughs', ub, ob, f, {_RANKED.format('ub, ob')} FROM c WHERE ub IS NOT NULL AND ob IS NOT NULL "
    f"UNION ALL SELECT 'city', '', '', f, {_RANKED.format('1')} FROM c), "
    "q AS (SELECT s, k, l, count(*) AS n, min(f) FILTER (WHERE i >= 0.25 * n) AS low, min(f) FILTER (WHERE i >= 0.5 * n) AS mid, "
    "min(f) FILTER (WHERE i >= 0.75 * n) AS high FROM r GROUP BY s, k, l) "
    f"SELECT CAST(a.id AS BIGINT) AS PULocationID, CAST(z.id AS BIGINT) AS DOLocationID, coalesce({_PICK.format('s')}, 'city') AS basis, "
    f"coalesce({_PICK.format('n')}, 0) AS trip_count, {_PICK.format('low')} AS low_fare, {_PICK.format('mid')} AS typical_fare, {_PICK.format('high')} AS high_fare "
    "FROM p a CROSS JOIN p z LEFT JOIN q x ON x.s = 'zones' AND x.k = CAST(a.id AS VARCHAR) AND x.l = CAST(z.id AS VARCHAR) "
    "LEFT JOIN q y ON y.s = 'boroughs' AND y.k = a.b AND y.l = z.b LEFT JOIN q t ON t.s = 'city'"
)
