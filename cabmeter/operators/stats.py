"""Grouped demand and fare statistics over raw or cleaned trips.

Every statistic is a single hash aggregate whose sums, counts and flags are
combined map-side before the shuffle, so a hot key (one pickup zone may hold a
large share of all trips) reaches the reducer as one partial row per task.
Money and distance means are exact means of 2-place values (see
:mod:`cabmeter.functions.rounding`); the duration mean is exact over whole
seconds.  Results are small and sorted by key unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.labels import day_type, payment_label
from cabmeter.functions.rounding import exact_mean, grouped_exact_means
from cabmeter.operators.trip_sql import WITH_CLEANED, WITH_RAW, exact_mean_sql
from cabmeter.schema import PICKUP

# (output column, source column, scale, rounded): scale is the number of units
# per value, 100 for 2-place money and distance, 60 seconds per minute.
AVG_FARE = ("avg_fare", "fare_amount", 100, True)
AVG_DISTANCE = ("avg_distance", "trip_distance", 100, True)
AVG_DURATION = ("avg_duration_min", "trip_duration_minutes", 60, True)
AVG_FARE_UNROUNDED = ("avg_fare", "fare_amount", 100, False)


def trips_by_hour(clean: DataFrame) -> DataFrame:
    """pickup_hour -> count of cleaned trips."""
    return clean.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("count")).orderBy("pickup_hour")


def avg_fare_by_hour(clean: DataFrame) -> DataFrame:
    """pickup_hour -> unrounded mean fare."""
    out = grouped_exact_means(clean, ["pickup_hour"], [("average_fare", "fare_amount", 100, False)])
    return out.select("pickup_hour", "average_fare").orderBy("pickup_hour")


def avg_fare_by_month(clean: DataFrame) -> DataFrame:
    """pickup_month -> unrounded mean fare."""
    out = grouped_exact_means(clean, ["pickup_month"], [("average_fare", "fare_amount", 100, False)])
    return out.select("pickup_month", "average_fare").orderBy("pickup_month")


def hourly_stats(clean: DataFrame) -> DataFrame:
    """pickup_hour -> trip_count, avg_fare (2 places)."""
    return grouped_exact_means(clean, ["pickup_hour"], [AVG_FARE]).orderBy("pickup_hour")


def payment_stats(clean: DataFrame) -> DataFrame:
    """payment_type code -> trip_count, avg_fare, min_fare, max_fare (2 places)."""
    fare = exact_mean("fare_amount", "avg_fare", 100)
    return (
        clean.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            *fare.aggs,
            F.round(F.min("fare_amount"), 2).alias("min_fare"),
            F.round(F.max("fare_amount"), 2).alias("max_fare"),
        )
        .withColumn("avg_fare", fare.rounded())
        .select("payment_type", "trip_count", "avg_fare", "min_fare", "max_fare")
        .orderBy("payment_type")
    )


def monthly_stats(clean: DataFrame) -> DataFrame:
    """pickup_month -> trip_count, avg_fare, avg_distance, avg_duration_min."""
    return grouped_exact_means(
        clean, ["pickup_month"], [AVG_FARE, AVG_DISTANCE, AVG_DURATION]
    ).orderBy("pickup_month")


def month_hour_stats(clean: DataFrame) -> DataFrame:
    """(pickup_month, pickup_hour) -> trip_count, unrounded avg_fare; at most 288 rows."""
    return grouped_exact_means(clean, ["pickup_month", "pickup_hour"], [AVG_FARE_UNROUNDED])


def day_hour_stats(clean: DataFrame) -> DataFrame:
    """(pickup_day, pickup_hour) -> trip_count, avg_fare, avg_distance; at most 168 rows."""
    return grouped_exact_means(
        clean, ["pickup_day", "pickup_hour"], [AVG_FARE, AVG_DISTANCE]
    ).orderBy("pickup_day", "pickup_hour")


def weekend_stats(clean: DataFrame) -> DataFrame:
    """is_weekend -> trip_count, avg_fare, avg_distance, avg_duration_min."""
    return grouped_exact_means(
        clean, ["is_weekend"], [AVG_FARE, AVG_DISTANCE, AVG_DURATION]
    ).orderBy("is_weekend")


def top_pickup_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup zones with their mean fare.

    Ordered by trip_count descending, then zone ascending, which also decides
    ties at the cut.  Spark plans the ordered limit as a top-k
    (TakeOrderedAndProject) over the aggregated zones, never a full sort.
    """
    stats = grouped_exact_means(trips, ["PULocationID"], [AVG_FARE])
    return stats.orderBy(F.desc("trip_count"), F.asc("PULocationID")).limit(k)


def raw_top_pickup_zones(raw: DataFrame, k: int = 10) -> DataFrame:
    """As :func:`top_pickup_zones`, on raw trips: negative fares and other years count."""
    return top_pickup_zones(raw, k)


def raw_hourly_stats(raw: DataFrame) -> DataFrame:
    """Dashboard view of raw trips: hour of the wall-clock pickup -> trip_count, avg_fare."""
    return grouped_exact_means(
        raw.withColumn("pickup_hour", F.hour(PICKUP)), ["pickup_hour"], [AVG_FARE]
    ).orderBy("pickup_hour")


def raw_monthly_stats(raw: DataFrame) -> DataFrame:
    """Raw trips by calendar month of pickup (any year) -> trip_count, avg_fare, avg_distance."""
    return grouped_exact_means(
        raw.withColumn("pickup_month", F.month(PICKUP)), ["pickup_month"], [AVG_FARE, AVG_DISTANCE]
    ).orderBy("pickup_month")


def payment_breakdown(raw: DataFrame) -> DataFrame:
    """payment_label -> trip_count, avg_fare on raw trips, busiest label first."""
    return grouped_exact_means(
        raw.withColumn("payment_label", payment_label()), ["payment_label"], [AVG_FARE]
    ).orderBy(F.desc("trip_count"), F.asc("payment_label"))


def day_type_stats(raw: DataFrame) -> DataFrame:
    """Weekend / Weekday raw trips -> trip_count, avg_fare, avg_distance."""
    return grouped_exact_means(
        raw.withColumn("day_type", day_type()), ["day_type"], [AVG_FARE, AVG_DISTANCE]
    ).orderBy("day_type")


def borough_demand(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Cleaned trips by pickup borough: trip_count, avg_fare and trip_share.

    Trips are first reduced to one row per pickup zone (exact cent sums), so
    only that per-zone summary, never the trip table, meets the zone lookup.
    A zone missing from the lookup, or with a null borough, forms the null
    borough group.  Borough names are trimmed.
    """
    fare = exact_mean("fare_amount", "fare", 100)
    per_zone = clean.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"), *fare.aggs)
    lookup = zones.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        F.trim(F.col("Borough")).alias("pickup_borough"),
    )
    joined = per_zone.join(
        lookup, per_zone["PULocationID"].cast("bigint") == lookup["LocationID"], "left"
    )
    per_borough = joined.groupBy("pickup_borough").agg(
        F.sum("n").alias("trip_count"),
        F.sum(fare.sum_name).alias(fare.sum_name),
        F.sum(fare.n_name).alias(fare.n_name),
        F.max(fare.nan_name).alias(fare.nan_name),
    )
    # The per-borough result holds one row per borough, so a global window
    # over it is a tiny single-partition step.
    everything = Window.partitionBy()
    return (
        per_borough.withColumn("avg_fare", fare.rounded())
        .withColumn(
            "trip_share",
            F.col("trip_count").cast("double") / F.sum("trip_count").over(everything).cast("double"),
        )
        .select("pickup_borough", "trip_count", "avg_fare", "trip_share")
        .orderBy(F.desc("trip_count"), F.asc_nulls_last("pickup_borough"))
    )



def zone_pair_demand(clean: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest (pickup zone, drop-off zone) pairs of each pickup borough.

    Trips are reduced to one row per zone pair (partial aggregation absorbs
    hot zones) before the pair summary meets the zone lookup; the window that
    ranks pairs runs over that summary (at most zones x zones rows), not
    over trips.  Ties are broken by pickup then drop-off zone.
    """
    fare = exact_mean("fare_amount", "fare", 100)
    pairs = (
        clean.groupBy("PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).alias("trip_count"), *fare.aggs)
        .withColumn("avg_fare", fare.rounded())
        .drop(*fare.helper_columns)
    )
    lookup = zones.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        F.trim(F.col("Borough")).alias("pickup_borough"),
    )
    named = pairs.join(lookup, pairs["PULocationID"].cast("bigint") == lookup["LocationID"], "left")
    order = Window.partitionBy("pickup_borough").orderBy(
        F.desc("trip_count"), F.asc("PULocationID"), F.asc("DOLocationID")
    )
    return (
        named.withColumn("pair_rank", F.row_number().over(order).cast("int"))
        .where(F.col("pair_rank") <= k)
        .select("pickup_borough", "pair_rank", "PULocationID", "DOLocationID", "trip_count", "avg_fare")
        .orderBy(F.asc_nulls_last("pickup_borough"), "pair_rank")
    )


def airport_trip_stats(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips to and from airport zones against the rest: count, mean fare, mean duration.

    A zone is an airport zone when its service zone, trimmed and compared
    without case, is 'airport'.  Trips are first reduced to one row per
    (pickup zone, drop-off zone) pair with exact sums, and only that summary
    meets the zone lookup, once for each end.  Groups: airport_pickup x
    airport_dropoff (a zone missing from the lookup is not an airport).
    """
    fare = exact_mean("fare_amount", "fare", 100)
    minutes = exact_mean("trip_duration_minutes", "minutes", 60)
    pairs = clean.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n"), *fare.aggs, *minutes.aggs
    )
    # Distinct ids, so a zone listed twice cannot count its trips twice.
    airports = (
        zones.where(F.lower(F.trim(F.col("service_zone"))) == "airport")
        .select(F.col("LocationID").cast("bigint").alias("LocationID"))
        .distinct()
    )
    pu = airports.select(F.col("LocationID").alias("pu_id"), F.lit(True).alias("airport_pickup"))
    do = airports.select(F.col("LocationID").alias("do_id"), F.lit(True).alias("airport_dropoff"))
    flagged = (
        pairs.join(pu, pairs["PULocationID"].cast("bigint") == pu["pu_id"], "left")
        .join(do, pairs["DOLocationID"].cast("bigint") == do["do_id"], "left")
        .withColumn("airport_pickup", F.coalesce("airport_pickup", F.lit(False)))
        .withColumn("airport_dropoff", F.coalesce("airport_dropoff", F.lit(False)))
    )
    helpers = fare.helper_columns + minutes.helper_columns
    grouped = flagged.groupBy("airport_pickup", "airport_dropoff").agg(
        F.sum("n").alias("trip_count"),
        *[F.sum(c).alias(c) for c in helpers if not c.endswith("_nan")],
        *[F.max(c).alias(c) for c in helpers if c.endswith("_nan")],
    )
    return (
        grouped.withColumn("avg_fare", fare.rounded())
        .withColumn("avg_duration_min", minutes.rounded())
        .select("airport_pickup", "airport_dropoff", "trip_count", "avg_fare", "avg_duration_min")
        .orderBy("airport_pickup", "airport_dropoff")
    )


# Keys of the combined dashboard summary and the groupings it holds.
SUMMARY_KEYS = ("pickup_month", "pickup_hour", "PULocationID", "payment_type")
SUMMARY_SETS = {
    "month_hour": ("pickup_month", "pickup_hour"),
    "hourly": ("pickup_hour",),
    "monthly": ("pickup_month",),
    "zones": ("PULocationID",),
    "payments": ("payment_type",),
}


def _grouping_id(keys: tuple[str, ...]) -> int:
    """Spark's grouping_id of a grouping: bit set for each summary key left out."""
    n = len(SUMMARY_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(SUMMARY_KEYS) if k not in keys)


def trip_summaries(clean: DataFrame) -> DataFrame:
    """All dashboard summaries of cleaned trips in one aggregate (grouping sets).

    One scan and one shuffle produce the month x hour, hourly, monthly,
    per-zone and per-payment groups with exact sums; the result has at most a
    few hundred rows, tagged by ``grouping``.  Use :func:`summary` to read one
    report out of it.
    """
    fare = exact_mean("fare_amount", "fare", 100)
    dist = exact_mean("trip_distance", "dist", 100)
    dur = exact_mean("trip_duration_minutes", "dur", 60)
    return clean.groupingSets([list(v) for v in SUMMARY_SETS.values()], *SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("trip_count"),
        *fare.aggs,
        *dist.aggs,
        *dur.aggs,
        F.min("fare_amount").alias("__min_fare"),
        F.max("fare_amount").alias("__max_fare"),
        F.grouping_id().alias("grouping"),
    )


def summary(summaries: DataFrame, name: str) -> DataFrame:
    """One report out of :func:`trip_summaries`: month_hour, hourly, monthly, zones or payments."""
    keys = SUMMARY_SETS[name]
    fare = exact_mean("fare_amount", "fare", 100)
    dist = exact_mean("trip_distance", "dist", 100)
    dur = exact_mean("trip_duration_minutes", "dur", 60)
    part = summaries.where(F.col("grouping") == _grouping_id(keys))
    if name == "month_hour":
        return part.select(*keys, "trip_count", fare.unrounded().alias("avg_fare"))
    if name == "hourly":
        return part.select(*keys, "trip_count", fare.rounded().alias("avg_fare")).orderBy(*keys)
    if name == "monthly":
        return part.select(
            *keys,
            "trip_count",
            fare.rounded().alias("avg_fare"),
            dist.rounded().alias("avg_distance"),
            dur.rounded().alias("avg_duration_min"),
        ).orderBy(*keys)
    if name == "zones":
        return part.select(*keys, "trip_count", fare.rounded().alias("avg_fare"))
    return part.select(
        *keys,
        "trip_count",
        fare.rounded().alias("avg_fare"),
        F.round("__min_fare", 2).alias("min_fare"),
        F.round("__max_fare", 2).alias("max_fare"),
    ).orderBy(*keys)


def rate_code_stats(clean: DataFrame) -> DataFrame:
    """RatecodeID -> trip_count, avg_fare, min_fare, max_fare, avg_distance.

    Flat-rate codes should show a near-constant fare whatever the distance;
    one hash aggregate with map-side combine.
    """
    fare = exact_mean("fare_amount", "avg_fare", 100)
    dist = exact_mean("trip_distance", "avg_distance", 100)
    return (
        clean.groupBy("RatecodeID")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            *fare.aggs,
            *dist.aggs,
            F.round(F.min("fare_amount"), 2).alias("min_fare"),
            F.round(F.max("fare_amount"), 2).alias("max_fare"),
        )
        .withColumn("avg_fare", fare.rounded())
        .withColumn("avg_distance", dist.rounded())
        .select("RatecodeID", "trip_count", "avg_fare", "min_fare", "max_fare", "avg_distance")
        .orderBy("RatecodeID")
    )

# SQL statements of the same results, over the plain tables (DuckDB dialect).

_FARE = exact_mean_sql("fare_amount")
_FARE_RAW = exact_mean_sql("fare_amount", rounded=False)
_DIST = exact_mean_sql("trip_distance")
_DUR = exact_mean_sql("trip_duration_minutes", scale=60)

TRIPS_BY_HOUR_SQL = WITH_CLEANED + (
    "SELECT pickup_hour, CAST(count(*) AS BIGINT) AS count FROM cleaned_trips "
    "GROUP BY pickup_hour ORDER BY pickup_hour"
)
AVG_FARE_BY_HOUR_SQL = WITH_CLEANED + (
    f"SELECT pickup_hour, {_FARE_RAW} AS average_fare FROM cleaned_trips "
    "GROUP BY pickup_hour ORDER BY pickup_hour"
)
AVG_FARE_BY_MONTH_SQL = WITH_CLEANED + (
    f"SELECT pickup_month, {_FARE_RAW} AS average_fare FROM cleaned_trips "
    "GROUP BY pickup_month ORDER BY pickup_month"
)
HOURLY_STATS_SQL = WITH_CLEANED + (
    f"SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare "
    "FROM cleaned_trips GROUP BY pickup_hour ORDER BY pickup_hour"
)
PAYMENT_STATS_SQL = WITH_CLEANED + (
    f"SELECT payment_type, CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare, "
    "round(min(fare_amount), 2) AS min_fare, round(max(fare_amount), 2) AS max_fare "
    "FROM cleaned_trips GROUP BY payment_type ORDER BY payment_type"
)
MONTHLY_STATS_SQL = WITH_CLEANED + (
    f"SELECT pickup_month, CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare, "
    f"{_DIST} AS avg_distance, {_DUR} AS avg_duration_min "
    "FROM cleaned_trips GROUP BY pickup_month ORDER BY pickup_month"
)
MONTH_HOUR_STATS_SQL = WITH_CLEANED + (
    f"SELECT pickup_month, pickup_hour, CAST(count(*) AS BIGINT) AS trip_count, {_FARE_RAW} AS avg_fare "
    "FROM cleaned_trips GROUP BY pickup_month, pickup_hour ORDER BY pickup_month, pickup_hour"
)
DAY_HOUR_STATS_SQL = WITH_CLEANED + (
    f"SELECT pickup_day, pickup_hour, CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare, "
    f"{_DIST} AS avg_distance FROM cleaned_trips GROUP BY pickup_day, pickup_hour "
    "ORDER BY pickup_day, pickup_hour"
)
WEEKEND_STATS_SQL = WITH_CLEANED + (
    f"SELECT is_weekend, CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare, "
    f"{_DIST} AS avg_distance, {_DUR} AS avg_duration_min FROM cleaned_trips "
    "GROUP BY is_weekend ORDER BY is_weekend"
)
TOP_PICKUP_ZONES_SQL = WITH_CLEANED + (
    f"SELECT PULocationID, CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare "
    "FROM cleaned_trips GROUP BY PULocationID ORDER BY trip_count DESC, PULocationID LIMIT 10"
)
RAW_TOP_PICKUP_ZONES_SQL = WITH_RAW + (
    f"SELECT PULocationID, CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare "
    "FROM raw_trips GROUP BY PULocationID ORDER BY trip_count DESC, PULocationID LIMIT 10"
)
RAW_HOURLY_STATS_SQL = WITH_RAW + (
    f"SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, "
    f"CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare FROM raw_trips "
    "GROUP BY 1 ORDER BY 1"
)
RAW_MONTHLY_STATS_SQL = WITH_RAW + (
    f"SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, "
    f"CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare, {_DIST} AS avg_distance "
    "FROM raw_trips GROUP BY 1 ORDER BY 1"
)
PAYMENT_BREAKDOWN_SQL = WITH_RAW + (
    "SELECT CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' "
    "WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' ELSE 'Other' END AS payment_label, "
    f"CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare FROM raw_trips "
    "GROUP BY 1 ORDER BY trip_count DESC, payment_label"
)
DAY_TYPE_STATS_SQL = WITH_RAW + (
    "SELECT CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END "
    f"AS day_type, CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare, "
    f"{_DIST} AS avg_distance FROM raw_trips GROUP BY 1 ORDER BY 1"
)
BOROUGH_DEMAND_SQL = WITH_CLEANED + (
    ", z AS (SELECT CAST(LocationID AS BIGINT) AS LocationID, trim(Borough) AS borough FROM taxi_zones), "
    "g AS (SELECT z.borough AS pickup_borough, CAST(count(*) AS BIGINT) AS trip_count, "
    f"{_FARE} AS avg_fare FROM cleaned_trips c LEFT JOIN z ON CAST(c.PULocationID AS BIGINT) = z.LocationID "
    "GROUP BY 1) "
    "SELECT pickup_borough, trip_count, avg_fare, "
    "CAST(trip_count AS DOUBLE) / sum(trip_count) OVER () AS trip_share FROM g "
    "ORDER BY trip_count DESC, pickup_borough NULLS LAST"
)
ZONE_PAIR_DEMAND_SQL = WITH_CLEANED + (
    ", z AS (SELECT CAST(LocationID AS BIGINT) AS LocationID, trim(Borough) AS borough FROM taxi_zones), "
    f"p AS (SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare "
    "FROM cleaned_trips GROUP BY 1, 2), "
    "r AS (SELECT z.borough AS pickup_borough, CAST(row_number() OVER (PARTITION BY z.borough "
    "ORDER BY trip_count DESC, PULocationID, DOLocationID) AS INTEGER) AS pair_rank, PULocationID, DOLocationID, "
    "trip_count, avg_fare FROM p LEFT JOIN z ON CAST(p.PULocationID AS BIGINT) = z.LocationID) "
    "SELECT * FROM r WHERE pair_rank <= 5 ORDER BY pickup_borough NULLS LAST, pair_rank"
)
AIRPORT_TRIP_STATS_SQL = WITH_CLEANED + (
    ", a AS (SELECT DISTINCT CAST(LocationID AS BIGINT) AS id FROM taxi_zones "
    "WHERE lower(trim(service_zone)) = 'airport') "
    "SELECT coalesce(p.id IS NOT NULL, false) AS airport_pickup, coalesce(d.id IS NOT NULL, false) AS airport_dropoff, "
    f"CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare, {_DUR} AS avg_duration_min "
    "FROM cleaned_trips c LEFT JOIN a p ON CAST(c.PULocationID AS BIGINT) = p.id "
    "LEFT JOIN a d ON CAST(c.DOLocationID AS BIGINT) = d.id GROUP BY 1, 2 ORDER BY 1, 2"
)
RATE_CODE_STATS_SQL = WITH_CLEANED + (
    f"SELECT RatecodeID, CAST(count(*) AS BIGINT) AS trip_count, {_FARE} AS avg_fare, "
    "round(min(fare_amount), 2) AS min_fare, round(max(fare_amount), 2) AS max_fare, "
    f"{_DIST} AS avg_distance FROM cleaned_trips GROUP BY RatecodeID ORDER BY RatecodeID"
)
