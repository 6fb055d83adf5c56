"""Plain-SQL statements of raw, valid and cleaned trips (DuckDB dialect).

They restate, in independent SQL over the tables ``trip_records``,
``older_trip_records``, ``trip_files`` and ``taxi_zones``, what the Spark
operators compute, so tests can compare the two.  Each operator module keeps
the SQL of its own results next to its code and builds on these CTEs.
"""

from __future__ import annotations

RAW_COLUMN_LIST = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
    "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge, Airport_fee, source_file"
)

DOUBLE_COLUMNS = (
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
)


def _opaque(column: str) -> str:
    # Parquet footers leave NaN out of column statistics, and DuckDB folds NaN
    # tests over a column from those statistics; reading the value through a
    # one-element list keeps every value and hides the statistics.
    return f"[{column}][1]"


_CURRENT = ", ".join(
    f"{_opaque(c)} AS {c}" if c in DOUBLE_COLUMNS or c == "Airport_fee" else c
    for c in [c.strip() for c in RAW_COLUMN_LIST.split(",")]
)
_OLDER = ", ".join(
    [
        "CAST(VendorID AS INTEGER) AS VendorID",
        "timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime",
        "timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime",
        f"CAST(CASE WHEN isnan({_opaque('passenger_count')}) THEN NULL ELSE passenger_count END AS BIGINT) AS passenger_count",
        f"{_opaque('trip_distance')} AS trip_distance",
        f"CAST(CASE WHEN isnan({_opaque('RatecodeID')}) THEN NULL ELSE RatecodeID END AS BIGINT) AS RatecodeID",
        "store_and_fwd_flag",
        "CAST(PULocationID AS INTEGER) AS PULocationID",
        "CAST(DOLocationID AS INTEGER) AS DOLocationID",
        "payment_type",
    ]
    + [f"{_opaque(c)} AS {c}" for c in DOUBLE_COLUMNS[1:]]
    + [f"{_opaque('airport_fee')} AS Airport_fee", "source_file"]
)

# Raw trips: the current export as is, older rows converted to the declared types.
RAW_TRIPS_CTE = f"""raw_trips AS (
  SELECT {_CURRENT} FROM trip_records
  UNION ALL
  SELECT {_OLDER} FROM older_trip_records
)"""

DURATION_SQL = (
    "(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0"
)

TIME_RULE_SQL = (
    "tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' "
    "AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00' "
    "AND tpep_dropoff_datetime >= TIMESTAMP '2024-01-01 00:00:00' "
    "AND tpep_dropoff_datetime < TIMESTAMP '2025-01-02 00:00:00' "
    "AND trip_duration_minutes > 0 AND trip_duration_minutes <= 180"
)
POSITIVE_RULE_SQL = (
    "passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0"
)
OUTLIER_RULE_SQL = (
    "trip_distance <= 100 AND fare_amount <= 500 AND total_amount <= 600 "
    "AND trip_duration_minutes <= 180"
)

TIMED_TRIPS_CTE = f"""timed_trips AS (
  SELECT *, {DURATION_SQL} AS trip_duration_minutes FROM raw_trips
)"""

# Valid trips: time and positivity rules, caps not applied.
VALID_TRIPS_CTE = f"""valid_trips AS (
  SELECT * FROM timed_trips WHERE {TIME_RULE_SQL} AND {POSITIVE_RULE_SQL}
)"""

# Cleaned trips: all three rules, then the derived columns.
CLEANED_TRIPS_CTE = f"""cleaned_trips AS (
  SELECT *,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
    CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
    fare_amount / trip_distance AS fare_per_mile
  FROM timed_trips
  WHERE {TIME_RULE_SQL} AND {POSITIVE_RULE_SQL} AND {OUTLIER_RULE_SQL}
)"""

WITH_RAW = f"WITH {RAW_TRIPS_CTE}\n"
WITH_VALID = f"WITH {RAW_TRIPS_CTE},\n{TIMED_TRIPS_CTE},\n{VALID_TRIPS_CTE}\n"
WITH_CLEANED = f"WITH {RAW_TRIPS_CTE},\n{TIMED_TRIPS_CTE},\n{CLEANED_TRIPS_CTE}\n"


def exact_mean_sql(column: str, scale: int = 100, rounded: bool = True) -> str:
    """SQL aggregate of the exact mean of a column holding multiples of 1/scale.

    Rounded means round half away from zero to 2 places with integer
    arithmetic; a NaN in the group makes the mean NaN.
    """
    s = f"sum(TRY_CAST(round(CASE WHEN isnan({column}) THEN NULL ELSE {column} END * {scale}) AS HUGEINT))"
    n = f"count(CASE WHEN isnan({column}) THEN NULL ELSE {column} END)"
    if rounded:
        value = f"sign({s}) * ((2 * 100 * abs({s}) + {scale} * {n}) // (2 * {scale} * {n})) / 100.0"
    else:
        value = f"CAST({s} AS DOUBLE) / ({scale} * {n})"
    return (
        f"CASE WHEN isnan(max({column})) THEN CAST('NaN' AS DOUBLE) "
        f"WHEN {n} = 0 THEN NULL ELSE CAST({value} AS DOUBLE) END"
    )
