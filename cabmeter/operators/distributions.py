"""Distributions: equal-width histograms, previews and random samples.

A histogram needs the column's range first; that is one small aggregate whose
two numbers become literals of the binning expression, so the binning pass is
a plain projection inside whole-stage codegen followed by a partial/final
count over at most ``bins`` groups.  Empty bins come from a tiny ``range``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.sampling import in_sample
from cabmeter.operators.trip_sql import WITH_CLEANED

HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("bin", T.IntegerType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("trip_count", T.LongType()),
    ]
)


def equal_width_histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram over [min, max] with empty bins kept.

    Edges are e_i = lo + i * (hi - lo) / bins in double arithmetic; bin i
    holds e_i <= x < e_(i+1) and the last bin also holds the maximum.  When
    min equals max the range is widened by 0.5 on each side.  Nulls and NaN
    are not binned.  No values gives no bins.
    """
    spark = df.sparkSession
    x = F.col(column).cast("double")
    values = df.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = bounds["lo"], bounds["hi"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    span = hi - lo

    def edge(i):
        return F.lit(lo) + (i.cast("double") * F.lit(span)) / F.lit(float(bins))

    last = F.lit(bins - 1)
    guess = F.least(F.greatest(F.floor((F.col("x") - F.lit(lo)) / F.lit(span) * F.lit(bins)), F.lit(0)), last)
    guess = guess.cast("int")
    # Correct the guess against the exact edges so bin membership matches
    # e_i <= x < e_(i+1) even where floating-point division rounds across an edge.
    fixed = (
        F.when(F.col("x") < edge(F.col("g")), F.col("g") - 1)
        .when((F.col("g") < last) & (F.col("x") >= edge(F.col("g") + 1)), F.col("g") + 1)
        .otherwise(F.col("g"))
    )
    counted = (
        values.withColumn("g", guess)
        .withColumn("bin", F.least(F.greatest(fixed, F.lit(0)), last).cast("int"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counted, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("lower"),
            edge(F.col("bin") + 1).alias("upper"),
            F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count"),
        )
        .orderBy("bin")
    )


def fare_histogram(clean: DataFrame, bins: int = 50) -> DataFrame:
    return equal_width_histogram(clean, "fare_amount", bins)


def distance_histogram(clean: DataFrame, bins: int = 50) -> DataFrame:
    return equal_width_histogram(clean, "trip_distance", bins)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows; arbitrary rows unless ``order_by`` is given (then a top-k)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def sample_columns(
    clean: DataFrame,
    columns: tuple[str, ...] = ("fare_amount", "trip_distance"),
    fraction: float = 0.01,
    seed: int = 42,
    key=None,
) -> DataFrame:
    """Bernoulli sample without replacement, projected to ``columns``.

    Each row is kept independently with probability ``fraction``; the same
    seed and input partitioning give the same rows.  With ``key`` (a column
    or list of columns) rows are chosen by a hash bucket of the key instead,
    which gives the same rows under any partitioning.  Sampling is per
    partition either way, so no shuffle is involved.
    """
    if key is not None:
        return clean.where(in_sample(key, seed, fraction)).select(*columns)
    return clean.select(*columns).sample(withReplacement=False, fraction=fraction, seed=seed)


def distance_fare_points(clean: DataFrame, fraction: float = 0.005, seed: int = 42, key=None) -> DataFrame:
    """Sampled (trip_distance, fare_amount) pairs, the data behind a scatter plot."""
    return sample_columns(clean, ("trip_distance", "fare_amount"), fraction, seed, key)


def _histogram_sql(column: str, bins: int = 50) -> str:
    return WITH_CLEANED + (
        f", b AS (SELECT CASE WHEN min({column}) = max({column}) THEN min({column}) - 0.5 ELSE min({column}) END AS lo, "
        f"CASE WHEN min({column}) = max({column}) THEN max({column}) + 0.5 ELSE max({column}) END AS hi FROM cleaned_trips), "
        f"e AS (SELECT CAST(i AS INTEGER) AS bin, lo + (CAST(i AS DOUBLE) * (hi - lo)) / {bins}.0 AS lower, "
        f"lo + (CAST(i + 1 AS DOUBLE) * (hi - lo)) / {bins}.0 AS upper, hi FROM b, range({bins}) t(i) WHERE lo IS NOT NULL) "
        f"SELECT e.bin, e.lower, e.upper, CAST(count(c.{column}) AS BIGINT) AS trip_count FROM e "
        f"LEFT JOIN cleaned_trips c ON c.{column} >= e.lower AND (c.{column} < e.upper OR (e.bin = {bins - 1} AND c.{column} <= e.hi)) "
        "GROUP BY e.bin, e.lower, e.upper ORDER BY e.bin"
    )


# SQL statements of the same results, over the plain tables (DuckDB dialect).
FARE_HISTOGRAM_SQL = _histogram_sql("fare_amount")
DISTANCE_HISTOGRAM_SQL = _histogram_sql("trip_distance")
