"""Named queries over a folder of trip tables.

Each function takes a Spark session and the folder holding the tables and
returns a DataFrame.  Queries on raw trips read both exports, converted to
the declared schema; queries on cleaned trips clean them on the fly in the
same plan (filters reach the Parquet scans), except the jobs that store and
reload the cleaned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators import (
    cleaning,
    demand,
    distributions,
    fare_fits,
    hourly,
    pricing,
    quality,
    quantiles,
    refunds,
    sharing,
    sketches,
    stats,
)
from cabmeter.plans import jobs
from cabmeter.plans.tables import cleaned_trips, raw_trips, taxi_zones, trip_listing
from cabmeter.plans.workspace import run_folder
from cabmeter.schema import CLEAN_COLUMNS, RAW_COLUMNS, RAW_DATA_COLUMNS
from cabmeter.sources.trips import read_month as _read_month


# Sources and jobs -----------------------------------------------------------


def ingest_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Both exports as one raw table in the declared schema, older rows converted."""
    return raw_trips(spark, folder)


def clean_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw trips, store them (with the stage funnel) and return the stored table."""
    out = run_folder(spark, "clean_trips")
    result = jobs.run_clean_trips(raw_trips(spark, folder), f"{out}/cleaned", f"{out}/funnel")
    return result.cleaned


def raw_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit raw trips and file sizes; store the 14-metric report as a table and as text."""
    out = run_folder(spark, "raw_quality_report")
    return jobs.run_raw_quality_report(
        raw_trips(spark, folder), trip_listing(spark, folder), f"{out}/table", f"{out}/text"
    ).orderBy("position")


def busiest_hour_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and store trips, then report each month's busiest hours from storage."""
    out = run_folder(spark, "busiest_hours")
    jobs.run_clean_trips(raw_trips(spark, folder), f"{out}/cleaned")
    return jobs.run_stored_trip_reports(spark, f"{out}/cleaned", f"{out}/reports").busiest_hours


def fare_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train the fare model on about 80 % of cleaned trips and evaluate it on the rest."""
    out = run_folder(spark, "fare_model")
    return jobs.run_fare_model(cleaned_trips(spark, folder), report_uri=out)


def stored_fare_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, store and reload the fare pipeline; score the held-out trips with it."""
    out = run_folder(spark, "stored_fare_model")
    result = jobs.run_stored_fare_model(
        cleaned_trips(spark, folder), f"{out}/model", f"{out}/split", metrics_uri=f"{out}/metrics"
    )
    return result.predictions


def read_month(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips of the January 2024 file, misdated rows included."""
    return _read_month(raw_trips(spark, folder), 2024, 1)


def month_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column-by-column profile of the January 2024 file."""
    month = _read_month(raw_trips(spark, folder), 2024, 1)
    return quantiles.column_profile(month, RAW_DATA_COLUMNS)


def query_trips(spark: SparkSession, folder: str) -> DataFrame:
    """An ad hoc SQL query over cleaned trips registered as taxi_trips: when do card payers tip well?"""
    sql = (
        "SELECT pickup_hour, is_weekend, count_if(tip_amount >= 0.2 * fare_amount) AS good_tips, count(*) AS card_trips "
        "FROM taxi_trips WHERE payment_type = 1 GROUP BY ALL"
    )
    return jobs.query_trips(cleaned_trips(spark, folder), sql)


# Profiling and quality ------------------------------------------------------


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and data-column counts of raw trips."""
    return quality.table_shape(raw_trips(spark, folder))


def column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Position, type and non-null count of each raw column."""
    return quality.column_catalog(raw_trips(spark, folder), RAW_COLUMNS)


def cleaned_column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Position, type and non-null count of each cleaned column."""
    return quality.column_catalog(cleaned_trips(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per raw column and their share of rows."""
    return quality.null_counts(raw_trips(spark, folder), RAW_COLUMNS)


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (null, or NaN in doubles) per raw column."""
    return quality.missing_counts(raw_trips(spark, folder), RAW_COLUMNS)


def residual_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column left after the time and positivity rules."""
    return quality.residual_nulls(raw_trips(spark, folder))


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation and extremes of each numeric raw column."""
    return quality.describe_columns(raw_trips(spark, folder))


def quartile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric and time columns with exact interpolated quartiles."""
    return quantiles.quartile_summary(raw_trips(spark, folder))


def approx_quartile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of numeric and time columns within 1 % rank error."""
    return quantiles.approx_quartile_summary(raw_trips(spark, folder))


def time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest pickup and drop-off times."""
    return quality.time_range(raw_trips(spark, folder))


def abnormal_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with pickup or drop-off outside the study period."""
    return quality.abnormal_time_counts(raw_trips(spark, folder))


def abnormal_time_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Up to twenty such trips, for inspection."""
    return quality.abnormal_time_rows(raw_trips(spark, folder), n=20)


def invalid_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Seven overlapping counts of suspicious passenger, distance and money values."""
    return quality.invalid_value_counts(raw_trips(spark, folder))


def duration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the unfiltered trip duration in minutes."""
    return quality.duration_summary(raw_trips(spark, folder))


def invalid_duration_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-positive durations and durations above three and six hours."""
    return quality.invalid_duration_counts(raw_trips(spark, folder))


def quantile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate tail quantiles of valid trips, for choosing outlier caps."""
    return quantiles.quantile_profile(cleaning.valid_trips(raw_trips(spark, folder)))


def exact_quantile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact tail quantiles of valid trips."""
    return quantiles.exact_quantile_profile(cleaning.valid_trips(raw_trips(spark, folder)))


def stored_trip_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of valid trips for each file and for all, from sketches stored file by file."""
    out = run_folder(spark, "trip_sketches")
    sketches.store_sketches(cleaning.valid_trips(raw_trips(spark, folder)), out)
    return sketches.sketched_quantiles(sketches.read_sketches(spark, out))


def threshold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips above each candidate cap."""
    return quality.threshold_counts(cleaning.valid_trips(raw_trips(spark, folder)))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, out and removed per cleaning stage."""
    return cleaning.cleaning_funnel(raw_trips(spark, folder))


# Dashboard statistics on raw trips -------------------------------------------


def raw_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view: raw trips and mean fare by pickup hour."""
    return stats.raw_hourly_stats(raw_trips(spark, folder))


def raw_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view: raw trips, mean fare and distance by pickup month."""
    return stats.raw_monthly_stats(raw_trips(spark, folder))


def payment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view: raw trips and mean fare per payment method."""
    return stats.payment_breakdown(raw_trips(spark, folder))


def raw_top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view: the ten busiest pickup zones of raw trips."""
    return stats.raw_top_pickup_zones(raw_trips(spark, folder), k=10)


def day_type_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard view: weekend against weekday raw trips."""
    return stats.day_type_stats(raw_trips(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw trips."""
    return distributions.preview(raw_trips(spark, folder), n=5)


# Statistics on cleaned trips --------------------------------------------------


def hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips and mean fare by pickup hour."""
    return stats.hourly_stats(cleaned_trips(spark, folder))


def payment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips and fare statistics per payment code."""
    return stats.payment_stats(cleaned_trips(spark, folder))


def monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips, mean fare, distance and duration by pickup month."""
    return stats.monthly_stats(cleaned_trips(spark, folder))


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest pickup zones of cleaned trips."""
    return stats.top_pickup_zones(cleaned_trips(spark, folder), k=10)


def month_hour_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips and unrounded mean fare per month and hour."""
    return stats.month_hour_stats(cleaned_trips(spark, folder)).orderBy("pickup_month", "pickup_hour")


def trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips per pickup hour."""
    return stats.trips_by_hour(cleaned_trips(spark, folder))


def avg_fare_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean fare per pickup hour."""
    return stats.avg_fare_by_hour(cleaned_trips(spark, folder))


def avg_fare_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean fare per pickup month."""
    return stats.avg_fare_by_month(cleaned_trips(spark, folder))


def borough_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips, mean fare and share per pickup borough."""
    return stats.borough_demand(cleaned_trips(spark, folder), taxi_zones(spark, folder))


def zone_pair_demand(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest pickup/drop-off zone pairs of each pickup borough."""
    return stats.zone_pair_demand(cleaned_trips(spark, folder), taxi_zones(spark, folder), k=5)


def airport_trip_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Airport pickups and drop-offs against other trips."""
    return stats.airport_trip_stats(cleaned_trips(spark, folder), taxi_zones(spark, folder))


def rate_code_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips and fare statistics per rate code."""
    return stats.rate_code_stats(cleaned_trips(spark, folder))


def day_hour_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips, mean fare and distance per day of week and hour."""
    return stats.day_hour_stats(cleaned_trips(spark, folder))


def weekend_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend against weekday cleaned trips."""
    return stats.weekend_stats(cleaned_trips(spark, folder))


# Reviews ---------------------------------------------------------------------


def upfront_fare_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Typical fare and its usual range for every pair of zones, to quote before boarding."""
    return pricing.upfront_fare_quotes(cleaned_trips(spark, folder), taxi_zones(spark, folder))


def metering_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips whose fare is far from what the fare model expects."""
    return pricing.metering_anomalies(cleaned_trips(spark, folder))


def rejected_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw trips that cleaning removes, with the rules they break."""
    out = f"{run_folder(spark, 'rejected_trips')}/rejected"
    return jobs.run_rejected_trips(raw_trips(spark, folder), out)


# Month-by-hour windows -----------------------------------------------------


def _month_hours(spark: SparkSession, folder: str) -> DataFrame:
    return stats.month_hour_stats(cleaned_trips(spark, folder))


def rank_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Month-by-hour statistics with each hour's rank by volume."""
    return hourly.rank_hours(_month_hours(spark, folder)).orderBy("pickup_month", "pickup_hour")


def previous_hour_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Month-by-hour statistics with the previous present hour's mean fare."""
    return hourly.previous_hour_fare(_month_hours(spark, folder))


def next_hour_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Month-by-hour statistics with the next present hour's mean fare."""
    return hourly.next_hour_fare(_month_hours(spark, folder))


def fare_change(spark: SparkSession, folder: str) -> DataFrame:
    """Month-by-hour statistics with the change from the previous present hour."""
    return hourly.fare_change(_month_hours(spark, folder))


def month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """January's hours with rank, neighbouring fares and fare change."""
    return hourly.month_profile(_month_hours(spark, folder), month=1)


def busiest_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's busiest hours (ties kept), computed without storing trips."""
    return hourly.busiest_hours(_month_hours(spark, folder))


# Distributions ------------------------------------------------------------------


def fare_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty equal-width bins of cleaned fares, empty bins kept."""
    return distributions.fare_histogram(cleaned_trips(spark, folder), bins=50)


def distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty equal-width bins of cleaned distances, empty bins kept."""
    return distributions.distance_histogram(cleaned_trips(spark, folder), bins=50)


def sample_columns(spark: SparkSession, folder: str) -> DataFrame:
    """A one per cent sample of cleaned fares and distances."""
    return distributions.sample_columns(cleaned_trips(spark, folder), fraction=0.01, seed=42)


def distance_fare_points(spark: SparkSession, folder: str) -> DataFrame:
    """A half per cent sample of cleaned (distance, fare) pairs."""
    return distributions.distance_fare_points(cleaned_trips(spark, folder), fraction=0.005, seed=42)


# Fare model ---------------------------------------------------------------------


def ensemble_fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out trips with the fares that the linear model and boosted trees predict."""
    return jobs.run_fare_model_comparison(cleaned_trips(spark, folder), run_folder(spark, "fare_model_comparison"))


def fare_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of each month's fares under a model fitted on the months before."""
    return fare_fits.fare_model_backtest(cleaned_trips(spark, folder))


def robust_fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """The fare model that a few odd meters cannot pull away, beside the least-squares one."""
    return fare_fits.robust_fare_model(cleaned_trips(spark, folder))


# Refunds and demand over time -----------------------------------------------------


def refund_settlement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw trip with its settlement; the trips that remain are stored as a table."""
    out = run_folder(spark, "refund_settlement")
    settled = jobs.run_refund_settlement(raw_trips(spark, folder), f"{out}/working", f"{out}/trips")
    return settled.select(*refunds.TRIP_KEY, "fare_amount", "settlement")


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Taxis with passengers on board at every minute of the year."""
    return demand.trips_under_way(cleaned_trips(spark, folder))


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly trips of each zone in four held-out weeks, beside their forecast."""
    out = run_folder(spark, "demand_forecast")
    return jobs.run_demand_forecast(cleaned_trips(spark, folder), f"{out}/forecast", f"{out}/errors")


def demand_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of weeks in which each zone's demand kept one level."""
    return demand.demand_level_shifts(cleaned_trips(spark, folder))


def shared_ride_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of each pair of zones, and how many pairs of them could share a taxi."""
    return sharing.shared_ride_potential(cleaned_trips(spark, folder))


# Stored layouts ------------------------------------------------------------------


def cleaned_month_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Store cleaned trips partitioned by pickup month and read January back.

    The month filter prunes the stored partitions, so only January's files are
    listed and read.
    """
    out = run_folder(spark, "cleaned_by_month")
    jobs.run_clean_trips(raw_trips(spark, folder), f"{out}/cleaned", partition_by=("pickup_month",))
    stored = spark.read.parquet(f"{out}/cleaned")
    return stored.where(stored["pickup_month"] == 1).select(*CLEAN_COLUMNS)
