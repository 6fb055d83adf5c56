"""End-to-end jobs: clean and store, audit raw data, report on stored trips,
train and evaluate the fare model, and store a fitted model.

Each job takes DataFrames and output locations; it writes what it produces
and returns the frames a caller inspects.  Scans are kept to what the output
needs: cleaning is one write plus one funnel aggregate, the audit one
aggregate, the model one fit plus one metrics aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators import demand, hourly, model, quality, refunds, stats
from cabmeter.operators.cleaning import clean_trips, cleaning_funnel
from cabmeter.operators.reviews import rejected_trips
from cabmeter.rules import DEFAULT_RULES, CleaningRules
from cabmeter.sources.reports import write_report_table, write_report_text
from cabmeter.sources.trips import read_clean, write_clean
from cabmeter.schema import FEATURE_COLUMNS, LABEL_COLUMN, RAW_COLUMNS

TRIPS_VIEW = "taxi_trips"


@dataclass
class CleaningResult:
    cleaned: DataFrame
    funnel: DataFrame


def run_clean_trips(
    raw: DataFrame,
    cleaned_uri: str,
    funnel_uri: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    partition_by: tuple[str, ...] = (),
) -> CleaningResult:
    """Clean raw trips, store them (replacing any earlier version) and report the funnel.

    The funnel is a separate aggregate so the write keeps its pushed-down
    filters; it is stored next to the cleaned table when ``funnel_uri`` is set.
    """
    spark = raw.sparkSession
    # No repartition by the partition columns: a month can hold a twelfth of
    # all trips, and one task per month would not scale.  Each write task
    # writes its own files into the months its rows belong to.
    write_clean(clean_trips(raw, rules), cleaned_uri, partition_by)
    funnel = cleaning_funnel(raw, rules)
    if funnel_uri:
        write_report_table(funnel, funnel_uri)
        funnel = spark.read.parquet(funnel_uri)
    return CleaningResult(read_clean(spark, cleaned_uri), funnel)


def run_rejected_trips(raw: DataFrame, uri: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Store the trips that cleaning removes, replacing any earlier version, and read them back."""
    rejected_trips(raw, rules).write.mode("overwrite").parquet(uri)
    return raw.sparkSession.read.parquet(uri)


def run_refund_settlement(raw: DataFrame, working_uri: str, trips_uri: str) -> DataFrame:
    """Match refunds to the trips they cancel; return all raw trips with their settlement.

    Trips that were neither cancelled nor refunded are stored at ``trips_uri``,
    replacing any earlier version, for figures that should count neither.
    """
    settled = refunds.settle_refunds(raw, working_uri)
    settled.where(~F.col("settlement").isin(*refunds.SETTLED)).select(*RAW_COLUMNS).write.mode("overwrite").parquet(trips_uri)
    return settled


def run_demand_forecast(clean: DataFrame, forecast_uri: str, errors_uri: str) -> DataFrame:
    """Store the hourly forecast of each zone and, week by week, its error beside that of the week before."""
    demand.zone_demand_forecast(clean).write.mode("overwrite").parquet(forecast_uri)
    forecast = clean.sparkSession.read.parquet(forecast_uri)
    write_report_table(demand.forecast_errors(forecast), errors_uri)
    return forecast


def run_raw_quality_report(
    raw: DataFrame,
    listing: DataFrame,
    table_uri: str,
    text_uri: str,
    title: str = quality.REPORT_TITLE,
) -> DataFrame:
    """Audit raw trips and file sizes; store the 14-line report as a table and as text."""
    spark = raw.sparkSession
    write_report_table(quality.quality_report(raw, listing), table_uri)
    report = spark.read.parquet(table_uri)
    write_report_text(quality.quality_report_lines(report), text_uri, title)
    return report


@dataclass
class StoredTripReports:
    busiest_hours: DataFrame
    hourly: DataFrame
    top_zones: DataFrame
    payments: DataFrame
    monthly: DataFrame


def run_stored_trip_reports(
    spark: SparkSession, cleaned_uri: str, reports_uri: str | None = None
) -> StoredTripReports:
    """From the stored cleaned table: busiest hours per month and the summaries.

    The table is registered as the SQL view ``taxi_trips`` for ad hoc queries.
    All summaries come from one grouping-sets aggregate (one scan of the
    trips).  When ``reports_uri`` is given that small summary table is stored
    there and every report, the busiest hours included, is read from it.
    Fails clearly when cleaning has not run.
    """
    trips = read_clean(spark, cleaned_uri)
    trips.createOrReplaceTempView(TRIPS_VIEW)
    summaries = stats.trip_summaries(trips)
    if reports_uri:
        write_report_table(summaries, f"{reports_uri}/trip_summaries")
        summaries = spark.read.parquet(f"{reports_uri}/trip_summaries")
    zones = stats.summary(summaries, "zones")
    return StoredTripReports(
        busiest_hours=hourly.busiest_hours(stats.summary(summaries, "month_hour")),
        hourly=stats.summary(summaries, "hourly"),
        top_zones=zones.orderBy(F.desc("trip_count"), F.asc("PULocationID")).limit(10),
        payments=stats.summary(summaries, "payments"),
        monthly=stats.summary(summaries, "monthly"),
    )


def query_trips(clean: DataFrame, sql: str, view: str = TRIPS_VIEW) -> DataFrame:
    """Run ad hoc SQL against trips registered as a temporary view."""
    clean.createOrReplaceTempView(view)
    return clean.sparkSession.sql(sql)


def _metric_lines(report: DataFrame) -> DataFrame:
    structs = [
        F.struct(
            F.lit(i).alias("line_number"),
            F.concat(
                F.lit(f"{label}: "),
                (F.col(col).cast("string") if col.endswith("_rows") else F.format_string("%.4f", F.col(col))),
            ).alias("line"),
        )
        for i, (label, col) in enumerate(model.REPORT_LINES, start=1)
    ]
    return report.select(F.inline(F.array(*structs)))


def run_fare_model(
    clean: DataFrame,
    report_uri: str | None = None,
    seed: int = 42,
    weights=(0.8, 0.2),
    title: str = "Fare model on held-out trips",
) -> DataFrame:
    """Split cleaned trips, fit on the training rows, evaluate on the test rows.

    Returns one row: training_rows, testing_rows, mae, rmse, r2 (4 places).
    The split is stored in the shared folder first when ``report_uri`` is
    given, so the fit, the counts and the metrics all read one fixed split.
    """
    spark = clean.sparkSession
    frame = model.split_trips(model.model_frame(clean), weights, seed)
    if report_uri:
        split_uri = f"{report_uri}/_split"
        frame.write.mode("overwrite").parquet(split_uri)
        frame = spark.read.parquet(split_uri)
    train = frame.where(F.col("is_train")).drop("is_train")
    test = frame.where(~F.col("is_train")).drop("is_train")
    fitted = model.fit_fare_model(train)
    scored = model.predict_fares(fitted, test)
    sizes = frame.agg(
        F.count_if(F.col("is_train")).alias("train"), F.count_if(~F.col("is_train")).alias("test")
    ).first()
    metrics = model.regression_metrics(scored).first()
    report = model.model_report(sizes["train"], sizes["test"], metrics, spark)
    if report_uri:
        write_report_text(_metric_lines(report), f"{report_uri}/metrics_text", title)
        write_report_table(report, f"{report_uri}/metrics")
    return report


def run_fare_model_comparison(clean: DataFrame, out_uri: str, seed: int = 42, weights=(0.8, 0.2)) -> DataFrame:
    """Fit the linear model and boosted trees on the same rows and score the same held-out rows.

    Returns the held-out rows with both predictions.  The split, the scored
    rows and each model's errors (``metrics``) are stored under ``out_uri``.
    """
    spark = clean.sparkSession
    model.split_trips(model.model_frame(clean), weights, seed).write.parquet(f"{out_uri}/split")
    frame = spark.read.parquet(f"{out_uri}/split")
    train = frame.where("is_train").drop("is_train")
    scored = model.assemble_features(frame.where("not is_train").drop("is_train"))
    fitted = {"linear": model.fit_fare_model(train), "ensemble": model.fit_fare_trees(train)}
    for name, fit in fitted.items():
        scored = fit.transform(scored).withColumnRenamed(model.PREDICTION, f"{name}_prediction")
    scored.drop(model.FEATURES_VECTOR).write.parquet(f"{out_uri}/predictions")
    predictions = spark.read.parquet(f"{out_uri}/predictions")
    errors = [
        model.regression_metrics(predictions.withColumnRenamed(f"{name}_prediction", model.PREDICTION)).select(F.lit(name).alias("model"), "*")
        for name in fitted
    ]
    write_report_table(errors[0].unionByName(errors[1]), f"{out_uri}/metrics")
    return predictions


@dataclass
class StoredModelResult:
    predictions: DataFrame
    metrics: DataFrame
    model_uri: str


class ReloadMismatch(RuntimeError):
    """Raised when a reloaded model does not reproduce the fitted model's predictions."""


def run_stored_fare_model(
    clean: DataFrame,
    model_uri: str,
    split_uri: str,
    seed: int = 42,
    weights=(0.8, 0.2),
    metrics_uri: str | None = None,
    tolerance: float = 1e-9,
) -> StoredModelResult:
    """Fit assembly plus regression as one pipeline, save it, reload it, score test rows.

    The split is written once so that training and scoring read the same
    rows whatever happens to executors in between.  The reloaded model's
    predictions are compared with the fitted model's in one aggregate, and
    the test metrics are stored when ``metrics_uri`` is given.
    """
    spark = clean.sparkSession
    model.split_trips(model.model_frame(clean), weights, seed).write.mode("overwrite").parquet(split_uri)
    frame = spark.read.parquet(split_uri)
    train = frame.where(F.col("is_train")).drop("is_train")
    test = frame.where(~F.col("is_train")).drop("is_train")
    fitted = model.fit_fare_pipeline(train)
    model.save_model(fitted, model_uri)
    loaded = model.load_model(model_uri)
    predictions = model.predict_fares(loaded, test)
    both = fitted.transform(test).select(
        *[F.col(c) for c in FEATURE_COLUMNS], F.col(LABEL_COLUMN), F.col(model.PREDICTION).alias("fitted")
    )
    reloaded = loaded.transform(both).select(
        F.count_if(F.abs(F.col(model.PREDICTION) - F.col("fitted")) > tolerance).alias("differ")
    )
    if reloaded.first()["differ"]:
        raise ReloadMismatch(f"model reloaded from {model_uri} predicts differently")
    metrics = model.regression_metrics(predictions)
    if metrics_uri:
        write_report_table(metrics, metrics_uri)
        metrics = spark.read.parquet(metrics_uri)
    return StoredModelResult(predictions, metrics, model_uri)


__all__ = [
    "FEATURE_COLUMNS",
    "LABEL_COLUMN",
    "run_clean_trips",
    "run_raw_quality_report",
    "run_stored_trip_reports",
    "run_fare_model",
    "run_stored_fare_model",
    "query_trips",
]
