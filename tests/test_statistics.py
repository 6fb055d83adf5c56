"""Grouped statistics, windows, histograms and labels on hand-written trips."""

import datetime as dt
import math

from pyspark.sql import functions as F

from cabmeter.functions.labels import payment_label
from cabmeter.operators import distributions, hourly, stats
from cabmeter.operators.cleaning import clean_trips
from tests.trips import frame, trip

D = dt.datetime


def test_payment_labels(spark):
    codes = [1, 2, 3, 4, 0, 5, 6, None]
    df = spark.createDataFrame([(c,) for c in codes], "payment_type bigint")
    labels = [r[0] for r in df.select(payment_label()).collect()]
    assert labels == ["Credit Card", "Cash", "No Charge", "Dispute", "Other", "Other", "Other", "Other"]


def test_exact_means_round_half_away_from_zero(spark):
    # 1.005 as a double is below 1.005; the exact cent mean of 1.00 and 1.01 is 1.005.
    rows = [trip(fare_amount=1.00), trip(fare_amount=1.01)]
    out = stats.raw_hourly_stats(frame(spark, rows)).first()
    assert out["avg_fare"] == 1.01
    neg = stats.payment_breakdown(frame(spark, [trip(fare_amount=-1.00), trip(fare_amount=-1.01)])).first()
    assert neg["avg_fare"] == -1.01


def test_nan_makes_group_mean_nan(spark):
    rows = [trip(trip_distance=1.0), trip(trip_distance=float("nan"))]
    out = stats.raw_monthly_stats(frame(spark, rows)).first()
    assert math.isnan(out["avg_distance"]) and out["avg_fare"] == 10.0


def _month_hours(spark):
    # One month: hours 0, 1, 5 with 3, 3, 1 trips and mean fares 10, 12, 9.
    rows = [trip(start=D(2024, 3, 4, 0, 5), fare_amount=f) for f in (9.0, 10.0, 11.0)]
    rows += [trip(start=D(2024, 3, 4, 1, 5), fare_amount=f) for f in (11.0, 12.0, 13.0)]
    rows += [trip(start=D(2024, 3, 4, 5, 5), fare_amount=9.0)]
    return stats.month_hour_stats(clean_trips(frame(spark, rows)))


def test_windows_on_one_month(spark):
    mh = _month_hours(spark)
    prof = hourly.month_profile(mh, month=3).collect()
    assert [r["rank_by_trips"] for r in prof] == [1, 1, 3]
    assert [r["prev_hour_avg_fare"] for r in prof] == [None, 10.0, 12.0]
    assert [r["next_hour_avg_fare"] for r in prof] == [12.0, 9.0, None]
    assert [r["fare_change_from_prev"] for r in prof] == [None, 2.0, -3.0]
    busiest = hourly.busiest_hours(mh).collect()
    assert [(r["pickup_month"], r["pickup_hour"]) for r in busiest] == [(3, 0), (3, 1)]
    assert hourly.month_profile(mh, month=1).count() == 0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "fare_amount double")
    h = distributions.equal_width_histogram(df, "fare_amount", bins=5).collect()
    assert [r["trip_count"] for r in h] == [2, 0, 0, 0, 1]
    assert h[0]["lower"] == 0.0 and h[-1]["upper"] == 10.0
    same = spark.createDataFrame([(3.0,), (3.0,)], "fare_amount double")
    h = distributions.equal_width_histogram(same, "fare_amount", bins=2).collect()
    assert [(r["lower"], r["upper"], r["trip_count"]) for r in h] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    empty = spark.createDataFrame([], "fare_amount double")
    assert distributions.equal_width_histogram(empty, "fare_amount").count() == 0


def test_histogram_counts_sum_to_rows(spark, sf01):
    from cabmeter.plans.tables import cleaned_trips

    clean = cleaned_trips(spark, sf01)
    h = distributions.distance_histogram(clean)
    assert h.count() == 50
    assert h.agg(F.sum("trip_count")).first()[0] == clean.count()


def test_top_zones_tie_break(spark):
    rows = [trip(PULocationID=z) for z in (5, 5, 3, 3, 9, 9, 1)]
    top = stats.top_pickup_zones(frame(spark, rows), k=2).collect()
    assert [r["PULocationID"] for r in top] == [3, 5]


def test_borough_demand_trims_and_keeps_unknown(spark):
    zones = spark.createDataFrame(
        [(1, " North "), (2, "North"), (3, None)], "LocationID bigint, Borough string"
    )
    rows = [trip(PULocationID=1), trip(PULocationID=2), trip(PULocationID=3), trip(PULocationID=77)]
    out = {r["pickup_borough"]: r for r in stats.borough_demand(frame(spark, rows), zones).collect()}
    assert out["North"]["trip_count"] == 2 and out[None]["trip_count"] == 2
    assert math.isclose(sum(r["trip_share"] for r in out.values()), 1.0)


def test_samples_are_sized_and_repeatable(spark, sf01):
    from cabmeter.plans.tables import cleaned_trips

    clean = cleaned_trips(spark, sf01)
    n = clean.count()
    a = distributions.sample_columns(clean, fraction=0.01, seed=42)
    b = distributions.sample_columns(clean, fraction=0.01, seed=42)
    assert abs(a.count() - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.exceptAll(clean.select("fare_amount", "trip_distance")).count() == 0


def test_keyed_sample_matches_bucket_rule(spark):
    import hashlib

    df = spark.range(3000).withColumnRenamed("id", "trip_id").withColumn("fare_amount", F.lit(1.0)).withColumn(
        "trip_distance", F.lit(2.0)
    )
    got = distributions.sample_columns(df, ("trip_id",), fraction=0.05, seed=42, key="trip_id")
    want = [
        i for i in range(3000) if int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 10000 < 500
    ]
    assert sorted(r[0] for r in got.collect()) == want


def test_combined_summaries_equal_single_reports(spark, sf01):
    from cabmeter.plans.tables import cleaned_trips

    clean = cleaned_trips(spark, sf01)
    combined = stats.trip_summaries(clean).cache()
    pairs = [
        ("hourly", stats.hourly_stats(clean)),
        ("monthly", stats.monthly_stats(clean)),
        ("payments", stats.payment_stats(clean)),
        ("month_hour", stats.month_hour_stats(clean)),
    ]
    for name, single in pairs:
        got = stats.summary(combined, name)
        assert got.columns == single.columns
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, single.collect())), name
    zones = stats.summary(combined, "zones").orderBy(F.desc("trip_count"), "PULocationID").limit(10)
    assert zones.collect() == stats.top_pickup_zones(clean).collect()
    combined.unpersist()
