"""Cleaning rules, derived columns and the audits on hand-written boundary trips."""

import datetime as dt
import math

import pytest

from cabmeter.operators import quality
from cabmeter.operators.cleaning import clean_trips, cleaning_funnel
from cabmeter.schema import CLEAN_COLUMNS
from tests.trips import frame, trip

D = dt.datetime


def kept(spark, row) -> bool:
    return clean_trips(frame(spark, [row])).count() == 1


def test_base_trip_derives_features(spark):
    out = clean_trips(frame(spark, [trip()])).collect()
    assert len(out) == 1
    r = out[0]
    assert r["trip_duration_minutes"] == 15.0
    assert (r["pickup_hour"], r["pickup_day"], r["pickup_month"], r["is_weekend"]) == (10, 4, 1, 0)
    assert r["fare_per_mile"] == 5.0
    assert clean_trips(frame(spark, [trip()])).columns == CLEAN_COLUMNS


@pytest.mark.parametrize(
    "row,expected",
    [
        (trip(start=D(2024, 1, 1, 0, 0, 0)), True),
        (trip(start=D(2023, 12, 31, 23, 59, 59)), False),
        (trip(start=D(2024, 12, 31, 23, 50), minutes=20), True),
        (trip(start=D(2025, 1, 1, 0, 0)), False),
        (trip(tpep_pickup_datetime=None), False),
        (trip(minutes=-1), False),
        (trip(minutes=0), False),
        (trip(minutes=180), True),
        (trip(tpep_dropoff_datetime=D(2024, 1, 3, 13, 0, 1)), False),
        (trip(passenger_count=0), False),
        (trip(passenger_count=None), False),
        (trip(trip_distance=0.0), False),
        (trip(fare_amount=-1.0), False),
        (trip(total_amount=0.0), False),
        (trip(trip_distance=100.0, fare_amount=500.0, total_amount=600.0), True),
        (trip(trip_distance=100.01), False),
        (trip(fare_amount=500.01), False),
        (trip(total_amount=600.01), False),
        (trip(trip_distance=float("nan")), False),
        (trip(tip_amount=-1.0), True),
    ],
)
def test_cleaning_bounds(spark, row, expected):
    assert kept(spark, row) is expected


def test_weekend_days_and_duplicates(spark):
    rows = [trip(start=D(2024, 1, 6, 9)), trip(start=D(2024, 1, 7, 9)), trip(), trip()]
    out = clean_trips(frame(spark, rows)).orderBy("tpep_pickup_datetime").collect()
    assert len(out) == 4
    days = [(r["pickup_day"], r["is_weekend"]) for r in out]
    assert days == [(4, 0), (4, 0), (7, 1), (1, 1)]


def test_cleaning_is_idempotent_and_funnel_adds_up(spark, sf01):
    from cabmeter.plans.tables import raw_trips

    raw = raw_trips(spark, sf01)
    once = clean_trips(raw)
    twice = clean_trips(once)
    assert once.count() == twice.count()
    f = {r["stage"]: r for r in cleaning_funnel(raw).collect()}
    assert f["time"]["rows_in"] == raw.count()
    assert f["positive"]["rows_in"] == f["time"]["rows_out"]
    assert f["outliers"]["rows_in"] == f["positive"]["rows_out"]
    assert f["overall"]["rows_out"] == once.count()
    assert f["overall"]["rows_removed"] == sum(f[s]["rows_removed"] for s in ("time", "positive", "outliers"))


def test_funnel_charges_first_failing_stage(spark):
    rows = [trip(minutes=0, fare_amount=-5.0), trip(passenger_count=0), trip(trip_distance=float("nan")), trip()]
    f = {r["stage"]: r["rows_removed"] for r in cleaning_funnel(frame(spark, rows)).collect()}
    assert f == {"time": 1, "positive": 1, "outliers": 1, "overall": 3}


def test_audits_count_only_offending_values(spark):
    rows = [
        trip(passenger_count=0),
        trip(passenger_count=None),
        trip(tip_amount=-1.0),
        trip(minutes=0, fare_amount=-5.0),
        trip(start=D(2025, 1, 1, 0, 0)),
        trip(tpep_pickup_datetime=None),
        trip(trip_distance=float("nan")),
        trip(minutes=400),
    ]
    df = frame(spark, rows)
    v = quality.invalid_value_counts(df).first().asDict()
    assert v["zero_or_negative_passenger_count"] == 1
    assert v["negative_tip_amount"] == 1
    assert v["negative_fare_amount"] == 1
    assert v["zero_or_negative_trip_distance"] == 0
    d = quality.invalid_duration_counts(df).first().asDict()
    assert d == {"zero_or_negative_duration": 1, "duration_over_3_hours": 1, "duration_over_6_hours": 1}
    a = quality.abnormal_time_counts(df).first().asDict()
    assert a["pickup_out_of_range"] == 1 and a["either_out_of_range"] == 1
    nulls = {r["column_name"]: r["null_count"] for r in quality.null_counts(df).collect()}
    missing = {r["column_name"]: r["missing_count"] for r in quality.missing_counts(df).collect()}
    assert nulls["trip_distance"] == 0 and missing["trip_distance"] == 1
    assert nulls["passenger_count"] == 1
    pct = {r["column_name"]: r["null_percent"] for r in quality.null_counts(df).collect()}
    assert pct["passenger_count"] == 12.5


def test_null_percent_of_empty_table_is_null(spark):
    df = frame(spark, [])
    rows = quality.null_counts(df).collect()
    assert all(r["null_count"] == 0 and r["null_percent"] is None for r in rows)
    assert quality.table_shape(df).first().asDict() == {"row_count": 0, "column_count": 19}


def test_describe_nan_semantics(spark):
    rows = [trip(trip_distance=1.0), trip(trip_distance=float("nan")), trip(trip_distance=3.0)]
    r = {x["column_name"]: x for x in quality.describe_columns(frame(spark, rows)).collect()}["trip_distance"]
    assert r["count"] == 3
    assert math.isnan(r["mean"]) and math.isnan(r["stddev"]) and math.isnan(r["max"])
    assert r["min"] == 1.0


def test_describe_of_empty_table_lists_every_column(spark):
    rows = quality.describe_columns(frame(spark, [])).collect()
    assert len(rows) == 16 and all(r["count"] == 0 and r["mean"] is None for r in rows)
