"""Fare models from sums against direct solutions of the same problems."""

import datetime as dt
import random

import numpy as np
import pytest

from cabmeter.operators import fare_fits
from cabmeter.operators.cleaning import clean_trips
from cabmeter.plans.tables import cleaned_trips
from cabmeter.schema import FEATURE_COLUMNS
from tests.trips import frame, trip


def metered(n, odd_share, seed=3):
    """Made-up trips with fare 3 + 2.5 a mile + 0.5 a minute; some meters ask 80 more."""
    rng = random.Random(seed)
    for _ in range(n):
        miles, minutes = rng.randint(1, 20), rng.randint(2, 60)
        fare = 3 + 2.5 * miles + 0.5 * minutes + rng.choice([-0.5, 0.5]) + 80 * (rng.random() < odd_share)
        start = dt.datetime(2024, rng.randint(1, 12), rng.randint(1, 28), rng.randint(0, 23))
        yield trip(trip_distance=float(miles), start=start, minutes=minutes, fare_amount=fare, passenger_count=rng.randint(1, 5), PULocationID=rng.randint(1, 260), DOLocationID=rng.randint(1, 260), payment_type=rng.randint(1, 2))


def test_odd_meters_do_not_pull_the_robust_model(spark):
    clean = clean_trips(frame(spark, metered(3000, 0.05))).cache()
    got = {r.term: r for r in fare_fits.robust_fare_model(clean).collect()}
    assert set(got) == {"intercept", *FEATURE_COLUMNS}
    assert got["trip_distance"].coefficient == pytest.approx(2.5, abs=0.03) and got["trip_duration_minutes"].coefficient == pytest.approx(0.5, abs=0.01)
    # At the minimum, cut-off errors balance for every feature.
    rows = clean.toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[FEATURE_COLUMNS].to_numpy(float)])
    fit = np.array([got[t].coefficient for t in ("intercept", *FEATURE_COLUMNS)])
    cut = np.clip(rows["fare_amount"].to_numpy() - x @ fit, -5, 5)
    assert np.abs(x.T @ cut).max() <= 1e-6 * np.abs(x).sum()
    higher = clean.withColumn("fare_amount", clean.fare_amount * (1 + (clean.fare_amount > 120).cast("int")))
    assert np.allclose(fare_fits.fit_robust(higher), fit, atol=1e-7)


def test_robust_model_of_few_trips(spark):
    assert fare_fits.robust_fare_model(clean_trips(frame(spark, []))).count() == 0
    one = clean_trips(frame(spark, [trip(), trip()]))
    fit = fare_fits.fit_robust(one)
    assert np.isfinite(fit).all()


def test_backtest_matches_direct_fits(spark, sf01):
    clean = cleaned_trips(spark, sf01)
    rows = clean.select("pickup_month", *fare_fits.EARLIER_MONTHS_FEATURES, "fare_amount").toPandas()
    got = {r.pickup_month: r for r in fare_fits.fare_model_backtest(clean).collect()}
    assert sorted(got) == list(range(2, 13))
    for month, r in got.items():
        parts = rows[rows.pickup_month < month], rows[rows.pickup_month == month]
        x, z = [np.column_stack([np.ones(len(p)), p[list(fare_fits.EARLIER_MONTHS_FEATURES)].to_numpy(float)]) for p in parts]
        y, w = [p["fare_amount"].to_numpy() for p in parts]
        e = w - z @ np.linalg.lstsq(x, y, rcond=None)[0]
        assert (r.training_rows, r.testing_rows) == (len(y), len(w))
        assert (r.mae, r.rmse, r.r2) == pytest.approx((np.abs(e).mean(), (e**2).mean() ** 0.5, 1 - (e**2).mean() / w.var()), rel=1e-7)


def test_backtest_without_a_single_fit(spark):
    rows = [trip(), trip(start=dt.datetime(2024, 3, 5)), trip(start=dt.datetime(2024, 3, 5))]
    got = fare_fits.fare_model_backtest(clean_trips(frame(spark, rows))).collect()
    assert [tuple(r) for r in got] == [(3, 1, 2, None, None, None)]
    late = fare_fits.fare_model_backtest(clean_trips(frame(spark, rows[1:]))).collect()
    assert [tuple(r) for r in late] == [(3, 0, 2, None, None, None)]
    assert fare_fits.fare_model_backtest(clean_trips(frame(spark, []))).count() == 0
