"""Taxis under way, forecasts and level shifts against plain versions."""

import datetime as dt
import itertools
import math
import random

import pytest

from cabmeter.operators import demand
from cabmeter.operators.cleaning import clean_trips
from cabmeter.plans import queries
from tests.compare import assert_same_rows
from tests.trips import frame, trip


def test_minutes_at_both_ends(spark):
    second = lambda h, m, s, us=0: dt.datetime(2024, 1, 1, h, m, s, us)
    rides = [(second(0, 0, 0), second(0, 2, 0)), (second(0, 1, 1), second(0, 1, 59)), (second(0, 1, 0, 1), second(0, 3, 0, 1)), (second(23, 59, 30), dt.datetime(2024, 1, 2, 0, 1)), (dt.datetime(2024, 12, 31, 23, 59), dt.datetime(2025, 1, 1, 2, 58, 30))]
    trips = clean_trips(frame(spark, [trip(tpep_pickup_datetime=a, tpep_dropoff_datetime=b) for a, b in rides]))
    got = {r.minute: r.trips_under_way for r in demand.trips_under_way(trips).collect()}
    minutes = [dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i) for i in range(527_220)]
    busy = {m: n for m in itertools.chain(minutes[:5], minutes[1435:1445], minutes[-185:]) if (n := sum(a <= m < b for a, b in rides))}
    assert sorted(got) == minutes and {m: n for m, n in got.items() if n} == busy


def test_minutes_match_sql(spark, sf01):
    assert_same_rows(queries.trips_under_way(spark, sf01), sf01, demand.TRIPS_UNDER_WAY_SQL)


def test_forecast_is_a_fading_mean_of_earlier_weeks(spark):
    start = dt.datetime(2024, 12, 4)
    at = lambda weeks, hour: trip(start=start + dt.timedelta(weeks=weeks, hours=hour, minutes=20))
    rows = [at(-1, 3), at(-1, 3), at(-2, 3), at(0, 3), at(1, 3), at(1, 3), at(-9, 3), trip(PULocationID=7)]
    clean = clean_trips(frame(spark, rows))
    got = {(r.PULocationID, r.hour_start): (r.trip_count, r.week_before_count, r.forecast) for r in demand.zone_demand_forecast(clean, history=2, fade=0.5).collect()}
    assert len(got) == 2 * 672 and {v for k, v in got.items() if k[0] == 7} == {(0, 0, 0.0)}
    busy = {k[1]: v for k, v in got.items() if any(v)}
    hour = lambda week: start + dt.timedelta(weeks=week, hours=3)
    near = lambda x: pytest.approx(x / 3)
    assert busy == {hour(0): (1, 2, near(5)), hour(1): (2, 1, near(4)), hour(2): (0, 2, near(5)), hour(3): (0, 0, near(2))}


def test_forecast_beats_the_week_before(spark, sf01):
    forecast = queries.zone_demand_forecast(spark, sf01)
    errors = demand.forecast_errors(forecast).collect()
    assert [r.week_start for r in errors] == [dt.datetime(2024, 12, 4) + dt.timedelta(weeks=i) for i in range(4)]
    assert sum(r.forecast_rmse**2 for r in errors) <= 0.81 * sum(r.week_before_rmse**2 for r in errors)


def every_cut(counts, shortest):
    """Totals of all ways to cut ``counts``, best first."""
    n = len(counts)
    price = 3 * math.log(n) * sum((a - b) ** 2 for a, b in zip(counts, counts[1:])) / (n - 1) / 2
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n), k):
            starts = [0, *cuts]
            runs = [counts[a:b] for a, b in zip(starts, [*cuts, n])]
            if min(map(len, runs)) >= shortest:
                yield sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs) + price * len(runs), len(runs), starts


def test_level_runs_match_trying_every_cut():
    rng = random.Random(1)
    cases = [[rng.choice(levels) + rng.randint(0, 2) for _ in range(n)] for n in (9, 12, 14) for levels in ([0], [0, 1], [5, 5, 9]) for _ in range(4)]
    cases += [[3] * 10, [0] * 6 + [9] * 6, [1] * 4 + [8] * 5 + [2] * 5, [0, 4] * 6]
    for counts in cases:
        found = list(every_cut(counts, 3))
        least = min(total for total, _, _ in found)
        best = min((n, starts) for total, n, starts in found if total <= least * (1 + 1e-9) + 1e-12)
        assert demand.level_runs(counts, 3) == best[1], counts


def test_planted_shift_is_found(spark):
    monday = dt.datetime(2024, 1, 1, 9)
    rows = [trip(start=monday + dt.timedelta(weeks=w, minutes=i)) for w in range(52) for i in range(2 if w < 20 else 9)]
    rows += [trip(PULocationID=8, start=dt.datetime(2024, 12, 31))]
    got = sorted(map(tuple, demand.demand_level_shifts(clean_trips(frame(spark, rows))).collect()))
    assert got == [(8, dt.date(2024, 1, 1), 52, 0.0), (100, dt.date(2024, 1, 1), 20, 2.0), (100, dt.date(2024, 5, 20), 32, 9.0)]
