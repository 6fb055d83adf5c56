"""Shared rides against the largest matching found by trying everything, and against SQL."""

import datetime as dt
import functools
import random

from cabmeter.operators.cleaning import clean_trips
from cabmeter.operators.sharing import SHARED_RIDE_POTENTIAL_SQL, shared_ride_potential
from cabmeter.plans import queries
from tests.compare import assert_same_rows
from tests.trips import frame, trip


def _most_pairs(seconds):
    """Largest number of disjoint pairs at most 300 apart, over all ways to pair."""

    @functools.cache
    def best(left):
        if len(left) < 2:
            return 0
        one, rest = left[0], left[1:]
        return max([best(rest), *(1 + best(rest[:i] + rest[i + 1 :]) for i, other in enumerate(rest) if abs(other - one) <= 300)])

    return best(tuple(seconds))


def test_pairs_are_as_many_as_can_be(spark):
    rng = random.Random(4)
    midnight = dt.datetime(2024, 3, 2)
    routes = {1: [0, 240, 480, 720], 2: [0, 300], 3: [0, 301], 4: [-10, 10], 5: [5]}
    routes |= {k: [rng.randrange(-1500, 1500) for _ in range(9)] for k in range(6, 30)}
    rows = [trip(PULocationID=k, DOLocationID=9, start=midnight + dt.timedelta(seconds=s), tip_amount=float(i)) for k, times in routes.items() for i, s in enumerate(times)]
    # A repeated row is the same trip.
    got = shared_ride_potential(clean_trips(frame(spark, rows + rows[:7])))
    assert {r.PULocationID: (r.trip_count, r.shared_rides) for r in got.collect()} == {k: (len(t), _most_pairs(t)) for k, t in routes.items()}


def test_shared_rides_match_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same_rows(queries.shared_ride_potential(spark, folder), folder, SHARED_RIDE_POTENTIAL_SQL)
