"""Stored sketches answer quantiles within their rank error, also after files arrive or change."""

import random

import pytest

from cabmeter.operators import cleaning, sketches
from cabmeter.operators.quantiles import QUANTILE_COLUMNS
from cabmeter.plans import queries
from cabmeter.plans.tables import raw_trips
from tests.trips import frame, trip

COLUMNS = ("fare_amount", "trip_distance")


def assert_near(rows, numbers, error=0.005):
    """Each value's place among the sorted ``numbers`` is close to its probability."""
    assert rows
    for r in rows:
        assert r.trips == len(numbers)
        below, up_to = (sum(test(x) for x in numbers) / len(numbers) for test in (lambda x: x < r.value, lambda x: x <= r.value))
        assert below - error <= r.probability <= up_to + error


def test_files_are_added_and_replaced(spark, scratch):
    rng = random.Random(1)
    fares = {name: [round(rng.expovariate(0.05) + shift, 2) for _ in range(6000)] for name, shift in (("a", 3), ("b", 50), ("c", 0))}
    fares["2024"] = [7.0]  # a name that looks like a number
    rows = lambda *names: frame(spark, [trip(source_file=n, fare_amount=f, trip_distance=float("nan")) for n in names for f in fares[n]])
    sketches.store_sketches(rows("a", "b", "2024"), scratch, COLUMNS)
    fares["b"] = fares["b"][:500]
    sketches.store_sketches(rows("b", "c"), scratch, COLUMNS)

    got = sketches.sketched_quantiles(sketches.read_sketches(spark, scratch)).collect()
    assert {r.column_name for r in got} == {"fare_amount"}  # no distance is a number
    for name, numbers in fares.items():
        assert_near([r for r in got if r.source_file == name], numbers)
    assert_near([r for r in got if r.source_file == sketches.ALL_FILES], [f for some in fares.values() for f in some])


def test_no_trips_no_sketches(spark):
    assert sketches.sketch_files(frame(spark, []), COLUMNS).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_query_agrees_with_sorted_trips(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = queries.stored_trip_quantiles(spark, path).where(f"source_file = '{sketches.ALL_FILES}'").collect()
    valid = cleaning.valid_trips(raw_trips(spark, path)).select(*QUANTILE_COLUMNS).toPandas()
    for column in QUANTILE_COLUMNS:
        assert_near([r for r in got if r.column_name == column], valid[column].dropna().tolist())
