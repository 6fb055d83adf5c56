"""Queries that show some trips: which ones is open, but they must be trips of the tables."""

from collections import Counter

import pytest

from cabmeter.operators.cleaning import clean_trips
from cabmeter.operators.trip_sql import RAW_COLUMN_LIST, WITH_CLEANED, WITH_RAW
from cabmeter.plans import jobs, queries
from tests.compare import duck_rows
from tests.trips import frame, trip

SEEN_TIMES = "tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount"
OUT_OF_PERIOD = (
    "tpep_pickup_datetime < TIMESTAMP '2024-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2025-01-01' "
    "OR tpep_dropoff_datetime < TIMESTAMP '2024-01-01' OR tpep_dropoff_datetime >= TIMESTAMP '2025-01-02'"
)


def counted(rows):
    # NaN does not equal itself, so values are compared as text.
    return Counter(tuple(map(str, row)) for row in rows)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_rows_shown_are_rows_of_the_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    for query, n, sql in [
        (queries.abnormal_time_rows, 20, f"{WITH_RAW} SELECT {SEEN_TIMES} FROM raw_trips WHERE {OUT_OF_PERIOD}"),
        (queries.preview, 5, f"{WITH_RAW} SELECT {RAW_COLUMN_LIST} FROM raw_trips"),
    ]:
        got = query(spark, path)
        columns, rows = duck_rows(path, sql)
        shown = counted(got.collect())
        assert got.columns == columns and shown.total() == min(n, len(rows)) and shown <= counted(rows)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_scatter_points_are_a_sample_of_cleaned_trips(spark, request, folder):
    path = request.getfixturevalue(folder)
    _, rows = duck_rows(path, f"{WITH_CLEANED} SELECT trip_distance, fare_amount FROM cleaned_trips")
    points = counted(queries.distance_fare_points(spark, path).collect())
    assert points <= counted(rows)
    assert abs(points.total() - 0.005 * len(rows)) <= 4 * (len(rows) * 0.005 * 0.995) ** 0.5


def test_sql_over_cleaned_trips(spark):
    rows = [trip(fare_amount=10.0, tip_amount=2.0), trip(fare_amount=11.0, tip_amount=2.0), trip(payment_type=2), trip(fare_amount=-10.0)]
    clean = clean_trips(frame(spark, rows))
    got = jobs.query_trips(clean, "SELECT payment_type, count(*) AS n, max(fare_amount) AS most FROM taxi_trips GROUP BY payment_type ORDER BY payment_type")
    assert [tuple(r) for r in got.collect()] == [(1, 2, 11.0), (2, 1, 10.0)]


def test_card_payers_who_tip_well(spark, sf01):
    _, rows = duck_rows(
        sf01,
        f"{WITH_CLEANED} SELECT pickup_hour, is_weekend, count(CASE WHEN tip_amount >= 0.2 * fare_amount THEN 1 END), count(*) "
        "FROM cleaned_trips WHERE payment_type = 1 GROUP BY 1, 2",
    )
    assert sorted(map(tuple, queries.query_trips(spark, sf01).collect())) == sorted(rows)
