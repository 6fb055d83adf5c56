"""Trips far from the fare model are those that a plain least-squares fit finds."""

import numpy as np
from cabmeter.operators.pricing import metering_anomalies, upfront_fare_quotes
from cabmeter.plans.tables import cleaned_trips, taxi_zones


def test_without_trips(spark, sf001):
    none = cleaned_trips(spark, sf001).where("false")
    assert metering_anomalies(none).isEmpty()
    quotes = upfront_fare_quotes(none, taxi_zones(spark, sf001))
    assert {tuple(r) for r in quotes.select("basis", "trip_count", "typical_fare").distinct().collect()} == {("city", 0, None)}
