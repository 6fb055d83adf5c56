"""Builders of small made-up trip tables for tests."""

from __future__ import annotations

import datetime as dt

from cabmeter.schema import RAW_SCHEMA

BASE = dict(
    VendorID=1,
    tpep_pickup_datetime=dt.datetime(2024, 1, 3, 10, 0),
    tpep_dropoff_datetime=dt.datetime(2024, 1, 3, 10, 15),
    passenger_count=1,
    trip_distance=2.0,
    RatecodeID=1,
    store_and_fwd_flag="N",
    PULocationID=100,
    DOLocationID=200,
    payment_type=1,
    fare_amount=10.0,
    extra=0.0,
    mta_tax=0.5,
    tip_amount=1.0,
    tolls_amount=0.0,
    improvement_surcharge=1.0,
    total_amount=13.0,
    congestion_surcharge=0.0,
    Airport_fee=0.0,
    source_file="yellow_tripdata_2024-01.parquet",
)


def trip(**changes):
    """A made-up trip: Wednesday 2024-01-03 10:00-10:15, 1 passenger, 2 miles, fare 10, total 13."""
    row = dict(BASE)
    if "minutes" in changes:
        start = changes.pop("start", row["tpep_pickup_datetime"])
        row["tpep_pickup_datetime"] = start
        row["tpep_dropoff_datetime"] = start + dt.timedelta(minutes=changes.pop("minutes"))
    elif "start" in changes:
        start = changes.pop("start")
        row["tpep_pickup_datetime"] = start
        row["tpep_dropoff_datetime"] = start + dt.timedelta(minutes=15)
    row.update(changes)
    return tuple(row[f.name] for f in RAW_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
