"""Refunds cancel at most one trip each, also where a trip is repeated very often."""

import collections
import datetime as dt

from cabmeter.operators import refunds
from cabmeter.plans import jobs
from cabmeter.schema import RAW_COLUMNS
from tests.trips import frame, trip


def settled(df):
    return collections.Counter((r.VendorID, r.fare_amount, r.settlement) for r in df.collect())


def test_pairs_are_one_to_one(spark, scratch):
    rows = [trip(), trip(), trip(), trip(fare_amount=-10.0), trip(fare_amount=-10.0, total_amount=-13.0)]
    rows += [trip(VendorID=2), *[trip(VendorID=2, fare_amount=-10.0, tip_amount=float(i)) for i in range(3)]]
    rows += [trip(VendorID=6, fare_amount=0.0), trip(VendorID=6, fare_amount=float("nan")), trip(VendorID=6, fare_amount=-7.0), trip(VendorID=6, fare_amount=7.5)]
    rows += [trip(VendorID=7, fare_amount=-10.0, DOLocationID=5), trip(VendorID=7, fare_amount=-10.0, start=dt.datetime(2024, 1, 3, 10, 1))]
    rows += [trip(VendorID=None, fare_amount=3.0), trip(VendorID=None, fare_amount=-3.0), trip(VendorID=7, source_file="later")]
    got = settled(refunds.settle_refunds(frame(spark, rows), f"{scratch}/w").where("not isnan(fare_amount)"))
    assert got == {
        (1, 10.0, "cancelled"): 2, (1, 10.0, "kept"): 1, (1, -10.0, "matched"): 2,
        (2, 10.0, "cancelled"): 1, (2, -10.0, "matched"): 1, (2, -10.0, "unmatched"): 2,
        (6, 0.0, "kept"): 1, (6, -7.0, "unmatched"): 1, (6, 7.5, "kept"): 1,
        (7, -10.0, "unmatched"): 2, (7, 10.0, "kept"): 1, (None, 3.0, "kept"): 1, (None, -3.0, "unmatched"): 1,
    }


def test_a_trip_repeated_very_often_spreads_over_lanes(spark, scratch, monkeypatch):
    monkeypatch.setattr(refunds, "LANES", 7)
    rows = [trip(tip_amount=float(i % 50)) for i in range(900)] + [trip(fare_amount=-10.0) for _ in range(333)]
    out = refunds.settle_refunds(frame(spark, rows).repartition(5), f"{scratch}/w")
    assert settled(out) == {(1, 10.0, "cancelled"): 333, (1, 10.0, "kept"): 567, (1, -10.0, "matched"): 333}
    assert spark.read.parquet(f"{scratch}/w").where("lane is not null").select("lane").distinct().count() == 7


def test_remaining_trips_are_stored_anew(spark, scratch):
    for extra in (2, 1):
        rows = [trip(), trip(fare_amount=-10.0), *[trip(VendorID=2)] * extra, trip(fare_amount=-1.0)]
        jobs.run_refund_settlement(frame(spark, rows), f"{scratch}/w", f"{scratch}/trips")
    left = spark.read.parquet(f"{scratch}/trips")
    assert left.columns == RAW_COLUMNS and sorted(r.fare_amount for r in left.collect()) == [-1.0, 10.0]


def test_no_trips_no_refunds(spark, scratch):
    assert refunds.settle_refunds(frame(spark, []), f"{scratch}/w").count() == 0
