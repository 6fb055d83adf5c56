"""Demand kept up to date from files that arrive one by one."""

import datetime as dt

from cabmeter.operators.cleaning import clean_trips
from cabmeter.streaming.landing import LEDGER_SCHEMA, write_partitions
from cabmeter.streaming.live_demand import DemandTables, follow_zone_demand, read_zone_demand
from tests.trips import frame, trip

JANUARY, FEBRUARY, MARCH = [f"yellow_tripdata_2024-0{m}.parquet" for m in (1, 2, 3)]


def test_late_trips_are_counted_apart_and_once(spark, scratch):
    at = lambda month, day, hour, file: trip(start=dt.datetime(2024, month, day, hour, 30), source_file=file)
    rows = [
        at(1, 30, 7, JANUARY),
        at(1, 31, 8, JANUARY),
        at(7, 1, 0, JANUARY),  # misdated: does not move the clock
        at(1, 30, 6, FEBRUARY),  # 25 hours and a half before the clock, past its hour's end
        at(1, 30, 7, FEBRUARY),  # its hour ended at 8, the clock stands at 8:30 a day later
        at(1, 30, 8, FEBRUARY),  # its hour ended at 9: not yet late
        at(2, 9, 5, FEBRUARY),
        at(1, 30, 8, MARCH),
        at(7, 1, 0, MARCH),
    ]
    clean_trips(frame(spark, rows)).write.partitionBy("source_file").parquet(f"{scratch}/cleaned")
    enter = lambda name, i: write_partitions(spark.createDataFrame([(name, None, None, i)], LEDGER_SCHEMA), f"{scratch}/ledger", "batch_id")
    hour = lambda month, day, h: dt.datetime(2024, month, day, h)
    expected = {hour(1, 30, 6): (0, 1), hour(1, 30, 7): (1, 1), hour(1, 30, 8): (1, 1), hour(1, 31, 8): (1, 0), hour(2, 9, 5): (1, 0), hour(7, 1, 0): (2, 0)}

    def result(tables):
        return {r.hour_start: (r.on_time_trips, r.late_trips) for r in read_zone_demand(spark, tables).collect()}

    restarted, steady = DemandTables(f"{scratch}/restarted"), DemandTables(f"{scratch}/steady")
    for i, name in enumerate([JANUARY, FEBRUARY, FEBRUARY, MARCH]):  # one name is announced twice
        enter(name, i)
        follow_zone_demand(spark, f"{scratch}/ledger", f"{scratch}/cleaned", restarted)
    assert result(restarted) == expected
    follow_zone_demand(spark, f"{scratch}/ledger", f"{scratch}/cleaned", steady)
    assert result(steady) == expected
    assert spark.read.parquet(steady.late_trips).count() == 3
    assert not result(DemandTables(f"{scratch}/nothing"))
