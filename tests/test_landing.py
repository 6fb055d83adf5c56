"""The landing stream loads each trip file name once, across restarts and re-landings."""

import datetime as dt
import glob
import os
import shutil
import time

import pyarrow as pa
from pyspark.sql import functions as F

from cabmeter.streaming.landing import LEDGER_SCHEMA, LandingTables, land_trip_files, ledger_rows, read_landed, write_tables


def _write_file(spark, rows, schema, target, when):
    out = target + ".staging"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    shutil.copyfile(glob.glob(out + "/part-*.parquet")[0], target)
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(target, (stamp, stamp))


NEW = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, fare_amount double, total_amount double"
)
OLD = (
    "VendorID bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count double, trip_distance double, fare_amount double, total_amount double"
)


def _trip(day, fare, old=False):
    start = dt.datetime(2024, 1, day, 10, 0)
    end = start + dt.timedelta(minutes=15)
    if old:
        start, end = start.replace(tzinfo=dt.timezone.utc), end.replace(tzinfo=dt.timezone.utc)
        return (1, start, end, 1.0, 2.0, fare, fare + 3)
    return (2, start, end, 1, 2.0, fare, fare + 3)


def test_landing_loads_each_name_once(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = os.path.join(scratch, "landing")
    tables = LandingTables(
        landed=os.path.join(scratch, "landed"),
        ledger=os.path.join(scratch, "ledger"),
        checkpoint=os.path.join(scratch, "checkpoint"),
        cleaned=os.path.join(scratch, "cleaned"),
        batch_counts=os.path.join(scratch, "counts"),
    )
    jan = f"{root}/2024/yellow_tripdata_2024-01.parquet"
    dec = f"{root}/2023/yellow_tripdata_2023-12.parquet"
    # Two January trips, one an exact repeat, plus a refund row that cleaning drops.
    _write_file(spark, [_trip(3, 10.0), _trip(3, 10.0), _trip(4, -5.0)], NEW, jan, dt.datetime(2024, 2, 1))
    _write_file(spark, [_trip(1, 12.0, old=True)], OLD, dec, dt.datetime(2024, 1, 5))
    os.makedirs(f"{root}/2024", exist_ok=True)
    with open(f"{root}/2024/yellow_tripdata_2024-02.parquet.part", "wb") as fh:
        fh.write(b"partial download")
    land_trip_files(spark, root, tables, max_files_per_trigger=1)
    first = read_landed(spark, tables.landed)
    assert first.count() == 4
    assert {r["source_file"] for r in first.collect()} == {
        "yellow_tripdata_2024-01.parquet",
        "yellow_tripdata_2023-12.parquet",
    }
    # A re-landing of January under another folder and a new February file.
    shutil.copytree(f"{root}/2024", f"{root}/retry", ignore=shutil.ignore_patterns("*.part"))
    for f in glob.glob(f"{root}/retry/*.parquet"):
        stamp = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp()
        os.utime(f, (stamp, stamp))
    _write_file(spark, [_trip(5, 20.0)], NEW, f"{root}/2024/yellow_tripdata_2024-02.parquet", dt.datetime(2024, 3, 2))
    land_trip_files(spark, root, tables, max_files_per_trigger=1)
    land_trip_files(spark, root, tables)
    landed = read_landed(spark, tables.landed)
    assert landed.count() == 5
    older = [r for r in landed.collect() if r["source_file"] == "yellow_tripdata_2023-12.parquet"][0]
    assert older["tpep_pickup_datetime"] == dt.datetime(2024, 1, 1, 10, 0)
    assert older["passenger_count"] == 1
    cleaned = read_landed(spark, tables.cleaned, cleaned=True)
    assert cleaned.count() == 4
    counts = spark.read.parquet(tables.batch_counts).where("stage = 'overall'")
    assert sum(r["rows_in"] for r in counts.collect()) == 5
    assert sum(r["rows_removed"] for r in counts.collect()) == 1


def test_replayed_batch_adds_nothing(spark, scratch):
    from cabmeter.rules import DEFAULT_RULES
    from cabmeter.streaming.landing import _BatchLander

    path = f"{scratch}/in/yellow_tripdata_2024-01.parquet"
    _write_file(spark, [_trip(3, 10.0), _trip(4, 11.0)], NEW, path, dt.datetime(2024, 2, 1))
    tables = LandingTables(
        landed=f"{scratch}/landed", ledger=f"{scratch}/ledger", checkpoint=f"{scratch}/cp",
        cleaned=f"{scratch}/cleaned", batch_counts=f"{scratch}/counts",
    )
    batch = spark.createDataFrame([(path, dt.datetime(2024, 2, 1))], "path string, modificationTime timestamp")
    lander = _BatchLander(tables, DEFAULT_RULES)
    lander(batch, 0)
    # Spark re-runs an uncommitted batch with the same id after a failure.
    lander(batch, 0)
    assert read_landed(spark, tables.landed).count() == 2
    assert read_landed(spark, tables.cleaned, cleaned=True).count() == 2
    assert spark.read.parquet(tables.ledger).count() == 1
    # The same name in a later batch is skipped.
    lander(batch, 1)
    assert read_landed(spark, tables.landed).count() == 2


def test_tables_of_a_batch_are_written_at_the_same_time(spark, scratch):
    def meets(own, other):
        def run(batches):
            open(f"{scratch}/{own}", "w").close()
            until = time.time() + 60
            while not os.path.exists(f"{scratch}/{other}") and time.time() < until:
                time.sleep(0.1)
            found = os.path.exists(f"{scratch}/{other}")
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"met": [found] * len(batch), "part": [1] * len(batch)})

        return spark.range(1).coalesce(1).mapInArrow(run, "met boolean, part bigint")

    write_tables([(meets("a", "b"), f"{scratch}/first", "part"), (meets("b", "a"), f"{scratch}/second", "part")])
    assert [spark.read.parquet(f"{scratch}/{t}").first()["met"] for t in ("first", "second")] == [True, True]


def test_ledger_rows_need_no_python_on_executors(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    when = dt.datetime(2024, 2, 1, 12, 30, tzinfo=dt.timezone.utc)
    name = "yellow_tripdata_2024-01.parquet"
    rows = ledger_rows(spark, [(name, f"file:/landing/{name}", int(when.timestamp()) * 1_000_000)], 7)
    assert [f.simpleString() for f in rows.schema] == [f.simpleString() for f in spark.createDataFrame([], LEDGER_SCHEMA).schema]
    found = rows.withColumn("modified_at", F.col("modified_at").cast("string")).first()
    assert tuple(found) == (name, f"file:/landing/{name}", "2024-02-01 12:30:00", 7)
    assert "PythonRDD" not in rows._jdf.queryExecution().toRdd().toDebugString()
