"""Readers: schema drift, empty inputs, month by file name, listings and reports."""

import datetime as dt

import pytest

from cabmeter.operators import quality
from cabmeter.schema import RAW_SCHEMA
from cabmeter.sources import NoTripFiles, read_trip_files
from cabmeter.sources.trips import CleanedTableMissing, read_clean, read_month, unsorted_partitions
from tests.trips import frame, trip


def test_drifted_files_read_as_one_schema(spark, scratch):
    new = f"{scratch}/new.parquet"
    old = f"{scratch}/old.parquet"
    frame(spark, [trip()]).write.parquet(new)
    spark.createDataFrame(
        [(2, dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc), 2.0, 1.0)],
        "VendorID bigint, tpep_pickup_datetime timestamp, passenger_count double, AIRPORT_FEE double",
    ).write.parquet(old)
    df = read_trip_files(spark, [new, old])
    assert df.schema == RAW_SCHEMA
    rows = df.orderBy("VendorID").collect()
    assert rows[1]["passenger_count"] == 2 and rows[1]["Airport_fee"] == 1.0
    assert rows[1]["tpep_pickup_datetime"] == dt.datetime(2024, 1, 1, 5, 0)
    assert rows[1]["source_file"].startswith("part-")


def test_many_files_of_several_exporters_are_scanned_by_schema(spark, scratch):
    """Sixty small files in four layouts make four scans, whatever their order."""
    layouts = ["VendorID int, fare_amount double", "VendorID bigint, fare_amount double", "VendorID int, FARE_amount float", "vendorid double, tip_amount double"]
    paths = []
    for i in range(4):
        spark.createDataFrame([(float(n) if i == 3 else n, 1.5) for n in range(15)], layouts[i]).repartition(15).write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/{i}")
        paths += [r[0] for r in spark.read.parquet(f"{scratch}/{i}").select("_metadata.file_path").distinct().collect()]
    df = read_trip_files(spark, [*paths[1::2], *paths[::2]])
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in RAW_SCHEMA] and len(paths) == 60
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 4
    rows = df.collect()
    assert sorted(r.VendorID for r in rows) == sorted([*range(15)] * 4)
    assert sum(r.fare_amount == 1.5 for r in rows) == 45 and sum(r.tip_amount == 1.5 for r in rows) == 15
    with pytest.raises(NoTripFiles, match="missing"):
        read_trip_files(spark, [*paths, f"{scratch}/missing"])
    assert read_trip_files(spark, [f"{scratch}/missing", *paths], skip_missing=True).count() == 60


def test_no_files_is_an_error(spark, scratch):
    with pytest.raises(NoTripFiles):
        read_trip_files(spark, [])
    with pytest.raises(NoTripFiles):
        read_trip_files(spark, [f"{scratch}/missing"])
    with pytest.raises(CleanedTableMissing):
        read_clean(spark, f"{scratch}/not-cleaned")


def test_month_is_chosen_by_file_name(spark):
    rows = [trip(), trip(source_file="yellow_tripdata_2024-02.parquet"), trip(start=dt.datetime(2023, 5, 1))]
    out = read_month(frame(spark, rows), 2024, 1)
    assert out.count() == 2


LISTING = "file_path string, size_bytes bigint, modified_at timestamp_ntz"


def test_read_trip_folder_reads_each_name_once(spark, scratch):
    import glob
    import os
    import shutil

    from cabmeter.sources.trips import read_trip_folder

    staging = f"{scratch}/staging"
    frame(spark, [trip(), trip()]).coalesce(1).write.parquet(staging)
    part = glob.glob(f"{staging}/part-*.parquet")[0]
    for folder in ("2024", "retry"):
        os.makedirs(f"{scratch}/landing/{folder}")
        shutil.copyfile(part, f"{scratch}/landing/{folder}/yellow_tripdata_2024-01.parquet")
    with open(f"{scratch}/landing/2024/notes.txt", "w") as fh:
        fh.write("not a trip file")
    df = read_trip_folder(spark, f"{scratch}/landing")
    assert df.count() == 2 and df.schema == RAW_SCHEMA


def test_command_line_cleans_and_reports(spark, sf001, scratch):
    from cabmeter.__main__ import main
    from cabmeter.sources.trips import read_clean

    assert main(["clean", "--tables", sf001, "--out", f"{scratch}/run"]) == 0
    assert read_clean(spark, f"{scratch}/run/cleaned").count() > 0
    assert main(["reports", "--cleaned", f"{scratch}/run/cleaned", "--out", f"{scratch}/run"]) == 0
    assert spark.read.parquet(f"{scratch}/run/summaries/trip_summaries").count() > 0


def test_quality_report_of_empty_trips(spark):
    t = dt.datetime(2024, 3, 1)
    listing = spark.createDataFrame([("/a/yellow_tripdata_2024-01.parquet", 1048576, t)], LISTING)
    report = {r["metric"]: r["value"] for r in quality.quality_report(frame(spark, []), listing).collect()}
    assert len(report) == 14
    assert report["Total rows"] == 0.0 and report["Total columns"] == 19.0
    assert report["Raw dataset size MB"] == 0.0
    assert sum(report.values()) == 19.0


def test_tables_folder_with_one_export(spark, scratch):
    from cabmeter.plans.tables import raw_trips

    frame(spark, [trip(), trip()]).write.parquet(f"{scratch}/only/trip_records.parquet")
    assert raw_trips(spark, f"{scratch}/only").count() == 2
    with pytest.raises(NoTripFiles):
        raw_trips(spark, f"{scratch}/nothing-here")


def test_partitioned_writes_do_not_sort_rows(spark, scratch):
    spark.sql(f"CREATE TABLE fares_by_month (fare double, month int) USING parquet PARTITIONED BY (month) LOCATION '{scratch}/fares'")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO fares_by_month SELECT double(id), int(id % 12) FROM range(100)").first()[0]
    try:
        assert "Sort" in plan()
        with unsorted_partitions(spark):
            assert "Sort" not in plan()
        assert "Sort" in plan()
    finally:
        spark.sql("DROP TABLE fares_by_month")
