"""Command line for the cabmeter jobs.

    python -m cabmeter clean   --tables DIR --out DIR        clean and store trips, with the funnel
    python -m cabmeter audit   --tables DIR --out DIR        raw quality report (table and text)
    python -m cabmeter reports --cleaned DIR --out DIR       busiest hours and summaries of stored trips
    python -m cabmeter train   --cleaned DIR --out DIR       fit, store and evaluate the fare model
    python -m cabmeter land    --landing DIR --out DIR       land (and with --clean, clean) new trip files

``--tables`` is a folder with trip_records.parquet, older_trip_records.parquet,
trip_files.parquet and taxi_zones.parquet; ``--landing`` is a raw landing
folder of monthly files.  Outputs go under ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("cabmeter").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cabmeter", description="Trip-record analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("clean", "audit"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
    for name in ("reports", "train"):
        p = sub.add_parser(name)
        p.add_argument("--cleaned", required=True)
        p.add_argument("--out", required=True)
    p = sub.add_parser("land")
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--clean", action="store_true")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)

    from cabmeter.plans import jobs
    from cabmeter.plans.tables import raw_trips, trip_listing
    from cabmeter.sources.trips import read_clean

    spark = _session()
    out = args.out.rstrip("/")
    if args.command == "clean":
        result = jobs.run_clean_trips(raw_trips(spark, args.tables), f"{out}/cleaned", f"{out}/funnel")
        result.funnel.orderBy("stage_order").show(truncate=False)
    elif args.command == "audit":
        report = jobs.run_raw_quality_report(
            raw_trips(spark, args.tables), trip_listing(spark, args.tables), f"{out}/table", f"{out}/text"
        )
        report.orderBy("position").show(20, truncate=False)
    elif args.command == "reports":
        reports = jobs.run_stored_trip_reports(spark, args.cleaned, f"{out}/summaries")
        reports.busiest_hours.write.mode("overwrite").parquet(f"{out}/busiest_hours")
        spark.read.parquet(f"{out}/busiest_hours").orderBy("pickup_month", "pickup_hour").show(50)
    elif args.command == "train":
        clean = read_clean(spark, args.cleaned)
        jobs.run_fare_model(clean, report_uri=f"{out}/evaluation").show()
        result = jobs.run_stored_fare_model(
            clean, f"{out}/model", f"{out}/split", metrics_uri=f"{out}/metrics"
        )
        result.metrics.show()
    elif args.command == "land":
        from cabmeter.streaming.landing import LandingTables, land_trip_files

        tables = LandingTables(
            landed=f"{out}/landed",
            ledger=f"{out}/ledger",
            checkpoint=f"{out}/checkpoint",
            cleaned=f"{out}/cleaned" if args.clean else None,
            batch_counts=f"{out}/batch_counts" if args.clean else None,
        )
        land_trip_files(spark, args.landing, tables, args.max_files_per_trigger)
    return 0


if __name__ == "__main__":
    sys.exit(main())
