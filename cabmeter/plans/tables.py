"""Load the trip tables of one folder.

A folder holds ``trip_records.parquet`` (current exporter),
``older_trip_records.parquet`` (older exporter, drifted schema),
``trip_files.parquet`` (listing of the landing folder) and
``taxi_zones.parquet`` (zone lookup).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators.cleaning import clean_trips
from cabmeter.rules import DEFAULT_RULES, CleaningRules
from cabmeter.sources.trips import read_trip_files

TRIP_TABLES = ("trip_records", "older_trip_records")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Both trip tables in the declared raw schema, older rows converted.

    A folder holding only one of the two exports reads that one; a folder
    holding neither raises :class:`cabmeter.sources.NoTripFiles`.
    """
    return read_trip_files(spark, [table_path(folder, t) for t in TRIP_TABLES], skip_missing=True)


def cleaned_trips(spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw trips cleaned with ``rules`` (a lazy plan; nothing is stored)."""
    return clean_trips(raw_trips(spark, folder), rules)


def trip_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The landing-folder listing: file_path, size_bytes, modified_at."""
    return spark.read.parquet(table_path(folder, "trip_files"))


def taxi_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup: LocationID, Borough, Zone, service_zone."""
    return spark.read.parquet(table_path(folder, "taxi_zones"))
