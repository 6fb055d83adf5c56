"""Land monthly trip files as they arrive, each file name exactly once.

A file stream over the landing folder (the ``binaryFile`` source with only
path and modification time selected, so no file body is read by the stream
itself) yields newly arrived files in arrival order.  Each micro-batch:

1. keeps names of the form ``yellow_tripdata_YYYY-MM.parquet`` (markers,
   checksums, partial downloads, backups and other fleets are ignored);
2. drops names landed by earlier batches (the ledger) and, inside the batch,
   later copies of the same name: identity is the file name, not the folder;
3. reads the remaining files with the schema-drift-aware reader and writes
   their rows to the landed table, one partition per file name, with dynamic
   partition overwrite; when cleaning on arrival it also writes the cleaned
   rows and the batch's per-stage counts;
4. records the names in the ledger, one partition per batch.

Every write replaces only the partitions of its own batch, so a batch that is
replayed after a failure (Spark re-runs the last uncommitted batch on
restart) rewrites the same partitions instead of adding rows twice.  The
stream's checkpoint records which files were handed out, so a restart resumes
without reloading earlier files.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from cabmeter.operators.cleaning import clean_trips, cleaning_funnel
from cabmeter.rules import DEFAULT_RULES, CleaningRules
from cabmeter.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from cabmeter.sources.trips import TRIP_FILE_PATTERN, read_trip_files, unsorted_partitions

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

LEDGER_SCHEMA = "file_name string, file_path string, modified_at timestamp, batch_id long"

TRIP_FILE_NAME = re.compile(TRIP_FILE_PATTERN)


@dataclass(frozen=True)
class LandingTables:
    """Output locations of a landing stream (all on shared storage)."""

    landed: str
    ledger: str
    checkpoint: str
    cleaned: str | None = None
    batch_counts: str | None = None


def new_trip_files(
    spark: SparkSession,
    landing_uri: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = "36500d",
) -> DataFrame:
    """Stream of newly arrived files under ``landing_uri``: path and modification time.

    Files are handed out oldest first.  Monthly files arrive weeks apart, so
    the default maximum file age is large enough never to skip a late file.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_uri).select("path", "modificationTime")


def _landed_before(spark: SparkSession, ledger_uri: str, batch_id: int) -> set[str]:
    try:
        ledger = spark.read.parquet(ledger_uri)
    except AnalysisException:
        return set()
    # One row per landed file: bounded by the number of files, not by rows.
    rows = ledger.where(F.col("batch_id") < batch_id).select("file_name").distinct().collect()
    return {r["file_name"] for r in rows}


def write_partitions(df: DataFrame, uri: str, column: str) -> None:
    write_tables([(df, uri, column)])


def write_tables(tables: list[tuple[DataFrame, str, str]]) -> None:
    """Write each (rows, uri, partition column) at the same time, replacing only partitions that have new rows.

    One monthly file may keep few tasks busy; the other tables' tasks use the rest of the cluster.
    """
    spark = tables[0][0].sparkSession

    @inheritable_thread_target(spark)
    def write(table: tuple[DataFrame, str, str]) -> None:
        df, uri, column = table
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(uri)
        )

    with unsorted_partitions(spark), ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(write, tables))


def ledger_rows(spark: SparkSession, files: list[tuple[str, str, int]], batch_id: int) -> DataFrame:
    """One batch's ledger: (name, path, modification time in microseconds) of each file.

    Built from an Arrow table, so that no executor has to start Python for a few rows.
    """
    names, paths, times = zip(*files)
    rows = spark.createDataFrame(pa.table({"file_name": names, "file_path": paths, "modified_at": pa.array(times, pa.int64())}))
    return rows.select(
        "file_name",
        "file_path",
        F.timestamp_micros("modified_at").alias("modified_at"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )


class _BatchLander:
    def __init__(self, tables: LandingTables, rules: CleaningRules):
        self.tables = tables
        self.rules = rules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch lists file paths only; it holds a handful of rows.
        files = batch.select(F.unix_micros("modificationTime").alias("modified"), "path").collect()
        arrived = sorted((r["modified"], r["path"]) for r in files)
        seen = _landed_before(spark, self.tables.ledger, batch_id)
        chosen: dict[str, tuple[str, int]] = {}
        for modified, path in arrived:
            name = path.rsplit("/", 1)[-1]
            if TRIP_FILE_NAME.match(name) and name not in seen and name not in chosen:
                chosen[name] = (path, modified)
        if not chosen:
            return
        raw = read_trip_files(spark, [p for p, _ in chosen.values()])
        written = [(raw, self.tables.landed, "source_file")]
        if self.tables.cleaned:
            written.append((clean_trips(raw, self.rules), self.tables.cleaned, "source_file"))
        if self.tables.batch_counts:
            counts = cleaning_funnel(raw, self.rules).withColumn("batch_id", F.lit(batch_id))
            written.append((counts.coalesce(1), self.tables.batch_counts, "batch_id"))
        write_tables(written)
        ledger = ledger_rows(spark, [(name, *file) for name, file in chosen.items()], batch_id)
        write_partitions(ledger.coalesce(1), self.tables.ledger, "batch_id")


def land_trip_files(
    spark: SparkSession,
    landing_uri: str,
    tables: LandingTables,
    max_files_per_trigger: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    wait: bool = True,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start (and by default run to completion) the landing stream.

    With the default ``availableNow`` trigger the query processes every file
    present, in batches of ``max_files_per_trigger``, and stops; run it again
    later (or on a schedule) to land what arrived since.  Pass e.g.
    ``trigger={"processingTime": "10 minutes"}`` and ``wait=False`` to keep it
    running.  Setting ``tables.cleaned`` also cleans each landed file.
    """
    stream = new_trip_files(spark, landing_uri, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(_BatchLander(tables, rules))
        .option("checkpointLocation", tables.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def read_landed(spark: SparkSession, uri: str, cleaned: bool = False) -> DataFrame:
    """The landed (or landed-and-cleaned) table in its declared column order."""
    schema, columns = (CLEAN_SCHEMA, CLEAN_COLUMNS) if cleaned else (RAW_SCHEMA, RAW_COLUMNS)
    return spark.read.schema(schema).parquet(uri).select(*columns)


def read_batch_counts(spark: SparkSession, uri: str) -> DataFrame:
    """Per-batch, per-stage rows in, kept and removed of a cleaning stream."""
    return spark.read.parquet(uri).orderBy("batch_id", "stage_order")
