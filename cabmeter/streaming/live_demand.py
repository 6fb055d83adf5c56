"""Keep demand per zone and hour up to date as trip files arrive.

The stream follows the ledger of landed files: a name enters it once its cleaned
trips are stored whole.  The clock stands at the latest pickup of the files
delivered before, and trips whose pickup hour ended long before it are late:
they are counted apart and kept in a table of their own.  Only trips picked up
in the month of their file's name move the clock, so a wrong date cannot.

Each batch adds one partition to every table and reads only what earlier batches
wrote, so a batch that is run again after a failure replaces its own rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from cabmeter.functions.time import epoch_seconds, ntz_literal
from cabmeter.schema import CLEAN_SCHEMA, PICKUP
from cabmeter.streaming.landing import LEDGER_SCHEMA, write_partitions

LATE_AFTER_HOURS = 24
_DELIVERIES = "file_name string, latest timestamp_ntz, batch_id bigint"
_COUNTS = "PULocationID int, hour_start timestamp_ntz, on_time_trips bigint, late_trips bigint, batch_id bigint"


@dataclass(frozen=True)
class DemandTables:
    """Output folder of a demand stream (on shared storage) and its tables."""

    root: str

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def late_trips(self) -> str:
        return f"{self.root}/late_trips"

    @property
    def deliveries(self) -> str:
        return f"{self.root}/deliveries"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _table(spark: SparkSession, uri: str, schema: str) -> DataFrame:
    """A table that may not have been written yet."""
    try:
        return spark.read.schema(schema).parquet(uri)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _hour() -> Column:
    return F.timestamp_add("HOUR", F.floor(epoch_seconds(PICKUP) / 3600), ntz_literal(dt.datetime(1970, 1, 1)))


def follow_zone_demand(
    spark: SparkSession,
    ledger_uri: str,
    cleaned_uri: str,
    tables: DemandTables,
    late_after_hours: int = LATE_AFTER_HOURS,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start (and by default run to completion) the demand stream.

    ``ledger_uri`` and ``cleaned_uri`` are the tables of a landing stream that
    cleans on arrival.  Files that one batch delivers follow one another by
    name.  A file name counts once, however often the ledger repeats it.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One row for each file, here and in the deliveries.
        before = _table(spark, tables.deliveries, _DELIVERIES).where(F.col("batch_id") < batch_id)
        names = [r[0] for r in batch.select("file_name").distinct().join(before, "file_name", "left_anti").collect()]
        if not names:
            return
        clock = before.agg(F.max("latest")).first()[0]
        trips = spark.read.schema(CLEAN_SCHEMA).parquet(cleaned_uri).where(F.col("source_file").isin(names))
        in_month = F.substring(F.col(PICKUP).cast("string"), 1, 7) == F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
        latest = trips.groupBy(F.col("source_file").alias("file_name")).agg(F.max(F.when(in_month, F.col(PICKUP))).alias("latest"))
        delivered = spark.createDataFrame([(n,) for n in names], "file_name string").join(latest, "file_name", "left")
        earlier = F.max("latest").over(Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1))
        at = spark.createDataFrame(delivered.withColumn("clock", F.greatest(earlier, F.lit(clock).cast("timestamp_ntz"))).collect(), "file_name string, latest timestamp_ntz, clock timestamp_ntz")

        late = F.coalesce(F.col("clock") >= F.timestamp_add("HOUR", F.lit(1 + late_after_hours), F.col("hour_start")), F.lit(False))
        clocks = at.select(F.col("file_name").alias("source_file"), "clock")
        timed = trips.withColumn("hour_start", _hour()).join(F.broadcast(clocks), "source_file").withColumn("late", late)
        counts = timed.groupBy("PULocationID", "hour_start").agg(F.count_if(~F.col("late")).alias("on_time_trips"), F.count_if("late").alias("late_trips"))
        own = F.lit(batch_id).cast("bigint")
        write_partitions(timed.where("late").drop("late", "hour_start").withColumn("batch_id", own), tables.late_trips, "batch_id")
        write_partitions(counts.withColumn("batch_id", own), tables.counts, "batch_id")
        write_partitions(at.drop("clock").withColumn("batch_id", own).coalesce(1), tables.deliveries, "batch_id")

    reader = spark.readStream.schema(LEDGER_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        reader.parquet(ledger_uri)
        .writeStream.foreachBatch(deliver)
        .option("checkpointLocation", tables.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def read_zone_demand(spark: SparkSession, tables: DemandTables) -> DataFrame:
    """On-time and late trips of each pickup zone and hour so far."""
    counts = _table(spark, tables.counts, _COUNTS)
    return counts.groupBy("PULocationID", "hour_start").agg(F.sum("on_time_trips").alias("on_time_trips"), F.sum("late_trips").alias("late_trips"))
