"""Quantiles of trips from stored sketches, one for each trip file and column.

A sketch is a summary of some ten kilobytes that gives any quantile within a
small rank error, and sketches of several files merge into one of them all.
When a file arrives or is sent anew, only its own trips are read; months and
years are then answered from the stored sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators.quantiles import QUANTILE_COLUMNS

SKETCH_SIZE = 2048  # ranks are off by about 0.1 % of the trips
PROBABILITIES = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
ALL_FILES = "all files"
_SCHEMA = "column_name string, sketch binary, source_file string"


def sketch_files(trips: DataFrame, columns: Sequence[str] = QUANTILE_COLUMNS, size: int = SKETCH_SIZE) -> DataFrame:
    """One row (source_file, column_name, sketch) for each file and column with any number.

    Nulls and NaN are left out.  Each task sketches its own trips first, so a
    file that holds most of them is not read by one task.
    """
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    wide = trips.groupBy("source_file").agg(*[F.kll_sketch_agg_double(number(c), size).alias(c) for c in columns])
    long = wide.unpivot("source_file", list(columns), "column_name", "sketch")
    return long.where(F.kll_sketch_get_n_double("sketch") > 0)


def store_sketches(trips: DataFrame, uri: str, columns: Sequence[str] = QUANTILE_COLUMNS) -> None:
    """Sketch the files in ``trips``; stored sketches of other files stay, those of the same files are replaced."""
    writer = sketch_files(trips, columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("source_file").parquet(uri)


def read_sketches(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(uri)


def sketched_quantiles(sketches: DataFrame, probabilities: Sequence[float] = PROBABILITIES) -> DataFrame:
    """Quantiles of every file, and of all files together, without reading a trip.

    Returns source_file (``all files`` for the total), column_name, trips (how
    many have a number there), probability and value: about that share of the
    numbers is at most the value.
    """
    total = sketches.groupBy("column_name").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    each = sketches.unionByName(total.withColumn("source_file", F.lit(ALL_FILES)))
    wanted = F.array(*[F.lit(float(p)) for p in probabilities])
    values = F.arrays_zip(wanted.alias("probability"), F.kll_sketch_get_quantile_double("sketch", wanted).alias("value"))
    found = each.select("source_file", "column_name", F.kll_sketch_get_n_double("sketch").alias("trips"), F.explode(values).alias("at"))
    return found.select("source_file", "column_name", "trips", F.col("at.probability").alias("probability"), F.col("at.value").alias("value"))
