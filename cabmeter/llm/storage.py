"""Intermediate tables in the cluster's shared folder.

A stored table cuts lineage: what was expensive or random to compute is read
back instead of being computed again when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabmeter.plans.workspace import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
