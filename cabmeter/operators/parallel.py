"""Spread narrow inputs over the available cores before heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks.

    Used before operators that multiply rows (unpivots over many columns).
    A scan of a large table already has many more partitions than cores, and
    then this is a no-op; only a few large unsplittable files (one Parquet
    row group each) get redistributed, so one task does not do all the work.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
