"""Trip file readers and the cleaned-table store.

Monthly exports drift in schema over the years: ids written as bigint instead
of int, counts as double, times as instants instead of wall-clock readings,
and a fee column whose capitalisation changed.  Parquet schema merging rejects
such type changes, so files are grouped by their footer schema, each group is
read with one scan and conformed to the declared raw schema, and the groups
are combined with ``unionByName``.  The conformed plan is a projection over
plain Parquet scans, so filters and column pruning still reach the files.
"""

from __future__ import annotations

from collections import OrderedDict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cabmeter.functions.time import utc_wall_clock
from cabmeter.schema import CLEAN_COLUMNS, RAW_SCHEMA, SOURCE_FILE


class NoTripFiles(ValueError):
    """Raised when a read is asked for an empty set of trip files."""


class CleanedTableMissing(FileNotFoundError):
    """Raised when a job needs the cleaned table and cleaning has not run."""


# Monthly yellow-cab export names: yellow_tripdata_YYYY-MM.parquet.
TRIP_FILE_PATTERN = r"^yellow_tripdata_[0-9]{4}-[0-9]{2}\.parquet$"


def trip_file_name(year: int, month: int) -> str:
    """Name of a monthly yellow-cab export, e.g. yellow_tripdata_2024-01.parquet."""
    return f"yellow_tripdata_{year:04d}-{month:02d}.parquet"


def _conform_column(df: DataFrame, source: T.StructField | None, target: T.StructField) -> Column:
    if source is None:
        if target.name == SOURCE_FILE:
            # Plain monthly files do not carry their own name; take it from
            # the file each row was read from.
            return F.col("_metadata.file_name").alias(target.name)
        return F.lit(None).cast(target.dataType).alias(target.name)
    col = df[source.name]
    src_type, dst_type = source.dataType, target.dataType
    if src_type == dst_type:
        out = col
    elif isinstance(dst_type, T.TimestampNTZType) and isinstance(src_type, T.TimestampType):
        # Instants from older exporters are read as their UTC wall-clock time.
        out = utc_wall_clock(col)
    elif isinstance(dst_type, (T.IntegerType, T.LongType)) and isinstance(
        src_type, (T.DoubleType, T.FloatType)
    ):
        # Whole-valued doubles; NaN has no integer value and becomes null.
        out = F.when(~F.isnan(col), col).try_cast(dst_type)
    else:
        out = col.try_cast(dst_type)
    return out.alias(target.name)


def conform_raw(df: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Project ``df`` onto the declared raw schema.

    Column names match ignoring case; types are cast to the declared ones; a
    missing column becomes null (a missing ``source_file`` is taken from the
    file name).  Values, nulls and NaN otherwise pass unchanged.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    return df.select(
        *[_conform_column(df, by_lower.get(f.name.lower()), f) for f in schema.fields]
    )


# Footers read at the same time; each is a short job of one task.
FOOTERS_AT_ONCE = 32


def footer_schemas(spark: SparkSession, paths: list[str]) -> list[T.StructType | AnalysisException]:
    """The schema of each Parquet file or folder, or the error for one that cannot be read."""

    @inheritable_thread_target(spark)
    def footer(path: str) -> T.StructType | AnalysisException:
        try:
            return spark.read.parquet(path).schema
        except AnalysisException as exc:
            return exc

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return list(pool.map(footer, paths))


def read_trip_files(
    spark: SparkSession, paths, schema: T.StructType = RAW_SCHEMA, skip_missing: bool = False
) -> DataFrame:
    """Read several trip Parquet files (or folders) as one table in the declared schema.

    Footers are read many at a time.  Paths with the same footer schema are
    scanned together; each group is conformed separately and the groups are unioned by name.  Raises
    :class:`NoTripFiles` when ``paths`` is empty, when a path cannot be read
    (unless ``skip_missing``), or when no path is left to read.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    groups: "OrderedDict[str, list[str]]" = OrderedDict()
    for path, found in zip(paths, footer_schemas(spark, paths)):
        if isinstance(found, T.StructType):
            groups.setdefault(found.json(), []).append(path)
        elif not skip_missing:
            raise NoTripFiles(f"cannot read trip files at {path}: {found}") from found
    if not groups:
        raise NoTripFiles(f"no trip files to read in {paths}")
    frames = [conform_raw(spark.read.parquet(*group), schema) for group in groups.values()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_trips(spark: SparkSession, uri: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read a folder of trip files that share one schema, on any Hadoop filesystem."""
    return read_trip_files(spark, [uri], schema)


def read_trip_folder(
    spark: SparkSession, uri: str, schema: T.StructType = RAW_SCHEMA, pattern: str = TRIP_FILE_PATTERN
) -> DataFrame:
    """Read every monthly trip file found anywhere under ``uri``.

    The folder is listed once (file metadata only); files whose name matches
    ``pattern`` are read with :func:`read_trip_files`, so files written by
    different exporters are each conformed to the declared schema.  A name
    landed twice under different folders is read once (earliest copy).
    """
    from cabmeter.sources.listing import list_files

    listing = list_files(spark, uri)
    names = F.regexp_extract(F.col("file_path"), r"([^/]*)$", 1)
    # One row per file: the listing is metadata, bounded by the number of files.
    files = (
        listing.where(names.rlike(pattern))
        .withColumn("file_name", names)
        .groupBy("file_name")
        .agg(F.min_by("file_path", F.struct("modified_at", "file_path")).alias("file_path"))
        .orderBy("file_name")
        .collect()
    )
    return read_trip_files(spark, [r["file_path"] for r in files], schema)


def read_month(raw: DataFrame, year: int = 2024, month: int = 1) -> DataFrame:
    """Rows of raw trips that came from one monthly file, chosen by file name.

    Misdated and late rows inside that file stay in; rows of that month filed
    under another name stay out.  The equality on ``source_file`` is pushed
    down to the Parquet scan.
    """
    return raw.where(F.col(SOURCE_FILE) == trip_file_name(year, month))


def read_month_files(spark: SparkSession, uri: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Read one month straight from a landing folder by its file name."""
    name = trip_file_name(year, month)
    df = (
        spark.read.option("pathGlobFilter", name)
        .option("recursiveFileLookup", "true")
        .parquet(uri)
    )
    return conform_raw(df)


# Partitions that one write task keeps open; it sorts its rows only if it meets more.
OPEN_PARTITIONS = 64


@contextmanager
def unsorted_partitions(spark: SparkSession):
    """Partitioned writes in this block stream their rows to open files instead of sorting them in memory first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_clean(clean: DataFrame, uri: str, partition_by: tuple[str, ...] = ()) -> None:
    """Store cleaned trips as Parquet, replacing any previous version at ``uri``."""
    writer = clean.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_partitions(clean.sparkSession):
        writer.parquet(uri)


def read_clean(spark: SparkSession, uri: str) -> DataFrame:
    """Load the cleaned table, failing clearly when cleaning has not run."""
    try:
        df = spark.read.parquet(uri)
    except AnalysisException as exc:
        raise CleanedTableMissing(
            f"cleaned trips not found at {uri}; run the cleaning job first"
        ) from exc
    missing = [c for c in CLEAN_COLUMNS if c not in df.columns]
    if missing:
        raise CleanedTableMissing(f"{uri} is not a cleaned trip table; missing {missing}")
    return df.select(*CLEAN_COLUMNS)
