"""Profiling and data-quality audits of trip tables.

Each audit is one aggregate over the table: per-column counts are computed as
parallel expressions of a single ``agg`` and then unpivoted, so an audit costs
one scan however many columns or rules it checks.  Counts never treat null or
NaN as offending values: ``x <= 0`` is neither true for null nor for NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.rounding import rounded_ratio
from cabmeter.functions.time import duration_minutes, in_range
from cabmeter.operators.cleaning import positive_rule, time_rule
from cabmeter.operators.trip_sql import (
    DURATION_SQL,
    RAW_COLUMN_LIST,
    WITH_RAW,
    WITH_VALID,
)
from cabmeter.rules import (
    CANDIDATE_CAPS,
    DEFAULT_AUDIT,
    DEFAULT_RULES,
    AuditThresholds,
    CleaningRules,
)
from cabmeter.schema import (
    DROPOFF,
    NUMERIC_COLUMNS,
    PICKUP,
    RAW_COLUMNS,
    RAW_DATA_COLUMNS,
    RAW_SCHEMA,
    type_name,
)


def _unpivot_one_row(agg_row: DataFrame, items: list[tuple[str, dict[str, Column]]]) -> DataFrame:
    """Turn a one-row aggregate into one row per item via ``inline``."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), *[expr.alias(k) for k, expr in fields.items()])
        for name, fields in items
    ]
    return agg_row.select(F.inline(F.array(*structs)))


def table_shape(raw: DataFrame, data_columns: list[str] = RAW_DATA_COLUMNS) -> DataFrame:
    """row_count (all rows, repeats included) and column_count (data columns only)."""
    n_cols = len([c for c in raw.columns if c in data_columns])
    return raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(n_cols).cast("int").alias("column_count")
    )


def column_catalog(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Position (1-based), name, Spark type name and non-null count of each column.

    NaN counts as non-null.
    """
    columns = columns or df.columns
    types = {f.name: type_name(f.dataType) for f in df.schema.fields}
    counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(columns)])
    items = [
        (
            c,
            {
                "position": F.lit(i + 1).cast("int"),
                "data_type": F.lit(types[c]),
                "non_null_count": F.col(f"c{i}"),
            },
        )
        for i, c in enumerate(columns)
    ]
    return _unpivot_one_row(counts, items).select(
        "position", "column_name", "data_type", "non_null_count"
    )


def null_counts(df: DataFrame, columns: list[str] | None = None, with_percent: bool = True) -> DataFrame:
    """Nulls per column (NaN is not null) and their share of all rows, in percent.

    null_percent is rounded half away from zero to 2 places, null when the
    table is empty.
    """
    columns = columns or df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    items = []
    for i, c in enumerate(columns):
        fields = {"null_count": F.col(f"n{i}")}
        if with_percent:
            fields["null_percent"] = rounded_ratio(f"(n{i} * 100)", "__rows")
        items.append((c, fields))
    return _unpivot_one_row(counts, items)


def missing_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing values per column: null, or NaN in floating-point columns."""
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}

    def missing(c: str) -> Column:
        col = F.col(c)
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    counts = df.agg(*[F.count_if(missing(c)).alias(f"m{i}") for i, c in enumerate(columns)])
    return _unpivot_one_row(counts, [(c, {"missing_count": F.col(f"m{i}")}) for i, c in enumerate(columns)])


def residual_nulls(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Nulls per raw column left after the time and positivity rules, before the caps."""
    columns = [c for c in RAW_COLUMNS if c in raw.columns]
    valid = raw.where(time_rule(rules, duration_minutes()) & positive_rule(rules))
    return null_counts(valid, columns, with_percent=False)


def long_values(df: DataFrame, exprs: list[Column]) -> DataFrame:
    """Unpivot expressions to rows (k, x): k is the expression's index, x its value.

    Aggregating the long form by the small integer key keeps the generated
    code small (one set of aggregate functions instead of one per column),
    which compiles and runs faster than a very wide single-row aggregate.
    """
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("k"), e.alias("x")) for i, e in enumerate(exprs)])).alias("v")
    ).select("v.k", "v.x")


def describe_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max of numeric columns, as double.

    NaN behaves as a value above every number: a column holding NaN has NaN
    mean, stddev and max, while min ignores it unless every value is NaN.
    """
    columns = columns or [c for c in NUMERIC_COLUMNS if c in df.columns]
    values = long_values(df, [F.col(c).cast("double") for c in columns])
    stats = values.groupBy("k").agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    names = F.array(*[F.lit(c) for c in columns])
    # Every column gets a row, also when the table is empty.
    keys = df.sparkSession.range(len(columns)).select(F.col("id").cast("int").alias("k"))
    return (
        keys.join(stats, "k", "left")
        .select(
            F.element_at(names, F.col("k") + 1).alias("column_name"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            "mean",
            "stddev",
            "min",
            "max",
        )
        .orderBy("k")
    )


def time_range(raw: DataFrame) -> DataFrame:
    """Earliest and latest pickup and drop-off times (nulls ignored)."""
    return raw.agg(
        F.min(PICKUP).alias("earliest_pickup"),
        F.max(PICKUP).alias("latest_pickup"),
        F.min(DROPOFF).alias("earliest_dropoff"),
        F.max(DROPOFF).alias("latest_dropoff"),
    )


def _pickup_out(rules: CleaningRules) -> Column:
    return ~in_range(PICKUP, rules.start, rules.end)


def _dropoff_out(rules: CleaningRules) -> Column:
    return ~in_range(DROPOFF, rules.start, rules.dropoff_end)


def abnormal_time_counts(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose pickup, drop-off, or either, lies outside the study period.

    A null time is not counted.
    """
    p, d = _pickup_out(rules), _dropoff_out(rules)
    return raw.agg(
        F.count_if(p).alias("pickup_out_of_range"),
        F.count_if(d).alias("dropoff_out_of_range"),
        F.count_if(F.coalesce(p, F.lit(False)) | F.coalesce(d, F.lit(False))).alias("either_out_of_range"),
    )


ABNORMAL_ROW_COLUMNS = [PICKUP, DROPOFF, "passenger_count", "trip_distance", "fare_amount", "total_amount"]


def abnormal_time_rows(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, n: int = 20) -> DataFrame:
    """Up to n raw trips with an out-of-period pickup or drop-off, for inspection.

    Which rows is not specified; the limit is the feature (a sample to look
    at), and Spark stops scanning once it has n matches.
    """
    cond = F.coalesce(_pickup_out(rules), F.lit(False)) | F.coalesce(_dropoff_out(rules), F.lit(False))
    return raw.where(cond).select(*ABNORMAL_ROW_COLUMNS).limit(n)


def _invalid_value_rules() -> list[tuple[str, Column]]:
    """Named tests for suspicious passenger, distance, fare, tip and total values."""
    return [
        ("zero_or_negative_passenger_count", F.col("passenger_count") <= 0),
        ("zero_or_negative_trip_distance", F.col("trip_distance") <= 0),
        ("negative_fare_amount", F.col("fare_amount") < 0),
        ("zero_fare_amount", F.col("fare_amount") == 0),
        ("negative_tip_amount", F.col("tip_amount") < 0),
        ("negative_total_amount", F.col("total_amount") < 0),
        ("zero_total_amount", F.col("total_amount") == 0),
    ]


def invalid_value_counts(raw: DataFrame) -> DataFrame:
    """Seven overlapping counts of suspicious passenger, distance, fare, tip and total values."""
    return raw.agg(*[F.count_if(cond).alias(name) for name, cond in _invalid_value_rules()])


def duration_summary(raw: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of the unfiltered duration in minutes."""
    d = duration_minutes()
    return raw.agg(
        F.count(d).alias("count"),
        F.avg(d).alias("mean"),
        F.stddev_samp(d).alias("stddev"),
        F.min(d).alias("min"),
        F.max(d).alias("max"),
    )


def _duration_rules(audit: AuditThresholds) -> list[tuple[str, Column]]:
    d = duration_minutes()
    return [
        ("zero_or_negative_duration", d <= 0),
        ("duration_over_3_hours", d > F.lit(audit.long_minutes)),
        ("duration_over_6_hours", d > F.lit(audit.very_long_minutes)),
    ]


def invalid_duration_counts(raw: DataFrame, audit: AuditThresholds = DEFAULT_AUDIT) -> DataFrame:
    """Non-positive durations and durations above three and six hours (overlapping)."""
    return raw.agg(*[F.count_if(cond).alias(name) for name, cond in _duration_rules(audit)])


# Labels of the raw quality report, in report order.
QUALITY_REPORT_LABELS = [
    "Total rows",
    "Total columns",
    "Raw dataset size MB",
    "Rows with abnormal pickup or drop-off timestamp",
    "Zero or negative passenger count",
    "Zero or negative trip distance",
    "Negative fare amount",
    "Zero fare amount",
    "Negative tip amount",
    "Negative total amount",
    "Zero total amount",
    "Zero or negative trip duration",
    "Trip duration over 3 hours",
    "Trip duration over 6 hours",
]


def _first_path_sizes(listing: DataFrame) -> DataFrame:
    """One row per file name: the size of its earliest-modified listed path."""
    files = listing.select(
        F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"),
        "size_bytes",
        "modified_at",
        "file_path",
    )
    return (
        files.groupBy("file_name")
        .agg(F.min_by(F.struct("size_bytes"), F.struct("modified_at", "file_path")).alias("f"))
        .select("file_name", F.col("f.size_bytes").alias("size_bytes"))
    )


def _to_mb(size_bytes: Column) -> Column:
    return F.round(F.coalesce(size_bytes, F.lit(0)).cast("double") / F.lit(1024.0 * 1024.0), 2)


def landed_size_mb(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """Size in MB (2 places) of the distinct files the raw rows came from.

    Each file name that occurs as a ``source_file`` counts once, with the size
    of its earliest-modified path in the listing (re-landed copies are not
    counted twice).
    """
    names = raw.select(F.col("source_file").alias("file_name")).distinct()
    used = _first_path_sizes(listing).join(names, "file_name", "left_semi")
    return used.agg(_to_mb(F.sum("size_bytes")).alias("size_mb"))


def quality_report(
    raw: DataFrame,
    listing: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    audit: AuditThresholds = DEFAULT_AUDIT,
) -> DataFrame:
    """The 14-metric raw quality report: position, metric, value (double).

    One scan of the raw rows: a single aggregate computes every count and
    gathers the set of source file names (bounded by the number of files, not
    rows).  The names are exploded, sized against the listing (one row per
    name) and folded back into the single report row.
    """
    p, d = _pickup_out(rules), _dropoff_out(rules)
    either = F.coalesce(p, F.lit(False)) | F.coalesce(d, F.lit(False))
    n_cols = len([c for c in raw.columns if c in RAW_DATA_COLUMNS])
    metric_cols = ["m1", "m4"] + [f"m{i}" for i in range(5, 15)]
    counts = raw.agg(
        F.count(F.lit(1)).alias("m1"),
        F.count_if(either).alias("m4"),
        *[F.count_if(cond).alias(f"m{5 + i}") for i, (_, cond) in enumerate(_invalid_value_rules())],
        *[F.count_if(cond).alias(f"m{12 + i}") for i, (_, cond) in enumerate(_duration_rules(audit))],
        F.collect_set("source_file").alias("names"),
    )
    per_name = counts.select(*metric_cols, F.explode_outer("names").alias("file_name"))
    sized = per_name.join(_first_path_sizes(listing), "file_name", "left")
    row = sized.agg(
        *[F.first(c).alias(c) for c in metric_cols],
        _to_mb(F.sum("size_bytes")).alias("size_mb"),
    )
    values = {1: F.col("m1"), 2: F.lit(n_cols), 3: F.col("size_mb")}
    for i in range(4, 15):
        values[i] = F.col(f"m{i}")
    structs = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(label).alias("metric"),
            values[i].cast("double").alias("value"),
        )
        for i, label in enumerate(QUALITY_REPORT_LABELS, start=1)
    ]
    return row.select(F.inline(F.array(*structs)))


REPORT_TITLE = "Raw trips: size and doubtful values"


def quality_report_lines(report: DataFrame) -> DataFrame:
    """The report as ordered 'label: value' lines.

    Counts are written as plain integers; the size in MB in its shortest
    2-place decimal form (660.90 as 660.9, 12.00 as 12.0).
    """
    as_int = F.col("value").cast("decimal(38,0)").cast("string")
    two_places = F.col("value").cast("decimal(38,2)").cast("string")
    shortest = F.regexp_replace(two_places, r"(\.\d)0$", "$1")
    text = F.when(F.col("metric") == "Raw dataset size MB", shortest).otherwise(as_int)
    return report.select(
        F.col("position").cast("int").alias("line_number"),
        F.concat(F.col("metric"), F.lit(": "), text).alias("line"),
    ).orderBy("line_number")


def threshold_counts(valid: DataFrame, thresholds=None) -> DataFrame:
    """Valid trips strictly above each candidate cap; NaN counts as above every cap."""
    thresholds = thresholds or CANDIDATE_CAPS
    items = [(c, t) for c, ts in thresholds for t in ts]
    row = valid.agg(*[F.count_if(F.col(c) > F.lit(t)).alias(f"a{i}") for i, (c, t) in enumerate(items)])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(float(t)).alias("threshold"),
            F.col(f"a{i}").alias("rows_above"),
        )
        for i, (c, t) in enumerate(items)
    ]
    return row.select(F.inline(F.array(*structs)))


# SQL statements of the same results, over the plain tables (DuckDB dialect).
_RAW_COLS = [c.strip() for c in RAW_COLUMN_LIST.split(",")]
_NUMERIC = list(NUMERIC_COLUMNS)
_TYPES = {f.name: type_name(f.dataType) for f in RAW_SCHEMA.fields}


def _long_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


TABLE_SHAPE_SQL = WITH_RAW + "SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(19 AS INTEGER) AS column_count FROM raw_trips"

COLUMN_CATALOG_SQL = WITH_RAW + _long_sql(
    [
        f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
        f"'{_TYPES[c]}' AS data_type, CAST(count({c}) AS BIGINT) AS non_null_count FROM raw_trips"
        for i, c in enumerate(_RAW_COLS)
    ]
)
NULL_COUNTS_SQL = WITH_RAW + _long_sql(
    [
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
        f"CASE WHEN count(*) = 0 THEN NULL ELSE CAST(((20000 * count(*) FILTER (WHERE {c} IS NULL) + count(*)) "
        f"// (2 * count(*))) / 100.0 AS DOUBLE) END AS null_percent FROM raw_trips"
        for c in _RAW_COLS
    ]
)
MISSING_COUNTS_SQL = WITH_RAW + _long_sql(
    [
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if _TYPES[c] == "double" else "")
        + ") AS BIGINT) AS missing_count FROM raw_trips"
        for c in _RAW_COLS
    ]
)
RESIDUAL_NULLS_SQL = WITH_VALID + _long_sql(
    [
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM valid_trips"
        for c in _RAW_COLS
    ]
)
DESCRIBE_COLUMNS_SQL = WITH_RAW + _long_sql(
    [
        f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
        f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
        f"CAST(max({c}) AS DOUBLE) AS max FROM raw_trips"
        for c in _NUMERIC
    ]
)
TIME_RANGE_SQL = WITH_RAW + (
    "SELECT min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup, "
    "min(tpep_dropoff_datetime) AS earliest_dropoff, max(tpep_dropoff_datetime) AS latest_dropoff FROM raw_trips"
)
_P_OUT = "NOT (tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01')"
_D_OUT = "NOT (tpep_dropoff_datetime >= TIMESTAMP '2024-01-01' AND tpep_dropoff_datetime < TIMESTAMP '2025-01-02')"
ABNORMAL_TIME_COUNTS_SQL = WITH_RAW + (
    f"SELECT CAST(count(*) FILTER (WHERE {_P_OUT}) AS BIGINT) AS pickup_out_of_range, "
    f"CAST(count(*) FILTER (WHERE {_D_OUT}) AS BIGINT) AS dropoff_out_of_range, "
    f"CAST(count(*) FILTER (WHERE coalesce({_P_OUT}, false) OR coalesce({_D_OUT}, false)) AS BIGINT) "
    "AS either_out_of_range FROM raw_trips"
)
INVALID_VALUE_COUNTS_SQL = WITH_RAW + (
    "SELECT CAST(count(*) FILTER (WHERE passenger_count <= 0) AS BIGINT) AS zero_or_negative_passenger_count, "
    "CAST(count(*) FILTER (WHERE trip_distance <= 0) AS BIGINT) AS zero_or_negative_trip_distance, "
    "CAST(count(*) FILTER (WHERE fare_amount < 0) AS BIGINT) AS negative_fare_amount, "
    "CAST(count(*) FILTER (WHERE fare_amount = 0) AS BIGINT) AS zero_fare_amount, "
    "CAST(count(*) FILTER (WHERE tip_amount < 0) AS BIGINT) AS negative_tip_amount, "
    "CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_total_amount, "
    "CAST(count(*) FILTER (WHERE total_amount = 0) AS BIGINT) AS zero_total_amount FROM raw_trips"
)
DURATION_SUMMARY_SQL = WITH_RAW + (
    f"SELECT CAST(count({DURATION_SQL}) AS BIGINT) AS count, avg({DURATION_SQL}) AS mean, "
    f"stddev_samp({DURATION_SQL}) AS stddev, min({DURATION_SQL}) AS min, max({DURATION_SQL}) AS max FROM raw_trips"
)
INVALID_DURATION_COUNTS_SQL = WITH_RAW + (
    f"SELECT CAST(count(*) FILTER (WHERE {DURATION_SQL} <= 0) AS BIGINT) AS zero_or_negative_duration, "
    f"CAST(count(*) FILTER (WHERE {DURATION_SQL} > 180) AS BIGINT) AS duration_over_3_hours, "
    f"CAST(count(*) FILTER (WHERE {DURATION_SQL} > 360) AS BIGINT) AS duration_over_6_hours FROM raw_trips"
)
THRESHOLD_COUNTS_SQL = WITH_VALID + _long_sql(
    [
        f"SELECT '{c}' AS column_name, CAST({t} AS DOUBLE) AS threshold, "
        f"CAST(count(*) FILTER (WHERE {c} > {t}) AS BIGINT) AS rows_above FROM valid_trips"
        for c, ts in (
            ("trip_distance", (50, 100, 200)),
            ("fare_amount", (200, 500, 1000)),
            ("total_amount", (300, 600, 1000)),
            ("trip_duration_minutes", (120, 180)),
        )
        for t in ts
    ]
)
_SIZE_SQL = (
    "(SELECT round(coalesce(sum(size_bytes), 0) / (1024.0 * 1024.0), 2) FROM ("
    "SELECT regexp_extract(file_path, '([^/]*)$', 1) AS file_name, "
    "arg_min(size_bytes, (modified_at, file_path)) AS size_bytes FROM trip_files GROUP BY 1) f "
    "WHERE file_name IN (SELECT source_file FROM raw_trips))"
)
QUALITY_REPORT_SQL = WITH_RAW + (
    ", t AS (SELECT *, " + DURATION_SQL + " AS d FROM raw_trips), m AS (SELECT "
    "count(*) AS m1, "
    f"count(*) FILTER (WHERE coalesce({_P_OUT}, false) OR coalesce({_D_OUT}, false)) AS m4, "
    "count(*) FILTER (WHERE passenger_count <= 0) AS m5, count(*) FILTER (WHERE trip_distance <= 0) AS m6, "
    "count(*) FILTER (WHERE fare_amount < 0) AS m7, count(*) FILTER (WHERE fare_amount = 0) AS m8, "
    "count(*) FILTER (WHERE tip_amount < 0) AS m9, count(*) FILTER (WHERE total_amount < 0) AS m10, "
    "count(*) FILTER (WHERE total_amount = 0) AS m11, count(*) FILTER (WHERE d <= 0) AS m12, "
    "count(*) FILTER (WHERE d > 180) AS m13, count(*) FILTER (WHERE d > 360) AS m14 FROM t) "
    "SELECT CAST(position AS INTEGER) AS position, metric, CAST(value AS DOUBLE) AS value FROM (VALUES "
    + ", ".join(
        f"({i}, '{label}', " + ("(SELECT m1 FROM m)" if i == 1 else "19" if i == 2 else _SIZE_SQL if i == 3 else f"(SELECT m{i} FROM m)") + ")"
        for i, label in enumerate(QUALITY_REPORT_LABELS, start=1)
    )
    + ") v(position, metric, value) ORDER BY position"
)
