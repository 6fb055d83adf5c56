"""Quantiles and column profiles: exact order statistics and approximate quantiles.

Exact quantiles are found by distributed selection instead of a global sort
or Spark's ``percentile`` (which keeps every distinct value of a group in one
task).  For each wanted rank the value range is narrowed to a bracket: the
values of a bracket are counted in bins of equal width, and the bin that holds
the rank becomes the next bracket.  Once a bracket holds at most
``max_bracket_rows`` rows its distinct values are counted and ranked with a
window that only sees that bracket.  Each step reads one column at a time and
keeps a few thousand counts for it, so its work grows with the rows alone, and
no task ever ranks more than ``max_bracket_rows`` values.  Only these counts
and a few numbers per wanted rank reach the driver.

Approximate quantiles are one ``percentile_approx`` aggregate (rank error at
most ``rel_error * n``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.operators.parallel import spread
from cabmeter.operators.trip_sql import WITH_RAW, WITH_VALID
from cabmeter.rules import QUANTILE_COLUMNS, TAIL_PROBABILITIES
from cabmeter.schema import NUMERIC_COLUMNS, RAW_SCHEMA, TIMESTAMP_COLUMNS, type_name


@dataclass
class _Target:
    column: str
    rank: int  # 1-based rank among the column's non-missing values
    below: int = 0  # values strictly below ``lo``
    inside: int = 0  # values in [lo, hi]
    lo: float | None = None  # None: unbounded
    hi: float | None = None
    settled: bool = False  # no further narrowing
    value: float | None = None  # known once the bracket holds a single value


def _in_bracket(x: Column, lo: float | None, hi: float | None) -> Column:
    cond = x.isNotNull()
    if lo is not None:
        cond = cond & (x >= F.lit(lo))
    if hi is not None:
        cond = cond & (x <= F.lit(hi))
    return cond


def _bracket_values(df: DataFrame, columns: dict[str, Column], brackets: list[tuple]) -> DataFrame:
    """(gid, x): the values in each bracket (column, lo, hi), numbered by its place in the list.

    Every bracket has its own scan, which reads only the columns it needs.
    """
    frames = [
        df.select(F.lit(gid).alias("gid"), columns[column].alias("x")).where(_in_bracket(F.col("x"), lo, hi))
        for gid, (column, lo, hi) in enumerate(brackets)
    ]
    return reduce(DataFrame.unionAll, frames)


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(math.inf), x)


def _count_bins(df: DataFrame, columns: dict[str, Column], brackets: list[tuple], accuracy: int) -> list[list[tuple]]:
    """Per bracket, (rows, least value, greatest value) of each bin that has rows, in ascending order.

    Infinite values and NaN, which ranks last, have bins of their own.
    """
    whole = sorted({c for c, lo, _ in brackets if lo is None})
    ends = {}
    if whole:
        row = df.agg(*[f(_finite(columns[c])) for c in whole for f in (F.min, F.max)]).first()
        ends = {c: (row[2 * i], row[2 * i + 1]) for i, c in enumerate(whole)}
    edges = [(gid, *(ends[c] if lo is None else (lo, hi))) for gid, (c, lo, hi) in enumerate(brackets)]
    # Halves, because the width of a range may exceed the largest double.
    scales = {gid: (lo / 2, hi / 2 - lo / 2) for gid, lo, hi in edges if lo is not None and hi / 2 > lo / 2}
    frames = []
    for gid, bracket in enumerate(brackets):
        x = F.col("x")
        start, width = scales.get(gid, (0.0, 0.0))
        place = F.floor((_finite(x) / 2 - F.lit(start)) / F.lit(width) * accuracy) if width else F.lit(0)
        place = F.when(F.isnan(x), accuracy + 2).when(x == math.inf, accuracy + 1).when(x == -math.inf, -1).otherwise(place)
        frames.append(_bracket_values(df, columns, [bracket]).select(F.lit(gid).alias("gid"), place.cast("int").alias("bin"), "x"))
    rows = (
        reduce(DataFrame.unionAll, frames)
        .groupBy("gid", "bin")
        .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
        .collect()
    )
    bins: list[list[tuple]] = [[] for _ in brackets]
    for r in sorted(rows, key=lambda r: (r["gid"], r["bin"])):
        bins[r["gid"]].append((r["n"], r["lo"], r["hi"]))
    return bins


def order_statistics(
    df: DataFrame,
    columns: dict[str, Column],
    ranks: dict[str, list[int]],
    counts: dict[str, int],
    max_bracket_rows: int = 1_000_000,
    accuracy: int = 4096,
    max_rounds: int = 8,
) -> dict[tuple[str, int], float]:
    """Exact k-th smallest values of several columns.

    ``columns`` maps a name to a double expression whose missing values are
    null; ``ranks`` lists the 1-based ranks wanted per name; ``counts`` gives
    each name's number of non-null values.  A step divides a bracket into
    ``accuracy`` bins.  Returns {(name, rank): value}.
    """
    targets = []
    for name, rs in ranks.items():
        for r in sorted(set(rs)):
            if 1 <= r <= counts[name]:
                targets.append(_Target(name, r, 0, counts[name]))
    if not targets:
        return {}

    for _ in range(max_rounds):
        wide = [t for t in targets if not t.settled and t.inside > max_bracket_rows]
        if not wide:
            break
        # Targets sharing a column and bracket share its bins.
        brackets = list(dict.fromkeys((t.column, t.lo, t.hi) for t in wide))
        bins = dict(zip(brackets, _count_bins(df, columns, brackets, accuracy)))
        for t in wide:
            before = t.inside
            for n, lo, hi in bins[t.column, t.lo, t.hi]:
                if t.rank <= t.below + n:
                    break
                t.below += n
            t.lo, t.hi, t.inside = lo, hi, n
            if lo == hi or math.isnan(lo):
                # A bracket of one repeated value: that value has the rank.
                t.value, t.settled = lo, True
            elif n == before and t.lo / 2 == t.hi / 2:
                # Too narrow to divide: rank inside the current bracket.
                t.settled = True

    resolved = {(t.column, t.rank): t.value for t in targets if t.value is not None}
    open_targets = [t for t in targets if t.value is None]
    if open_targets:
        resolved.update(_pick_in_brackets(df, columns, open_targets))
    return resolved


def _pick_in_brackets(
    df: DataFrame, columns: dict[str, Column], targets: list[_Target]
) -> dict[tuple[str, int], float]:
    """Rank the distinct values inside each bracket and pick each target's value.

    Targets sharing a bracket (a column, lo, hi) share one ranking.
    """
    brackets = list(dict.fromkeys((t.column, t.lo, t.hi) for t in targets))
    target_df = df.sparkSession.createDataFrame(
        [(i, brackets.index((t.column, t.lo, t.hi)), t.rank - t.below) for i, t in enumerate(targets)],
        "tid int, gid int, need long",
    )
    per_value = _bracket_values(df, columns, brackets).groupBy("gid", "x").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("gid").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_value.withColumn("cum", F.sum("n").over(running))
    picked = (
        ranked.join(F.broadcast(target_df), "gid")
        .where(F.col("cum") >= F.col("need"))
        .groupBy("tid")
        .agg(F.min("x").alias("x"))
        .collect()
    )
    return {(targets[r["tid"]].column, targets[r["tid"]].rank): r["x"] for r in picked}


def _interpolation_ranks(n: int, p: float) -> tuple[int, int, float]:
    """1-based ranks around position h = (n - 1) * p and the interpolation weight."""
    h = Fraction(str(p)) * (n - 1)
    lo = math.floor(h)
    hi = math.ceil(h)
    return lo + 1, hi + 1, float(h - lo)


def _profile_expressions(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Per column, a double expression with null for missing (null or NaN) values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in columns:
        t = types[c]
        col = F.col(c)
        if isinstance(t, (T.TimestampNTZType, T.TimestampType)):
            out[c] = F.unix_timestamp(col).cast("double")
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            out[c] = F.when(~F.isnan(col), col).cast("double")
        elif isinstance(t, T.NumericType):
            out[c] = col.cast("double")
    return out


def _column_stats(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    """One pass over ``columns``: rows, non-null and missing counts, and for
    numeric and time columns count, mean, sample stddev, min and max.

    Missing means null, or NaN in floating-point columns; the numeric
    statistics ignore both.  Each column is scanned by itself as (k, x, flags)
    and aggregated by its number k.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = _profile_expressions(df, columns)
    frames = []
    for i, c in enumerate(columns):
        col = F.col(c)
        missing = col.isNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(col)
        frames.append(
            df.select(
                F.lit(i).alias("k"),
                exprs.get(c, F.lit(None).cast("double")).alias("x"),
                col.isNotNull().alias("present"),
                missing.alias("missing"),
            )
        )
    rows = (
        reduce(DataFrame.unionAll, frames)
        .groupBy("k")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("present").alias("non_null"),
            F.count_if("missing").alias("missing_count"),
            F.count("x").alias("n"),
            F.avg("x").alias("mean"),
            F.stddev_samp("x").alias("sd"),
            F.min("x").alias("min"),
            F.max("x").alias("max"),
        )
        .collect()
    )
    stats = {
        c: {"rows": 0, "non_null": 0, "missing": 0, "count": 0, "mean": None, "stddev": None,
            "min": None, "max": None, "numeric": c in exprs}
        for c in columns
    }
    for r in rows:
        stats[columns[r["k"]]].update(
            rows=r["rows"], non_null=r["non_null"], missing=r["missing_count"], count=r["n"],
            mean=r["mean"], stddev=r["sd"], min=r["min"], max=r["max"],
        )
    return stats


def _add_quantiles(
    df: DataFrame,
    stats: dict[str, dict],
    probabilities: tuple[float, ...],
    max_bracket_rows: int,
) -> None:
    """Add exact linearly interpolated quantiles (keys = probabilities) to ``stats``."""
    exprs = _profile_expressions(df, [c for c, s in stats.items() if s["numeric"]])
    ranks = {
        c: [r for p in probabilities for r in _interpolation_ranks(stats[c]["count"], p)[:2]]
        for c in exprs
        if stats[c]["count"]
    }
    values = order_statistics(df, exprs, ranks, {c: stats[c]["count"] for c in exprs}, max_bracket_rows)
    for c, s in stats.items():
        for p in probabilities:
            if not s["numeric"] or not s["count"]:
                s[p] = None
                continue
            r_lo, r_hi, w = _interpolation_ranks(s["count"], p)
            a, b = values[(c, r_lo)], values[(c, r_hi)]
            s[p] = a + w * (b - a) if w else a


def exact_column_summary(
    df: DataFrame,
    columns: list[str],
    probabilities: tuple[float, ...] = (0.25, 0.5, 0.75),
    max_bracket_rows: int = 1_000_000,
) -> dict[str, dict]:
    """count, mean, sample stddev, min, exact interpolated quantiles and max.

    Timestamps are profiled as epoch seconds of their wall-clock time; nulls
    and NaN are ignored.  Returns {column: {stat: value}}; columns that are
    not numeric or temporal are absent.
    """
    numeric = list(_profile_expressions(df, columns))
    if not numeric:
        return {}
    stats = _column_stats(df, numeric)
    _add_quantiles(df, stats, probabilities, max_bracket_rows)
    return stats


QUARTILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("q25", T.DoubleType()),
        T.StructField("q50", T.DoubleType()),
        T.StructField("q75", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)

PROFILE_COLUMNS = NUMERIC_COLUMNS + TIMESTAMP_COLUMNS


def quartile_summary(
    df: DataFrame, columns: list[str] | None = None, max_bracket_rows: int = 1_000_000
) -> DataFrame:
    """Per column: count, mean, stddev, min, exact interpolated quartiles, max."""
    spark = df.sparkSession
    columns = columns or [c for c in PROFILE_COLUMNS if c in df.columns]
    stats = exact_column_summary(df, columns, max_bracket_rows=max_bracket_rows)
    rows = [
        (c, s["count"], s["mean"], s["stddev"], s["min"], s[0.25], s[0.5], s[0.75], s["max"])
        for c, s in stats.items()
    ]
    return spark.createDataFrame(rows, QUARTILE_SCHEMA)


MONTH_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column_position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("non_null_count", T.LongType()),
        T.StructField("missing_count", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
    ]
)


def column_profile(df: DataFrame, columns: list[str], max_bracket_rows: int = 1_000_000) -> DataFrame:
    """Column-by-column profile: type, row, non-null and missing counts, and
    (for numeric and time columns) mean, stddev, min, exact quartiles and max.

    Missing means null, or NaN in floating-point columns.  Counts and moments
    come from one pass; the quartiles from the exact selection.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    stats = _column_stats(df, columns)
    _add_quantiles(df, stats, (0.25, 0.5, 0.75), max_bracket_rows)
    rows = []
    for i, c in enumerate(columns):
        s = stats[c]
        has = bool(s["numeric"] and s["count"])
        rows.append(
            (
                i + 1,
                c,
                type_name(types[c]),
                s["rows"],
                s["non_null"],
                s["missing"],
                s["mean"] if has else None,
                s["stddev"] if has else None,
                s["min"] if has else None,
                s[0.25] if has else None,
                s[0.5] if has else None,
                s[0.75] if has else None,
                s["max"] if has else None,
            )
        )
    return spark.createDataFrame(rows, MONTH_PROFILE_SCHEMA)


TAIL_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def _nan_aware(df: DataFrame, columns) -> dict[str, Column]:
    return {c: F.col(c).cast("double") for c in columns}


def exact_quantile_profile(
    valid: DataFrame,
    columns: tuple[str, ...] = QUANTILE_COLUMNS,
    probabilities: tuple[float, ...] = TAIL_PROBABILITIES,
    max_bracket_rows: int = 1_000_000,
) -> DataFrame:
    """Exact tail quantiles: the smallest v with at least p * n values <= v.

    NaN ranks above every number, so a rank beyond the non-NaN values is NaN.
    """
    spark = valid.sparkSession
    raw = _nan_aware(valid, columns)
    numbers = {c: F.when(~F.isnan(x), x) for c, x in raw.items()}
    row = valid.agg(
        *[F.count(x).alias(f"n{i}") for i, x in enumerate(raw.values())],
        *[F.count(x).alias(f"num{i}") for i, x in enumerate(numbers.values())],
    ).first()
    n = {c: row[f"n{i}"] for i, c in enumerate(columns)}
    num = {c: row[f"num{i}"] for i, c in enumerate(columns)}
    wanted = {c: [max(1, math.ceil(Fraction(str(p)) * n[c])) for p in probabilities] for c in columns}
    values = order_statistics(
        valid,
        numbers,
        {c: [r for r in rs if r <= num[c]] for c, rs in wanted.items()},
        num,
        max_bracket_rows,
    )
    rows = []
    for c in columns:
        for p, r in zip(probabilities, wanted[c]):
            if n[c] == 0:
                v = None
            elif r > num[c]:
                v = float("nan")
            else:
                v = values[(c, r)]
            rows.append((c, float(p), v))
    return spark.createDataFrame(rows, TAIL_SCHEMA)


def quantile_profile(
    valid: DataFrame,
    columns: tuple[str, ...] = QUANTILE_COLUMNS,
    probabilities: tuple[float, ...] = TAIL_PROBABILITIES,
    rel_error: float = 0.01,
) -> DataFrame:
    """Approximate tail quantiles in one aggregate (rank error <= rel_error * n).

    NaN ranks above every number: it enters the sketch as +infinity, and a
    +infinity answer is read back as NaN unless the column holds enough real
    infinities to reach that rank.  With ``rel_error`` 0 the exact profile is
    returned instead.
    """
    if rel_error <= 0:
        return exact_quantile_profile(valid, columns, probabilities)
    accuracy = max(1, int(round(1 / rel_error)))
    inf = float("inf")
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        ranked = F.when(F.isnan(x), F.lit(inf)).otherwise(x)
        aggs += [
            F.percentile_approx(ranked, list(probabilities), accuracy).alias(f"q{i}"),
            F.count(x).alias(f"n{i}"),
            F.count_if(x == F.lit(inf)).alias(f"inf{i}"),
            F.count_if(F.isnan(x)).alias(f"nan{i}"),
        ]
    row = valid.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        for j, p in enumerate(probabilities):
            q = F.element_at(F.col(f"q{i}"), j + 1)
            finite_or_inf = F.col(f"n{i}") - F.col(f"nan{i}")
            value = (
                F.when(
                    (q == F.lit(inf))
                    & (F.col(f"nan{i}") > 0)
                    & ((F.col(f"inf{i}") == 0) | (F.lit(p) * F.col(f"n{i}") > finite_or_inf)),
                    F.lit(float("nan")),
                ).otherwise(q)
            )
            structs.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(float(p)).alias("probability"),
                    value.cast("double").alias("value"),
                )
            )
    return row.select(F.inline(F.array(*structs)))


def approx_quartile_summary(df: DataFrame, columns: list[str] | None = None, rel_error: float = 0.01) -> DataFrame:
    """count, min and max exact; quartiles within rel_error * n ranks; one aggregate."""
    columns = columns or [c for c in PROFILE_COLUMNS if c in df.columns]
    exprs = _profile_expressions(df, columns)
    narrow = spread(df.select(*[x.alias(f"c{i}") for i, x in enumerate(exprs.values())]))
    exprs = {c: F.col(f"c{i}") for i, c in enumerate(exprs)}
    df = narrow
    accuracy = max(1, int(round(1 / rel_error)))
    aggs = []
    for i, x in enumerate(exprs.values()):
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"min{i}").alias("min"),
            F.element_at(F.col(f"q{i}"), 1).alias("q25"),
            F.element_at(F.col(f"q{i}"), 2).alias("q50"),
            F.element_at(F.col(f"q{i}"), 3).alias("q75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(exprs)
    ]
    return row.select(F.inline(F.array(*structs)))


# SQL statements of the same results, over the plain tables (DuckDB dialect).
EXACT_QUANTILE_PROFILE_SQL = WITH_VALID + "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, CAST({p} AS DOUBLE) AS probability, CAST(x AS DOUBLE) AS value "
        f"FROM (SELECT {c} AS x, row_number() OVER (ORDER BY {c}) AS rn, count(*) OVER () AS n "
        f"FROM valid_trips WHERE {c} IS NOT NULL) WHERE rn = greatest(1, ceil({p} * n))"
        for c in QUANTILE_COLUMNS
        for p in TAIL_PROBABILITIES
    ]
)


def _value_sql(c: str) -> str:
    if c in TIMESTAMP_COLUMNS:
        return f"CAST(epoch({c}) AS DOUBLE)"
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


QUARTILE_SUMMARY_SQL = WITH_RAW + "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, "
        "stddev_samp(x) AS stddev, min(x) AS min, quantile_cont(x, 0.25) AS q25, "
        "quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max "
        f"FROM (SELECT {_value_sql(c)} AS x FROM raw_trips)"
        for c in PROFILE_COLUMNS
    ]
)

_RAW_TYPES = {f.name: type_name(f.dataType) for f in RAW_SCHEMA.fields if f.name != "source_file"}


def _profile_sql(c: str, i: int) -> str:
    missing = f"{c} IS NULL" + (f" OR isnan({c})" if _RAW_TYPES[c] == "double" else "")
    names = ["mean", "stddev", "min_value", "q1", "median", "q3", "max_value"]
    if _RAW_TYPES[c] == "string":
        exprs = ["NULL"] * 7
        x = "NULL"
    else:
        exprs = [
            "avg(x)", "stddev_samp(x)", "min(x)", "quantile_cont(x, 0.25)",
            "quantile_cont(x, 0.5)", "quantile_cont(x, 0.75)", "max(x)",
        ]
        x = _value_sql(c)
    stats = ", ".join(f"CAST({e} AS DOUBLE) AS {n}" for e, n in zip(exprs, names))
    return (
        f"SELECT CAST({i} AS INTEGER) AS column_position, '{c}' AS column_name, '{_RAW_TYPES[c]}' AS data_type, "
        f"CAST(count(*) AS BIGINT) AS row_count, CAST(count({c}) AS BIGINT) AS non_null_count, "
        f"CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS missing_count, {stats} "
        f"FROM (SELECT *, {x} AS x FROM month_rows)"
    )


MONTH_FILE_PROFILE_SQL = (
    WITH_RAW
    + ", month_rows AS (SELECT * FROM raw_trips WHERE source_file = 'yellow_tripdata_2024-01.parquet')\n"
    + "\nUNION ALL\n".join(_profile_sql(c, i) for i, c in enumerate(_RAW_TYPES, start=1))
)
