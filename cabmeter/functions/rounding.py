"""Exact means and half-away-from-zero rounding.

Money and distance values carry two decimal places.  Averaging them as doubles
and rounding the result can land on the wrong side of a half cent, so means
are computed from integer sums (cents, or whole seconds for durations) and
rounded with integer arithmetic: for a ratio ``num / den`` with ``den > 0``,
``floor((200 * |num| + den) / (2 * den)) / 100`` carries the sign of ``num``.
All sums are partial-aggregation friendly (map-side combine before the
shuffle), so hot groups are reduced before they move.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c, scale: int = 100) -> Column:
    """A 2-place value as an exact integer count of hundredths; NaN and null give null.

    Counts are bigint: per-group sums stay primitive additions (a bigint sum
    holds 9.2e16 dollars in cents; ANSI mode raises instead of wrapping).
    """
    col = _col(c)
    return F.when(~F.isnan(col), F.round(col * F.lit(scale))).cast("bigint")


def rounded_ratio(num: str, den: str, places: int = 2) -> Column:
    """SQL ``num / den`` rounded half away from zero to ``places`` decimals, as double.

    ``num`` is an exact (integral or decimal) SQL expression and ``den`` a
    positive integral one; the quotient uses Spark's exact integral ``div``.
    Null when ``den`` is zero or null.
    """
    unit = 10**places
    # Widened once per group, so the scaled sum cannot overflow.
    whole = F.expr(f"(cast(abs({num}) as decimal(38,0)) * {2 * unit} + ({den})) div (({den}) * 2)")
    signed = F.when(F.expr(f"{num}") < 0, -whole).otherwise(whole)
    return F.when(F.expr(f"{den}") > 0, signed.cast("double") / F.lit(float(unit)))


class _MeanParts:
    """Aggregate pieces of an exact mean, combined into a result after grouping."""

    def __init__(self, c, name: str, scale: int):
        col = _col(c)
        units = cents(col, scale)
        self.sum_name = f"__{name}_sum"
        self.n_name = f"__{name}_n"
        self.nan_name = f"__{name}_nan"
        self.scale = scale
        self.aggs = [
            F.sum(units).alias(self.sum_name),
            F.count(units).alias(self.n_name),
            F.max(F.isnan(col).cast("int")).alias(self.nan_name),
        ]

    def _finish(self, value: Column) -> Column:
        nan = F.col(self.nan_name) == 1
        return F.when(nan, F.lit(float("nan"))).otherwise(value)

    def rounded(self, places: int = 2) -> Column:
        den = f"(`{self.n_name}` * {self.scale})"
        return self._finish(rounded_ratio(f"`{self.sum_name}`", den, places))

    def unrounded(self) -> Column:
        den = F.col(self.n_name) * F.lit(self.scale)
        return self._finish(
            F.when(den > 0, F.col(self.sum_name).cast("double") / den.cast("double"))
        )

    @property
    def helper_columns(self) -> list[str]:
        return [self.sum_name, self.n_name, self.nan_name]


def exact_mean(c, name: str, scale: int = 100) -> _MeanParts:
    """Pieces of the exact mean of a column whose values are multiples of 1/scale.

    Use ``parts.aggs`` inside ``groupBy().agg`` and ``parts.rounded()`` or
    ``parts.unrounded()`` afterwards; a NaN in a group makes its mean NaN.
    """
    return _MeanParts(c, name, scale)


def grouped_exact_means(df, keys, specs, drop_helpers: bool = True):
    """Group ``df`` by ``keys`` and compute exact means.

    ``specs`` is a list of ``(output_name, column, scale, rounded)``.  Returns
    the grouped DataFrame with ``trip_count`` and the requested means.
    """
    parts = [(out, exact_mean(c, out, scale), rounded) for out, c, scale, rounded in specs]
    aggs = [F.count(F.lit(1)).alias("trip_count")]
    for _, p, _ in parts:
        aggs.extend(p.aggs)
    grouped = df.groupBy(*keys).agg(*aggs)
    for out, p, rounded in parts:
        grouped = grouped.withColumn(out, p.rounded() if rounded else p.unrounded())
    if drop_helpers:
        grouped = grouped.drop(*[h for _, p, _ in parts for h in p.helper_columns])
    return grouped
