"""Exact order statistics by bracketing, checked against a brute-force sort."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cabmeter.operators.quantiles import (
    _count_bins,
    approx_quartile_summary,
    exact_quantile_profile,
    order_statistics,
    quantile_profile,
)


def _values(n, seed):
    rnd = random.Random(seed)
    # Heavy repeats, a long tail and negative values.
    return [float(rnd.choice([rnd.randint(0, 50), rnd.randint(-5, 5), rnd.expovariate(0.01)])) for _ in range(n)]


@pytest.mark.parametrize("max_bracket_rows", [50, 1_000_000])
def test_order_statistics_match_sorting(spark, max_bracket_rows):
    xs = _values(3000, 7)
    ys = _values(2000, 8) + [None] * 10
    rows = [(x, ys[i] if i < len(ys) else None) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(5)
    want_a = [1, 2, 750, 1500, 2999, 3000]
    want_b = [1, 1000, 2000]
    got = order_statistics(
        df,
        {"a": F.col("a"), "b": F.col("b")},
        {"a": want_a, "b": want_b},
        {"a": 3000, "b": 2000},
        max_bracket_rows=max_bracket_rows,
        accuracy=100,
    )
    sa, sb = sorted(xs), sorted(y for y in ys if y is not None)
    for r in want_a:
        assert got[("a", r)] == sa[r - 1]
    for r in want_b:
        assert got[("b", r)] == sb[r - 1]


def test_one_step_counts_every_value_in_a_bin(spark):
    # Made-up values: one far outlier leaves the others in one bin until the next step.
    values = [-math.inf, -2.0, 0.5, 0.5, 0.75, 1e300, math.inf, None]
    df = spark.createDataFrame([(v,) for v in values], "a double").repartition(3)
    whole, part = _count_bins(df, {"a": F.col("a")}, [("a", None, None), ("a", -2.0, 0.75)], 100)
    assert whole == [(1, -math.inf, -math.inf), (4, -2.0, 0.75), (1, 1e300, 1e300), (1, math.inf, math.inf)]
    assert part == [(1, -2.0, -2.0), (2, 0.5, 0.5), (1, 0.75, 0.75)]
    ranks = list(range(1, 8))
    got = order_statistics(df, {"a": F.col("a")}, {"a": ranks}, {"a": 7}, max_bracket_rows=1)
    assert [got["a", r] for r in ranks] == values[:7]


def test_exact_tail_quantiles_rank_nan_last(spark):
    # Made-up trips: 7 numbers and 3 NaN distances.
    vals = [1.0, 2.0, 2.0, 3.0, 5.0, 8.0, 13.0, float("nan"), float("nan"), float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "trip_distance double")
    out = {
        r["probability"]: r["value"]
        for r in exact_quantile_profile(df, ("trip_distance",), (0.1, 0.5, 0.7, 0.75, 0.99)).collect()
    }
    assert out[0.1] == 1.0  # ceil(1.0) = rank 1
    assert out[0.5] == 5.0  # rank 5
    assert out[0.7] == 13.0  # rank 7
    assert math.isnan(out[0.75])  # rank 8 is a NaN
    assert math.isnan(out[0.99])


def test_approx_quantiles_within_rank_error(spark):
    xs = _values(5000, 3)
    df = spark.createDataFrame([(x,) for x in xs], "trip_distance double").repartition(4)
    s = sorted(xs)
    n = len(s)
    for r in quantile_profile(df, ("trip_distance",), (0.25, 0.5, 0.99)).collect():
        v, p = r["value"], r["probability"]
        lo = sum(1 for x in s if x < v)
        hi = sum(1 for x in s if x <= v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    row = approx_quartile_summary(df, ["trip_distance"]).collect()[0]
    assert row["count"] == n and row["min"] == s[0] and row["max"] == s[-1]


def _rank_ok(df, column, value, p, n, tol):
    x = F.col(column).cast("double")
    if value is None:
        return n == 0
    if math.isnan(value):
        below = df.where(~F.isnan(x)).count()
        return p * n >= below - tol
    lo = df.where(x < value).count()
    hi = df.where(x <= value).count()
    return lo - tol <= p * n <= hi + tol


def test_approx_profiles_on_trips_within_rank_error(spark, sf01):
    from cabmeter.operators.cleaning import valid_trips
    from cabmeter.plans.tables import raw_trips

    raw = raw_trips(spark, sf01)
    valid = valid_trips(raw).cache()
    n = valid.count()
    for r in quantile_profile(valid).collect():
        assert _rank_ok(valid, r["column_name"], r["value"], r["probability"], n, 0.01 * n + 1), r
    exact = {(r["column_name"], r["probability"]): r["value"] for r in exact_quantile_profile(valid).collect()}
    for (c, p), v in exact.items():
        x = F.col(c).cast("double")
        if math.isnan(v):
            assert valid.where(~F.isnan(x)).count() < math.ceil(p * n)
        else:
            assert valid.where(x <= v).count() >= p * n > valid.where(x < v).count()
    valid.unpersist()
    summary = approx_quartile_summary(raw).collect()
    for r in summary:
        c = r["column_name"]
        if c.startswith("tpep_"):
            continue
        col = F.col(c).cast("double")
        present = raw.where(col.isNotNull() & ~F.isnan(col)).select(col.alias(c))
        m = r["count"]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            lo = present.where(F.col(c) < q).count()
            hi = present.where(F.col(c) <= q).count()
            assert lo - 0.01 * m - 1 <= p * m <= hi + 0.01 * m + 1, (c, p, q)


def test_narrowed_brackets_give_the_same_answers(spark, sf01):
    from cabmeter.operators.cleaning import valid_trips
    from cabmeter.operators.quantiles import quartile_summary
    from cabmeter.plans.tables import raw_trips

    raw = raw_trips(spark, sf01)
    cols = ["trip_distance", "fare_amount", "tpep_pickup_datetime", "VendorID"]
    wide = sorted(quartile_summary(raw, cols).collect())
    narrow = sorted(quartile_summary(raw, cols, max_bracket_rows=500).collect())
    assert wide == narrow
    valid = valid_trips(raw)
    a = sorted(exact_quantile_profile(valid).collect(), key=str)
    b = sorted(exact_quantile_profile(valid, max_bracket_rows=200).collect(), key=str)
    assert str(a) == str(b)


def test_profile_of_an_empty_month(spark):
    from cabmeter.operators.quantiles import column_profile
    from tests.trips import frame, trip

    df = frame(spark, [trip()]).where("1 = 0")
    rows = column_profile(df, ["VendorID", "store_and_fwd_flag", "trip_distance"]).collect()
    assert [(r["row_count"], r["non_null_count"], r["missing_count"], r["median"]) for r in rows] == [
        (0, 0, 0, None)
    ] * 3
    one = column_profile(frame(spark, [trip(trip_distance=float("nan"))]), ["trip_distance", "store_and_fwd_flag"])
    got = {r["column_name"]: r for r in one.collect()}
    assert got["trip_distance"]["missing_count"] == 1 and got["trip_distance"]["mean"] is None
    assert got["store_and_fwd_flag"]["non_null_count"] == 1 and got["store_and_fwd_flag"]["q1"] is None
