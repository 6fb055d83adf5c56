"""Fare models fitted from sums: month by month, and one that odd meters cannot pull.

A least-squares fit needs only the sums of products of features and fare.  They
come from one aggregate over the trips; the system they give has one row for
each feature and is solved at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.operators import model
from cabmeter.schema import FEATURE_COLUMNS, LABEL_COLUMN

EARLIER_MONTHS_FEATURES = tuple(c for c in FEATURE_COLUMNS if c != "pickup_month")
LIMIT = 5.0  # dollars
PRECISION = 1e-10
MOST_ROUNDS = 100


def _terms(columns: Sequence[str]) -> list[Column]:
    return [F.lit(1.0), *[F.col(c).cast("double") for c in columns]]


def product_sums(columns: Sequence[str], where: Column | None = None) -> Column:
    """Sums of the products of all pairs of 1 and ``columns``, as one array, over the rows ``where`` holds."""
    x = _terms(columns)
    pairs = [a * b for i, a in enumerate(x) for b in x[i:]]
    return F.array(*[F.sum(p if where is None else F.when(where, p).otherwise(0.0)) for p in pairs])


def square(sums: Sequence[float]) -> np.ndarray:
    """The symmetric matrix that ``product_sums`` lists by its upper half."""
    n = int((2 * len(sums)) ** 0.5)
    out = np.zeros((n, n))
    out[np.triu_indices(n)] = sums
    return out + np.triu(out, 1).T


def solve(products: np.ndarray, right: np.ndarray, only: bool = False) -> np.ndarray | None:
    """Coefficients for which ``products`` @ coefficients = ``right``.

    Where several fit, the ones nearest to 0, or None with ``only``.
    """
    size = np.sqrt(np.diag(products))
    size[size == 0] = 1
    scaled = products / np.outer(size, size)
    values, vectors = np.linalg.eigh(scaled)
    kept = values > 1e-11 * values[-1]
    if only and not kept.all():
        return None
    return vectors[:, kept] @ (vectors[:, kept].T @ (right / size) / values[kept]) / size


def _predicted(coefficients: Column | np.ndarray, columns: Sequence[str]) -> Column:
    return sum((coefficients[i] * x for i, x in enumerate(_terms(columns)[1:], 1)), F.lit(0.0) + coefficients[0])


def fare_model_backtest(clean: DataFrame, features: Sequence[str] = EARLIER_MONTHS_FEATURES, label: str = LABEL_COLUMN) -> DataFrame:
    """How well a fare model fitted on all earlier months prices each month from February on.

    One pass sums up every month; the sums of the earlier months give each
    month's model, and a second pass its errors.  Errors are null where the
    earlier trips leave the fit open, r2 also where all fares are equal.
    """
    monthly = clean.groupBy("pickup_month").agg(F.count("*").alias("n"), product_sums([*features, label]).alias("sums")).collect()
    months = {r.pickup_month: r for r in monthly}  # twelve at most
    n, sums, fitted = 0, 0.0, []
    for month in range(1, 13):
        if n and month in months:
            products = square(sums)
            found = solve(products[:-1, :-1], products[:-1, -1], only=True)
            fitted.append((month, n, None if found is None else found.tolist()))
        if month in months:
            n, sums = n + months[month].n, sums + np.array(months[month].sums)
    if months and min(months) > 1:
        fitted.insert(0, (min(months), 0, None))
    fits = clean.sparkSession.createDataFrame(fitted, "pickup_month int, training_rows bigint, fit array<double>")
    e = F.col(label) - _predicted(F.col("fit"), features)
    scored = clean.join(F.broadcast(fits), "pickup_month").groupBy("pickup_month", "training_rows").agg(
        F.count("*").alias("testing_rows"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"), F.var_pop(label).alias("variance")
    )
    r2 = F.when(F.col("variance") > 0, 1 - F.col("mse") / F.col("variance"))
    return scored.select("pickup_month", "training_rows", "testing_rows", "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def fit_robust(train: DataFrame, limit: float = LIMIT, features: Sequence[str] = FEATURE_COLUMNS, label: str = LABEL_COLUMN) -> np.ndarray:
    """Intercept and coefficients with the smallest sum of penalties.

    An error counts by its square up to ``limit`` and in proportion beyond.
    Starting from least squares, each round sums up the trips again: those
    within ``limit`` say how far to go, all of them which way.  A step that
    makes the sum larger is halved.
    """
    products = square(train.agg(product_sums([*features, label])).first()[0])
    at, lowest = None, np.inf
    step, fit = None, solve(products[:-1, :-1], products[:-1, -1])
    for _ in range(MOST_ROUNDS):
        e = F.col(label) - _predicted([float(x) for x in fit], features)
        scored = train.select(*features, e.alias("e")).withColumn("cut", F.greatest(F.least("e", F.lit(limit)), F.lit(-limit)))
        penalty = F.sum(F.col("cut") * (F.col("e") - F.col("cut") / 2))
        pull = F.array(*[F.sum(F.col("cut") * x) for x in _terms(features)])
        total, pull, inside = scored.agg(penalty, pull, product_sums(features, F.col("cut") == F.col("e"))).first()
        if total <= lowest:
            at, lowest = fit, total
            step = solve(square(inside), np.array(pull))
        else:
            step = step / 2
        # How far the step moves predictions, beside the fares themselves.
        if step @ products[:-1, :-1] @ step <= PRECISION**2 * products[-1, -1]:
            break
        fit = at + step
    return at


def robust_fare_model(clean: DataFrame, limit: float = LIMIT, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Each term of the robust fare model beside that of the least-squares model; no rows without trips."""
    schema = "term string, coefficient double, least_squares_coefficient double"
    if clean.isEmpty():
        return clean.sparkSession.createDataFrame([], schema)
    plain = model.fit_fare_model(clean, features)
    both = zip(["intercept", *features], fit_robust(clean, limit, features).tolist(), [plain.intercept, *plain.coefficients.toArray().tolist()])
    return clean.sparkSession.createDataFrame(list(both), schema)
