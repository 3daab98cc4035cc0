"""Many least-squares fits from one pass over the rows.

A fit needs the rows only through sums of products of their columns. Those sums
are taken once per group of rows; any union of groups and any choice of features
is then solved from them, on matrices whose size depends on the columns alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features count as linearly dependent when an eigenvalue of their correlation
# matrix is below this; rounding leaves about 1e-15, real features over 1e-6.
DEPENDENT = 1e-10


@dataclass
class Scaling:
    """A common centre and width of each column, which keep the sums precise."""

    columns: list[str]
    centre: np.ndarray
    width: np.ndarray

    def scaled(self, column: str) -> Column:
        i = self.columns.index(column)
        return (F.col(column).cast("double") - F.lit(float(self.centre[i]))) / F.lit(float(self.width[i]))


@dataclass
class Sums:
    """Row count, ranges, sums and sums of products of scaled columns."""

    rows: int
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    products: np.ndarray

    def __add__(self, other: Sums) -> Sums:
        return Sums(
            self.rows + other.rows,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.total + other.total,
            self.products + other.products,
        )


@dataclass
class Fit:
    """A linear function of scaled columns; ``determined`` says that no other fits as well."""

    mean: float
    intercept: float
    coefficients: dict[str, float]
    determined: bool


def find_scaling(rows: DataFrame, columns: Sequence[str]) -> Scaling:
    """Mean and deviation of each column over all rows (one pass)."""
    values = [F.col(c).cast("double") for c in columns]
    found = rows.agg(*[F.avg(v) for v in values], *[F.stddev_pop(v) for v in values]).first()
    n = len(columns)
    return Scaling(list(columns), np.array([v or 0.0 for v in found[:n]]), np.array([v or 1.0 for v in found[n:]]))


def product_sums(rows: DataFrame, scaling: Scaling, by: str) -> dict:
    """The ``Sums`` of every group of ``by``, which must have few values (one pass)."""
    n = len(scaling.columns)
    names = [f"_{i}" for i in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    scaled = rows.select(F.col(by).alias("_by"), *[scaling.scaled(c).alias(name) for c, name in zip(scaling.columns, names, strict=True)])
    groups = scaled.groupBy("_by").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.min(c) for c in names]).alias("low"),
        F.array(*[F.max(c) for c in names]).alias("high"),
        F.array(*[F.sum(c) for c in names]).alias("total"),
        F.array(*[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]).alias("products"),
    )
    out = {}
    for row in groups.collect():
        products = np.zeros((n, n))
        for (i, j), value in zip(pairs, row["products"], strict=True):
            products[i, j] = products[j, i] = value
        out[row["_by"]] = Sums(row["n"], np.array(row["low"]), np.array(row["high"]), np.array(row["total"]), products)
    return out


def solve(sums: Sums, scaling: Scaling, features: Sequence[str], label: str) -> Fit:
    """Least squares of ``label`` on an intercept and ``features``, without a penalty.

    A feature with one value only has no influence. Where features depend on one
    another, the fit with the smallest standardized coefficients is taken.
    """
    y = scaling.columns.index(label)
    used = [f for f in features if sums.low[scaling.columns.index(f)] < sums.high[scaling.columns.index(f)]]
    x = [scaling.columns.index(f) for f in used]
    mean = sums.total / sums.rows
    covariance = sums.products / sums.rows - np.outer(mean, mean)
    slopes, determined = np.zeros(len(x)), True
    if x:
        deviation = np.sqrt(np.maximum(np.diag(covariance)[x], np.finfo(float).tiny))
        values, vectors = np.linalg.eigh(covariance[np.ix_(x, x)] / np.outer(deviation, deviation))
        kept = values > DEPENDENT
        determined = bool(kept.all())
        inverse = vectors[:, kept] / values[kept] @ vectors[:, kept].T
        slopes = inverse @ (covariance[x, y] / deviation) / deviation
    to_label = float(scaling.width[y])
    label_mean = float(scaling.centre[y] + to_label * mean[y])
    return Fit(
        label_mean,
        label_mean - to_label * float(slopes @ mean[x]),
        {f: to_label * float(b) for f, b in zip(used, slopes, strict=True)},
        determined,
    )


def prediction(fit: Fit, scaling: Scaling) -> Column:
    """The fitted function of a row's columns."""
    out = F.lit(fit.intercept)
    for feature, slope in fit.coefficients.items():
        out = out + F.lit(slope) * scaling.scaled(feature)
    return out
