"""Correlations of values and of ranks against numpy."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pytest

from postlens.operators import correlations as module
from postlens.operators.correlations import correlations


def mean_ranks(values):
    """Ranks from 1, with the mean rank for tied values."""
    distinct, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - (counts - 1) / 2)[place]


def expected(columns):
    out = {}
    for a, b in combinations(columns, 2):
        x, y = columns[a], columns[b]
        known = len(set(x)) > 1 and len(set(y)) > 1
        out[a, b] = (np.corrcoef(x, y)[0, 1], np.corrcoef(mean_ranks(x), mean_ranks(y))[0, 1]) if known else (None, None)
    return out


def check(rows, columns):
    want = expected(columns)
    assert [(r["column_a"], r["column_b"]) for r in rows] == list(want)
    for row, pair in zip(rows, want.values(), strict=True):
        for got, value in zip(row[2:], pair, strict=True):
            assert (got is None) == (value is None) and (value is None or abs(got - value) < 1e-9 and abs(got) <= 1), row


def test_ties_constants_and_common_values(spark, monkeypatch):
    monkeypatch.setattr(module, "MAX_BROADCAST_GROUPS", 5)  # so that most columns are joined by shuffle
    rng = np.random.default_rng(2)
    n = 3000
    columns = {
        "common": np.where(rng.random(n) < 0.4, 7.0, rng.integers(0, 50, n)),
        "few": rng.integers(0, 4, n).astype(float),
        "large": 1.5e9 + rng.random(n) * 1e6,
        "same": np.full(n, 1.5e9 + 0.1),
        "twice": np.arange(n) // 2 * 1.0,
    }
    rows = list(zip(*(c.tolist() for c in columns.values()), strict=True))
    schema = ", ".join(f"{c} double" for c in columns)
    check(correlations(spark.createDataFrame(rows, schema).repartition(5), list(columns)).collect(), columns)
    for few in (rows[:1], []):
        found = correlations(spark.createDataFrame(few, schema), list(columns)).collect()
        assert len(found) == 10 and all(r["pearson"] is None and r["spearman"] is None for r in found)
