"""Mann-Whitney U against hand-computed values and a brute-force pair count."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from postlens.operators.ranktest import mann_whitney_u


def brute_force(xs, ys):
    u1 = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in xs for y in ys)
    n1, n2 = len(xs), len(ys)
    n = n1 + n2
    counts = {}
    for v in xs + ys:
        counts[v] = counts.get(v, 0) + 1
    ties = sum(t**3 - t for t in counts.values())
    var = n1 * n2 / 12.0 * ((n + 1) - ties / (n * (n - 1)))
    z = (abs(u1 - n1 * n2 / 2.0) - 0.5) / math.sqrt(var)
    return u1, z, min(1.0, math.erfc(z / math.sqrt(2)))


def frame(spark, xs, ys, group="g"):
    rows = [(group, float(x), True) for x in xs] + [(group, float(y), False) for y in ys]
    return spark.createDataFrame(rows, "g string, v double, first boolean")


def test_hand_computed_example(spark):
    r = mann_whitney_u(frame(spark, [1, 2, 2, 5], [2, 3, 5, 7, 9]), "v", F.col("first")).first()
    assert (r["n1"], r["n2"]) == (4, 5)
    assert r["u1"] == pytest.approx(3.5)
    assert r["z"] == pytest.approx(1.501304, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.133277, abs=1e-6)


def test_matches_pair_count_per_group(spark):
    rng = random.Random(13)
    data = {}
    rows = []
    for g in ["a", "b", "c"]:
        xs = [rng.randint(0, 40) for _ in range(rng.randint(20, 60))]
        ys = [rng.randint(5, 45) for _ in range(rng.randint(20, 60))]
        data[g] = (xs, ys)
        rows += [(g, float(x), True) for x in xs] + [(g, float(y), False) for y in ys]
    rows += [("a", None, True), ("b", 3.0, None)]
    df = spark.createDataFrame(rows, "g string, v double, first boolean")
    got = {r["g"]: r for r in mann_whitney_u(df, "v", F.col("first"), ["g"]).collect()}
    for g, (xs, ys) in data.items():
        u1, z, p = brute_force(xs, ys)
        assert got[g]["n1"] == len(xs) and got[g]["n2"] == len(ys)
        assert got[g]["u1"] == pytest.approx(u1)
        assert got[g]["z"] == pytest.approx(z, rel=1e-9)
        assert got[g]["p_value"] == pytest.approx(p, rel=1e-9)


def test_increasing_transform_changes_nothing(spark):
    rng = random.Random(1)
    xs = [rng.randint(1, 30) for _ in range(40)]
    ys = [rng.randint(1, 30) for _ in range(50)]
    base = mann_whitney_u(frame(spark, xs, ys), "v", F.col("first")).first()
    logged = mann_whitney_u(frame(spark, xs, ys), F.log10("v"), F.col("first")).first()
    assert base == logged


def test_empty_group_and_all_ties(spark):
    one_side = mann_whitney_u(frame(spark, [1, 2, 3], []), "v", F.col("first")).first()
    assert one_side["n2"] == 0 and one_side["u1"] is None and one_side["p_value"] is None
    ties = mann_whitney_u(frame(spark, [4, 4], [4, 4, 4]), "v", F.col("first")).first()
    assert ties["p_value"] == 1.0


def test_tiny_p_values_keep_precision(spark):
    xs = list(range(1000, 3000))
    ys = list(range(0, 2000))
    r = mann_whitney_u(frame(spark, xs, ys), "v", F.col("first")).first()
    _, z, p = brute_force_fast(xs, ys)
    assert r["z"] == pytest.approx(z, rel=1e-9)
    assert r["p_value"] == pytest.approx(p, rel=1e-9) and r["p_value"] < 1e-100


def brute_force_fast(xs, ys):
    """Pair count by sorting; same statistic as ``brute_force``."""
    import bisect

    ys_sorted = sorted(ys)
    u1 = 0.0
    for x in xs:
        lo = bisect.bisect_left(ys_sorted, x)
        hi = bisect.bisect_right(ys_sorted, x)
        u1 += lo + 0.5 * (hi - lo)
    n1, n2 = len(xs), len(ys)
    n = n1 + n2
    counts = {}
    for v in xs + ys:
        counts[v] = counts.get(v, 0) + 1
    ties = sum(t**3 - t for t in counts.values())
    var = n1 * n2 / 12.0 * ((n + 1) - ties / (n * (n - 1)))
    z = (abs(u1 - n1 * n2 / 2.0) - 0.5) / math.sqrt(var)
    return u1, z, min(1.0, math.erfc(z / math.sqrt(2)))
