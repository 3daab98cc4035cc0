"""Numeric operators on small hand-built inputs with known answers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.functions.numeric import erfc
from postlens.operators.describe import describe
from postlens.operators.filters import label_by_mean
from postlens.operators.histograms import histogram, histogram_2d, kernel_density
from postlens.operators import quantiles
from postlens.operators.quantiles import approx_quantiles, exact_quantiles
from postlens.schemas import NUMERIC_FEATURES


def values_df(spark, values, name="v"):
    return spark.createDataFrame([(float(v),) for v in values], f"{name} double")


def test_describe_interpolates_quartiles(spark):
    r = describe(values_df(spark, [1, 2, 3, 10]), ["v"]).first()
    assert (r["n"], r["mean"], r["min"], r["max"]) == (4, 4.0, 1.0, 10.0)
    assert r["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (r["p25"], r["p50"], r["p75"]) == pytest.approx((1.75, 2.5, 4.75))


def test_describe_single_value_has_no_deviation(spark):
    r = describe(values_df(spark, [5]), ["v"]).first()
    assert r["n"] == 1 and r["std"] is None and r["p50"] == 5.0


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    rows = [(g, float(rng.randint(-50, 500) if g != "c" else rng.random())) for g in "abc" for _ in range(300)]
    rows += [("d", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.99, 0.999, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"], names=[f"q{i}" for i in range(6)]).collect()}
    for g in "abcd":
        vals = np.array([v for k, v in rows if k == g])
        want = np.quantile(vals, probs)
        assert [got[g][f"q{i}"] for i in range(6)] == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_approx_quantiles_rank_bound(spark):
    rng = random.Random(3)
    vals = [rng.randint(0, 10_000) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "score long")
    arr = np.sort(np.array(vals))
    n = len(vals)
    for r in approx_quantiles(df, "score", [0.5, 0.9, 0.99, 0.999]).collect():
        below = np.searchsorted(arr, r["value"], side="left")
        at_or_below = np.searchsorted(arr, r["value"], side="right")
        assert below <= r["q"] * n + 0.001 * n and at_or_below >= r["q"] * n - 0.001 * n
        assert r["value"] in set(vals)


def test_histogram_ten_bins(spark):
    rows = histogram(values_df(spark, list(range(11))), "v", 10).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1] * 9 + [2]
    assert rows[0]["bin_lo"] == 0.0 and rows[-1]["bin_hi"] == pytest.approx(10.0)


def test_histogram_constant_column(spark):
    rows = histogram(values_df(spark, [3, 3, 3]), "v", 10).orderBy("bin").collect()
    assert rows[0]["bin_lo"] == pytest.approx(2.5) and rows[-1]["bin_hi"] == pytest.approx(3.5)
    assert [r["n"] for r in rows] == [0] * 5 + [3] + [0] * 4


def test_histogram_matches_numpy_and_skips_nulls(spark):
    rng = random.Random(11)
    vals = [rng.gauss(0, 100) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    got = [r["n"] for r in histogram(df, "v", 30).orderBy("bin").collect()]
    want, _ = np.histogram(vals, bins=30)
    assert got == list(want)


def test_histogram_groups_without_values_give_no_rows(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None)], "g string, v double")
    out = histogram(df, "v", 10, ["g"]).collect()
    assert {r["g"] for r in out} == {"a"} and len(out) == 10


def test_histogram_2d_counts_every_row(spark):
    rng = random.Random(5)
    rows = [(rng.random(), rng.random() * 10) for _ in range(500)]
    df = spark.createDataFrame(rows, "x double, y double")
    out = histogram_2d(df, "x", "y", 10).collect()
    assert len(out) == 100 and sum(r["n"] for r in out) == 500
    want, _, _ = np.histogram2d([r[0] for r in rows], [r[1] for r in rows], bins=10)
    got = np.zeros((10, 10))
    for r in out:
        got[r["xbin"], r["ybin"]] = r["n"]
    assert (got == want).all()


def test_kernel_density_three_points(spark):
    out = kernel_density(values_df(spark, [-1, 0, 1]), "v", points=3).orderBy("point").collect()
    assert [r["density"] for r in out] == pytest.approx([0.249343, 0.318156, 0.249343], abs=1e-6)
    assert [r["x"] for r in out] == pytest.approx([-1.0, 0.0, 1.0])


def test_kernel_density_needs_spread(spark):
    assert kernel_density(values_df(spark, [2, 2, 2]), "v").count() == 0
    assert kernel_density(values_df(spark, [2]), "v").count() == 0


def test_label_by_mean_ties_go_below(spark):
    out = label_by_mean(spark.createDataFrame([(1,), (2,), (3,)], "score long")).collect()
    assert {r["score"]: r["cohort"] for r in out} == {1: "below", 2: "below", 3: "above"}


def test_erfc_matches_math(spark):
    xs = [-3.0, -0.5, 0.0, 0.1, 0.7, 1.5, 1.99, 2.0, 2.5, 4.0, 8.0, 15.0, 26.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(erfc(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert g == pytest.approx(math.erfc(x), rel=1e-12, abs=1e-300), x


def test_tier_cuts_from_quantiles(spark, sf001):
    import os

    from postlens.plans.profile import quantile_tier_cuts, score_skew_report

    features = spark.read.parquet(os.path.join(sf001, "post_features.parquet"))
    scores = np.array([r[0] for r in features.select("score").collect()], dtype=float)
    low, high = quantile_tier_cuts(features)
    assert (low, high) == pytest.approx(tuple(np.quantile(scores, [0.99, 0.999])))
    report = {(r["tier"], r["measure"]): r for r in score_skew_report(features, (low, high)).collect()}
    assert report[(f"gt_{low}", "score")]["n"] == int((scores > low).sum())


def test_quantiles_of_extreme_values_equal_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "whole": rng.integers(0, 100_000, 3000).astype(float),
        "heavy": np.exp(rng.normal(size=3000) * 30),
        "wide": np.r_[rng.normal(size=300), 1.7e308, -1.7e308, 5e-324, 0, 0],
        "one": np.array([3.0]),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [(None, 1.0), ("none", None), ("none", float("nan"))]
    probs = [0, 0.25, 0.5, 0.99, 0.999, 1]
    found = {r[0]: r[1:] for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "v", probs, ["g"]).collect()}
    assert found.keys() == {*groups, None}
    for group, values in groups.items():
        np.testing.assert_allclose(found[group], np.quantile(values, probs), rtol=1e-12)


def test_two_scans_find_all_quantiles_of_all_features(spark, sf001, monkeypatch):
    scans = []
    narrow = quantiles._narrow
    monkeypatch.setattr(quantiles, "_narrow", lambda values, *rest: scans.append(values) or narrow(values, *rest))
    table = spark.read.parquet(f"{sf001}/post_features.parquet")
    summary = describe(table, NUMERIC_FEATURES, ["subreddit"]).collect()
    assert len(summary) == 3 * len(NUMERIC_FEATURES) and len(scans) <= 2


def test_kernel_density_of_a_heavy_tail_equals_all_pairs(spark):
    rng = np.random.default_rng(4)
    values = np.r_[rng.normal(size=4000), 1e4, 3e5, -2e6]
    out = kernel_density(spark.createDataFrame([(float(v),) for v in values], "v double"), "v", 2000).orderBy("point").collect()
    width = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min(), values.max(), 2000)
    expected = np.exp(-(((x[:, None] - values) / width) ** 2) / 2).sum(1) / (len(values) * width * np.sqrt(2 * np.pi))
    assert [r["point"] for r in out] == list(range(2000)) and (expected == 0).any()
    np.testing.assert_allclose([r["density"] for r in out], expected, rtol=1e-9, atol=1e-300)
