"""Chart tables against a direct computation of the binning rule."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from postlens.plans import cohorts, profile


def bin_rule(values, bins):
    """(lo, width, counts) by the rule: bin = number of inner edges <= value."""
    vals = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    if not vals:
        return None
    lo, hi = min(vals), max(vals)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    counts = [0] * bins
    for v in vals:
        counts[sum(1 for i in range(1, bins) if v >= lo + i * w)] += 1
    return lo, w, counts


def check_histogram(rows, groups, bins, key):
    got = {}
    for r in rows:
        got.setdefault(key(r), {})[r["bin"]] = r
    assert set(got) == {g for g, vals in groups.items() if bin_rule(vals, bins)}
    for g, vals in groups.items():
        expected = bin_rule(vals, bins)
        if expected is None:
            continue
        lo, w, counts = expected
        assert [got[g][b]["n"] for b in range(bins)] == counts, g
        assert got[g][0]["bin_lo"] == pytest.approx(lo)
        assert got[g][bins - 1]["bin_hi"] == pytest.approx(lo + bins * w)


def test_scatter_densities(spark, sf001):
    t = pq.read_table(os.path.join(sf001, "post_features.parquet")).to_pylist()
    panels = {
        "time_score": [(r["created_on"], r["score"]) for r in t],
        "time_comments": [(r["created_on"], r["num_comments"]) for r in t],
        "title_length_score": [(r["title_length"], r["score"]) for r in t],
        "post_frequency_score": [
            (r["post_count"], r["score"]) for r in t if r["author"] != "[deleted]" and r["post_count"] < 3000
        ],
    }
    out = profile.run_scatter_densities(spark, sf001).collect()
    for panel, pts in panels.items():
        xs = bin_rule([p[0] for p in pts], 10)
        ys = bin_rule([p[1] for p in pts], 10)
        cells = {}
        for x, y in pts:
            xb = sum(1 for i in range(1, 10) if x >= xs[0] + i * xs[1])
            yb = sum(1 for i in range(1, 10) if y >= ys[0] + i * ys[1])
            cells[(xb, yb)] = cells.get((xb, yb), 0) + 1
        got = {(r["xbin"], r["ybin"]): r["n"] for r in out if r["panel"] == panel}
        assert len(got) == 100
        assert {k: v for k, v in got.items() if v} == cells, panel


def test_cohort_histograms_follow_the_rule(spark, sf001):
    features = spark.read.parquet(os.path.join(sf001, "post_features.parquet"))
    balanced = cohorts.balance_cohorts(features)
    rows = balanced.select("cohort", "title_length", "score", "hour", "subreddit", "post_count", "author").collect()
    groups = {c: [r["title_length"] for r in rows if r["cohort"] == c] for c in ("above", "below")}
    check_histogram(
        profile.cohort_title_length_histograms(balanced).collect(), groups, 10, lambda r: r["cohort"]
    )
    above = [r for r in rows if r["cohort"] == "above"]
    def log(s):
        return math.log10(s) if s > 0 else None

    groups = {
        "active": [log(r["score"]) for r in above if 9 <= r["hour"] <= 17],
        "other": [log(r["score"]) for r in above if not 9 <= r["hour"] <= 17],
    }
    check_histogram(
        profile.active_hours_score_histograms(balanced).collect(), groups, 10, lambda r: r["group_name"]
    )
