"""Residual diagnostics and approximate quantiles on the real tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from postlens.plans import diagnostics, profile


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, tables_root):
    return os.path.join(tables_root, request.param)


def test_panels_agree_with_their_parts(spark, folder):
    preds = pq.read_table(os.path.join(folder, "score_predictions.parquet")).to_pylist()
    r = np.array([p["score"] - p["prediction"] for p in preds])
    rows = diagnostics.run_residual_diagnostics(spark, folder).collect()
    panels = {}
    for row in rows:
        panels.setdefault(row["panel"], []).append(row)
    assert sorted(panels) == ["actual_vs_predicted", "residual_density", "residual_histogram", "residual_vs_actual"]
    for name in ("actual_vs_predicted", "residual_vs_actual"):
        assert len(panels[name]) == 100 and sum(x["value"] for x in panels[name]) == len(preds)
    hist = sorted(panels["residual_histogram"], key=lambda x: x["xbin"])
    counts, edges = np.histogram(r, bins=30)
    assert [int(x["value"]) for x in hist] == list(counts)
    dens = {x["xbin"]: x for x in panels["residual_density"]}
    plain = {x["point"]: x for x in diagnostics.run_residual_density(spark, folder).collect()}
    width = (r.max() - r.min()) / 30
    for i, x in plain.items():
        assert dens[i]["value"] == pytest.approx(x["density"] * len(r) * width, rel=1e-9)
        assert dens[i]["x_lo"] == dens[i]["x_hi"] == pytest.approx(x["x"])
    h = r.std(ddof=1) * len(r) ** -0.2
    xs = r.min() + np.arange(200) * (r.max() - r.min()) / 199
    want = np.exp(-0.5 * ((xs[:, None] - r[None, :]) / h) ** 2).sum(axis=1) / (len(r) * h * np.sqrt(2 * np.pi))
    assert [plain[i]["density"] for i in range(200)] == pytest.approx(list(want), rel=1e-9)


def test_approximate_quantiles_within_bound(spark, folder):
    rows = pq.read_table(os.path.join(folder, "post_features.parquet")).to_pylist()
    groups = {None: [r["score"] for r in rows]}
    for r in rows:
        groups.setdefault(r["subreddit"], []).append(r["score"])
    out = profile.run_approx_score_quantiles(spark, folder).collect()
    assert len(out) == 4 * len(groups)
    for row in out:
        vals = np.sort(np.array(groups[row["subreddit"]]))
        n = len(vals)
        assert row["n"] == n and row["value"] in set(vals.tolist())
        below = np.searchsorted(vals, row["value"], side="left")
        at_or_below = np.searchsorted(vals, row["value"], side="right")
        assert below <= row["q"] * n + 0.001 * n
        assert at_or_below >= row["q"] * n - 0.001 * n
