"""Vector search against all pairs, with ties, copies and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import approximate_search, exact_search
from postlens.llm.approximate_search import nearest_by_cosine, scan_list
from postlens.llm.cells import finite
from postlens.llm.exact_search import largest_products


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    near = rng.normal(size=(20, 8))[rng.integers(0, 20, 600)] * 40 + rng.normal(size=(600, 8)) * 4
    near[100:300] = near[100]  # a third are copies
    return np.floor(near)


def top(scores, k=5):
    ids = np.arange(scores.shape[1])
    return {int(q): [int(i) for i in np.lexsort((ids, -np.round(row, 12))) if i != q][:k] for q, row in zip(range(0, len(ids), 20), scores, strict=True)}


def found(result):
    out: dict[int, list[int]] = {}
    for r in result.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append(r["id"])
    return out


def test_exact_search_equals_all_pairs(spark, points):
    table = spark.createDataFrame([(i, [int(x) for x in p]) for i, p in enumerate(points)], "id long, vector array<long>")
    assert found(largest_products(table, table.where("id % 20 = 0"))) == top(points[::20] @ points.T)


def test_levels_of_a_cover_tree(monkeypatch):
    monkeypatch.setattr(exact_search, "LEAF", 8)
    rng = np.random.default_rng(4)
    points = np.floor(rng.normal(size=(12, 5))[rng.integers(0, 12, 900)] * 60 + rng.normal(size=(900, 5)) * 9)
    points[:300] = points[0]
    level, before, depth = [exact_search.cover_tree(points)], np.inf, 0
    while level:
        assert sorted(np.concatenate([n.rows for n in level])) == list(range(900))
        centres = np.stack([n.centre for n in level])
        for node in level:
            assert np.sqrt(((points[node.rows] - node.centre) ** 2).sum(1)).max() == node.radius
            assert not node.children or any((c.centre == node.centre).all() for c in node.children)
        # The level covers all rows within a distance that its own points keep from each other.
        covered = np.sqrt(((points[:, None] - centres[None]) ** 2).sum(2)).min(1).max()
        apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(2))[~np.eye(len(level), dtype=bool)]
        assert covered < before and (len(level) == 1 or apart.min() >= covered - 1e-6)
        level, before, depth = [c for n in level for c in n.children], covered, depth + 1
    assert depth > 4
    assert not exact_search.cover_tree(np.ones((500, 3))).children


def test_bounds_tighten_while_a_list_is_scanned(spark, points, monkeypatch):
    monkeypatch.setattr(approximate_search, "BLOCK_ROWS", 7)
    test_approximate_search_finds_most(spark, points)


def test_a_list_is_scanned_for_many_queries_at_once():
    rng = np.random.default_rng(6)
    points = rng.normal(size=(300, 50))
    points[:40] = points[0]
    queries = np.vstack([points[:3], rng.normal(size=(9, 50))])
    apart = ((queries[:, None] - points[None]) ** 2).sum(2)
    worst = np.array([1e-9, np.inf, 60, *np.sort(apart[3:], 1)[:, 20]])
    near = scan_list(queries, points, worst)
    assert near[0, :40].all() and near[0].sum() == 40 and near[1].all()
    # All that stay lie near enough, and few of those that do are given up.
    inside = apart <= worst[:, None] * (1 + 1e-8)
    assert not (near & ~inside).any() and near.sum() > 0.9 * inside.sum()
    for i in range(len(queries)):
        assert (scan_list(queries[i : i + 1], points, worst[i : i + 1])[0] == near[i]).all()
    assert not scan_list(queries, points, np.full(12, -1.0)).any() and scan_list(queries, points[:0], worst).shape == (12, 0)


def test_approximate_search_finds_most(spark, points):
    table = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "id long, vector array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    got, expected = found(nearest_by_cosine(table, table.where("id % 20 = 0"))), top(unit[::20] @ unit.T)
    assert all(len(v) == 5 for v in got.values()) and got.keys() == expected.keys()
    assert np.mean([len({*got[q]} & {*expected[q]}) / 5 for q in got]) >= 0.9


def test_repeated_rows_count_once(spark, points):
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points[300:360])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    for search in (largest_products, nearest_by_cosine):
        once = found(search(table, table.where("id % 20 = 0")))
        assert all(len(v) == 5 for v in once.values())
        assert found(search(table.union(table).union(table), table.where("id % 20 = 0"))) == once


def test_small_empty_and_unusable_tables(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, []), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf"), 0.0]), (6, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>").where(finite("vector"))
    for search in (largest_products, nearest_by_cosine):
        assert found(search(table, table.where(F.col("id") == 0))) == {0: [6]}
        assert found(search(table.limit(0), table.limit(0))) == {}
