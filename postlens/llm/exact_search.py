"""Exact search for the largest inner products, with trees of both sides."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.cells import Best, Plan, finite, nearest_centre, search_cells
from postlens.sources.tables import read_table

# Rows that a lowest node holds on average, and how much the covering distance
# shrinks from one level to the next.
LEAF = 128
SHRINK = 1.3


class Node:
    """A point that covers its rows within ``radius``, and the nodes below it."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: int, children: list[Node]):
        self.rows, self.point, self.centre, self.children = rows, centre, points[centre], children
        self.radius = float(np.sqrt(((points[rows] - self.centre) ** 2).sum(1).max()))
        self.size = float(np.sqrt(self.centre @ self.centre))


def separated_points(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that are far apart, each the farthest from those before it, and that distance.

    So the first rows up to any distance lie at least that far apart, and cover
    all others within it. Equal points are taken once.
    """
    squares = (points**2).sum(1)
    chosen, gaps, far = [0], [np.inf], np.full(len(points), np.inf)
    while True:
        last = chosen[-1]
        far = np.minimum(far, np.maximum(0, squares - 2 * (points @ points[last]) + squares[last]))
        far[last] = 0
        farthest = int(far.argmax())
        gaps.append(float(np.sqrt(far[farthest])))
        if gaps[-1] == 0 or len(chosen) == count:
            return np.array(chosen), np.array(gaps)
        chosen.append(farthest)


def cover_tree(points: np.ndarray) -> Node:
    """A cover tree of all rows, whose lowest nodes hold about ``LEAF`` rows each.

    At every level the nodes' points lie at least the level's distance apart and
    cover the whole table within it; that distance shrinks by ``SHRINK`` per
    level. A node's point stands again in the level below, where each other
    point hangs on its nearest one above. Levels without new points are left out.
    """
    chosen, gaps = separated_points(points, max(1, len(points) // LEAF))
    sizes, distance = [1], gaps[1]
    while sizes[-1] < len(chosen) and distance > gaps[-1]:
        # Below the last gap, more points would be needed than were chosen.
        distance = max(distance / SHRINK, gaps[-1])
        size = int((gaps[:-1] >= distance).sum())
        if size > sizes[-1]:
            sizes.append(size)
    own = nearest_centre(points, points[chosen[: sizes[-1]]])[0]
    order = np.argsort(own, kind="stable")
    parts = np.split(order, np.searchsorted(own[order], np.arange(1, sizes[-1])))
    level = [Node(points, rows, centre, []) for rows, centre in zip(parts, chosen, strict=False) if len(rows)]
    for size in reversed(sizes[:-1]):
        above = nearest_centre(np.stack([n.centre for n in level]), points[chosen[:size]])[0]
        below = [[n for n, a in zip(level, above, strict=True) if a == i] for i in range(size)]
        level = [Node(points, np.concatenate([n.rows for n in nodes]), centre, nodes) for nodes, centre in zip(below, chosen, strict=False) if nodes]
    return level[0]


def bounds(query: Node, nodes: list[Node]) -> np.ndarray:
    """The largest inner product that a row under ``query`` can have with one under each node."""
    centres = np.stack([n.centre for n in nodes]) @ query.centre
    radius, size = np.array([n.radius for n in nodes]), np.array([n.size for n in nodes])
    most = centres + query.size * radius + query.radius * size + query.radius * radius
    return most + 1e-9 * (np.abs(most) + 1)  # above any rounding


def search_trees(best: Best, queries: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
    """Offer ``best`` every candidate that its queries may need.

    Both trees go down together. A pair of nodes is dropped when its bound is
    below the worst k-th score of the queries under the one.
    """

    def go(query: Node, nodes: list[Node]) -> None:
        while nodes:
            most = bounds(query, nodes)
            kept = [i for i in np.argsort(-most, kind="stable") if most[i] >= best.worst[query.rows].min()]
            nodes = [nodes[i] for i in kept]
            if query.children or not any(n.children for n in nodes):
                break
            nodes = [c for n in nodes for c in (n.children or [n])]
        if query.children:
            below = [c for n in nodes for c in (n.children or [n])]
            for child in query.children:
                go(child, below)
            return
        for node, limit in zip(nodes, most[kept] if nodes else [], strict=True):
            if limit >= best.worst[query.rows].min():
                best.offer(query.rows, ids[node.rows], queries[query.rows] @ points[node.rows].T)

    go(cover_tree(queries), [cover_tree(points)])


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` largest inner products with all vectors but its own.

    Both tables have ``id`` and ``vector`` (whole numbers, whose products are
    exact in double precision below 2 ** 53). Returns ``query_id``, ``rank``
    from 1, ``id`` and ``score``; equal scores go to the smaller id, and a query
    has fewer rows only if there are fewer vectors. Vectors that are null, empty
    or hold null or non-finite components must be left out before; shorter ones
    count as ending in zeros.
    """

    def visits(ids: np.ndarray, block: np.ndarray, plan: Plan) -> tuple[np.ndarray, np.ndarray]:
        """Cells whose bound reaches what the query finds in the sample already."""
        scores = block @ plan.sample.T
        scores[ids[:, None] == plan.sample_ids[None]] = -np.inf
        floor = np.sort(scores, 1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
        most = block @ plan.centres.T + np.sqrt((block**2).sum(1))[:, None] * plan.reach
        return most + 1e-9 * (np.abs(most) + 1) >= floor[:, None], floor

    def search(query_ids, queries, floor, ids, points):
        best = Best(query_ids, k, floor)
        search_trees(best, queries, ids, points)
        return best.found()

    return search_cells(vectors, queries, k, lambda points: points, visits, search)


def run_largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth of the ``embeddings``, the 5 vectors of largest inner product.

    Components count as whole 256ths, rounded down.
    """
    table = read_table(spark, folder, "embeddings").where(finite("embedding") & F.col("vec_id").isNotNull())
    vectors = table.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    found = largest_products(vectors, vectors.where("id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
