"""Approximate nearest neighbours by cosine, with early ends to distances."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.cells import Best, Plan, finite, nearest_centre, search_cells
from postlens.sources.tables import read_table

# Lists that a query looks into, of those that all vectors are dealt to.
LISTS = 64
PROBES = 44

# Columns added to a distance at a time, and how many standard errors a partial
# distance must lie above the k-th best before a candidate is given up.
COLUMNS = 16
CONFIDENCE = 2.1

# Candidates of a list that are judged by one bound; what they bring tightens the next one.
BLOCK_ROWS = 1024

# Queries that are compared with those candidates at once.
BLOCK_QUERIES = 32


def rotation(width: int, seed: int = 11) -> np.ndarray:
    """A random rotation, which spreads every difference evenly over the columns."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that no square leaves the range of doubles."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))


def scan_list(queries: np.ndarray, points: np.ndarray, worst: np.ndarray) -> np.ndarray:
    """Which ``points`` (columns) may lie within the squared distance ``worst`` of each query (rows).

    After each block of columns the distance so far, scaled up to all columns,
    estimates the whole one. Candidates for which it is too large to be chance
    are given up, and points that every query gave up are left out of what follows.
    """
    width = points.shape[1]
    rows, partial = np.arange(len(points)), np.zeros((len(queries), len(points)))
    near = np.ones(partial.shape, bool)
    for start in range(0, width, COLUMNS):
        end = min(width, start + COLUMNS)
        asked, part = queries[:, start:end], points[rows, start:end]
        partial -= 2 * asked @ part.T
        partial += (asked**2).sum(1)[:, None] + (part**2).sum(1)
        slack = (1 + CONFIDENCE / np.sqrt(end)) ** 2 if end < width else 1 + 1e-9
        near[:, rows] &= partial <= (worst * slack * end / width)[:, None]
        wanted = near[:, rows].any(0)
        if not wanted.all():
            rows, partial = rows[wanted], partial[:, wanted]
        if not len(rows):
            break
    return near


def nearest_by_cosine(vectors: DataFrame, queries: DataFrame, k: int = 5, lists: int = LISTS, probes: int = PROBES) -> DataFrame:
    """Each query's ``k`` nearest vectors by cosine, without its own, as far as found.

    Both tables have ``id`` and ``vector``, with finite components that aren't
    all zero. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the
    cosine of the original vectors in double precision; equal scores go to the
    smaller id. A query looks into its ``probes`` nearest lists, and into more
    where those hold too few vectors.
    """

    def in_sample(ids: np.ndarray, block: np.ndarray, plan: Plan) -> tuple[np.ndarray, np.ndarray]:
        """Places in the sample of each query's k nearest there, and their cosines."""
        scores = unit(block) @ unit(plan.sample).T
        scores[ids[:, None] == plan.sample_ids[None]] = -np.inf
        best = np.argsort(-scores, 1, kind="stable")[:, :k]
        return best, np.take_along_axis(scores, best, 1)

    def known(ids: np.ndarray, block: np.ndarray, plan: Plan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        best, scores = in_sample(ids, block, plan)
        row, column = np.nonzero(np.isfinite(scores))
        place = best[row, column]
        return ids[row], plan.sample_ids[place], (unit(plan.sample)[place] * unit(block)[row]).sum(1)

    def visits(ids: np.ndarray, block: np.ndarray, plan: Plan) -> tuple[np.ndarray, np.ndarray]:
        best, scores = in_sample(ids, block, plan)
        block = unit(block)
        order = np.argsort(-(block @ plan.centres.T), 1, kind="stable")
        before = np.cumsum(plan.rows[order], 1) - plan.rows[order]
        wanted = np.zeros(order.shape, bool)
        np.put_along_axis(wanted, order, (np.arange(order.shape[1]) < probes) | (before <= k), 1)
        # Copies of what the sample holds may have smaller ids, so their lists are seen too.
        lists_of = nearest_centre(unit(plan.sample), plan.centres)[0]
        np.put_along_axis(wanted, lists_of[best], True, 1)
        floor = scores[:, -1] - 1e-9 if scores.shape[1] == k else np.full(len(ids), -np.inf)
        return wanted, floor

    def search(query_ids, queries, floor, ids, points):
        best = Best(query_ids, k, np.full(len(query_ids), -np.inf))
        turn = rotation(points.shape[1])
        points, queries = unit(points), unit(queries)
        asked = queries @ turn
        for start in range(0, len(points), BLOCK_ROWS):
            block = points[start : start + BLOCK_ROWS]
            turned = block @ turn
            for first in range(0, len(queries), BLOCK_QUERIES):
                some = np.arange(first, min(first + BLOCK_QUERIES, len(queries)))
                # The squared distance of unit vectors is 2 - 2 cosine.
                least = np.maximum(floor[some], best.worst[some] - 1e-9)
                near = scan_list(asked[some], turned, np.where(np.isfinite(least), 2 - 2 * np.maximum(least, -1.0), np.inf))
                scores = np.full(near.shape, -np.inf)
                for i in np.flatnonzero(near.any(1)):
                    scores[i, near[i]] = (block[near[i]] * queries[first + i]).sum(1)
                best.offer(some, ids[start : start + BLOCK_ROWS], scores)
        return best.found()

    return search_cells(vectors, queries, k, unit, visits, search, lists, known)


def run_nearest_by_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth of the ``embeddings``, the 5 nearest others by cosine."""
    table = read_table(spark, folder, "embeddings").where(finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    vectors = table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_by_cosine(vectors, vectors.where("id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
