"""Vector search over a whole table: vectors in cells, queries sent to cells."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.runtime import materialize

# Vectors that the cells' centres are chosen from, and that give every query a
# first bound on its k-th best score.
SAMPLE = 4096
CELLS = 64

# Vectors of a cell, and queries, that meet in one task.
CELL_ROWS = 16_384
QUERY_ROWS = 4096


def finite(vector: Column | str) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    v = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.isNotNull() & (F.size(v) > 0) & ~bad


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column; shorter vectors end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(flat)) - starts[row]] = flat
    return out


def spread_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Points far from each other: each next one is the farthest from those chosen."""
    chosen, far = [0], np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        far = np.minimum(far, ((points - points[chosen[-1]]) ** 2).sum(1))
        if far.max() == 0:
            break
        chosen.append(int(far.argmax()))
    return points[chosen]


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and distance to each point's nearest centre."""
    apart = np.maximum(0, (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1))
    nearest = apart.argmin(1)
    return nearest, np.sqrt(((points - centres[nearest]) ** 2).sum(1))


class Best:
    """The best k (score, id) of each query so far; equal scores go to smaller ids."""

    def __init__(self, queries: np.ndarray, k: int, floor: np.ndarray):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.worst = floor.copy()

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Scores of candidates (columns) for some queries (rows), never a query itself."""
        scores = np.where((ids[None] == self.queries[rows][:, None]) | (scores < self.worst[rows][:, None]), -np.inf, scores)
        useful = np.isfinite(scores).any(0)
        if not useful.any():
            return
        scores = np.hstack([self.scores[rows], scores[:, useful]])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids[useful], (len(rows), useful.sum()))])
        order = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
        self.worst[rows] = np.maximum(self.worst[rows], self.scores[rows, -1])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, candidate ids and scores."""
        row, column = np.nonzero(np.isfinite(self.scores))
        return self.queries[row], self.ids[row, column], self.scores[row, column]


@dataclass
class Plan:
    """What every task knows of the table: a sample, the cells' centres, reaches and sizes."""

    width: int
    sample_ids: np.ndarray
    sample: np.ndarray
    centres: np.ndarray
    reach: np.ndarray
    rows: np.ndarray


def search_cells(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shape: Callable[[np.ndarray], np.ndarray],
    visits: Callable[[np.ndarray, np.ndarray, Plan], tuple[np.ndarray, np.ndarray]],
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    cells: int = CELLS,
    known: Callable[[np.ndarray, np.ndarray, Plan], tuple[np.ndarray, np.ndarray, np.ndarray]] | None = None,
) -> DataFrame:
    """Each query's best ``k`` of all vectors but its own: ``query_id``, ``rank``, ``id``, ``score``.

    Both tables have ``id`` and ``vector``. ``shape`` maps vectors to the space
    in which cells are formed. ``visits`` says, for a block of queries, which
    cells each one must see, and a score that its k-th best reaches for sure.
    ``search`` gets query ids, query vectors, those scores, candidate ids and
    candidate vectors, and returns query ids, candidate ids and scores. ``known``
    may give such rows for a block of queries from the sample alone, where
    ``search`` can miss some.

    Of equal vectors only the ``k`` + 1 smallest ids can be in a result, so the
    others go before anything is sent to cells. Large cells are cut into
    chunks, and so are the queries; every pair of chunks is a task's work.
    """
    if not (head := vectors.agg(F.max(F.size("vector"))).first()[0]):
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    # A row that stood in the sample more than once would raise the first bounds too far.
    first = vectors.distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    sample = matrix(first.column("vector"), head)
    centres = spread_centres(shape(sample), cells)
    same = Window.partitionBy("vector").orderBy("id")
    kept = vectors.distinct().withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).drop("nth")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, far = nearest_centre(shape(matrix(batch.column("vector"), head)), centres)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(far)], [*batch.schema.names, "cell", "far"])

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = materialize(kept.select("id", "vector").mapInArrow(place, f"id long, vector {kind}, cell long, far double"), "cells")
    reach, rows = np.zeros(len(centres)), np.zeros(len(centres), int)
    for cell, far, count in placed.groupBy("cell").agg(F.max("far"), F.count("*")).collect():  # one row per cell
        reach[cell], rows[cell] = far, count
    plan = Plan(head, first.column("id").to_numpy(), sample, centres, reach, rows)
    chunks = np.maximum(1, -(-rows // CELL_ROWS))
    query_chunks = max(1, -(-queries.count() // QUERY_ROWS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                wanted, floor = visits(part.column("id").to_numpy(), matrix(part.column("vector"), head), plan)
                row, cell = np.nonzero(wanted & (rows > 0))
                many = chunks[cell]
                row, cell = np.repeat(row, many), np.repeat(cell, many)
                chunk = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
                sent = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(floor[row]), pa.array(cell), pa.array(chunk)], [*sent.schema.names, "floor", "cell", "chunk"])

    asked = queries.select("id", "vector").mapInArrow(send, f"id long, vector {kind}, floor double, cell long, chunk long")
    asked = asked.withColumn("queries", F.pmod(F.xxhash64("id", F.lit(3)), F.lit(query_chunks)))
    number = F.element_at(F.array(*[F.lit(int(c)) for c in chunks]), (F.col("cell") + 1).cast("int"))
    dealt = placed.select("id", "vector", "cell", F.pmod(F.xxhash64("id", F.lit(5)), number).alias("chunk"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_chunks - 1).cast("long"))).alias("queries"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = ([], [], [])
        if left.num_rows and right.num_rows:
            found = search(left.column("id").to_numpy(), matrix(left.column("vector"), head), left.column("floor").to_numpy(), right.column("id").to_numpy(), matrix(right.column("vector"), head))
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    place_of = ["cell", "chunk", "queries"]
    met = asked.groupBy(place_of).cogroup(dealt.groupBy(place_of)).applyInArrow(meet, "query_id long, id long, score double")
    if known:

        def from_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1024):
                    part = batch.slice(start, 1024)
                    found = known(part.column("id").to_numpy(), matrix(part.column("vector"), head), plan)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "id", "score"])

        met = met.unionByName(queries.select("id", "vector").mapInArrow(from_sample, met.schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return met.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
