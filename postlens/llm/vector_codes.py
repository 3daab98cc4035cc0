"""Short codes of vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are found by exact rounds of assignment and averaging. Many
distances are never worked out: a vector keeps its distance to its entry and
bounds on all others, each with the round in which it was exact, and later rounds
widen them by how far the entries have moved since, start to end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, ShortType, StructType

from postlens.llm.cells import finite, matrix
from postlens.operators.keyed import attach_group_stats
from postlens.runtime import Versions
from postlens.sources.tables import read_table

# What a vector remembers of each part: its entry and the distance to it, and
# for each group of entries a bound on the distance to all others in it; both
# with the round in which they were exact.
STATE = {"code": IntegerType(), "near": FloatType(), "near_round": ShortType(), "far": FloatType(), "far_round": ShortType()}

# Entries that share a bound. Fewer make bounds tighter, and the state larger.
GROUP = 8

# Distances are kept in single precision, so bounds this close, relatively, count as equal.
SLACK = 1e-6


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An array of lists from the rows of a matrix."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()).cast(kind, safe=False))


class PartCodes:
    """Entries of one part over all rounds so far, and how they moved."""

    def __init__(self, history: np.ndarray):
        """``history`` has the codebook of each round, the current one last."""
        self.entries, self.round = history[-1], len(history) - 1
        self.squares = (self.entries**2).sum(1)
        self.starts = np.arange(0, len(self.entries), GROUP)
        # The way from a past round's place to today's, not the sum of all steps.
        self.moved = np.sqrt(((history - self.entries) ** 2).sum(2))
        self.group_moved = np.maximum.reduceat(self.moved, self.starts, axis=1)

    def squared(self, points: np.ndarray, start: int, end: int) -> np.ndarray:
        """Squared distances to some entries; exact for whole numbers."""
        return (points**2).sum(1)[:, None] - 2 * points @ self.entries[start:end].T + self.squares[start:end]

    def first(self, points: np.ndarray) -> list[np.ndarray]:
        """The state of points that have none: code, near, near_round, far, far_round."""
        apart = self.squared(points, 0, len(self.entries))
        code, rows = apart.argmin(1), np.arange(len(points))
        near = apart[rows, code]
        apart[rows, code] = np.inf
        far = np.minimum.reduceat(apart, self.starts, axis=1)
        return [code, np.sqrt(near), np.full(len(points), self.round), np.sqrt(far), np.full(far.shape, self.round)]

    def assign(self, points: np.ndarray, code: np.ndarray, near: np.ndarray, near_round: np.ndarray, far: np.ndarray, far_round: np.ndarray) -> int:
        """Bring the state of all points to the current round, in place.

        Returns how many distances were worked out.
        """
        least = (far - self.group_moved[far_round, np.arange(far.shape[1])]) * (1 - SLACK)
        rows = np.flatnonzero((least <= (near + self.moved[near_round, code])[:, None]).any(1))
        own = ((points[rows] - self.entries[code[rows]]) ** 2).sum(1)
        near[rows], near_round[rows] = np.sqrt(own), self.round
        open_ = least[rows] <= near[rows, None] * (1 + SLACK)
        worked, best, to = len(rows), own.copy(), code[rows]
        for group, start in enumerate(self.starts):
            at = np.flatnonzero(open_[:, group])
            if not len(at):
                continue
            end = min(start + GROUP, len(self.entries))
            apart = self.squared(points[rows[at]], start, end)
            worked += apart.size
            apart[code[rows[at], None] == np.arange(start, end)] = np.inf
            nearest = apart.argmin(1)
            found = apart[np.arange(len(at)), nearest]
            far[rows[at], group], far_round[rows[at], group] = np.sqrt(found), self.round
            better = (found < best[at]) | (found == best[at]) & (start + nearest < to[at])
            best[at[better]], to[at[better]] = found[better], start + nearest[better]
        changed = np.flatnonzero(to != code[rows])
        if len(changed):
            # The old entry joins the others of its group, and the new one leaves them.
            at, old, new = rows[changed], code[rows[changed]] // GROUP, to[changed] // GROUP
            since = np.where(far_round[at, old] == self.round, far[at, old], least[at, old])
            far[at, old], far_round[at, old] = np.minimum(since, near[at]), self.round
            inside = np.minimum(new[:, None] * GROUP + np.arange(GROUP), len(self.entries) - 1)
            apart = ((points[at, None] - self.entries[inside]) ** 2).sum(2)
            worked += apart.size
            apart[inside == to[changed, None]] = np.inf
            far[at, new], far_round[at, new] = np.sqrt(apart.min(1)), self.round
            code[at], near[at] = to[changed], np.sqrt(best[changed])
        return worked


def _assign(vectors: DataFrame, history: np.ndarray) -> DataFrame:
    """All columns of ``vectors`` with their state brought to the last codebooks of ``history``."""
    first = "code" not in vectors.columns
    parts, width = history.shape[1], history.shape[1] * history.shape[3]
    schema = StructType([*vectors.schema.fields])
    if first:
        for name, kind in STATE.items():
            schema.add(name, ArrayType(kind))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        books = [PartCodes(history[:, p]) for p in range(parts)]
        groups = len(books[0].starts)
        for batch in batches:
            points = np.split(matrix(batch.column("vector"), width), parts, axis=1)
            if first:
                states = [book.first(x) for book, x in zip(books, points, strict=True)]
            else:
                flat = {name: matrix(batch.column(name), parts * (groups if "far" in name else 1)) for name in STATE}
                flat = {name: x if name in ("near", "far") else x.astype(int) for name, x in flat.items()}
                # Each part's own copy: a column, or a block of one column a group.
                states = [[np.ascontiguousarray(x[:, p * groups : (p + 1) * groups] if "far" in name else x[:, p]) for name, x in flat.items()] for p in range(parts)]
                for book, x, state in zip(books, points, states, strict=True):
                    book.assign(x, *state)
            kept = [c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name not in STATE]
            lists = [_lists(np.column_stack(columns), to_arrow_type(kind)) for kind, columns in zip(STATE.values(), zip(*states, strict=True), strict=True)]
            yield pa.RecordBatch.from_arrays([*kept, *lists], schema.names)

    return vectors.mapInArrow(apply, schema)


def _averages(coded: DataFrame, book: np.ndarray) -> np.ndarray:
    """The next codebooks: each entry is the mean of its parts, rounded down; unused ones stay.

    Tasks add up what they read, so a row per entry and task is shuffled, and a
    row per entry comes back.
    """
    parts, entries, width = book.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(book.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            points = matrix(batch.column("vector"), parts * width).astype(np.int64)
            codes = matrix(batch.column("code"), parts).astype(int)
            for p, x in enumerate(np.split(points, parts, axis=1)):
                order = np.argsort(codes[:, p], kind="stable")
                used, starts = np.unique(codes[order, p], return_index=True)
                if len(used):
                    sums[p, used] += np.add.reduceat(x[order], starts)
                    counts[p] += np.bincount(codes[:, p], minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), _lists(sums[part, entry], pa.int64())], ["part", "entry", "n", "total"])

    added = coded.select("vector", "code").mapInArrow(add, "part long, entry long, n long, total array<long>")
    totals = added.groupBy("part", "entry").agg(F.sum("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]))
    book = book.copy()
    for part, entry, n, total in totals.collect():  # one row per entry
        book[part, entry] = [t // n for t in total]
    return book


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Give every vector a code of ``parts`` numbers below ``entries``.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers whose squared
    distances stay below 2 ** 53. Vectors are cut into equal consecutive parts;
    shorter vectors, and lengths that ``parts`` does not divide, count as ending
    in zeros. Each part's codebook starts as that part of the vectors with the
    smallest ids (null ones last). A round assigns every part to its nearest
    entry, the first of equal ones, and moves each entry to the mean of its parts,
    rounded down. After the last round parts are assigned once more.

    Returns all columns of ``vectors`` with ``code`` (an array) and ``error``
    (squared distances summed over parts), which replace columns of those names,
    and the codebooks by part, entry and position. Rows with equal ids each get
    their code. Vectors that are null or hold nulls must be left out before.
    """
    spark = vectors.sparkSession
    vectors = vectors.drop(*STATE, "error")
    size = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not size:
        return vectors.withColumns({"code": F.array().cast("array<int>"), "error": F.lit(0).cast("long")}), np.zeros((parts, 0, 0), np.int64)
    width = -(-size // parts)
    start = vectors.select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toArrow()
    book = np.stack(np.split(matrix(start.column("vector"), parts * width), parts, axis=1)).astype(np.int64)
    history = [book]
    versions = Versions(spark, "vector-codes")
    coded = vectors
    for _ in range(rounds):
        coded = versions.write(_assign(coded, np.stack(history).astype(float)))
        history.append(_averages(coded, history[-1]))
    coded = versions.write(_assign(coded, np.stack(history).astype(float)))
    # In the last round a distance may be older than the entry, so it is taken anew.
    return _with_errors(coded, history[-1]), history[-1]


def _with_errors(coded: DataFrame, book: np.ndarray) -> DataFrame:
    """Drop what only the rounds needed and add ``error``."""
    parts, _, width = book.shape
    coded = coded.drop(*[name for name in STATE if name != "code"])
    schema = StructType([*coded.schema.fields]).add("error", "long")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("vector"), parts * width).astype(np.int64)
            codes = matrix(batch.column("code"), parts).astype(int)
            entries = np.concatenate([book[p, codes[:, p]] for p in range(parts)], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(((points - entries) ** 2).sum(1))], schema.names)

    return coded.mapInArrow(apply, schema)


def run_compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all ``embeddings``, whose components count as whole 1024ths, rounded down.

    ``label_error`` is the error of all vectors of the same label, and
    ``codebooks_sha256`` the digest of the codebooks' numbers.
    """
    table = read_table(spark, folder, "embeddings").where(finite("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    coded, book = compress_vectors(table.select(F.col("vec_id").alias("id"), "label", whole.alias("vector")))
    digits = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    errors = coded.select(F.col("id").alias("vec_id"), "label", digits.alias("code"), "error")
    of_label = errors.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    return attach_group_stats(errors, of_label, ["label"]).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
