"""Shared pieces of the text operators: batch mapping and learning folds."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from postlens.operators.keyed import attach_group_stats

# Bytes of text handled at a time inside a task, which bounds its memory
# however many rows an Arrow batch has. One longer text is handled alone.
SLICE_BYTES = 1_000_000

HELD_OUT_REMAINDER = 2


def fold(doc_id: Column | str) -> Column:
    """0 to 3, from the CRC-32 of the id's text; a null id counts as empty text."""
    text = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % 4


def is_held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept out of everything that learns labels."""
    return fold(doc_id) == HELD_OUT_REMAINDER


def return_memory() -> None:
    """Give memory that is free inside this process back to the system.

    A worker process outlives its task, and would keep it from the executor.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield each batch in slices of bounded text, with the texts as strings.

    A null text is given as None. Only one slice's texts exist as strings at a
    time, and free memory goes back to the system after each batch.
    """
    for batch in batches:
        column = batch.column(text)
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(column)]):
            yield batch.slice(start, end - start), column.slice(start, end - start).to_pylist()
        del batch, column
        return_memory()


def map_texts(docs: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch, list[str]], dict]]) -> DataFrame:
    """Apply a function of whole texts to every row, in Arrow batches.

    ``make`` runs once per task and returns the function, so caches and models
    live as long as the task. The function gets a slice of rows with its texts
    and returns the output columns as lists or arrays.
    """
    out = StructType.fromDDL(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target, each = to_arrow_schema(out), make()
        for rows, texts in text_slices(batches):
            columns = each(rows, texts)
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if not isinstance(columns[f.name], (pa.Array, pa.ChunkedArray)) else columns[f.name].cast(f.type) for f in target], schema=target)

    return docs.mapInArrow(apply, out)


def text_function(make: Callable[[], Callable[[list[str | None]], list]], returns: str) -> Callable[[Column | str], Column]:
    """A column function of whole texts, worked out in Arrow batches.

    ``make`` runs once per task and returns the function from texts to values.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(DataType.fromDDL(returns))

    @F.arrow_udf(returns)
    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        each = make()
        for column in columns:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            yield pa.array([value for _, texts in text_slices(iter([batch])) for value in each(texts)], kind)

    return apply


def numbered_words(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some texts, the number in that list of every word, and each text's count of words.

    White space parts words, and at either end of a text it leaves an empty one.
    """
    pool = pa.system_memory_pool()  # what it frees can be used again outside Arrow
    words = pc.utf8_split_whitespace(pa.array([text or "" for text in texts], pa.string(), memory_pool=pool), memory_pool=pool)
    coded = pc.dictionary_encode(words.flatten(), memory_pool=pool)
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), words.value_lengths().to_numpy()


class Remembered(dict):
    """A dictionary that works out missing entries, and starts afresh at a limit.

    Words repeat so often that most work on them is done once; the limit
    bounds a task's memory whatever the vocabulary. Work that looks up other
    entries is a method ``work`` of a subclass.
    """

    def __init__(self, work: Callable | None = None, limit: int = 150_000):
        super().__init__()
        self.limit = limit
        if work:
            self.work = work

    def __missing__(self, key):
        value = self[key] = self.work(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


def fitting_sample(rows: DataFrame, size: int, *by: str) -> DataFrame:
    """At most ``size`` rows (of each value of ``by``), those with the smallest hash of ``doc_id``.

    Counts say below which hash these rows lie, give or take five standard
    deviations, so only about as many rows as are wanted get sorted.
    """
    chance = F.xxhash64("doc_id", F.lit(17))
    enough = size + 5 * size**0.5 + 25
    below = lambda count: chance.cast("double") <= enough / count * 2.0**64 - 2.0**63
    if not by:
        return rows.where(below(F.lit(max(1, rows.count())))).orderBy(chance, "doc_id").limit(size)
    counts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("rows_"))
    order = Window.partitionBy(*by).orderBy(chance, "doc_id")
    few = attach_group_stats(rows, counts, by).where(below(F.col("rows_"))).drop("rows_")
    return few.withColumn("nth_", F.row_number().over(order)).where(F.col("nth_") <= size).drop("nth_")
