"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from postlens.llm.texts import text_slices
from postlens.llm.tokens import word_encoder
from postlens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1

# Ids that a task holds while it packs them together.
BUFFER_TOKENS = 1_000_000

# Cost of a piece of n tokens: LINEAR * n for the dense layers, and n * n for
# attention within the piece. In a layer 1024 wide the dense part weighs as
# much as attention over about 6 * 1024 tokens.
LINEAR = 6 * 1024


def balance(lengths: list[int], capacity: int, linear: int = LINEAR) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int, int]]]:
    """Fill sequences of ``capacity`` tokens from pieces no longer than that.

    Pieces go in descending order, each to the sequence of lowest cost so far
    that has room for it. There are as many sequences as the tokens fill. What
    fits nowhere whole is cut over the gaps that are left, so every sequence
    ends up full. Returns (piece, start, length, sequence, offset) for what is
    placed and (piece, start, length) for the rest, less than ``capacity``.
    """
    count = sum(lengths) // capacity
    room = [capacity] * count
    cost = [0] * count
    placed, homeless = [], []
    open_now = [(0, i) for i in range(count)]  # sequences with room for the current length
    waiting: list[tuple[int, int]] = []  # the others, by room, largest first
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        while waiting and -waiting[0][0] >= n:
            j = heapq.heappop(waiting)[1]
            heapq.heappush(open_now, (cost[j], j))
        while open_now and room[open_now[0][1]] < n:
            j = heapq.heappop(open_now)[1]
            if room[j]:
                heapq.heappush(waiting, (-room[j], j))
        if not open_now:
            homeless.append(i)
            continue
        j = heapq.heappop(open_now)[1]
        placed.append((i, 0, n, j, capacity - room[j]))
        room[j] -= n
        cost[j] += linear * n + n * n
        if room[j]:
            heapq.heappush(open_now, (cost[j], j))
    gaps = [j for j in range(count) if room[j]]
    rest = []
    for i in homeless:
        start = 0
        while start < lengths[i] and gaps:
            j = gaps[-1]
            n = min(room[j], lengths[i] - start)
            placed.append((i, start, n, j, capacity - room[j]))
            start, room[j] = start + n, room[j] - n
            if not room[j]:
                gaps.pop()
        if start < lengths[i]:
            rest.append((i, start, lengths[i] - start))
    return placed, rest


class Packer:
    """Packs the documents of one task; ``add`` and ``end`` return finished rows."""

    NAMES = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")

    def __init__(self, capacity: int, first_sequence: int, buffer_tokens: int = BUFFER_TOKENS):
        self.capacity, self.sequence, self.buffer_tokens = capacity, first_sequence, buffer_tokens
        self.pool: list[tuple[int, int, int, bytes]] = []  # id, start in the document, its tokens, ids
        self.held = 0
        self.rows: list[tuple] = []

    def emit(self, piece: tuple[int, int, int, bytes], start: int, n: int, sequence: int, offset: int) -> None:
        doc_id, base, tokens, ids = piece
        part = ids[4 * start : 4 * (start + n)]
        self.rows.append((doc_id, base + start, n, crc32(part), tokens, sequence, offset, part))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        tokens = len(ids) // 4
        whole = tokens - tokens % self.capacity
        piece = (doc_id, 0, tokens, ids)
        for start in range(0, whole, self.capacity):
            self.emit(piece, start, self.capacity, self.sequence, 0)
            self.sequence += 1
        if whole < tokens:
            self.pool.append((doc_id, whole, tokens, ids[4 * whole :]))
            self.held += tokens - whole
        if self.held >= self.buffer_tokens:
            self.pack()

    def pack(self) -> None:
        placed, rest = balance([len(p[3]) // 4 for p in self.pool], self.capacity)
        for i, start, n, sequence, offset in placed:
            self.emit(self.pool[i], start, n, self.sequence + sequence, offset)
        self.sequence += self.held // self.capacity
        self.pool = [(p[0], p[1] + start, p[2], p[3][4 * start : 4 * (start + n)]) for i, start, n in rest for p in [self.pool[i]]]
        self.held = sum(n for _, _, n in rest)

    def end(self) -> None:
        """Place the last tokens in sequences of power-of-two lengths, which need no padding."""
        self.pack()
        room, offset = 0, 0
        for piece in self.pool:
            start, tokens = 0, len(piece[3]) // 4
            while start < tokens:
                if not room:
                    room, offset = 1 << (self.held.bit_length() - 1), 0
                n = min(room, tokens - start)
                self.emit(piece, start, n, self.sequence, offset)
                start, room, offset, self.held = start + n, room - n, offset + n, self.held - n
                self.sequence += not room
        self.pool = []

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Cut and pack all documents into sequences of ``capacity`` tokens.

    A document's ids are those of its text (null: empty) followed by
    ``end_id``. Returns a row per piece: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence and, with ``with_ids``, the ``ids``. Every row of the input is a
    document of its own, repeated ids included; null ids are kept.

    Tasks pack what they read, a bounded buffer at a time, so nothing is
    shuffled. All sequences are full, but for at most one of each smaller power
    of two per task. ``tokenizer`` is the path of a tokenizer file that every
    executor can read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        encode, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)

        def out() -> Iterator[pa.RecordBatch]:
            if rows := packer.take():
                columns = dict(zip(Packer.NAMES, zip(*rows, strict=True), strict=True))
                parts = columns.pop("ids")
                arrays = {k: pa.array(v, pa.int64()) for k, v in columns.items()}
                if with_ids:
                    flat = np.frombuffer(b"".join(parts), "<i4")
                    ends = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
                    arrays["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
                yield pa.RecordBatch.from_pydict(arrays)

        for rows, texts in text_slices(batches):
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts, strict=True):
                packer.add(doc_id, encode(text or "") + end)
            yield from out()
        packer.end()
        yield from out()

    schema = ", ".join(f"{name} long" for name in Packer.NAMES[:-1]) + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all ``documents``, by the word tokenizer in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path, with_ids=False)
