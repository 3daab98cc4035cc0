"""Near-copies of texts: SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.texts import map_texts
from postlens.runtime import materialize
from postlens.sources.tables import read_table

SEED = 42

# Rows with one shared pattern that a task compares at a time. Larger groups
# are cut into chunks, and every pair of chunks meets in a group of its own.
GROUP_ROWS = 512

# Fingerprints in a node of the index inside a group, from the upper level down.
NODE_ROWS = (256, 64, 16)


def _fingerprints(texts: list[str], words: int) -> np.ndarray:
    """64-bit fingerprints; a bit is set where over half the shingle hashes have it."""
    import xxhash

    hashes, counts = [], []
    for text in texts:
        # ASCII case and white space only, which is what bytes methods handle.
        tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if len(tokens) > words:
            shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
        else:
            shingles = [b" ".join(tokens)] if tokens else []
        before = len(hashes)
        hashes.extend(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)))
        counts.append(len(hashes) - before)
    out = np.zeros(len(texts), np.uint64)
    all_hashes, sizes = np.array(hashes, np.uint64), np.array(counts, np.int64)
    full = np.flatnonzero(sizes)
    if len(full):
        starts = (np.cumsum(sizes) - sizes)[full]
        for bit in range(64):
            ones = np.add.reduceat(((all_hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.uint32), starts)
            out[full] |= (2 * ones.astype(np.int64) > sizes[full]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprint_texts(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``bits`` of every row.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    of fewer words than a shingle is one shingle; one without words, or a null
    text, has fingerprint zero.
    """
    return map_texts(docs.select("doc_id", "text"), "doc_id long, bits long", lambda: lambda rows, texts: {"doc_id": rows.column("doc_id"), "bits": _fingerprints(texts, words).view(np.int64)})


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each code in Gray order, where neighbours differ in one bit."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Level:
    """Nodes over runs of at most ``size`` rows, none of which crosses a group.

    A node keeps the bits that all of its rows share.
    """

    def __init__(self, bits: np.ndarray, within: np.ndarray, size: int):
        self.first = np.flatnonzero(within % size == 0)
        self.end = np.r_[self.first[1:], len(bits)]
        self.every = np.bitwise_and.reduceat(bits, self.first)
        self.shared = ~(self.every ^ np.bitwise_or.reduceat(bits, self.first))


def node_pairs(levels: list[Level], group: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of lowest nodes (a <= b) of one group that may hold close rows.

    All pairs of uppermost nodes go down together. At each level only the bits
    are compared that both nodes of a pair share and their parents didn't; these
    differences are added to the parents', and a pair that has more than ``most``
    is dropped with all below it.
    """
    top = levels[0]
    of_group = group[top.first]
    last = np.searchsorted(of_group, of_group, side="right")
    a, b = _ranges(np.arange(len(top.first)), last)
    apart, known = np.zeros(len(a), np.int64), np.zeros(len(a), np.uint64)
    for number, level in enumerate(levels):
        if number:
            # A pair's children are all pairs of its nodes' children.
            above = levels[number - 1]
            starts, ends = (np.searchsorted(level.first, x) for x in (above.first, above.end))
            pair, child = _ranges(starts[a], ends[a])
            a, b, apart, known = child, b[pair], apart[pair], known[pair]
            pair, child = _ranges(starts[b], ends[b])
            a, b, apart, known = a[pair], child, apart[pair], known[pair]
            once = a <= b
            a, b, apart, known = a[once], b[once], apart[once], known[once]
        both = level.shared[a] & level.shared[b]
        apart = apart + np.bitwise_count((level.every[a] ^ level.every[b]) & both & ~known)
        kept = (apart <= most) & ((a != b) | (level.end[a] - level.first[a] > 1))
        a, b, apart, known = a[kept], b[kept], apart[kept], both[kept]
    return a, b


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of every range, as (range, number)."""
    sizes = ends - starts
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[which]


def linked_rows(group: np.ndarray, bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within ``most`` bits in a group, as (row, row).

    Rows of a group stand together. Within it they are sorted by Gray rank, so
    that runs of rows share many bits, and a tree of such runs tells which rows
    to compare. The links are a forest: each row with the smallest row that it
    reaches.
    """
    order = np.lexsort((gray_rank(bits), group))
    group, bits = group[order], bits[order]
    n = len(bits)
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    within = np.arange(n) - np.repeat(first, np.diff(np.r_[first, n]))
    levels = [Level(bits, within, size) for size in NODE_ROWS]
    lowest, root = levels[-1], np.arange(n)
    nodes_a, nodes_b = node_pairs(levels, group, most)
    for start in range(0, len(nodes_a), 4096):
        left, right = nodes_a[start : start + 4096], nodes_b[start : start + 4096]
        pair, a = _ranges(lowest.first[left], lowest.end[left])
        right = right[pair]
        pair, b = _ranges(np.maximum(lowest.first[right], a + 1), lowest.end[right])
        a = a[pair]
        near = np.bitwise_count(bits[a] ^ bits[b]) <= most
        root = _joined(root, a[near], b[near])
    member = np.flatnonzero(root != np.arange(n))
    return order[member], order[root[member]]


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of each linked pair, with the smallest row as the root."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]
    return root


def link_fingerprints(classes: DataFrame, most: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``most`` bits.

    ``classes`` has a row for each distinct fingerprint: ``id`` and ``bits``.
    The bits are cut into ``most`` + 2 blocks. Two close fingerprints agree in
    two blocks at least, so they meet under an upper node, which is a choice of
    two blocks with their bits; the levels below are made inside tasks.
    """
    edges = np.linspace(0, 64, most + 3).astype(int)
    blocks = [sum(1 << i for i in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]
    nodes = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("pattern")) for i, m in enumerate(masks)])
    keyed = classes.select("id", "bits", F.inline(nodes))
    large = keyed.groupBy("mask", "pattern").count().where(F.col("count") > GROUP_ROWS)
    chunks = F.ceil(F.coalesce("count", F.lit(1)) / GROUP_ROWS).cast("int")
    dealt = keyed.join(large, ["mask", "pattern"], "left").withColumn("chunks", chunks).withColumn("own", F.pmod(F.xxhash64("bits"), "chunks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    met = met.select("id", "bits", F.xxhash64("mask", "pattern", F.least("own", "other"), F.greatest("own", "other")).alias("place"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("place", "bits", "id")])
            rows = rows if held is None else np.concatenate([held, rows], 1)
            last = np.searchsorted(rows[0], rows[0, -1])  # the last group may go on in the next batch
            held, rows = rows[:, last:], rows[:, :last]
            yield from found(rows)
        if held is not None:
            yield from found(held)

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1] > 1:
            a, b = linked_rows(rows[0], rows[1].view(np.uint64), most)
            yield pa.RecordBatch.from_pydict({"a": rows[2][a], "b": rows[2][b]})

    return met.repartition("place").sortWithinPartitions("place").mapInArrow(links, "a long, b long")


def near_copies(docs: DataFrame, words: int = 4, most: int = 4) -> DataFrame:
    """Fingerprint every text and group those linked by close fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable over links of at most ``most``
    differing bits. Texts without words have fingerprint zero and link like any
    other. Repeated rows each get a row. A row with a null id belongs to the
    group of its fingerprint, if a row with an id shares that; otherwise its
    component is null.

    Equal fingerprints count as one in the search, so that exact copies cost
    nothing there.
    """
    prints = materialize(fingerprint_texts(docs, words), "fingerprints")
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("id")).where("id is not null")
    roots = connected_components(link_fingerprints(classes, most))
    named = classes.join(roots, classes["id"] == roots["node"], "left").select("bits", F.coalesce("root", "id").alias("component_id"))
    return prints.join(named, "bits", "left").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 4, most: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-copies: of each group the smallest id stays.

    Of rows that repeat an id one stays. Rows without an id can't be told apart
    and all stay.
    """
    groups = materialize(near_copies(docs, words, most), "copies")
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(materialize(copies, "copies"), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    repeated = materialize(repeated, "repeated")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every row of ``documents``."""
    return near_copies(read_table(spark, folder, "documents"))
