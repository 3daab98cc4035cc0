"""Quality of texts, by a random field that calls each line good or bad."""

from __future__ import annotations

from collections.abc import Callable
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.chains import fit_chain, marginals
from postlens.llm.texts import fitting_sample, is_held_out, map_texts, text_function
from postlens.sources.tables import read_table

# Bounds on what the field learns from: documents, and lines of each.
SAMPLE = 6000
SAMPLE_LINES = 100

THRESHOLD = 0.7

# Classes of characters, as numbered below; letters of Latin-1 are read as such.
_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _BAR, _SYMBOL, _OTHER = range(8)
_CLASS = np.array(
    [
        _SPACE if chr(c).isspace() else _DIGIT if 0x30 <= c <= 0x39 else _UPPER if chr(c).isupper() else _LOWER if chr(c).isalpha() else _STOP if chr(c) in ".,;:'\"()-" else _BAR if chr(c) == "|" else _SYMBOL if c < 0x7F else _OTHER
        for c in range(256)
    ],
    np.int64,
)


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, the lines of each text, and the length of each line.

    A text has at least one line, if an empty one.
    """
    lines_of, words, repeated, distinct, seen_before, sizes = [], [], [], [], [], []
    joined = []
    for text in texts:
        data = (text or "").encode("latin-1", "replace")
        lines = data.split(b"\n")
        lines_of.append(len(lines))
        joined.append(data)
        seen = set()
        for line in lines:
            tokens = line.split()
            words.append(len(tokens))
            repeated.append(sum(map(eq, tokens, tokens[1:])))
            distinct.append(len(set(tokens)))
            seen_before.append(line in seen and len(tokens) > 0)
            seen.add(line)
            sizes.append(len(line))
    data = np.frombuffer(b"\n".join(joined), np.uint8)
    size, n = np.array(sizes), len(sizes)
    line = np.repeat(np.arange(n), size + 1)[: len(data)]
    counts = np.bincount(line * 8 + _CLASS[data], minlength=8 * n).reshape(n, 8).astype(float)
    count, long = np.maximum(words, 1), np.maximum(size, 1)
    letters = np.maximum(counts[:, _LOWER] + counts[:, _UPPER], 1)
    own = np.column_stack(
        [
            np.ones(n),
            counts[:, _UPPER] / letters,
            np.minimum(1, 5 * counts[:, _SYMBOL] / long),
            np.minimum(1, 2 * counts[:, _BAR] / count),
            counts[:, _DIGIT] / long,
            np.minimum(1, counts[:, _STOP] / count),
            np.minimum(1, 2 * np.array(repeated) / count),
            1 - np.array(distinct) / count,
            np.array(seen_before, float),
            np.minimum(1, counts[:, :2].sum(1) / count / 20),
            np.minimum(1, np.log1p(size) / 8),
            size == 0,
        ]
    )
    lines_of = np.array(lines_of)
    ends = np.cumsum(lines_of)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[ends - lines_of], after[ends - 1] = 0, 0
    return np.hstack([own, before, after]), lines_of, size


class QualityModel:
    """Weights of the random field; label 1 is a good line."""

    def __init__(self, weights: np.ndarray, switch: np.ndarray):
        self.weights, self.switch = weights, switch

    def scorer(self) -> Callable[[list[str | None]], list[float]]:
        def score(texts: list[str | None]) -> list[float]:
            features, lines, sizes = line_features(texts)
            good = marginals(features @ self.weights, lines, self.switch)[0][:, 1]
            weight = sizes + 1.0
            starts = np.cumsum(lines) - lines
            shares = np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)
            return np.clip(shares, 0, 1).tolist()

        return score


def spread_lines(count: int, size: int = SAMPLE_LINES) -> np.ndarray:
    """At most ``size`` of ``count`` lines, in order and spread evenly over all of them."""
    lines = np.arange(count)
    if count <= size:
        return lines
    return np.sort(np.argsort(lines * 2_654_435_761 % 2**32)[:size])


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from labelled documents outside the held-out fold.

    ``labels`` gives ``quality`` (0 or 1) per ``doc_id``. Every line takes its
    document's label; of a long document, lines from its whole length take part,
    with their neighbours' features. Spark works out the features of a bounded
    sample, and only those numbers come to the driver. Without labels every line is undecided.
    """
    known = labels.where(~is_held_out("doc_id") & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = fitting_sample(known, SAMPLE)

    def make():
        def each(rows, texts):
            features, lines, _ = line_features(texts)
            parts = [p[spread_lines(len(p))] for p in np.split(features, np.cumsum(lines)[:-1])]
            return {"quality": rows.column("quality"), "features": [p.ravel().tolist() for p in parts]}

        return each

    # The sample is bounded, so its ids may be broadcast.
    chosen = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text")
    rows = map_texts(chosen, "quality int, features array<float>", make).toArrow()
    width = line_features([""])[0].shape[1]
    if not rows.num_rows:
        return QualityModel(np.zeros((width, 2)), np.zeros((2, 2)))
    lists = rows.column("features").combine_chunks()
    lines = lists.value_lengths().to_numpy(zero_copy_only=False) // width
    features = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)
    quality = np.repeat(rows.column("quality").to_numpy(), lines)
    return QualityModel(*fit_chain(features, quality, lines, 2, rounds=200))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row.

    The score is the share of the text that lies in good lines: forward-backward
    gives each line's chance of being good, and lines weigh by their length. A
    null text counts as empty, which is one empty line.
    """
    score = text_function(model.scorer, "double")
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), score(text).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each of the ``documents``."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
