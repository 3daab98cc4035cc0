"""Toxicity of texts, learned from toxic examples and unlabelled text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.texts import Remembered, fitting_sample, is_held_out, map_texts, numbered_words, text_function
from postlens.runtime import materialize
from postlens.sources.tables import read_table

# Bounds on what the classifier learns from.
TOXIC_SAMPLE = 4000
UNLABELLED_SAMPLE = 12_000
FEATURES = 512

# How many standard errors commoner in toxic texts a feature must be.
EVIDENCE = 5.0

THRESHOLD = 0.3

# Longer runs without white space are read in parts, and parts without any mark
# between them in pieces of a few letters.
LONGEST_WORD = 40
PIECES = (2, 5)
_PART = re.compile(r"[^\W_]+")

# Letters of a word's beginnings that count as features.
STEMS = (4, 5, 6, 7)

_AROUND = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def text_words(text: str | None) -> list[str]:
    """The words of a text; long runs give their parts, or pieces that overlap."""
    words = (text or "").split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    found = []
    for word in words:
        for part in [word] if len(word) <= LONGEST_WORD else _PART.findall(word):
            found += [part] if len(part) <= LONGEST_WORD else [part[i : i + n] for n in PIECES for i in range(len(part) - n + 1)]
    return found


def word_core(word: str) -> str:
    """A word in lower case without the marks around it."""
    return word.strip(_AROUND).lower()


def word_features(word: str) -> tuple[int, ...]:
    """Codes of a word and of its beginnings, as inflected words share a stem."""
    core = word_core(word)
    if not core:
        return ()
    whole, length = core.encode("utf-8", "surrogatepass"), len(core)
    if length == len(whole):  # each letter is one byte
        return (*[crc32(whole[:n], n) for n in STEMS if length > n], crc32(whole))
    return (*[crc32(core[:n].encode("utf-8", "surrogatepass"), n) for n in STEMS if length > n], crc32(whole))


def text_features(codes: Iterable[int]) -> list[int]:
    """Features of a text: each code of its words, and once more, negated, if it comes again.

    In a long text a harmless word may share a stem with a toxic one by chance;
    it seldom does so twice.
    """
    counts = Counter(codes)
    return sorted([*counts, *(-c for c, n in counts.items() if n > 1)])


class ToxicityModel:
    """Weights of the features of texts."""

    def __init__(self, codes: np.ndarray, weights: np.ndarray, bias: float):
        self.weights, self.bias = dict(zip(codes.tolist(), weights.tolist(), strict=True)), bias

    def scorer(self):
        known = {abs(c) for c in self.weights}

        def known_features(core: str) -> tuple[int, ...]:
            features = word_features(core)
            return () if known.isdisjoint(features) else tuple(c for c in features if c in known)

        found = Remembered(known_features, 100_000)

        def codes_of(word: str) -> tuple[int, ...]:
            if len(word) <= LONGEST_WORD:
                return found[word_core(word)]
            # Long runs are remembered by their parts alone, which bounds the memory.
            return tuple(chain.from_iterable(found[word_core(part)] for part in text_words(word)))

        def score(texts: list[str | None]) -> list[float]:
            found.trim()
            words, word, lengths = numbered_words(texts)
            codes = list(map(codes_of, words))
            # Few words have a known code, and only they count.
            telling = np.flatnonzero(np.fromiter(map(bool, codes), bool, len(codes))[word])
            ends = np.searchsorted(telling, np.cumsum(lengths)).tolist()
            telling = word[telling].tolist()
            scores = []
            for start, end in pairwise([0, *ends]):
                features = text_features(chain.from_iterable(map(codes.__getitem__, telling[start:end])))
                logit = self.bias + sum(self.weights.get(f, 0.0) for f in features)
                scores.append(float(1 / (1 + np.exp(-np.clip(logit, -30, 30)))))
            return scores

        return score


def fit_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 250, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Train a linear classifier by the non-negative positive-unlabelled risk.

    The risk of calling negatives positive is that of the unlabelled rows less
    the share that the positives among them, ``prior`` of all, bring in. Where
    that estimate falls below zero the classifier fits noise, and the step goes
    the other way. Uses the logistic loss and Adam over all rows; weights are
    held back more, the fewer toxic rows there are.
    """
    weights = np.zeros(toxic.shape[1] + 1, np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        p, u = toxic @ weights[:-1] + weights[-1], unlabelled @ weights[:-1] + weights[-1]
        says = [1 / (1 + np.exp(-np.clip(z, -30, 30))) for z in (p, u)]
        slope = lambda rows, by: np.r_[by @ rows, by.sum()] / len(rows)
        negative = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        uphill = slope(unlabelled, says[1]) - prior * slope(toxic, says[0])
        down = -uphill if negative < 0 else prior * slope(toxic, says[0] - 1) + uphill
        down[:-1] += weights[:-1] / len(toxic)
        mean, square = 0.9 * mean + 0.1 * down, 0.999 * square + 0.001 * down**2
        weights = (weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from confirmed toxic documents and a sample of all others' text.

    Only rows outside the held-out fold take part. ``labels`` gives ``toxic``
    per ``doc_id``; its share of ones is the class prior. Both samples are
    bounded, and features are picked by how much commoner they are in toxic
    texts, counted by Spark.
    """
    known = labels.select("doc_id", "toxic").where(~is_held_out("doc_id") & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = min(0.9, max(0.001, known.agg(F.avg("toxic")).first()[0] or 0.0))
    ids = docs.select("doc_id").where(~is_held_out("doc_id"))
    toxic = fitting_sample(ids.join(known.where("toxic = 1"), "doc_id", "left_semi").distinct(), TOXIC_SAMPLE)
    others = fitting_sample(ids, UNLABELLED_SAMPLE).distinct()
    # At most the two samples' sizes together, so it may be broadcast.
    picked = toxic.select("doc_id", F.lit(True).alias("toxic")).unionByName(others.select("doc_id", F.lit(False).alias("toxic")))

    def make():
        codes = Remembered(word_features, 40_000)

        def each(rows, texts):
            codes.trim()
            return {"toxic": rows.column("toxic"), "codes": [text_features(chain.from_iterable(map(codes.__getitem__, text_words(t)))) for t in texts]}

        return each

    chosen = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text")
    sample = materialize(map_texts(chosen, "toxic boolean, codes array<long>", make), "toxicity-sample")
    sizes = dict(sample.groupBy("toxic").count().collect())
    if not sizes.get(True) or not sizes.get(False):
        return ToxicityModel(np.zeros(0, int), np.zeros(0), float(np.log(prior / (1 - prior))))
    inside = F.sum(F.col("toxic").cast("int"))
    rates = sample.select("toxic", F.explode("codes").alias("code")).groupBy("code").agg(inside.alias("p"), (F.count("*") - inside).alias("u"))
    share, other = F.col("p") / sizes[True], (F.col("u") + 1) / (sizes[False] + 1)
    surplus = (share - other) / F.sqrt(other / sizes[True])
    best = [r[0] for r in rates.where((F.col("p") >= 3) & (surplus >= EVIDENCE)).orderBy(surplus.desc(), "code").limit(FEATURES).select("code").collect()]
    codes = np.array(sorted(best), np.int64)
    kept = sample.select("toxic", F.array_intersect("codes", F.array(*map(F.lit, codes.tolist())).cast("array<long>")).alias("codes")).toArrow()
    lists = kept.column("codes").combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else lists.chunk(0)
    rows = np.zeros((len(lists), len(codes)), np.float32)
    sizes_of = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows[np.repeat(np.arange(len(lists)), sizes_of), np.searchsorted(codes, lists.flatten().to_numpy(zero_copy_only=False))] = 1
    is_toxic = np.array(kept.column("toxic").to_pylist(), bool)
    weights, bias = fit_non_negative(rows[is_toxic], rows[~is_toxic], prior)
    return ToxicityModel(codes, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row.

    ``held_out`` says that the document's fold taught no labels. A null text
    counts as empty, and empty texts get the score of no evidence.
    """
    score = text_function(model.scorer, "double")
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), score(text).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose score is under ``threshold``."""
    return docs.where(text_function(model.scorer, "double")(text) < threshold)


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each of the ``documents``."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))
