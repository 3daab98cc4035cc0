"""Hash sampling, cohort balancing and the train/test split."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from postlens.operators import sampling
from postlens.operators.sampling import sample_lowest_hash, split_label
from postlens.plans.cohorts import balance_cohorts, mean_split_check
from postlens.schemas import FEATURES


def brute_sample(rows, k, salt="sample:42:"):
    order = sorted(rows, key=lambda r: (hashlib.md5((salt + r[0]).encode()).hexdigest(), r[0]))
    return sorted(order[:k])


def test_exact_size_and_same_rows_as_brute_force(spark):
    rng = random.Random(2)
    rows = [(f"id{i}", rng.randint(0, 100)) for i in range(3000)]
    rows += [rows[5], rows[5], rows[77]]  # exact copies share an id
    df = spark.createDataFrame(rows, "id string, score long")
    for k in (0, 1, 500, 2999, len(rows)):
        got = sorted(tuple(r) for r in sample_lowest_hash(df, k).collect())
        assert got == brute_sample(rows, k), k


def test_boundary_inside_a_group_of_copies(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BUCKET_DIGITS", 1)
    rows = [("a", 1)] * 7 + [(f"b{i}", i) for i in range(40)]
    df = spark.createDataFrame(rows, "id string, score long").repartition(5)
    for k in range(0, len(rows) + 1, 3):
        got = sorted(tuple(r) for r in sample_lowest_hash(df, k).collect())
        assert got == brute_sample(rows, k), k


def test_independent_of_partitioning(spark):
    rows = [(f"p{i}", i % 17) for i in range(1000)]
    df = spark.createDataFrame(rows, "id string, score long")
    a = sorted(sample_lowest_hash(df.repartition(1), 123).collect())
    b = sorted(sample_lowest_hash(df.repartition(13), 123).collect())
    assert a == b


def test_too_large_a_sample_fails(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "id string, score long")
    with pytest.raises(ValueError):
        sample_lowest_hash(df, 3)


def features_frame(spark, scores):
    names = FEATURES.fieldNames()
    rows = []
    for i, s in enumerate(scores):
        r = {n: 0 for n in names}
        r.update(id=f"f{i}", subreddit="Jokes", author=f"a{i % 3}", title="t", selftext="", score=s)
        rows.append(tuple(r[n] for n in names))
    return spark.createDataFrame(rows, FEATURES)


def test_balance_cohorts_sizes_and_scores(spark):
    rng = random.Random(9)
    scores = [rng.choice([0, 1, 2, 3, 50, 400]) for _ in range(400)]
    feats = features_frame(spark, scores)
    out = balance_cohorts(feats)
    mean = sum(scores) / len(scores)
    above = out.where("cohort = 'above'")
    below = out.where("cohort = 'below'")
    assert above.count() == below.count() == sum(1 for s in scores if s > mean)
    assert below.where(F.col("score") > mean).count() == 0
    assert mean_split_check(feats).first()["conserved"]


def test_balance_cohorts_fails_when_below_is_too_small(spark):
    with pytest.raises(ValueError):
        balance_cohorts(features_frame(spark, [0, 10, 10]))


def test_split_label_is_about_80_20_and_deterministic(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(5000)], "id string")
    labels = df.select("id", split_label("id").alias("s"))
    share = labels.where("s = 'train'").count() / 5000
    assert 0.77 < share < 0.83
    expected = {
        f"k{i}": "train" if hashlib.md5(f"split:42:k{i}".encode()).hexdigest()[:8] < "cccccccd" else "test"
        for i in range(5000)
    }
    assert {r["id"]: r["s"] for r in labels.collect()} == expected


def test_differing_rows_of_one_id_are_drawn_by_content(spark):
    # Every id stands three times with other values, and once more as a copy.
    rows = [(str(i % 40), i % 3, i // 40) for i in range(120)] + [(str(i), i % 3, 0) for i in range(40)]
    df = spark.createDataFrame(rows, "id string, first int, second int")
    for k in (1, 2, 3, 50, 77, 160):
        drawn = [sorted(map(tuple, sample_lowest_hash(df.repartition(n), k, ties=["first", "second"]).collect())) for n in (1, 7)]
        order = sorted(rows, key=lambda r: (hashlib.md5(("sample:42:" + r[0]).encode()).hexdigest(), *r))
        assert drawn[0] == drawn[1] == sorted(order[:k])
