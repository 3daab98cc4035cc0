"""Laws the jobs promise, checked on the small tables with NULLs, copies and
repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postlens.plans import cohorts, etl, hypotheses, profile
from postlens.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(tables_root):
    return os.path.join(tables_root, "odd")


def test_post_counts_sum_to_cleaned_rows(spark, odd):
    cleaned = etl.run_clean_submissions(spark, odd)
    counts = etl.run_author_post_counts(spark, odd)
    assert counts.agg(F.sum("post_count")).first()[0] == cleaned.count()


def test_extract_is_a_sub_multiset(spark, odd):
    raw = read_table(spark, odd, "submissions")
    extracted = etl.run_extract_submissions(spark, odd)
    assert extracted.exceptAll(raw).count() == 0


def test_balanced_cohorts_do_not_depend_on_partitioning(spark, odd):
    features = read_table(spark, odd, "post_features")
    a = cohorts.balance_cohorts(features.repartition(1)).collect()
    b = cohorts.balance_cohorts(features.repartition(7, "author")).collect()
    assert sorted(a) == sorted(b)
    sizes = {r["cohort"]: r["count"] for r in cohorts.balance_cohorts(features).groupBy("cohort").count().collect()}
    assert sizes["above"] == sizes["below"]


def test_no_shared_author_survives(spark, odd):
    kept = cohorts.run_remove_common_authors(spark, odd)
    both = kept.groupBy("author").agg(F.countDistinct("cohort").alias("c")).where("c > 1")
    assert both.count() == 0
    assert kept.where(F.col("author") == "[deleted]").count() == 0


def test_summary_sizes_add_up(spark, odd):
    rows = read_table(spark, odd, "post_features").count()
    assert profile.run_community_hour_summary(spark, odd).agg(F.sum("n")).first()[0] == rows
    tiers = profile.run_score_tiers(spark, odd)
    low_high = tiers.where(F.col("tier").isin("le_70", "gt_70")).count()
    assert low_high == rows


def test_three_rows_of_post_frequency_tests(spark, odd):
    out = hypotheses.run_post_frequency_test(spark, odd).collect()
    assert sorted(r["subreddit"] for r in out) == ["AskReddit", "Jokes", "Showerthoughts"]
    assert len({r["common_authors"] for r in out}) == 1


def test_time_tests_cover_the_above_cohort(spark, odd):
    above = cohorts.run_active_split_check(spark, odd).first()
    for run in (hypotheses.run_active_hours_test, hypotheses.run_working_hours_test):
        r = run(spark, odd).first()
        assert r["n1"] + r["n2"] == above["above_rows"]
    assert above["conserved"]
