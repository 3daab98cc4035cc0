"""Extract, clean and featurize on hand-built submissions."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from postlens.operators.filters import is_active_hour, is_working_hour
from postlens.plans.etl import (
    clean_posts,
    extract_posts,
    featurize_posts,
    submissions_to_features,
    submissions_to_features_job,
)
from postlens.schemas import SUBMISSIONS
from postlens.sources.json_lines import scan_json_typed

BASE = {
    "year": 2019, "month": 1, "title": "t", "selftext": "", "over_18": False, "archived": False,
    "quarantine": False, "stickied": False, "gilded": 0, "num_comments": 0,
}

# id, community, author, created_utc, retrieved_on, score, then the expected
# age, day, hour, day_of_week, post_count, active, working.
CASES = [
    ("1", "Jokes", "u1", "1546387199", 1546387201, 0, 1, 1, 23, 3, 2, False, False),
    ("2", "Jokes", "u1", "1546678800", 1547542800, 70, 10, 5, 9, 7, 2, True, False),
    ("3", "AskReddit", "u1", "1546797599", 1546815600, 71, 0, 6, 17, 1, 1, True, False),
    ("4", "Jokes", "[deleted]", "1546883999", 1546905600, 7990, 1, 7, 17, 2, 2, True, True),
    ("5", "Jokes", "[deleted]", "1546884000", 1546797600, 7991, -1, 7, 18, 2, 2, False, False),
    ("6", "Showerthoughts", "u2", "1546851599", 1549443600, 1, 30, 7, 8, 2, 1, False, False),
]


def raw_rows():
    rows = []
    for c in CASES:
        r = dict(BASE, id=c[0], name="t3_" + c[0], subreddit=c[1], author=c[2], created_utc=c[3],
                 retrieved_on=c[4], score=c[5])
        rows.append(r)
    first = rows[0]
    # Copies of row 1 that must drop out without changing any post count.
    rows.append(dict(first, id="x1", subreddit="jokes"))
    rows.append(dict(first, id="x2", year=2018))
    rows.append(dict(first, id="x3", selftext=None))
    rows.append(dict(first, id="x4", retrieved_on=None))
    rows.append(dict(first, id="x5", created_utc="abc"))
    return rows


def raw_df(spark):
    rows = raw_rows()
    names = SUBMISSIONS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SUBMISSIONS)


def test_featurized_rows_match_hand_computed(spark):
    out = submissions_to_features(raw_df(spark))
    got = {
        r["id"]: r
        for r in out.withColumns({"active": is_active_hour(), "working": is_working_hour()}).collect()
    }
    assert sorted(got) == ["1", "2", "3", "4", "5", "6"]
    for c in CASES:
        r = got[c[0]]
        assert (r["age"], r["day"], r["hour"], r["day_of_week"], r["post_count"]) == c[6:11], c[0]
        assert (r["active"], r["working"]) == c[11:13], c[0]
        assert r["title_length"] == 1


def test_featurize_keeps_every_cleaned_row_and_counts_match(spark):
    cleaned = clean_posts(extract_posts(raw_df(spark)))
    features = featurize_posts(cleaned)
    assert features.count() == cleaned.count()
    per_pair = features.groupBy("subreddit", "author").agg(
        F.count(F.lit(1)).alias("rows"), F.min("post_count").alias("lo"), F.max("post_count").alias("hi")
    )
    assert per_pair.where("rows != lo OR rows != hi").count() == 0


def test_hot_author_path_gives_same_counts(spark):
    cleaned = clean_posts(extract_posts(raw_df(spark)))
    normal = featurize_posts(cleaned).select("id", "post_count").collect()
    hot = featurize_posts(cleaned, hot_author_rows=2).select("id", "post_count").collect()
    assert sorted(normal) == sorted(hot)


def test_epoch_text_forms(spark):
    forms = ["1546300800", "1546300800.0", "1546300800e0", " 1546300800", "1546300800.9",
             "1546300800000", "9" * 25, "abc", "", None]
    rows = [dict(BASE, id=str(i), name="t3_x", subreddit="Jokes", author="a", created_utc=f,
                 retrieved_on=1546300800, score=1) for i, f in enumerate(forms)]
    names = SUBMISSIONS.fieldNames()
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SUBMISSIONS)
    got = {r["id"]: r["created_on"] for r in clean_posts(df).collect()}
    assert got == {str(i): 1546300800 for i in range(5)}


def test_timestamps_are_utc_text(spark):
    cleaned = clean_posts(extract_posts(raw_df(spark))).where("id = '1'").first()
    assert cleaned["created_timestamp"] == "2019-01-01 23:59:59"
    assert cleaned["retrieved_timestamp"] == "2019-01-02 00:00:01"


def test_calendar_parts_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = submissions_to_features(raw_df(spark)).where("id = '1'").first()
        assert (r["day"], r["hour"], r["day_of_week"], r["age"]) == (1, 23, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_broken_json_line_becomes_null_row(spark, scratch):
    folder = os.path.join(scratch, "raw-json")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part.json"), "w") as fh:
        for r in raw_rows():
            fh.write(json.dumps(r) + "\n")
        fh.write('{"id": "broken", "subreddit": "Jokes"\n')
    raw = scan_json_typed(spark, folder, SUBMISSIONS)
    assert raw.count() == len(raw_rows()) + 1
    assert submissions_to_features(raw).count() == 6


def test_whole_job_writes_each_stage(spark, scratch):
    out = os.path.join(scratch, "job")
    features = submissions_to_features_job(spark, raw_df(spark), out)
    assert features.count() == 6
    for stage in ("extracted", "cleaned", "features"):
        parts = [f for f in os.listdir(os.path.join(out, stage)) if f.endswith(".json.gz")]
        assert parts, stage
    # A rerun replaces the folders whole.
    assert submissions_to_features_job(spark, raw_df(spark), out).count() == 6


def test_explicit_zone_shifts_the_wall_clock(spark):
    raw = raw_df(spark)
    utc = submissions_to_features(raw).where("id = '1'").first()
    east = submissions_to_features(raw, tz="America/New_York").where("id = '1'").first()
    # 2019-01-01 23:59:59 UTC is 18:59:59 on the same day in New York.
    assert (utc["hour"], utc["day"]) == (23, 1)
    assert (east["hour"], east["day"], east["day_of_week"]) == (18, 1, 3)
    cleaned = clean_posts(extract_posts(raw), tz="America/New_York").where("id = '1'").first()
    assert cleaned["created_timestamp"] == "2019-01-01 18:59:59"
