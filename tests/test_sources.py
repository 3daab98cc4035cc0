"""Dump parsing, round trips of the sinks, and the keyed joins."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from postlens.operators.keyed import attach_key_stats
from postlens.sources.dump import corrupt_lines, parse_dump_lines
from postlens.sources.json_lines import scan_json_inferred, scan_json_typed, write_json_gzip
from postlens.schemas import FEATURES


def lines_df(spark, lines):
    return spark.createDataFrame(
        [("f.json", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"
    )


def test_mistyped_fields_are_null_alone(spark):
    rec = {"id": "a1", "score": "12", "gilded": 1.5, "over_18": "yes", "edited": 3,
           "media": {"type": "video", "n": [1, 2]}, "num_comments": 4, "title": "café", "extra": 1}
    out = parse_dump_lines(lines_df(spark, [json.dumps(rec, ensure_ascii=True)])).first()
    assert out["corrupt"] is False
    assert (out["score"], out["gilded"], out["over_18"], out["edited"]) == (None, None, None, None)
    assert out["num_comments"] == 4 and out["title"] == "café" and out["id"] == "a1"
    assert json.loads(out["media"]) == {"type": "video", "n": [1, 2]}


def test_corrupt_blank_and_carriage_return_lines(spark):
    good = json.dumps({"id": "b1", "score": 3})
    lines = [good, good[:-5], "", "   ", good + "\r", "[1, 2]", good]
    df = lines_df(spark, lines)
    out = {r["line_no"]: r for r in parse_dump_lines(df).collect()}
    assert sorted(out) == [1, 2, 5, 6, 7]
    assert [out[i]["corrupt"] for i in (1, 2, 5, 6, 7)] == [False, True, False, True, False]
    assert out[2]["id"] is None and out[6]["score"] is None
    assert out[5]["score"] == 3 and out[7]["id"] == "b1"
    assert sorted(r["line_no"] for r in corrupt_lines(df).collect()) == [2, 6]


def test_json_round_trip_keeps_rows(spark, scratch):
    path = os.path.join(scratch, "roundtrip-json")
    rows = [("x", 1, "a"), ("x", 1, "a"), ("y", None, "")]
    df = spark.createDataFrame(rows, "id string, score long, title string")
    write_json_gzip(df, path)
    back = scan_json_typed(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = scan_json_inferred(spark, path)
    assert inferred.count() == 3 and set(inferred.columns) == {"id", "score", "title"}


def test_key_stats_join_same_with_hot_keys(spark):
    rows = [("hot", i) for i in range(500)] + [(f"k{i % 37}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "author string, v long")
    stats = df.groupBy("author").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("total"))
    plain = sorted(df.join(stats, "author").select("author", "v", "n", "total").collect())
    for threshold in (1, 50, 10**9):
        got = attach_key_stats(df, stats, ["author"], "n", hot_threshold=threshold, max_hot_keys=3)
        assert sorted(got.select("author", "v", "n", "total").collect()) == plain, threshold


def test_feature_schema_has_id_first():
    assert FEATURES.fieldNames()[0] == "id" and len(FEATURES.fieldNames()) == 21


def test_dump_text_round_trip(spark, sf001, scratch):
    """Lines written back to their files read back with the same numbers."""
    import pyarrow.parquet as pq

    from postlens.sources.dump import read_dump_text

    root = os.path.join(scratch, "dump-text")
    table = pq.read_table(os.path.join(sf001, "dump_lines.parquet")).to_pylist()
    by_file = {}
    for r in table:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    for name, lines in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            for i in range(1, max(lines) + 1):
                fh.write(lines[i] + "\n")
    small_blocks = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_dump_text(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", small_blocks)
    prefix = "file:" + root.rstrip("/") + "/"
    got_rows = sorted((r["file_name"].replace(prefix, ""), r["line_no"], r["line"]) for r in got)
    want_rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in table)
    assert got_rows == want_rows
