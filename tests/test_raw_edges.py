"""Unusual raw input: time zones, long fractions, trailing text, folders of parts."""

from __future__ import annotations

import os
from postlens.plans.etl import author_post_counts, clean_posts, extract_posts
from postlens.sources.dump import parse_dump_lines
from postlens.sources.tables import read_table
from postlens.streaming.incremental import run_extract_submissions_incremental, run_stream_author_post_counts


def test_only_lines_of_exactly_one_object_are_good(spark):
    # Made-up lines, most of them deliberately broken.
    lines = {
        '{"id":"a"}': False,
        ' {"id":"a", "media": {"x": [1]}} \r': False,
        "{}": False,
        '{"id":"a"} junk': True,
        '{"id":"a"}{"id":"b"}': True,
        '{"id":"a"},{"id":"b"}': True,
        '{"id":"a"}]': True,
        '{"id":"a"}}': True,
        '{"id":"a"': True,
        "[1]": True,
    }
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    got = {r["line_no"]: r["corrupt"] for r in parse_dump_lines(rows).collect()}
    assert got == dict(enumerate(lines.values()))


def test_streams_read_a_table_of_part_files(spark, sf0001, scratch):
    folder = os.path.join(scratch, "parts")
    raw = read_table(spark, sf0001, "submissions")
    raw.repartition(3).write.parquet(f"{folder}/submissions.parquet")
    cleaned = clean_posts(extract_posts(raw))
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(run_extract_submissions_incremental(spark, folder)) == rows(cleaned)
    assert rows(run_stream_author_post_counts(spark, folder)) == rows(author_post_counts(cleaned))
