"""The incremental extract and running counts survive stop and restart."""

from __future__ import annotations

import os

from postlens.plans.etl import author_post_counts, clean_posts, extract_posts
from postlens.sources.tables import read_table
from postlens.streaming import current_author_counts, start_author_counts, start_incremental_clean
from postlens.streaming.incremental import COUNTS_SCHEMA, current_submissions, read_submission_stream, start_current_submissions
from postlens.streaming.tables import replace_table


def split_into_files(spark, sf_dir, folder, parts):
    raw = read_table(spark, sf_dir, "submissions")
    pieces = raw.randomSplit([1.0] * parts, seed=5)
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"batch{i}")
        piece.write.mode("overwrite").parquet(path)
        paths.append(path)
    return raw, paths


def test_incremental_clean_resumes_without_loss_or_repeats(spark, sf0001, scratch):
    base = os.path.join(scratch, "stream-clean")
    staging = os.path.join(base, "staging")
    source = os.path.join(base, "source")
    os.makedirs(source, exist_ok=True)
    raw, paths = split_into_files(spark, sf0001, staging, 3)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    for i, path in enumerate(paths):
        # Files arrive one by one; each run stops once it has caught up.
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(source, f"{i}-{f}"))
        stream = read_submission_stream(spark, source, fmt="parquet", max_files_per_trigger=1)
        start_incremental_clean(stream, out, ckpt).awaitTermination()
    # A run with nothing new adds nothing.
    start_incremental_clean(read_submission_stream(spark, source, fmt="parquet"), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in clean_posts(extract_posts(raw)).collect())
    assert got == want


def test_running_counts_equal_batch_counts(spark, sf0001, scratch):
    base = os.path.join(scratch, "stream-counts")
    source = os.path.join(base, "source")
    os.makedirs(source, exist_ok=True)
    raw, paths = split_into_files(spark, sf0001, os.path.join(base, "staging"), 2)
    table, ckpt = os.path.join(base, "counts"), os.path.join(base, "ckpt")
    for i, path in enumerate(paths):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(source, f"{i}-{f}"))
        stream = read_submission_stream(spark, source, fmt="parquet")
        start_author_counts(stream, table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in current_author_counts(spark, table).collect())
    want = sorted(tuple(r) for r in author_post_counts(clean_posts(extract_posts(raw))).collect())
    assert got == want
    assert len({r[:2] for r in got}) == len(got)
    # The newest version on disk holds one row per author, and no more.
    newest = max(os.listdir(os.path.join(table, "versions")), key=int)
    assert spark.read.parquet(os.path.join(table, "versions", newest)).count() == len(want)


def test_a_table_keeps_its_valid_version(spark, scratch):
    table = os.path.join(scratch, "versions-of-a-table")
    rows = lambda *counts: spark.createDataFrame([("c", f"a{i}", n) for i, n in enumerate(counts)], COUNTS_SCHEMA)
    current = lambda: [r["post_count"] for r in current_author_counts(spark, table).orderBy("author").collect()]
    write = replace_table(table)
    write(rows(1), 0)
    write(rows(2, 1), 1)
    # A stop after the table was written, but before it became valid.
    rows(9, 9, 9).write.parquet(os.path.join(table, "versions", "2"))
    assert current() == [2, 1]
    write = replace_table(table)  # the restart repeats the batch
    for _ in range(2):
        write(rows(3, 1, 1), 2)
        assert current() == [3, 1, 1]
    write(rows(4, 1, 1), 3)
    assert current() == [4, 1, 1]


def test_current_posts_do_not_depend_on_arrival(spark, sf0001, scratch):
    base = os.path.join(scratch, "stream-posts")
    raw, paths = split_into_files(spark, sf0001, os.path.join(base, "staging"), 3)
    found = []
    for n, order in enumerate((paths, paths[::-1])):
        source = os.path.join(base, f"source{n}")
        os.makedirs(source)
        for i, path in enumerate(order):
            for f in os.listdir(path):
                if f.endswith(".parquet"):
                    os.link(os.path.join(path, f), os.path.join(source, f"{i}-{f}"))
            start_current_submissions(read_submission_stream(spark, source, fmt="parquet"), f"{base}/posts{n}", f"{base}/checkpoint{n}").awaitTermination()
        found.append(current_submissions(spark, f"{base}/posts{n}"))
    assert found[0].exceptAll(found[1]).count() == 0
    assert found[0].count() == found[1].count() == raw.select("id").distinct().count()


def test_counts_before_any_batch_are_empty(spark, scratch):
    assert current_author_counts(spark, os.path.join(scratch, "no-such-counts")).count() == 0


def test_stop_after_first_batch_then_resume(spark, sf0001, scratch):
    import time

    base = os.path.join(scratch, "stream-stop")
    source = os.path.join(base, "source")
    os.makedirs(source, exist_ok=True)
    raw, paths = split_into_files(spark, sf0001, os.path.join(base, "staging"), 4)
    for i, path in enumerate(paths):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(source, f"{i}-{f}"))
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    stream = read_submission_stream(spark, source, fmt="parquet", max_files_per_trigger=1)
    query = start_incremental_clean(stream, out, ckpt, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and not (query.lastProgress and query.lastProgress["numInputRows"] > 0):
        time.sleep(0.2)
    query.stop()
    # Restart from the saved progress and catch up.
    start_incremental_clean(read_submission_stream(spark, source, fmt="parquet"), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in clean_posts(extract_posts(raw)).collect())
    assert got == want
