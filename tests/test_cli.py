"""The command-line jobs chain from raw JSON Lines to model errors."""

from __future__ import annotations

import os

from postlens.__main__ import main
from postlens.sources.json_lines import scan_json_typed, write_json_gzip
from postlens.sources.tables import read_table
from postlens.schemas import FEATURES


def test_batch_jobs_chain(spark, sf001, scratch):
    base = os.path.join(scratch, "cli")
    raw = os.path.join(base, "raw")
    write_json_gzip(read_table(spark, sf001, "submissions"), raw)
    assert main(["extract", raw, os.path.join(base, "extracted")]) == 0
    assert main(["clean", os.path.join(base, "extracted"), os.path.join(base, "cleaned")]) == 0
    assert main(["featurize", os.path.join(base, "cleaned"), os.path.join(base, "features")]) == 0
    features = scan_json_typed(spark, os.path.join(base, "features"), FEATURES)
    assert features.count() > 0


def test_parse_dump_from_text_files(spark, sf001, scratch):
    import pyarrow.parquet as pq

    from postlens.schemas import DUMP_LINES

    base = os.path.join(scratch, "cli-dump")
    table = pq.read_table(os.path.join(sf001, "dump_lines.parquet")).to_pylist()
    by_file = {}
    for r in table:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    for name, lines in by_file.items():
        path = os.path.join(base, "raw", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            for i in range(1, max(lines) + 1):
                fh.write(lines[i] + "\n")
    out = os.path.join(base, "out")
    assert main(["parse-dump", os.path.join(base, "raw"), out]) == 0
    blank = sum(1 for r in table if r["line"].strip(" \t\r\n\f\v") == "")
    typed = spark.read.json(os.path.join(out, "typed"))
    assert typed.count() == len(table) - blank
    quarantine = scan_json_typed(spark, os.path.join(out, "quarantine"), DUMP_LINES)
    assert quarantine.count() == typed.where("corrupt").count() > 0


def test_analysis_jobs_write_their_outputs(spark, sf001, scratch):
    from postlens.schemas import COHORTS

    base = os.path.join(scratch, "cli-analysis")
    features = os.path.join(base, "features")
    write_json_gzip(read_table(spark, sf001, "post_features"), features)
    assert main(["balance", features, os.path.join(base, "cohorts")]) == 0
    assert sorted(os.listdir(os.path.join(base, "cohorts")))[-2:] == ["cohort=above", "cohort=below"]
    cohorts = scan_json_typed(spark, os.path.join(base, "cohorts"), COHORTS)
    sizes = {r["cohort"]: r["count"] for r in cohorts.groupBy("cohort").count().collect()}
    assert sizes["above"] == sizes["below"]
    assert main(["tests", os.path.join(base, "cohorts"), os.path.join(base, "tests")]) == 0
    assert spark.read.json(os.path.join(base, "tests", "hours_and_titles")).count() == 3
    assert spark.read.json(os.path.join(base, "tests", "post_frequency")).count() == 3
    assert main(["compare-models", features, os.path.join(base, "models")]) == 0
    errors = spark.read.json(os.path.join(base, "models", "errors"))
    assert sorted(r["model"] for r in errors.collect()) == ["full", "mean_baseline", "two_feature"]
    for name in ("predictions_full", "predictions_two_feature"):
        preds = spark.read.option("header", True).csv(os.path.join(base, "models", name))
        assert preds.columns == ["score", "prediction"] and preds.count() > 0
    assert spark.read.json(os.path.join(base, "models", "coefficients")).count() == 16 + 3


def test_comment_and_stream_commands(spark, sf0001, scratch):
    from postlens.plans.etl import author_post_counts, clean_posts, extract_comments, extract_posts
    from postlens.schemas import COMMENTS, SUBMISSIONS
    from postlens.streaming import current_author_counts

    base = os.path.join(scratch, "cli-more")
    comments = read_table(spark, sf0001, "post_comments")
    write_json_gzip(comments, os.path.join(base, "raw-comments"))
    assert main(["extract-comments", os.path.join(base, "raw-comments"), os.path.join(base, "comments")]) == 0
    got = scan_json_typed(spark, os.path.join(base, "comments"), COMMENTS)
    assert got.count() == extract_comments(comments).count()

    raw = read_table(spark, sf0001, "submissions")
    incoming = os.path.join(base, "incoming")
    write_json_gzip(raw, incoming)
    out, ckpt = os.path.join(base, "stream-out"), os.path.join(base, "stream-ckpt")
    assert main(["stream-clean", incoming, out, ckpt]) == 0
    typed = scan_json_typed(spark, incoming, SUBMISSIONS)
    assert spark.read.parquet(out).count() == clean_posts(extract_posts(typed)).count()
    table, ckpt2 = os.path.join(base, "counts"), os.path.join(base, "counts-ckpt")
    assert main(["stream-counts", incoming, table, ckpt2]) == 0
    want = sorted(tuple(r) for r in author_post_counts(clean_posts(extract_posts(typed))).collect())
    assert sorted(tuple(r) for r in current_author_counts(spark, table).collect()) == want
