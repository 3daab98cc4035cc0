"""Command-line entry points of the batch and streaming jobs.

    spark-submit -m postlens extract IN OUT
    python -m postlens <job> <folders...>

Every job reads its input with a declared schema and replaces its output
folder as a whole, so a rerun after a stop gives the same result.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.plans import cohorts, etl, hypotheses, models
from postlens.runtime import build_session
from postlens.schemas import COHORTS, FEATURES, SUBMISSIONS
from postlens.sources.dump import read_dump_text
from postlens.sources.json_lines import scan_json_typed, write_json_gzip
from postlens.streaming.incremental import (
    read_submission_stream,
    start_author_counts,
    start_incremental_clean,
)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="postlens", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, *args: str) -> None:
        s = sub.add_parser(name, help=help_text)
        for a in args:
            s.add_argument(a)

    job("extract", "raw submissions -> study subset", "input", "output")
    job("extract-comments", "raw comments -> study subset", "input", "output")
    job("clean", "extracted submissions -> cleaned table", "input", "output")
    job("featurize", "cleaned table -> feature table", "input", "output")
    job("features", "raw submissions -> extracted, cleaned, features folders", "input", "output_root")
    job("parse-dump", "dump files (or a parquet table of lines) -> typed rows and quarantine", "input", "output_root")
    job("dump-features", "dump files (or a parquet table of lines) -> feature table", "input", "output_root")
    job("balance", "feature table -> one folder per cohort", "input", "output")
    job("tests", "balanced cohorts -> rank tests as JSON Lines", "input", "output")
    job("compare-models", "feature table -> errors, predictions, coefficients", "input", "output_root")
    job("fit-model", "feature table -> stored full model", "input", "model")
    job("score", "raw submissions -> expected scores by a stored model", "input", "model", "output")
    job("stream-clean", "arriving submission files -> appended cleaned rows", "source", "output", "checkpoint")
    job("stream-counts", "arriving submission files -> running author counts", "source", "table", "checkpoint")
    return p


def _dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """A parquet table of dump lines, or the dump files themselves."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_dump_text(spark, path)


def main(argv: list[str] | None = None) -> int:
    a = _parser().parse_args(argv)
    owned = SparkSession.getActiveSession() is None
    spark = build_session(f"postlens {a.job}")
    if a.job == "extract":
        etl.extract_job(spark, a.input, a.output)
    elif a.job == "extract-comments":
        etl.extract_comments_job(spark, a.input, a.output)
    elif a.job == "clean":
        etl.clean_job(spark, a.input, a.output)
    elif a.job == "featurize":
        etl.featurize_job(spark, a.input, a.output)
    elif a.job == "features":
        etl.submissions_to_features_job(spark, scan_json_typed(spark, a.input, SUBMISSIONS), a.output_root)
    elif a.job == "parse-dump":
        etl.parse_dump_job(spark, _dump_lines(spark, a.input), a.output_root)
    elif a.job == "dump-features":
        etl.dump_to_features_job(spark, _dump_lines(spark, a.input), a.output_root)
    elif a.job == "balance":
        cohorts.balance_cohorts_job(spark, scan_json_typed(spark, a.input, FEATURES), a.output)
    elif a.job == "tests":
        balanced = scan_json_typed(spark, a.input, COHORTS)
        results = [
            hypotheses.title_length_test(balanced).select(F.lit("title_length").alias("test"), "*"),
            hypotheses.active_hours_test(balanced).select(F.lit("active_hours").alias("test"), "*"),
            hypotheses.working_hours_test(balanced).select(F.lit("working_hours").alias("test"), "*"),
        ]
        out = results[0].unionByName(results[1]).unionByName(results[2])
        write_json_gzip(out, f"{a.output}/hours_and_titles")
        write_json_gzip(hypotheses.post_frequency_test(balanced), f"{a.output}/post_frequency")
    elif a.job == "compare-models":
        errors = models.compare_models_job(spark, scan_json_typed(spark, a.input, FEATURES), a.output_root)
        write_json_gzip(errors, f"{a.output_root}/errors")
    elif a.job == "fit-model":
        models.fit_and_save(scan_json_typed(spark, a.input, FEATURES), a.model)
    elif a.job == "score":
        features = etl.submissions_to_features(scan_json_typed(spark, a.input, SUBMISSIONS))
        write_json_gzip(models.score_posts(features, a.model), a.output)
    elif a.job == "stream-clean":
        start_incremental_clean(read_submission_stream(spark, a.source), a.output, a.checkpoint).awaitTermination()
    elif a.job == "stream-counts":
        start_author_counts(read_submission_stream(spark, a.source), a.table, a.checkpoint).awaitTermination()
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
