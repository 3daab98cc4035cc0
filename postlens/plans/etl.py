"""From raw dumps to the feature table: extract, clean, featurize.

Each stage is a function from DataFrame to DataFrame, so the whole chain is
one lazy plan. The ``*_job`` functions are the batch entry points: they read
a folder with the declared schema and replace an output folder of gzip JSON
Lines as a whole. The ``run_*`` functions read the named parquet tables of a
folder instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.defaults import STUDY_COMMUNITIES, STUDY_YEAR
from postlens.functions.numeric import flags_to_int
from postlens.functions.text import code_point_length
from postlens.functions.time import (
    MAX_EPOCH,
    MIN_EPOCH,
    age_in_days,
    calendar_parts,
    format_utc,
    parse_epoch_seconds,
)
from postlens.operators.filters import drop_incomplete, filter_communities, filter_year
from postlens.operators.keyed import attach_key_counts
from postlens.runtime import new_run_folder
from postlens.schemas import (
    CLEANED,
    CLEANED_REQUIRED,
    COMMENTS,
    FEATURES,
    FEATURES_REQUIRED,
    SUBMISSIONS,
)
from postlens.sources.dump import corrupt_lines, parse_dump_lines
from postlens.sources.json_lines import scan_json_inferred, scan_json_typed, write_json_gzip
from postlens.sources.tables import read_table

FLAG_COLUMNS = ["over_18", "archived", "quarantine", "stickied"]
AUTHOR_KEY = ["subreddit", "author"]


# ---------------------------------------------------------------- stages


def extract_posts(
    raw: DataFrame, communities: Sequence[str] = STUDY_COMMUNITIES, year: int = STUDY_YEAR
) -> DataFrame:
    """Rows of the study communities filed under the study year, all columns.

    Names compare exactly and the stored year is used, not the creation
    time. Rows with NULL community or year drop out. Both predicates reach
    the file scan.
    """
    return filter_year(filter_communities(raw, communities), year)


def is_complete_post() -> Column:
    """Whether a raw submission has every value that the cleaned table needs."""
    derived = {"created_on", "created_timestamp", "retrieved_timestamp", "age"}
    present = [F.col(c).isNotNull() for c in CLEANED_REQUIRED if c not in derived]
    times = [parse_epoch_seconds(F.col("created_utc")).isNotNull(), F.col("retrieved_on").between(MIN_EPOCH, MAX_EPOCH)]
    return reduce(and_, present + times)


def clean_posts(extracted: DataFrame, tz: str = "UTC") -> DataFrame:
    """The cleaned table: parsed creation time, UTC text times and age.

    ``created_on`` is ``created_utc`` read as a decimal number and truncated;
    junk or out-of-range epochs are NULL. Rows with a NULL in any of the 18
    cleaned columns are dropped; NULLs elsewhere do not matter. ``id`` is
    carried along outside that check. ``year`` and ``month`` are copied.
    """
    # The derived columns are NULL exactly when their inputs are NULL or out
    # of range, so incomplete rows go before text times and ages are computed.
    complete = extracted.where(is_complete_post()).withColumn("created_on", parse_epoch_seconds(F.col("created_utc")))
    complete = complete.withColumns(
        {
            "created_timestamp": format_utc("created_on", tz),
            "retrieved_timestamp": format_utc("retrieved_on", tz),
            "age": age_in_days("retrieved_on", "created_on", tz),
        }
    )
    return complete.select(*CLEANED.fieldNames())


def author_post_counts(cleaned: DataFrame) -> DataFrame:
    """Cleaned posts per (community, author); all placeholder authors of a
    community count as one. Partial aggregation absorbs hot authors."""
    return cleaned.groupBy(*AUTHOR_KEY).agg(F.count(F.lit(1)).alias("post_count"))


def featurize_posts(
    cleaned: DataFrame,
    tz: str = "UTC",
    hot_author_rows: int = 100_000,
    max_hot_authors: int = 10_000,
) -> DataFrame:
    """The feature table: title length, calendar parts, author post counts
    and 0/1 flags, one output row per cleaned row.

    ``post_count`` counts the cleaned rows of the same community and author,
    including the row itself and its copies. It is computed once, before any
    later filter or sample. Authors with at least ``hot_author_rows`` posts
    are joined by broadcast, the rest by a shuffle join.
    """
    posts = calendar_parts(cleaned, "created_on", tz).withColumn(
        "title_length", code_point_length("title")
    )
    counts = author_post_counts(cleaned)
    posts = attach_key_counts(posts, counts, AUTHOR_KEY, "post_count", hot_author_rows, max_hot_authors)
    posts = flags_to_int(posts, FLAG_COLUMNS)
    return drop_incomplete(posts.select(*FEATURES.fieldNames()), FEATURES_REQUIRED)


def submissions_to_features(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Extract, clean and featurize raw submissions in one plan."""
    return featurize_posts(clean_posts(extract_posts(raw), tz), tz)


def extract_comments(
    raw: DataFrame, communities: Sequence[str] = STUDY_COMMUNITIES, year: int = STUDY_YEAR
) -> DataFrame:
    """Comments of the study communities filed under the study year, all 23
    columns; comments whose post is missing stay."""
    return filter_year(filter_communities(raw, communities), year)


def dump_records(lines: DataFrame) -> DataFrame:
    """Typed submissions of dump lines, corrupt lines included as NULL rows."""
    return parse_dump_lines(lines).drop("file_name", "line_no", "corrupt")


def dump_to_features(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Parse dump lines, then extract, clean and featurize them. Corrupt and
    mistyped records drop out only through the stages' own rules."""
    return submissions_to_features(dump_records(lines), tz)


# ---------------------------------------------------------------- batch jobs


def extract_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read raw submissions (JSON Lines, declared schema), write the study subset."""
    write_json_gzip(extract_posts(scan_json_typed(spark, input_path, SUBMISSIONS)), output_path)


def extract_comments_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read raw comments (JSON Lines, declared schema), write the study subset."""
    write_json_gzip(extract_comments(scan_json_typed(spark, input_path, COMMENTS)), output_path)


def clean_job(spark: SparkSession, input_path: str, output_path: str, tz: str = "UTC") -> None:
    """Read extracted submissions with the 39-column schema, write the cleaned table."""
    write_json_gzip(clean_posts(scan_json_typed(spark, input_path, SUBMISSIONS), tz), output_path)


def featurize_job(spark: SparkSession, input_path: str, output_path: str, tz: str = "UTC") -> None:
    """Read cleaned posts with their declared schema, write the feature table."""
    write_json_gzip(featurize_posts(scan_json_typed(spark, input_path, CLEANED), tz), output_path)


def submissions_to_features_job(
    spark: SparkSession, raw: DataFrame, output_root: str, tz: str = "UTC"
) -> DataFrame:
    """Write ``extracted``, ``cleaned`` and ``features`` folders under ``output_root``.

    Each stage reads the folder the previous one wrote, which cuts the
    lineage: a lost executor recomputes from the last written stage, and a
    rerun replaces each folder whole. Returns the written feature table.
    """
    root = output_root.rstrip("/")
    write_json_gzip(extract_posts(raw), f"{root}/extracted")
    extracted = scan_json_typed(spark, f"{root}/extracted", SUBMISSIONS)
    write_json_gzip(clean_posts(extracted, tz), f"{root}/cleaned")
    cleaned = scan_json_typed(spark, f"{root}/cleaned", CLEANED)
    write_json_gzip(featurize_posts(cleaned, tz), f"{root}/features")
    return scan_json_typed(spark, f"{root}/features", FEATURES)


def parse_dump_job(spark: SparkSession, lines: DataFrame, output_root: str) -> DataFrame:
    """Write typed dump rows to ``typed`` and corrupt lines to ``quarantine``.

    Returns the written typed rows.
    """
    root = output_root.rstrip("/")
    write_json_gzip(corrupt_lines(lines), f"{root}/quarantine")
    write_json_gzip(parse_dump_lines(lines), f"{root}/typed")
    typed_schema = parse_dump_lines(lines).schema
    return scan_json_typed(spark, f"{root}/typed", typed_schema)


def dump_to_features_job(spark: SparkSession, lines: DataFrame, output_root: str, tz: str = "UTC") -> DataFrame:
    """Quarantine corrupt lines, then write the extracted, cleaned and
    featurized folders of the dump under ``output_root``."""
    root = output_root.rstrip("/")
    write_json_gzip(corrupt_lines(lines), f"{root}/quarantine")
    typed = parse_dump_lines(lines).drop("file_name", "line_no", "corrupt")
    return submissions_to_features_job(spark, typed, root, tz)


def store_by_month(typed: DataFrame, path: str) -> None:
    """Store typed submissions as parquet in folders ``year=.../month=...``,
    replacing what is there. Rows without a year or month get a folder too.

    Rows are dealt by month first, so that each folder has few files; adaptive
    execution cuts large months into files of its advisory size.
    """
    by_month = typed.select(*SUBMISSIONS.fieldNames()).hint("rebalance", "year", "month")
    by_month.write.mode("overwrite").partitionBy("year", "month").parquet(path)


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """Submissions stored by ``store_by_month``; a filter on the year or month
    reads the folders of that year or month alone."""
    return spark.read.schema(SUBMISSIONS).parquet(path).select(*SUBMISSIONS.fieldNames())


def dump_to_months_job(spark: SparkSession, lines: DataFrame, output_root: str) -> DataFrame:
    """Store a dump's typed rows by month and its corrupt lines in
    ``quarantine``, then extract the study subset from the folders of its year."""
    root = output_root.rstrip("/")
    write_json_gzip(corrupt_lines(lines), f"{root}/quarantine")
    store_by_month(dump_records(lines), f"{root}/months")
    return extract_posts(read_months(spark, f"{root}/months"))


# ---------------------------------------------------------------- table runners


def run_read_features_inferred(spark: SparkSession, tables: str) -> DataFrame:
    """Export the feature table as gzip JSON Lines and load it with inferred types."""
    folder = new_run_folder(spark, "read_features_inferred")
    write_json_gzip(read_table(spark, tables, "post_features"), folder)
    return scan_json_inferred(spark, folder, "*.json.gz")


def _written(spark: SparkSession, result: DataFrame, job: str, schema: StructType) -> DataFrame:
    """Write a stage's result as gzip JSON Lines and return what was written."""
    folder = new_run_folder(spark, job)
    write_json_gzip(result, folder)
    return scan_json_typed(spark, folder, schema)


def run_extract_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Study subset of the ``submissions`` table."""
    return _written(spark, extract_posts(read_table(spark, tables, "submissions")), "extract_submissions", SUBMISSIONS)


def run_clean_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned study subset of the ``submissions`` table."""
    return _written(spark, clean_posts(extract_posts(read_table(spark, tables, "submissions"))), "clean_submissions", CLEANED)


def run_featurize_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Feature table of the cleaned study subset of ``submissions``."""
    features = featurize_posts(clean_posts(extract_posts(read_table(spark, tables, "submissions"))))
    return _written(spark, features, "featurize_posts", FEATURES)


def run_author_post_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per community and author over the cleaned study subset."""
    return author_post_counts(clean_posts(extract_posts(read_table(spark, tables, "submissions"))))


def run_extract_comments(spark: SparkSession, tables: str) -> DataFrame:
    """Study subset of the ``post_comments`` table."""
    return _written(spark, extract_comments(read_table(spark, tables, "post_comments")), "extract_comments", COMMENTS)


def run_submissions_to_features(spark: SparkSession, tables: str) -> DataFrame:
    """The whole batch job over ``submissions``, writing each stage's folder."""
    raw = read_table(spark, tables, "submissions")
    return submissions_to_features_job(spark, raw, new_run_folder(spark, "submissions_to_features"))


def run_parse_submission_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rows of the ``dump_lines`` table; corrupt lines are quarantined."""
    lines = read_table(spark, tables, "dump_lines")
    return parse_dump_job(spark, lines, new_run_folder(spark, "parse_submission_dump"))


def run_dump_to_month_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Study subset of the ``dump_lines`` text, stored by month on the way."""
    return dump_to_months_job(spark, read_table(spark, tables, "dump_lines"), new_run_folder(spark, "dump_to_month_folders"))


def run_dump_to_features(spark: SparkSession, tables: str) -> DataFrame:
    """The whole job from the ``dump_lines`` text to the feature table."""
    lines = read_table(spark, tables, "dump_lines")
    return dump_to_features_job(spark, lines, new_run_folder(spark, "dump_to_features"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the stages return, over tables registered under
# their names; the tests compare the Spark jobs with them. DuckDB's Sunday
# is 0, and its decimal-to-integer cast rounds, hence trunc and +1.

STUDY_SUBSET_SQL = """
SELECT * FROM submissions
WHERE subreddit IN ('AskReddit', 'Jokes', 'Showerthoughts') AND year = 2019
"""

STUDY_COMMENTS_SQL = """
SELECT * FROM post_comments
WHERE subreddit IN ('AskReddit', 'Jokes', 'Showerthoughts') AND year = 2019
"""

CLEANED_POSTS_SQL = f"""
WITH extracted AS ({STUDY_SUBSET_SQL}),
parsed AS (
  SELECT *, try_cast(trunc(try_cast(created_utc AS DECIMAL(38, 9))) AS BIGINT) AS c0 FROM extracted
),
ranged AS (
  SELECT *,
    CASE WHEN c0 BETWEEN -62135596800 AND 253402300799 THEN c0 END AS created_on,
    CASE WHEN retrieved_on BETWEEN -62135596800 AND 253402300799 THEN retrieved_on END AS r_ok
  FROM parsed
)
SELECT id, created_on, retrieved_on,
  strftime(make_timestamp(created_on * 1000000), '%Y-%m-%d %H:%M:%S') AS created_timestamp,
  strftime(make_timestamp(r_ok * 1000000), '%Y-%m-%d %H:%M:%S') AS retrieved_timestamp,
  CAST(floor(r_ok / 86400.0) - floor(created_on / 86400.0) AS INTEGER) AS age,
  year, month, subreddit, author, over_18, gilded, archived, quarantine, stickied,
  num_comments, score, title, selftext
FROM ranged
WHERE created_on IS NOT NULL AND r_ok IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  AND subreddit IS NOT NULL AND author IS NOT NULL AND over_18 IS NOT NULL AND gilded IS NOT NULL
  AND archived IS NOT NULL AND quarantine IS NOT NULL AND stickied IS NOT NULL
  AND num_comments IS NOT NULL AND score IS NOT NULL AND title IS NOT NULL AND selftext IS NOT NULL
"""

AUTHOR_POST_COUNTS_SQL = f"""
WITH cleaned AS ({CLEANED_POSTS_SQL})
SELECT subreddit, author, count(*) AS post_count FROM cleaned GROUP BY subreddit, author
"""

FEATURE_TABLE_SQL = f"""
WITH cleaned AS ({CLEANED_POSTS_SQL}),
timed AS (SELECT *, make_timestamp(created_on * 1000000) AS ts FROM cleaned)
SELECT id, created_on, age, year, month,
  CAST(dayofmonth(ts) AS INTEGER) AS day,
  CAST(hour(ts) AS INTEGER) AS hour,
  CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
  subreddit, author,
  count(*) OVER (PARTITION BY subreddit, author) AS post_count,
  CAST(over_18 AS INTEGER) AS over_18, gilded, CAST(archived AS INTEGER) AS archived,
  CAST(quarantine AS INTEGER) AS quarantine, CAST(stickied AS INTEGER) AS stickied,
  num_comments, score, CAST(length(title) AS INTEGER) AS title_length, title, selftext
FROM timed
"""



def _parsed_field_sql(name: str, kind: str) -> str:
    """DuckDB expression of one typed dump field under the parsing rules."""
    path = f"'$.\"{name}\"'"
    t = f"json_type(j, {path})"
    if kind == "bigint":
        return (
            f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(j, {path}) AS BIGINT) "
            f"IS NOT NULL THEN CAST(json_extract_string(j, {path}) AS BIGINT) END"
        )
    if kind == "int":
        return (
            f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(j, {path}) AS INTEGER) "
            f"IS NOT NULL THEN CAST(json_extract_string(j, {path}) AS INTEGER) END"
        )
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract_string(j, {path}) AS BOOLEAN) END"
    return (
        f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(j, {path}) "
        f"WHEN {t} IS NOT NULL AND {t} <> 'NULL' THEN CAST(json_extract(j, {path}) AS VARCHAR) END"
    )


def _parsed_dump_sql() -> str:
    fields = ",\n  ".join(
        f"CASE WHEN NOT corrupt THEN {_parsed_field_sql(f.name, f.dataType.simpleString())} END AS \"{f.name}\""
        for f in SUBMISSIONS.fields
    )
    return f"""
WITH l AS (
  SELECT file_name, line_no, line,
    NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, FALSE) AS corrupt
  FROM dump_lines WHERE trim(line, ' \t\r\n') <> ''
),
v AS (SELECT *, CASE WHEN corrupt THEN '{{}}' ELSE line END AS j FROM l)
SELECT file_name, line_no, corrupt,
  {fields}
FROM v
"""


# DuckDB statement of the typed dump rows, and of the whole dump job.
PARSED_DUMP_SQL = _parsed_dump_sql()

DUMP_SUBSET_SQL = f"""
WITH submissions AS (SELECT * EXCLUDE (file_name, line_no, corrupt) FROM ({PARSED_DUMP_SQL}) p)
{STUDY_SUBSET_SQL}
"""

DUMP_FEATURE_TABLE_SQL = f"""
WITH submissions AS (SELECT * EXCLUDE (file_name, line_no, corrupt) FROM ({PARSED_DUMP_SQL}) p)
SELECT * FROM ({FEATURE_TABLE_SQL}) f
"""
