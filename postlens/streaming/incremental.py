"""Incremental extract-and-clean and running author post counts.

Both jobs read a folder of submission files as a stream; every file is read
once. Extract and clean are row-local, so a row's fate never depends on
which batch it arrives in, and late rows are kept. Progress lives in the
checkpoint folder: after a stop, a restart resumes from the last committed
batch without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.plans.etl import (
    AUTHOR_POST_COUNTS_SQL,
    CLEANED_POSTS_SQL,
    author_post_counts,
    clean_posts,
    extract_posts,
)
from postlens.runtime import new_run_folder
from postlens.schemas import SUBMISSIONS
from postlens.streaming.tables import read_current, replace_table


def read_submission_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Submissions arriving as files under ``source``, with the declared schema."""
    reader = spark.readStream.schema(SUBMISSIONS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def start_incremental_clean(
    stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    tz: str = "UTC",
) -> StreamingQuery:
    """Extract and clean each batch and append it to a parquet table.

    The file sink commits each batch in its metadata log together with the
    source offsets in ``checkpoint_path``, so readers of ``output_path`` see
    every cleaned row exactly once, even across stops and restarts.
    """
    cleaned = clean_posts(extract_posts(stream), tz)
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_path)


def start_author_counts(
    stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    tz: str = "UTC",
) -> StreamingQuery:
    """Keep running post counts per (community, author) of cleaned rows.

    The counts are streaming state, restored from ``checkpoint_path`` on
    restart. ``table_path`` holds one row per key: each batch replaces the table
    (see ``replace_table``; read it with ``current_author_counts``). Batches that
    take in many files keep the cost of that low.
    """
    counts = author_post_counts(clean_posts(extract_posts(stream), tz))
    return _keep_current(counts, table_path, checkpoint_path, available_now)


def start_current_submissions(
    stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the newest snapshot of every post, of all communities and years.

    A post's newest row is the one retrieved last; an unknown time is the
    oldest. Rows that tie are compared column by column, so arrival order never
    matters, and a late older snapshot replaces nothing. All columns come from
    that one row.
    """
    columns = SUBMISSIONS.fieldNames()
    newest = F.max(F.struct(F.col("retrieved_on").alias("newest"), F.struct(*columns).alias("row")))
    posts = stream.groupBy(F.col("id").alias("key")).agg(newest.alias("post")).select("post.row.*")
    return _keep_current(posts, table_path, checkpoint_path, available_now)


def _keep_current(table: DataFrame, table_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = (
        table.writeStream.outputMode("complete")
        .foreachBatch(replace_table(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


COUNTS_SCHEMA = "subreddit string, author string, post_count bigint"


def current_author_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current count of every (community, author); empty before the first
    batch has been written."""
    return read_current(spark, table_path, COUNTS_SCHEMA)


def current_submissions(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest snapshot of every post so far."""
    return read_current(spark, table_path, SUBMISSIONS)


def _submissions_path(tables: str) -> str:
    """A pattern for the table, be it one file or a folder of part files.

    A stream takes a plain path for a folder; a pattern may name a file too.
    """
    return f"{tables.rstrip('/')}/{{submissions.parquet}}"


def run_extract_submissions_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the ``submissions`` table file through extract and clean, then
    read the appended output."""
    folder = new_run_folder(spark, "extract_submissions_incremental")
    stream = read_submission_stream(spark, _submissions_path(tables), fmt="parquet")
    query = start_incremental_clean(stream, f"{folder}/cleaned", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/cleaned")


def run_stream_author_post_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the ``submissions`` table file into running author counts."""
    folder = new_run_folder(spark, "stream_author_post_counts")
    stream = read_submission_stream(spark, _submissions_path(tables), fmt="parquet")
    query = start_author_counts(stream, f"{folder}/counts", f"{folder}/checkpoint")
    query.awaitTermination()
    return current_author_counts(spark, f"{folder}/counts")


def run_current_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the ``submissions`` table file into one current row per post."""
    folder = new_run_folder(spark, "current_submissions")
    stream = read_submission_stream(spark, _submissions_path(tables), fmt="parquet")
    start_current_submissions(stream, f"{folder}/posts", f"{folder}/checkpoint").awaitTermination()
    return current_submissions(spark, f"{folder}/posts")


# Once all input has arrived, the streams hold exactly what the batch jobs
# give, so their reference statements are the batch ones.
INCREMENTAL_CLEAN_SQL = CLEANED_POSTS_SQL
RUNNING_AUTHOR_COUNTS_SQL = AUTHOR_POST_COUNTS_SQL

CURRENT_SUBMISSIONS_SQL = f"""
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, {", ".join(f'"{c}" DESC NULLS LAST' for c in SUBMISSIONS.fieldNames())}
  ) AS place FROM submissions
) WHERE place = 1
"""
