"""What is known when a post goes up: its author's record so far, and how well
that and the post itself foretell the score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.defaults import DELETED_AUTHOR
from postlens.functions.text import code_point_length
from postlens.functions.time import calendar_parts
from postlens.operators.filters import exclude_deleted_authors
from postlens.operators.history import earlier_totals
from postlens.operators.keyed import join_on_keys
from postlens.operators.least_squares import find_scaling, product_sums, solve
from postlens.plans.etl import AUTHOR_KEY, FEATURE_TABLE_SQL, clean_posts, extract_posts, featurize_posts
from postlens.runtime import materialize, new_run_folder
from postlens.sources.csv_files import write_csv
from postlens.sources.tables import read_table

HISTORY = ["earlier_posts", "earlier_mean_score", "seconds_since_last"]

# What the forecast may use: nothing that comes about after posting.
KNOWN_AT_POSTING = ["day", "hour", "day_of_week", "over_18", "title_length", "earlier_posts", "earlier_mean_score"]

FORECAST = "month int, train_rows bigint, intercept double, slopes array<double>, train_mean double"


def with_author_history(posts: DataFrame, record: DataFrame, deleted: str = DELETED_AUTHOR) -> DataFrame:
    """Add each author's record in the community before the post.

    ``record`` holds the posts that count, with ``subreddit``, ``author``,
    ``created_on`` and ``score``. ``earlier_posts`` counts those created before
    the post, ``earlier_mean_score`` is their mean score, and
    ``seconds_since_last`` the time since the latest. Posts of the same second
    don't count, so copies of a post never do. The placeholder author stands for
    many people and has no record: 0, NULL and NULL.
    """
    moments = [*AUTHOR_KEY, "created_on"]
    earlier = earlier_totals(exclude_deleted_authors(record, deleted), AUTHOR_KEY, "created_on", "score")
    # Keyed by second as well, so a prolific author's posts spread over all tasks.
    joined = join_on_keys(posts, earlier, moments, "left")
    return joined.select(
        *posts.columns,
        F.coalesce("earlier_rows", F.lit(0)).cast("bigint").alias("earlier_posts"),
        F.col("earlier_mean").alias("earlier_mean_score"),
        (F.col("created_on") - F.col("last_time")).alias("seconds_since_last"),
    )


def author_history_features(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """The feature table of raw submissions, widened by the author's record before
    each post; ``post_count`` also counts posts that came later."""
    cleaned = clean_posts(extract_posts(raw), tz)
    return with_author_history(featurize_posts(cleaned, tz), cleaned)


def forecast_input(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Month, score and what is known at posting, of every study post."""
    cleaned = clean_posts(extract_posts(raw), tz)
    posts = calendar_parts(cleaned, "created_on", tz).select(
        "month", "score", *AUTHOR_KEY, "created_on", "day", "hour", "day_of_week",
        F.col("over_18").cast("int").alias("over_18"), code_point_length("title").alias("title_length"),
    )
    known = with_author_history(posts, cleaned).fillna(0.0, ["earlier_mean_score"])
    return known.select("month", "score", *KNOWN_AT_POSTING)


def monthly_forecasts(posts: DataFrame) -> DataFrame:
    """``month, train_rows, score, prediction, train_mean`` of every post but
    those of the first month.

    Each month's model is fitted on the posts of all earlier months.
    ``prediction`` is NULL where these don't determine it. One pass sums up each
    month, and the models follow from running totals of these sums.
    """
    scaling = find_scaling(posts, [*KNOWN_AT_POSTING, "score"])
    months = sorted(product_sums(posts, scaling, "month").items())
    models, so_far = [], None
    for month, sums in months:
        if so_far is not None:
            fit = solve(so_far, scaling, KNOWN_AT_POSTING, "score")
            slopes = [fit.coefficients.get(f, 0.0) for f in KNOWN_AT_POSTING]
            models.append((month, so_far.rows, fit.intercept if fit.determined else None, slopes, fit.mean))
        so_far = sums if so_far is None else so_far + sums
    # One row per month.
    joined = posts.join(F.broadcast(posts.sparkSession.createDataFrame(models, FORECAST)), "month")
    prediction = F.col("intercept")
    for i, feature in enumerate(KNOWN_AT_POSTING):
        prediction = prediction + F.col("slopes")[i] * scaling.scaled(feature)
    return joined.select("month", "train_rows", "score", prediction.alias("prediction"), "train_mean")


def monthly_forecast_errors(posts: DataFrame, output_path: str) -> DataFrame:
    """Errors of each month's forecast, beside always predicting the training mean.

    ``posts`` is ``forecast_input`` output. The forecasts themselves are written
    to ``output_path`` as CSV with a header: ``month, score, prediction``.
    """
    forecasts = materialize(monthly_forecasts(materialize(posts, "forecast_input")), "forecasts")
    write_csv(forecasts.select("month", "score", "prediction"), output_path)
    error = F.col("prediction") - F.col("score")
    return forecasts.groupBy("month", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(F.abs(F.col("train_mean") - F.col("score"))).alias("baseline_mae"),
    )


# ---------------------------------------------------------------- table runners


def run_author_history_features(spark: SparkSession, tables: str) -> DataFrame:
    return author_history_features(read_table(spark, tables, "submissions"))


def run_monthly_forecast_errors(spark: SparkSession, tables: str) -> DataFrame:
    folder = new_run_folder(spark, "monthly_forecast_errors")
    return monthly_forecast_errors(forecast_input(read_table(spark, tables, "submissions")), f"{folder}/forecasts")


# ---------------------------------------------------------------- reference SQL
# DuckDB statement of the widened feature table of ``submissions``.

AUTHOR_HISTORY_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL})
SELECT *,
  CASE WHEN author = '[deleted]' THEN 0 ELSE count(*) OVER earlier END AS earlier_posts,
  CASE WHEN author <> '[deleted]' THEN avg(score) OVER earlier END AS earlier_mean_score,
  CASE WHEN author <> '[deleted]' THEN created_on - max(created_on) OVER earlier END AS seconds_since_last
FROM f
WINDOW earlier AS (PARTITION BY subreddit, author ORDER BY created_on RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
