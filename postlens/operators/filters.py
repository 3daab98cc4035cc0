"""Row filters and row labels of the study."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.defaults import (
    ACTIVE_HOURS,
    DELETED_AUTHOR,
    HEAVY_POSTER_LIMIT,
    STUDY_COMMUNITIES,
    STUDY_YEAR,
    TIER_CUTS,
    WORKING_DAYS,
)


def filter_communities(df: DataFrame, names: Sequence[str] = STUDY_COMMUNITIES, column: str = "subreddit") -> DataFrame:
    """Keep rows whose community is one of ``names``, compared exactly.

    The IN list reaches the file scan as a pushed filter.
    """
    return df.where(F.col(column).isin(list(names)))


def filter_year(df: DataFrame, year: int = STUDY_YEAR, column: str = "year") -> DataFrame:
    """Keep rows filed under ``year`` (the stored year, not the creation time)."""
    return df.where(F.col(column) == year)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``; other columns may be NULL."""
    return df.dropna(how="any", subset=list(columns))


def exclude_deleted_authors(df: DataFrame, sentinel: str = DELETED_AUTHOR) -> DataFrame:
    """Remove rows of the placeholder author of removed accounts."""
    return df.where(F.col("author") != sentinel)


def exclude_heavy_posters(df: DataFrame, limit: int = HEAVY_POSTER_LIMIT) -> DataFrame:
    """Remove likely bots: authors with ``limit`` or more posts in the community."""
    return df.where(F.col("post_count") < limit)


def score_tiers(df: DataFrame, cuts: Sequence[int] = TIER_CUTS, score: str = "score") -> DataFrame:
    """One row per row and tier it belongs to, labelled in column ``tier``.

    Tiers are ``le_<low>`` (score <= low), ``gt_<low>`` and ``gt_<high>``; the
    top tier lies inside the middle one, so its rows appear twice.
    """
    low, high = cuts
    s = F.col(score)
    labels = F.array_compact(
        F.array(
            F.when(s <= low, F.lit(f"le_{low}")),
            F.when(s > low, F.lit(f"gt_{low}")),
            F.when(s > high, F.lit(f"gt_{high}")),
        )
    )
    return df.withColumn("tier", F.explode(labels))


def label_by_mean(df: DataFrame, score: str = "score", label: str = "cohort") -> DataFrame:
    """Label rows ``above`` (score > global mean) or ``below`` (ties go below).

    The mean is a scalar subquery over the same rows, so the plan stays lazy
    and no row-level data is joined. ``mean_score`` carries the mean.
    """
    mean = df.select(F.avg(score)).scalar()
    return df.withColumns(
        {
            label: F.when(F.col(score) > mean, F.lit("above")).otherwise(F.lit("below")),
            "mean_score": mean,
        }
    )


def is_active_hour(hour: str = "hour", hours: tuple[int, int] = ACTIVE_HOURS) -> Column:
    """Posted from the first hour through the end of the last, on any day."""
    return F.col(hour).between(*hours)


def is_working_hour(
    hour: str = "hour",
    day_of_week: str = "day_of_week",
    hours: tuple[int, int] = ACTIVE_HOURS,
    days: tuple[int, int] = WORKING_DAYS,
) -> Column:
    """Posted within working hours, Monday to Friday."""
    return is_active_hour(hour, hours) & F.col(day_of_week).between(*days)
