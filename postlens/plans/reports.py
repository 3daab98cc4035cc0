"""Reports beside the study's main line: scope of the corpus, success by
month, authors by cohort, comment activity of posts, and words of titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.defaults import DELETED_AUTHOR, TIER_CUTS
from postlens.operators.filters import exclude_deleted_authors
from postlens.operators.keyed import join_on_keys
from postlens.plans.cohorts import BALANCED_COHORTS_SQL, balance_cohorts
from postlens.plans.etl import (
    CLEANED_POSTS_SQL,
    FEATURE_TABLE_SQL,
    STUDY_COMMENTS_SQL,
    STUDY_SUBSET_SQL,
    extract_comments,
    is_complete_post,
    submissions_to_features,
)
from postlens.sources.tables import read_table

# A word of a title: between white space, from the first letter or number to the
# last one, with the combining marks right after it.
TITLE_WORD = r"[\p{L}\p{N}](?:[^\p{Z}\t-\r\x{85}]*[\p{L}\p{N}])?\p{M}*"


def study_scope(submissions: DataFrame) -> DataFrame:
    """Posts, link posts, media posts and complete posts of every community
    and filed year: the grounds for choosing what to study.

    Complete posts are those that cleaning would keep. NULL communities and
    years are groups of their own.
    """
    return submissions.groupBy("subreddit", "year").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(~F.col("is_self")).alias("link_posts"),
        F.count_if(F.col("media").isNotNull() | F.col("secure_media").isNotNull()).alias("media_posts"),
        F.count_if(is_complete_post()).alias("complete_posts"),
    )


def community_score_share(features: DataFrame) -> DataFrame:
    """Per community and filed month, the share of posts above the global
    mean score and in each of the two top score tiers."""
    mean = features.select(F.avg("score")).scalar()
    posts = F.count(F.lit(1))

    def share_above(bound):
        return F.count_if(F.col("score") > bound) / posts

    return features.groupBy("subreddit", "year", "month").agg(
        posts.alias("posts"),
        share_above(mean).alias("above_mean_share"),
        *[share_above(F.lit(cut)).alias(f"gt_{cut}_share") for cut in TIER_CUTS],
    )


def author_cohort_profile(balanced: DataFrame, deleted: str = DELETED_AUTHOR) -> DataFrame:
    """Posts and mean score of every author in each balanced cohort; an author
    with posts in both is one that the post-frequency test leaves out."""
    measures = []
    for cohort in ("above", "below"):
        inside = F.col("cohort") == cohort
        measures += [
            F.count_if(inside).alias(f"{cohort}_posts"),
            F.avg(F.when(inside, F.col("score"))).alias(f"{cohort}_mean_score"),
        ]
    return exclude_deleted_authors(balanced, deleted).groupBy("author").agg(*measures)


def comment_activity_features(features: DataFrame, comments: DataFrame, deleted: str = DELETED_AUTHOR) -> DataFrame:
    """The feature table with each post's number of comments and of distinct
    commenters; the placeholder author counts as nobody.

    Comments are first counted per post and author, so a post that draws a
    large share of all comments is spread over its commenters.
    """
    per_author = comments.groupBy("link_id", "author").agg(F.count(F.lit(1)).alias("_n"))
    per_post = per_author.groupBy("link_id").agg(
        F.sum("_n").alias("_comments"), F.count_if(F.col("author") != deleted).alias("_people")
    )
    joined = features.join(per_post, F.concat(F.lit("t3_"), features["id"]) == per_post["link_id"], "left")
    return joined.select(
        *[features[c] for c in features.columns],
        F.coalesce("_comments", F.lit(0)).alias("comment_count"),
        F.coalesce("_people", F.lit(0)).alias("distinct_commenters"),
    )


def title_word_success(features: DataFrame) -> DataFrame:
    """How titles with each word fare in each community.

    One row per community and word, in lower case: the posts whose title has the
    word, those of them above the global mean score, their mean score, and
    ``lift``, the share of above-mean posts among them over that share in the
    whole community (NULL if it has no such posts).
    """
    mean = features.select(F.avg("score")).scalar()
    posts = features.select("subreddit", "title", "score", (F.col("score") > mean).alias("is_above"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(TITLE_WORD), F.lit(0)), F.lower))
    per_word = posts.select("subreddit", "score", "is_above", F.explode(words).alias("word")).groupBy("subreddit", "word").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("is_above").alias("above_posts"), F.avg("score").alias("mean_score")
    )
    shares = posts.groupBy("subreddit").agg((F.count_if("is_above") / F.count(F.lit(1))).alias("share"))
    lift = F.when(F.col("share") > 0, F.col("above_posts") / F.col("posts") / F.col("share"))
    return join_on_keys(per_word, shares, ["subreddit"]).select("subreddit", "word", "posts", "above_posts", "mean_score", lift.alias("lift"))


# ---------------------------------------------------------------- table runners


def run_study_scope_report(spark: SparkSession, tables: str) -> DataFrame:
    return study_scope(read_table(spark, tables, "submissions"))


def run_community_score_share(spark: SparkSession, tables: str) -> DataFrame:
    return community_score_share(read_table(spark, tables, "post_features"))


def run_author_cohort_profile(spark: SparkSession, tables: str) -> DataFrame:
    return author_cohort_profile(balance_cohorts(read_table(spark, tables, "post_features"), columns=["author"]))


def run_comment_activity_features(spark: SparkSession, tables: str) -> DataFrame:
    features = submissions_to_features(read_table(spark, tables, "submissions"))
    return comment_activity_features(features, extract_comments(read_table(spark, tables, "post_comments")))


def run_title_word_success(spark: SparkSession, tables: str) -> DataFrame:
    return title_word_success(read_table(spark, tables, "post_features"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the reports return.

STUDY_SCOPE_SQL = f"""
WITH complete AS ({CLEANED_POSTS_SQL.replace(STUDY_SUBSET_SQL, "SELECT * FROM submissions")}),
c AS (SELECT subreddit, year, count(*) AS n FROM complete GROUP BY ALL),
g AS (
  SELECT subreddit, year, count(*) AS posts, count(*) FILTER (WHERE NOT is_self) AS link_posts,
    count(*) FILTER (WHERE media IS NOT NULL OR secure_media IS NOT NULL) AS media_posts
  FROM submissions GROUP BY ALL
)
SELECT g.*, coalesce(c.n, 0) AS complete_posts
FROM g LEFT JOIN c ON g.subreddit = c.subreddit AND g.year = c.year
"""

COMMUNITY_SCORE_SHARE_SQL = """
WITH m AS (SELECT avg(score) AS mean_score FROM post_features)
SELECT subreddit, year, month, count(*) AS posts,
  count(*) FILTER (WHERE score > mean_score) / count(*) AS above_mean_share,
  count(*) FILTER (WHERE score > 70) / count(*) AS gt_70_share,
  count(*) FILTER (WHERE score > 7990) / count(*) AS gt_7990_share
FROM post_features, m GROUP BY subreddit, year, month
"""

AUTHOR_COHORT_PROFILE_SQL = f"""
SELECT author,
  count(*) FILTER (WHERE cohort = 'above') AS above_posts, avg(score) FILTER (WHERE cohort = 'above') AS above_mean_score,
  count(*) FILTER (WHERE cohort = 'below') AS below_posts, avg(score) FILTER (WHERE cohort = 'below') AS below_mean_score
FROM ({BALANCED_COHORTS_SQL}) b WHERE author <> '[deleted]' GROUP BY author
"""

COMMENT_ACTIVITY_SQL = f"""
WITH c AS (
  SELECT link_id, count(*) AS n, count(DISTINCT author) FILTER (WHERE author <> '[deleted]') AS people
  FROM ({STUDY_COMMENTS_SQL}) s GROUP BY link_id
)
SELECT f.*, coalesce(c.n, 0) AS comment_count, coalesce(c.people, 0) AS distinct_commenters
FROM ({FEATURE_TABLE_SQL}) f LEFT JOIN c ON c.link_id = 't3_' || f.id
"""

TITLE_WORD_SUCCESS_SQL = f"""
WITH m AS (SELECT avg(score) AS mean_score FROM post_features),
p AS (SELECT subreddit, title, score, score > mean_score AS is_above FROM post_features, m),
s AS (SELECT subreddit, avg(CAST(is_above AS INTEGER)) AS share FROM p GROUP BY subreddit),
w AS (
  SELECT subreddit, score, is_above, unnest(list_distinct(list_transform(
    regexp_extract_all(title, '{TITLE_WORD}'), lambda t: lower(t)))) AS word
  FROM p
)
SELECT w.subreddit, word, count(*) AS posts, count(*) FILTER (WHERE is_above) AS above_posts, avg(score) AS mean_score,
  CASE WHEN share > 0 THEN count(*) FILTER (WHERE is_above) / count(*) / share END AS lift
FROM w JOIN s ON w.subreddit = s.subreddit GROUP BY w.subreddit, word, share
"""
