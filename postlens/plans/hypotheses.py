"""The study's rank tests: what differs between well- and poorly-scoring posts?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.defaults import STUDY_COMMUNITIES
from postlens.functions.time import parse_epoch_seconds
from postlens.operators.filters import is_active_hour, is_working_hour
from postlens.operators.keyed import join_on_keys
from postlens.operators.ranktest import mann_whitney_u
from postlens.plans.cohorts import (
    above_mean_posts,
    BALANCED_COHORTS_SQL,
    SHARED_AUTHORS_SQL,
    WITHOUT_SHARED_AUTHORS_SQL,
    balance_cohorts,
    balance_cohorts_job,
    common_authors,
    remove_common_authors,
)
from postlens.plans.etl import FEATURE_TABLE_SQL, clean_posts, extract_posts, submissions_to_features_job
from postlens.runtime import materialize, new_run_folder
from postlens.sources.tables import read_table

# How long after a post a comment counts as early, in seconds.
EARLY = 3600

# In which order differing rows of one post are drawn into the sample.
SNAPSHOT_ORDER = ("title_length", "subreddit", "author")


def title_length_test(balanced: DataFrame) -> DataFrame:
    """Do title lengths differ between the above and the sampled below cohort?
    Every author is included."""
    return mann_whitney_u(balanced, "title_length", F.col("cohort") == "above")


def post_frequency_test(balanced: DataFrame, communities: Sequence[str] = STUDY_COMMUNITIES) -> DataFrame:
    """Per study community, do author post counts differ between cohorts?

    The placeholder author and every author present in both cohorts (in any
    community) are removed first; each remaining post is one observation.
    Always one row per study community; ``common_authors`` repeats the
    number of shared authors.
    """
    kept = remove_common_authors(balanced).where(F.col("subreddit").isin(list(communities)))
    tests = mann_whitney_u(kept, "post_count", F.col("cohort") == "above", ["subreddit"])
    spark = balanced.sparkSession
    names = spark.createDataFrame([(c,) for c in communities], "subreddit string")
    shared = common_authors(balanced).select(F.count(F.lit(1))).scalar()
    out = join_on_keys(names, tests, ["subreddit"], "left")
    return out.select(
        "subreddit",
        F.coalesce(F.col("n1"), F.lit(0)).cast("bigint").alias("n1"),
        F.coalesce(F.col("n2"), F.lit(0)).cast("bigint").alias("n2"),
        "u1", "z", "p_value",
        shared.cast("bigint").alias("common_authors"),
    )


def active_hours_test(balanced: DataFrame) -> DataFrame:
    """Among above-mean posts, do scores differ between posts made 9:00-17:59
    UTC on any day and all others?"""
    return _one_row(mann_whitney_u(balanced.where(F.col("cohort") == "above"), "score", is_active_hour()))


def working_hours_test(balanced: DataFrame) -> DataFrame:
    """Among above-mean posts, do scores differ between posts made 9:00-17:59
    UTC Monday to Friday and all others?"""
    return _one_row(mann_whitney_u(balanced.where(F.col("cohort") == "above"), "score", is_working_hour()))


def early_comment_counts(posts: DataFrame, comments: DataFrame, seconds: int = EARLY) -> DataFrame:
    """``id, created_on, early_comments`` of every post time that has comments in
    its first ``seconds``, copies of a comment counted once.

    Posts and comments meet by post and period of that length, and a post looks
    into two periods, so the later comments of a popular post are never gathered.
    """
    period = lambda time: F.floor(time / seconds)
    created = parse_epoch_seconds(F.col("created_utc"))
    made = comments.select("link_id", F.col("id").alias("comment_id"), created.alias("commented_on")).where("commented_on IS NOT NULL")
    made = made.withColumn("period", period(F.col("commented_on")))
    first = period(F.col("created_on"))
    wanted = posts.select("id", "created_on").distinct().select(
        "id", "created_on", F.concat(F.lit("t3_"), "id").alias("link_id"), F.explode(F.array(first, first + 1)).alias("period")
    )
    early = wanted.join(made, ["link_id", "period"]).where((F.col("commented_on") - F.col("created_on")).between(0, seconds - 1))
    return early.groupBy("id", "created_on").agg(F.count_distinct("comment_id").alias("early_comments"))


def early_comments_test(balanced: DataFrame, comments: DataFrame) -> DataFrame:
    """Do above-mean posts draw more comments in their first hour than the sampled
    below-mean posts? Posts without early comments count with 0.

    ``mean1`` and ``mean2`` are the mean numbers of early comments of the above
    and the below cohort.
    """
    counts = early_comment_counts(balanced, comments)
    posts = join_on_keys(balanced.select("id", "created_on", "cohort"), counts, ["id", "created_on"], "left")
    posts = materialize(posts.select("cohort", F.coalesce("early_comments", F.lit(0)).alias("early_comments")), "early_comments")
    above = F.col("cohort") == "above"
    means = [posts.where(side).select(F.avg("early_comments")).scalar() for side in (above, ~above)]
    test = _one_row(mann_whitney_u(posts, "early_comments", above))
    return test.select("n1", "n2", means[0].alias("mean1"), means[1].alias("mean2"), "u1", "z", "p_value")


def _one_row(result: DataFrame) -> DataFrame:
    """Exactly one row even when there are no observations at all."""
    spark = result.sparkSession
    anchor = spark.createDataFrame([(0,)], "_anchor int")
    out = join_on_keys(anchor, result.withColumn("_anchor", F.lit(0)), ["_anchor"], "left")
    return out.select(
        F.coalesce(F.col("n1"), F.lit(0)).cast("bigint").alias("n1"),
        F.coalesce(F.col("n2"), F.lit(0)).cast("bigint").alias("n2"),
        "u1", "z", "p_value",
    )


def all_tests(balanced: DataFrame) -> DataFrame:
    """The study's five rank tests over balanced cohorts, one row each.

    ``test`` is ``title_length``, ``post_frequency`` or ``active_hours``, and
    ``subreddit`` the community, or ``all``.
    """
    columns = ["test", "subreddit", "n1", "n2", "u1", "z", "p_value"]
    of_all = {"title_length": _one_row(title_length_test(balanced)), "active_hours": active_hours_test(balanced)}
    rows = [t.select(F.lit(name).alias("test"), F.lit("all").alias("subreddit"), "*") for name, t in of_all.items()]
    frequency = post_frequency_test(balanced).select(F.lit("post_frequency").alias("test"), "*").select(*columns)
    return rows[0].unionByName(frequency).unionByName(rows[1])


def submissions_to_tests_job(spark: SparkSession, raw: DataFrame, output_root: str) -> DataFrame:
    """From raw submissions to the test results, with each stage written under
    ``output_root``: extracted, cleaned and featurized posts, then the cohorts.

    Posts may come in several snapshots here, so where rows of one id differ,
    the sample takes them by title length, community and author.
    """
    root = output_root.rstrip("/")
    features = submissions_to_features_job(spark, raw, root)
    return all_tests(balance_cohorts_job(spark, features, f"{root}/cohorts", SNAPSHOT_ORDER))


# ---------------------------------------------------------------- table runners


def _balanced(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    features = read_table(spark, tables, "post_features")
    return materialize(balance_cohorts(features, columns=columns), "balanced_cohorts")


def run_title_length_test(spark: SparkSession, tables: str) -> DataFrame:
    return _one_row(title_length_test(_balanced(spark, tables, "title_length")))


def run_post_frequency_test(spark: SparkSession, tables: str) -> DataFrame:
    return post_frequency_test(_balanced(spark, tables, "subreddit", "author", "post_count"))


def run_active_hours_test(spark: SparkSession, tables: str) -> DataFrame:
    return active_hours_test(above_mean_posts(read_table(spark, tables, "post_features"), ["hour", "day_of_week"]))


def run_early_comments_test(spark: SparkSession, tables: str) -> DataFrame:
    """Posts of ``submissions`` against all of ``post_comments``."""
    # The test needs no feature that is derived beyond the cleaned table.
    cleaned = clean_posts(extract_posts(read_table(spark, tables, "submissions")))
    posts = materialize(cleaned.select("id", "score", "created_on"), "cleaned_posts")
    balanced = materialize(balance_cohorts(posts, columns=["created_on"], ties=["created_on"]), "balanced_cohorts")
    return early_comments_test(balanced, read_table(spark, tables, "post_comments"))


def run_submissions_to_test_results(spark: SparkSession, tables: str) -> DataFrame:
    """The whole study from the ``submissions`` table to its five tests."""
    folder = new_run_folder(spark, "submissions_to_test_results")
    return submissions_to_tests_job(spark, read_table(spark, tables, "submissions"), folder)


def run_working_hours_test(spark: SparkSession, tables: str) -> DataFrame:
    return working_hours_test(above_mean_posts(read_table(spark, tables, "post_features"), ["hour", "day_of_week"]))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the tests return, over ``post_features``; erfc is
# folded with list_reduce the same way as in ``functions.numeric``.

_ERFC_SQL = """CASE WHEN x < 2 THEN
    1 - 2 / sqrt(pi()) * x * exp(-x * x) * list_reduce(
      list_prepend(1.0::DOUBLE, list_transform(range(60, 0, -1), lambda k: k::DOUBLE)),
      lambda acc, k: 1 + acc * 2 * x * x / (2 * k + 1))
  ELSE
    exp(-x * x) / (sqrt(pi()) * list_reduce(
      list_prepend(x::DOUBLE, list_transform(range(60, 0, -1), lambda k: k::DOUBLE)),
      lambda acc, k: x + (k / 2) / acc))
  END"""


def rank_test_sql(observations: str, by: list[str]) -> str:
    """DuckDB statement of the rank test over a query with columns ``by``...,
    ``v`` (value) and ``g1`` (true for group 1)."""
    g = "".join(f"{c}, " for c in by)
    part = f"PARTITION BY {', '.join(by)} " if by else ""
    group = f"GROUP BY {', '.join(by)}" if by else ""
    return f"""
WITH obs AS (SELECT {g}CAST(v AS DOUBLE) AS v, g1 FROM ({observations}) o WHERE v IS NOT NULL AND g1 IS NOT NULL),
pv AS (SELECT {g}v, count(*) AS t, count(*) FILTER (WHERE g1) AS a FROM obs GROUP BY ALL),
r AS (
  SELECT *, coalesce(sum(t) OVER ({part}ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM pv
),
s AS (
  SELECT {g}CAST(coalesce(sum(a), 0) AS DOUBLE) AS n1, CAST(coalesce(sum(t) - sum(a), 0) AS DOUBLE) AS n2,
    sum(a * (before + (t + 1) / 2.0)) AS rs, sum(CAST(t AS DOUBLE) * t * t - t) AS ties
  FROM r {group}
),
u AS (
  SELECT *,
    CASE WHEN n1 > 0 AND n2 > 0 THEN rs - n1 * (n1 + 1) / 2 END AS u1,
    CASE WHEN n1 > 0 AND n2 > 0 THEN n1 * n2 / 12 * ((n1 + n2 + 1) - ties / ((n1 + n2) * (n1 + n2 - 1))) END AS var
  FROM s
),
zs AS (SELECT *, CASE WHEN var > 0 THEN (abs(u1 - n1 * n2 / 2) - 0.5) / sqrt(var) END AS z FROM u),
xs AS (SELECT *, abs(z / sqrt(2)) AS x FROM zs),
es AS (SELECT *, {_ERFC_SQL} AS e FROM xs)
SELECT {g}CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2, u1, z,
  CASE WHEN u1 IS NULL THEN NULL WHEN z IS NULL THEN 1.0
    ELSE least(1.0, CASE WHEN z >= 0 THEN e ELSE 2 - e END) END AS p_value
FROM es
"""


TITLE_LENGTH_TEST_SQL = rank_test_sql(
    f"SELECT title_length AS v, cohort = 'above' AS g1 FROM ({BALANCED_COHORTS_SQL}) b", []
)

ACTIVE_HOURS_TEST_SQL = rank_test_sql(
    f"SELECT score AS v, hour BETWEEN 9 AND 17 AS g1 FROM ({BALANCED_COHORTS_SQL}) b WHERE cohort = 'above'", []
)

WORKING_HOURS_TEST_SQL = rank_test_sql(
    f"""SELECT score AS v, hour BETWEEN 9 AND 17 AND day_of_week BETWEEN 2 AND 6 AS g1
    FROM ({BALANCED_COHORTS_SQL}) b WHERE cohort = 'above'""",
    [],
)

POST_FREQUENCY_TEST_SQL = f"""
WITH t AS ({rank_test_sql(
    f'''SELECT subreddit, post_count AS v, cohort = 'above' AS g1 FROM ({WITHOUT_SHARED_AUTHORS_SQL}) k
    WHERE subreddit IN ('AskReddit', 'Jokes', 'Showerthoughts')''',
    ["subreddit"],
)}),
names AS (SELECT * FROM (VALUES ('AskReddit'), ('Jokes'), ('Showerthoughts')) v(subreddit)),
shared AS (SELECT count(*) AS common_authors FROM ({SHARED_AUTHORS_SQL}) s)
SELECT names.subreddit, coalesce(t.n1, 0) AS n1, coalesce(t.n2, 0) AS n2, t.u1, t.z, t.p_value, shared.common_authors
FROM names LEFT JOIN t ON names.subreddit = t.subreddit, shared
"""

EARLY_COMMENTS_TEST_SQL = f"""
WITH post_features AS MATERIALIZED ({FEATURE_TABLE_SQL}),
b AS MATERIALIZED ({BALANCED_COHORTS_SQL.replace("|| id), id)", "|| id), id, created_on)")}),
c AS (
  SELECT link_id, id AS comment_id, CAST(trunc(try_cast(trim(created_utc) AS DECIMAL(38, 10))) AS BIGINT) AS commented_on
  FROM post_comments
),
e AS (
  SELECT p.id, p.created_on, count(DISTINCT comment_id) AS n
  FROM (SELECT DISTINCT id, created_on FROM b) p
  JOIN c ON c.link_id = 't3_' || p.id AND commented_on - p.created_on BETWEEN 0 AND 3599
  GROUP BY ALL
),
o AS MATERIALIZED (
  SELECT cohort, coalesce(e.n, 0) AS n FROM b LEFT JOIN e ON e.id = b.id AND e.created_on = b.created_on
)
SELECT n1, n2, (SELECT avg(n) FROM o WHERE cohort = 'above') AS mean1, (SELECT avg(n) FROM o WHERE cohort = 'below') AS mean2,
  u1, z, p_value
FROM ({rank_test_sql("SELECT n AS v, cohort = 'above' AS g1 FROM o", [])}) t
"""

# The same tests over the feature table of ``submissions``.
_ALL_TESTS_SQL = f"""
SELECT 'title_length' AS test, 'all' AS subreddit, * FROM ({TITLE_LENGTH_TEST_SQL}) t
UNION ALL SELECT 'post_frequency', * EXCLUDE (common_authors) FROM ({POST_FREQUENCY_TEST_SQL}) f
UNION ALL SELECT 'active_hours', 'all', * FROM ({ACTIVE_HOURS_TEST_SQL}) h
"""
SUBMISSION_TESTS_SQL = f"""
WITH post_features AS MATERIALIZED ({FEATURE_TABLE_SQL})
{_ALL_TESTS_SQL.replace("md5('sample:42:' || id), id)", f"md5('sample:42:' || id), id, {', '.join(SNAPSHOT_ORDER)})")}
"""
