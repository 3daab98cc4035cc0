"""Balanced cohorts of above-mean and below-mean posts, and their authors.

Scores are heavily skewed, so the study keeps every post above the global
mean score and draws as many posts from below it. The draw takes the posts
with the smallest seeded hash of their id, so it is reproducible and does
not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.defaults import DELETED_AUTHOR, SAMPLE_SALT
from postlens.operators.describe import describe
from postlens.operators.filters import exclude_deleted_authors, is_active_hour, is_working_hour, label_by_mean
from postlens.operators.keyed import attach_key_stats
from postlens.operators.sampling import sample_lowest_hash
from postlens.runtime import materialize, new_run_folder
from postlens.schemas import COHORTS, FEATURES
from postlens.sources.json_lines import scan_json_typed, write_json_gzip
from postlens.sources.tables import read_table


def split_by_mean(features: DataFrame) -> DataFrame:
    """Every post labelled ``above`` or ``below`` the global mean score
    (ties go below), with the mean on every row."""
    labelled = label_by_mean(features)
    return labelled.select("id", "subreddit", "score", "cohort", "mean_score")


def cohort_sizes(features: DataFrame) -> tuple[float, int, int]:
    """Mean score and the number of rows above and at-or-below it (one job)."""
    mean = features.select(F.avg("score")).scalar()
    row = features.agg(
        mean.alias("m"),
        F.count_if(F.col("score") > mean).alias("above"),
        F.count_if(F.col("score") <= mean).alias("below"),
    ).first()
    return row["m"], int(row["above"]), int(row["below"])


def balance_cohorts(
    features: DataFrame, salt: str = SAMPLE_SALT, columns: Sequence[str] | None = None, ties: Sequence[str] = ()
) -> DataFrame:
    """Every above-mean post plus an equal number of sampled below-mean posts.

    All feature columns are copied (``post_count`` is never recomputed), or
    only ``columns`` besides ``id`` and ``score``, which spares reading post
    text that a job has no use for;
    ``cohort`` is ``above`` or ``below``. Where rows of one id differ, those that
    come first by ``ties`` are drawn first. The mean and the cohort size are
    computed first (two small jobs), so the returned plan is a flat union.
    Raises ``ValueError`` if there are fewer below-mean posts than
    above-mean ones.
    """
    wanted = None if columns is None else {"id", "score", *columns}
    cols = [c for c in FEATURES.fieldNames() if wanted is None or c in wanted]
    rows = features.select(*cols)
    mean, n_above, n_below = cohort_sizes(rows)
    if mean is None:
        return rows.limit(0).withColumn("cohort", F.lit("above"))
    if n_above > n_below:
        raise ValueError(f"{n_above} posts above the mean but only {n_below} below it")
    above = rows.where(F.col("score") > F.lit(mean)).withColumn("cohort", F.lit("above"))
    below = rows.where(F.col("score") <= F.lit(mean))
    drawn = sample_lowest_hash(below, n_above, "id", salt, ties).withColumn("cohort", F.lit("below"))
    return above.unionByName(drawn.select(*cols, "cohort"))


def above_mean_posts(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The above-mean cohort alone, for jobs that never look at the other one.

    Checks, as ``balance_cohorts`` does, that an equal sample could be drawn.
    """
    mean, n_above, n_below = cohort_sizes(features)
    if n_above > n_below:
        raise ValueError(f"{n_above} posts above the mean but only {n_below} below it")
    return features.where(F.col("score") > F.lit(mean)).select("score", *columns, F.lit("above").alias("cohort"))


def mean_split_check(features: DataFrame) -> DataFrame:
    """Row counts on each side of the mean and whether they add up."""
    mean = features.select(F.avg("score")).scalar()
    counts = features.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("score") > mean).alias("above_rows"),
        F.count_if(F.col("score") <= mean).alias("below_rows"),
    )
    return counts.withColumn(
        "conserved", (F.col("above_rows") + F.col("below_rows")) == F.col("total_rows")
    )


def check_conserved(features: DataFrame) -> None:
    """Raise if splitting at the mean would lose rows (e.g. NULL scores)."""
    row = mean_split_check(features).first()
    if not row["conserved"]:
        raise ValueError(
            f"mean split lost rows: {row['above_rows']} + {row['below_rows']} != {row['total_rows']}"
        )


def active_split_check(balanced: DataFrame) -> DataFrame:
    """Sizes of the active-hours split of above-mean posts.

    ``conserved``: active and other rows add up to the above cohort.
    ``balanced``: they also equal the sampled below cohort, which holds only
    because the cohorts have equal sizes.
    """
    above = F.col("cohort") == "above"
    counts = balanced.agg(
        F.count_if(above).alias("above_rows"),
        F.count_if(above & is_active_hour()).alias("active_rows"),
        F.count_if(above & ~is_active_hour()).alias("other_rows"),
        F.count_if(above & is_working_hour()).alias("working_rows"),
        F.count_if(F.col("cohort") == "below").alias("below_rows"),
    )
    parts = F.col("active_rows") + F.col("other_rows")
    return counts.withColumns(
        {"conserved": parts == F.col("above_rows"), "balanced": parts == F.col("below_rows")}
    )


def author_cohort_stats(balanced: DataFrame, deleted: str = DELETED_AUTHOR) -> DataFrame:
    """Per author (placeholder excluded): rows, and whether the author has
    posts in both cohorts. Partial aggregation absorbs prolific authors."""
    return exclude_deleted_authors(balanced, deleted).groupBy("author").agg(
        F.count(F.lit(1)).alias("_rows"),
        (
            (F.count_if(F.col("cohort") == "above") > 0) & (F.count_if(F.col("cohort") == "below") > 0)
        ).alias("_common"),
    )


def common_authors(balanced: DataFrame, deleted: str = DELETED_AUTHOR) -> DataFrame:
    """Distinct authors with posts in both cohorts, in any community."""
    return author_cohort_stats(balanced, deleted).where("_common").select("author")


def remove_common_authors(
    balanced: DataFrame,
    deleted: str = DELETED_AUTHOR,
    hot_author_rows: int = 100_000,
    max_hot_authors: int = 10_000,
) -> DataFrame:
    """Drop the placeholder author, then every author found in both cohorts.

    The per-author flag is joined back with hot authors broadcast, so a bot
    with a huge share of the rows never lands whole in one task.
    """
    kept = exclude_deleted_authors(balanced, deleted)
    stats = author_cohort_stats(balanced, deleted)
    flagged = attach_key_stats(kept, stats, ["author"], "_rows", hot_author_rows, max_hot_authors)
    return flagged.where(~F.col("_common")).drop("_rows", "_common")


def cohort_summary(features: DataFrame, balanced: DataFrame) -> DataFrame:
    """Score and title length described for the above-mean posts, all
    below-mean posts, and the sampled below cohort."""
    labelled = label_by_mean(features).select(
        F.when(F.col("cohort") == "above", F.lit("above")).otherwise(F.lit("below_all")).alias("group_name"),
        "score",
        "title_length",
    )
    sampled = balanced.where(F.col("cohort") == "below").select(
        F.lit("below_sampled").alias("group_name"), "score", "title_length"
    )
    return describe(labelled.unionByName(sampled), ["score", "title_length"], ["group_name"])


# ---------------------------------------------------------------- jobs


def balance_cohorts_job(
    spark: SparkSession, features: DataFrame, output_path: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Check the mean split, then write each cohort as its own gzip JSON
    Lines dataset (``cohort=above`` and ``cohort=below`` under
    ``output_path``). Returns the written cohorts."""
    check_conserved(features)
    write_json_gzip(balance_cohorts(features, ties=ties), output_path, partition_by=["cohort"])
    return scan_json_typed(spark, output_path, COHORTS)


# ---------------------------------------------------------------- table runners


def _features(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "post_features")


def run_balance_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Balanced cohorts of ``post_features``, written per cohort."""
    return balance_cohorts_job(spark, _features(spark, tables), new_run_folder(spark, "balance_cohorts"))


def run_split_by_mean(spark: SparkSession, tables: str) -> DataFrame:
    return split_by_mean(_features(spark, tables))


def run_mean_split_check(spark: SparkSession, tables: str) -> DataFrame:
    return mean_split_check(_features(spark, tables))


def run_active_split_check(spark: SparkSession, tables: str) -> DataFrame:
    return active_split_check(balance_cohorts(_features(spark, tables), columns=["hour", "day_of_week"]))


def run_common_authors(spark: SparkSession, tables: str) -> DataFrame:
    return common_authors(balance_cohorts(_features(spark, tables), columns=["author"]))


def run_remove_common_authors(spark: SparkSession, tables: str) -> DataFrame:
    return remove_common_authors(materialize(balance_cohorts(_features(spark, tables)), "balanced_cohorts"))


def run_cohort_summary(spark: SparkSession, tables: str) -> DataFrame:
    features = _features(spark, tables)
    return cohort_summary(features, materialize(balance_cohorts(features, columns=["title_length"]), "balanced_cohorts"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs return, over ``post_features``.

MEAN_LABELS_SQL = """
WITH m AS (SELECT avg(score) AS mean_score FROM post_features)
SELECT id, subreddit, score,
  CASE WHEN score > mean_score THEN 'above' ELSE 'below' END AS cohort, mean_score
FROM post_features, m
"""

MEAN_SPLIT_COUNTS_SQL = """
WITH m AS (SELECT avg(score) AS mean_score FROM post_features)
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE score > mean_score) AS above_rows,
  count(*) FILTER (WHERE score <= mean_score) AS below_rows,
  count(*) FILTER (WHERE score > mean_score) + count(*) FILTER (WHERE score <= mean_score) = count(*) AS conserved
FROM post_features, m
"""

BALANCED_COHORTS_SQL = """
WITH m AS (SELECT avg(score) AS mean_score FROM post_features),
k AS (SELECT count(*) AS n FROM post_features, m WHERE score > mean_score),
below AS (
  SELECT p.*, row_number() OVER (ORDER BY md5('sample:42:' || id), id) AS rn
  FROM post_features p, m WHERE score <= mean_score
)
SELECT p.*, 'above' AS cohort FROM post_features p, m WHERE score > mean_score
UNION ALL
SELECT below.* EXCLUDE (rn), 'below' AS cohort FROM below, k WHERE rn <= k.n
"""

SHARED_AUTHORS_SQL = f"""
WITH b AS ({BALANCED_COHORTS_SQL})
SELECT author FROM b WHERE author <> '[deleted]'
GROUP BY author
HAVING count(*) FILTER (WHERE cohort = 'above') > 0 AND count(*) FILTER (WHERE cohort = 'below') > 0
"""

WITHOUT_SHARED_AUTHORS_SQL = f"""
WITH b AS ({BALANCED_COHORTS_SQL}), s AS ({SHARED_AUTHORS_SQL})
SELECT * FROM b WHERE author <> '[deleted]' AND author NOT IN (SELECT author FROM s)
"""

ACTIVE_SPLIT_COUNTS_SQL = f"""
WITH b AS ({BALANCED_COHORTS_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE cohort = 'above') AS above_rows,
    count(*) FILTER (WHERE cohort = 'above' AND hour BETWEEN 9 AND 17) AS active_rows,
    count(*) FILTER (WHERE cohort = 'above' AND NOT hour BETWEEN 9 AND 17) AS other_rows,
    count(*) FILTER (WHERE cohort = 'above' AND hour BETWEEN 9 AND 17 AND day_of_week BETWEEN 2 AND 6) AS working_rows,
    count(*) FILTER (WHERE cohort = 'below') AS below_rows
  FROM b
)
SELECT *, active_rows + other_rows = above_rows AS conserved, active_rows + other_rows = below_rows AS balanced FROM c
"""

COHORT_SUMMARY_SQL = f"""
WITH m AS (SELECT avg(score) AS mean_score FROM post_features),
b AS ({BALANCED_COHORTS_SQL}),
g AS (
  SELECT CASE WHEN score > mean_score THEN 'above' ELSE 'below_all' END AS group_name, score, title_length
  FROM post_features, m
  UNION ALL
  SELECT 'below_sampled', score, title_length FROM b WHERE cohort = 'below'
),
l AS (
  SELECT group_name, 'score' AS measure, CAST(score AS DOUBLE) AS v FROM g
  UNION ALL SELECT group_name, 'title_length', CAST(title_length AS DOUBLE) FROM g
)
SELECT group_name, measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY group_name, measure
"""
