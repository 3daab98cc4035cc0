"""Profiling the feature table: shape, summaries, skew, quantiles and the
histograms and 2-D bin counts behind the study's charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.defaults import DELETED_AUTHOR, HEAVY_POSTER_LIMIT, STUDY_COMMUNITIES, TIER_CUTS
from postlens.functions.numeric import log10_positive
from postlens.operators.describe import describe
from postlens.operators.filters import is_active_hour, label_by_mean, score_tiers
from postlens.operators.histograms import histogram, histogram_2d
from postlens.operators.keyed import join_on_keys
from postlens.operators.profile import table_profile
from postlens.operators.quantiles import approx_quantiles, exact_quantiles
from postlens.plans.cohorts import (
    BALANCED_COHORTS_SQL,
    WITHOUT_SHARED_AUTHORS_SQL,
    above_mean_posts,
    balance_cohorts,
    remove_common_authors,
)
from postlens.schemas import NUMERIC_FEATURES
from postlens.runtime import materialize
from postlens.sources.tables import read_table

SKEW_PROBS = (0.25, 0.5, 0.75, 0.99, 0.999)
SKEW_NAMES = ("p25", "p50", "p75", "q99", "q999")


def feature_describe(features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric column."""
    return describe(features, columns)


def community_hour_summary(features: DataFrame) -> DataFrame:
    """Posts and score summary per (community, UTC hour)."""
    out = describe(features, ["score"], ["subreddit", "hour"])
    return out.select(
        "subreddit", "hour", "n", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def score_quantiles(features: DataFrame, probs: Sequence[float] = (0.99, 0.999)) -> DataFrame:
    """Exact score quantiles per community and over all rows (community NULL)."""
    both = features.select(
        F.explode(F.array(F.col("subreddit"), F.lit(None).cast("string"))).alias("subreddit"),
        F.col("score"),
    )
    sizes = both.groupBy("subreddit").agg(F.count(F.lit(1)).alias("n"))
    quants = exact_quantiles(both, "score", probs, ["subreddit"], names=["q99", "q999"])
    return join_on_keys(sizes, quants, ["subreddit"], "left").select("subreddit", "n", "q99", "q999")


def approx_score_quantiles(
    features: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99, 0.999), rank_error: float = 0.001
) -> DataFrame:
    """Approximate score quantiles per community and overall (community NULL)."""
    both = features.select(
        F.explode(F.array(F.col("subreddit"), F.lit(None).cast("string"))).alias("subreddit"),
        F.col("score"),
    )
    return approx_quantiles(both, "score", probs, ["subreddit"], rank_error).select(
        "subreddit", "q", "n", F.col("value").cast("bigint").alias("value")
    )


def quantile_tier_cuts(features: DataFrame, probs: Sequence[float] = (0.99, 0.999)) -> tuple[float, float]:
    """Tier cuts taken from exact score quantiles instead of literals (one
    small job; only the two cut values reach the driver)."""
    row = exact_quantiles(features, "score", probs, names=["low", "high"]).first()
    return row["low"], row["high"]


def tier_labels(features: DataFrame, cuts: Sequence[int] = TIER_CUTS) -> DataFrame:
    """Each post once per score tier it belongs to."""
    return score_tiers(features, cuts).select("id", "subreddit", "score", "tier")


def score_skew_report(features: DataFrame, cuts: Sequence[int] = TIER_CUTS) -> DataFrame:
    """Summary of score and comment counts overall and per score tier.

    Tiers: ``all``, ``le_<low>``, ``gt_<low>``, ``gt_<high>``; always eight
    rows, an empty tier with ``n`` 0 and NULL statistics.
    """
    low, high = cuts
    s = F.col("score")
    labels = F.array_compact(
        F.array(
            F.lit("all"),
            F.when(s <= low, F.lit(f"le_{low}")),
            F.when(s > low, F.lit(f"gt_{low}")),
            F.when(s > high, F.lit(f"gt_{high}")),
        )
    )
    tiered = features.select(F.explode(labels).alias("tier"), "score", "num_comments")
    stats = describe(tiered, ["score", "num_comments"], ["tier"], SKEW_PROBS, SKEW_NAMES)
    spark = features.sparkSession
    tiers = ["all", f"le_{low}", f"gt_{low}", f"gt_{high}"]
    grid = spark.createDataFrame(
        [(t, m) for t in tiers for m in ("score", "num_comments")], "tier string, measure string"
    )
    out = join_on_keys(grid, stats, ["tier", "measure"], "left")
    return out.select(
        "tier", "measure", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mean", "std", "min", "p25", "p50", "p75", "max", "q99", "q999",
    )


# ---------------------------------------------------------------- histograms


def score_comment_histograms(features: DataFrame, bins: int = 10) -> DataFrame:
    """Histograms of log10(score + 1) and log10(num_comments + 1)."""
    long = features.select(
        F.explode(
            F.array(
                F.struct(F.lit("score").alias("measure"), log10_positive(F.col("score"), 1).alias("v")),
                F.struct(F.lit("num_comments").alias("measure"), log10_positive(F.col("num_comments"), 1).alias("v")),
            )
        ).alias("_m")
    ).select("_m.measure", "_m.v")
    return histogram(long, "v", bins, ["measure"])


def tier_score_histograms(features: DataFrame, cuts: Sequence[int] = TIER_CUTS, bins: int = 10) -> DataFrame:
    """Histograms of score and log10(score) within the two top tiers."""
    low, high = cuts
    s = F.col("score")
    tiers = F.array_compact(F.array(F.when(s > low, F.lit(f"gt_{low}")), F.when(s > high, F.lit(f"gt_{high}"))))
    tiered = features.where(s > low).select(F.explode(tiers).alias("tier"), "score")
    long = tiered.select(
        "tier",
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("scale"), s.cast("double").alias("v")),
                F.struct(F.lit("log10").alias("scale"), log10_positive(s).alias("v")),
            )
        ).alias("_m"),
    ).select("tier", "_m.scale", "_m.v")
    return histogram(long, "v", bins, ["tier", "scale"])


def cohort_score_histograms(features: DataFrame, bins: int = 10) -> DataFrame:
    """Score histograms of all above-mean and all below-mean posts."""
    return histogram(label_by_mean(features).select("cohort", "score"), "score", bins, ["cohort"])


def cohort_title_length_histograms(balanced: DataFrame, bins: int = 10) -> DataFrame:
    """Title-length histograms of the above cohort and the sampled below cohort."""
    return histogram(balanced.select("cohort", "title_length"), "title_length", bins, ["cohort"])


def post_count_histograms(
    balanced: DataFrame, communities: Sequence[str] = STUDY_COMMUNITIES, bins: int = 10
) -> DataFrame:
    """Per study community and cohort, histograms of log10(post_count) after
    removing the placeholder and shared authors."""
    kept = remove_common_authors(balanced).where(F.col("subreddit").isin(list(communities)))
    values = kept.select("subreddit", "cohort", log10_positive(F.col("post_count")).alias("v"))
    return histogram(values, "v", bins, ["subreddit", "cohort"])


def active_hours_score_histograms(balanced: DataFrame, bins: int = 10) -> DataFrame:
    """Histograms of log10(score) of above-mean posts made within and outside
    active hours."""
    above = balanced.where(F.col("cohort") == "above")
    values = above.select(
        F.when(is_active_hour(), F.lit("active")).otherwise(F.lit("other")).alias("group_name"),
        log10_positive(F.col("score")).alias("v"),
    )
    return histogram(values, "v", bins, ["group_name"])


def scatter_densities(features: DataFrame, bins: int = 10, heavy_limit: int = HEAVY_POSTER_LIMIT) -> DataFrame:
    """2-D bin counts for score and comments against time, title length and
    post frequency (the last without the placeholder author and bots).

    One scan: each row yields its point in every panel it belongs to.
    """
    keep_author = (F.col("author") != DELETED_AUTHOR) & (F.col("post_count") < heavy_limit)

    def point(panel: str, x: str, y: str):
        return F.struct(F.lit(panel).alias("panel"), F.col(x).alias("x"), F.col(y).alias("y"))

    points = F.array_compact(
        F.array(
            point("time_score", "created_on", "score"),
            point("time_comments", "created_on", "num_comments"),
            point("title_length_score", "title_length", "score"),
            F.when(keep_author, point("post_frequency_score", "post_count", "score")),
        )
    )
    long = features.select(F.explode(points).alias("_p")).select("_p.panel", "_p.x", "_p.y")
    return histogram_2d(long, "x", "y", bins, ["panel"])


# ---------------------------------------------------------------- table runners


def _features(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "post_features")


def run_table_profile(spark: SparkSession, tables: str) -> DataFrame:
    return table_profile(_features(spark, tables))


def run_feature_describe(spark: SparkSession, tables: str) -> DataFrame:
    return feature_describe(_features(spark, tables))


def run_community_hour_summary(spark: SparkSession, tables: str) -> DataFrame:
    return community_hour_summary(_features(spark, tables))


def run_score_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return score_quantiles(_features(spark, tables))


def run_approx_score_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return approx_score_quantiles(_features(spark, tables))


def run_score_tiers(spark: SparkSession, tables: str) -> DataFrame:
    return tier_labels(_features(spark, tables))


def run_score_skew_report(spark: SparkSession, tables: str) -> DataFrame:
    return score_skew_report(_features(spark, tables))


def run_score_comment_histograms(spark: SparkSession, tables: str) -> DataFrame:
    return score_comment_histograms(_features(spark, tables))


def run_tier_score_histograms(spark: SparkSession, tables: str) -> DataFrame:
    return tier_score_histograms(_features(spark, tables))


def run_cohort_score_histograms(spark: SparkSession, tables: str) -> DataFrame:
    return cohort_score_histograms(_features(spark, tables))


def run_cohort_title_length_histograms(spark: SparkSession, tables: str) -> DataFrame:
    return cohort_title_length_histograms(balance_cohorts(_features(spark, tables), columns=["title_length"]))


def run_post_count_histograms(spark: SparkSession, tables: str) -> DataFrame:
    columns = ["subreddit", "author", "post_count"]
    balanced = materialize(balance_cohorts(_features(spark, tables), columns=columns), "balanced_cohorts")
    return post_count_histograms(balanced)


def run_active_hours_score_histograms(spark: SparkSession, tables: str) -> DataFrame:
    return active_hours_score_histograms(above_mean_posts(_features(spark, tables), ["hour", "day_of_week"]))


def run_scatter_densities(spark: SparkSession, tables: str) -> DataFrame:
    return scatter_densities(_features(spark, tables))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the summaries return, over ``post_features``.

TIER_LABELS_SQL = """
SELECT id, subreddit, score, 'le_70' AS tier FROM post_features WHERE score <= 70
UNION ALL SELECT id, subreddit, score, 'gt_70' FROM post_features WHERE score > 70
UNION ALL SELECT id, subreddit, score, 'gt_7990' FROM post_features WHERE score > 7990
"""

FEATURE_SUMMARY_SQL = """
WITH l AS (
  UNPIVOT (
    SELECT CAST(created_on AS DOUBLE) AS created_on, CAST(age AS DOUBLE) AS age,
      CAST(year AS DOUBLE) AS year, CAST(month AS DOUBLE) AS month, CAST(day AS DOUBLE) AS day,
      CAST(hour AS DOUBLE) AS hour, CAST(day_of_week AS DOUBLE) AS day_of_week,
      CAST(post_count AS DOUBLE) AS post_count, CAST(over_18 AS DOUBLE) AS over_18,
      CAST(gilded AS DOUBLE) AS gilded, CAST(archived AS DOUBLE) AS archived,
      CAST(quarantine AS DOUBLE) AS quarantine, CAST(stickied AS DOUBLE) AS stickied,
      CAST(num_comments AS DOUBLE) AS num_comments, CAST(score AS DOUBLE) AS score,
      CAST(title_length AS DOUBLE) AS title_length
    FROM post_features
  ) ON COLUMNS(*) INTO NAME measure VALUE v
)
SELECT measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY measure
"""

COMMUNITY_HOUR_SUMMARY_SQL = """
SELECT subreddit, hour, count(*) AS n, avg(score) AS mean, stddev_samp(score) AS std,
  CAST(min(score) AS DOUBLE) AS min, quantile_cont(score, 0.25) AS p25, quantile_cont(score, 0.5) AS p50,
  quantile_cont(score, 0.75) AS p75, CAST(max(score) AS DOUBLE) AS max
FROM post_features GROUP BY subreddit, hour
"""

SCORE_QUANTILES_SQL = """
SELECT subreddit, count(*) AS n, quantile_cont(score, 0.99) AS q99, quantile_cont(score, 0.999) AS q999
FROM post_features GROUP BY subreddit
UNION ALL
SELECT NULL, count(*), quantile_cont(score, 0.99), quantile_cont(score, 0.999) FROM post_features
"""

SCORE_SKEW_SQL = """
WITH t AS (
  SELECT 'all' AS tier, score, num_comments FROM post_features
  UNION ALL SELECT 'le_70', score, num_comments FROM post_features WHERE score <= 70
  UNION ALL SELECT 'gt_70', score, num_comments FROM post_features WHERE score > 70
  UNION ALL SELECT 'gt_7990', score, num_comments FROM post_features WHERE score > 7990
),
l AS (
  SELECT tier, 'score' AS measure, CAST(score AS DOUBLE) AS v FROM t
  UNION ALL SELECT tier, 'num_comments', CAST(num_comments AS DOUBLE) FROM t
),
s AS (
  SELECT tier, measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
    max(v) AS max, quantile_cont(v, 0.99) AS q99, quantile_cont(v, 0.999) AS q999
  FROM l GROUP BY tier, measure
),
grid AS (
  SELECT * FROM (VALUES ('all'), ('le_70'), ('gt_70'), ('gt_7990')) a(tier),
    (VALUES ('score'), ('num_comments')) b(measure)
)
SELECT grid.tier, grid.measure, coalesce(s.n, 0) AS n, mean, std, min, p25, p50, p75, max, q99, q999
FROM grid LEFT JOIN s ON grid.tier = s.tier AND grid.measure = s.measure
"""


def histogram_sql(values_sql: str, group_cols: list[str], bins: int) -> str:
    """DuckDB statement of an equal-width histogram of ``v`` per group over a
    query with columns ``group_cols`` and ``v``."""
    g = ", ".join(group_cols)
    gsel = (g + ", ") if group_cols else ""
    join = " AND ".join([f"d.{c} IS NOT DISTINCT FROM s.{c}" for c in group_cols]) or "TRUE"
    join_c = " AND ".join([f"c.{c} IS NOT DISTINCT FROM b.{c}" for c in group_cols] + ["c.bin = b.bin"])
    gb = f"GROUP BY {g}" if group_cols else ""
    inner_edges = " + ".join(
        [f"CASE WHEN d.v >= s.lo + {i} * s.w THEN 1 ELSE 0 END" for i in range(1, bins)]
    ) or "0"
    bsel = ", ".join([f"s.{c}" for c in group_cols])
    return f"""
WITH d AS (SELECT {gsel}CAST(v AS DOUBLE) AS v FROM ({values_sql}) x WHERE v IS NOT NULL AND NOT isnan(CAST(v AS DOUBLE))),
r AS (SELECT {gsel}min(v) AS mn, max(v) AS mx FROM d {gb}),
s AS (
  SELECT {gsel}CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
    (CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) / {float(bins)} AS w
  FROM r
),
c AS (
  SELECT {', '.join(['d.' + c for c in group_cols]) + ', ' if group_cols else ''}({inner_edges}) AS bin, count(*) AS n
  FROM d JOIN s ON {join} GROUP BY ALL
),
b AS (SELECT {bsel + ', ' if group_cols else ''}s.lo, s.w, CAST(i AS INTEGER) AS bin FROM s, range(0, {bins}) t(i))
SELECT {', '.join(['b.' + c for c in group_cols]) + ', ' if group_cols else ''}b.bin, b.lo + b.bin * b.w AS bin_lo,
  b.lo + (b.bin + 1) * b.w AS bin_hi, coalesce(c.n, 0) AS n
FROM b LEFT JOIN c ON {join_c}
"""


SCORE_COMMENT_HISTOGRAMS_SQL = histogram_sql(
    """SELECT 'score' AS measure, CASE WHEN score + 1 > 0 THEN log10(score + 1) END AS v FROM post_features
    UNION ALL SELECT 'num_comments', CASE WHEN num_comments + 1 > 0 THEN log10(num_comments + 1) END FROM post_features""",
    ["measure"],
    10,
)

COHORT_SCORE_HISTOGRAMS_SQL = histogram_sql(
    """SELECT CASE WHEN score > (SELECT avg(score) FROM post_features) THEN 'above' ELSE 'below' END AS cohort,
    score AS v FROM post_features""",
    ["cohort"],
    10,
)

TIER_SCORE_HISTOGRAMS_SQL = histogram_sql(
    """SELECT 'gt_70' AS tier, 'raw' AS scale, CAST(score AS DOUBLE) AS v FROM post_features WHERE score > 70
    UNION ALL SELECT 'gt_70', 'log10', log10(score) FROM post_features WHERE score > 70
    UNION ALL SELECT 'gt_7990', 'raw', CAST(score AS DOUBLE) FROM post_features WHERE score > 7990
    UNION ALL SELECT 'gt_7990', 'log10', log10(score) FROM post_features WHERE score > 7990""",
    ["tier", "scale"],
    10,
)

COHORT_TITLE_LENGTH_HISTOGRAMS_SQL = histogram_sql(
    f"SELECT cohort, title_length AS v FROM ({BALANCED_COHORTS_SQL}) b", ["cohort"], 10
)

ACTIVE_HOURS_SCORE_HISTOGRAMS_SQL = histogram_sql(
    f"""SELECT CASE WHEN hour BETWEEN 9 AND 17 THEN 'active' ELSE 'other' END AS group_name,
    CASE WHEN score > 0 THEN log10(score) END AS v FROM ({BALANCED_COHORTS_SQL}) b WHERE cohort = 'above'""",
    ["group_name"],
    10,
)

POST_COUNT_HISTOGRAMS_SQL = histogram_sql(
    f"""SELECT subreddit, cohort, CASE WHEN post_count > 0 THEN log10(post_count) END AS v
    FROM ({WITHOUT_SHARED_AUTHORS_SQL}) k WHERE subreddit IN ('AskReddit', 'Jokes', 'Showerthoughts')""",
    ["subreddit", "cohort"],
    10,
)

TABLE_PROFILE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
  CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
    ELSE lower(data_type) END AS data_type,
  (SELECT count(*) FROM post_features) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'post_features') AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'post_features'
"""


def histogram_2d_sql(values_sql: str, group_cols: list[str], bins: int) -> str:
    """DuckDB statement of 2-D bin counts of ``x`` and ``y`` per group over a
    query with columns ``group_cols``, ``x`` and ``y``."""
    g = "".join(f"{c}, " for c in group_cols)
    dg = "".join(f"d.{c}, " for c in group_cols)
    cg = "".join(f"c.{c}, " for c in group_cols)
    join_s = " AND ".join([f"d.{c} IS NOT DISTINCT FROM s.{c}" for c in group_cols]) or "TRUE"
    join_c = " AND ".join(
        [f"c.{c} IS NOT DISTINCT FROM n.{c}" for c in group_cols] + ["c.xbin = n.xbin", "c.ybin = n.ybin"]
    )
    gb = f"GROUP BY {', '.join(group_cols)}" if group_cols else ""

    def edges(axis: str) -> str:
        return " + ".join(
            [f"CASE WHEN d.{axis} >= s.{axis}lo + {i} * s.{axis}w THEN 1 ELSE 0 END" for i in range(1, bins)]
        ) or "0"

    def lo_w(axis: str) -> str:
        mn, mx = f"min({axis})", f"max({axis})"
        lo = f"CASE WHEN {mn} = {mx} THEN {mn} - 0.5 ELSE {mn} END"
        hi = f"CASE WHEN {mn} = {mx} THEN {mx} + 0.5 ELSE {mx} END"
        return f"{lo} AS {axis}lo, ({hi} - {lo}) / {float(bins)} AS {axis}w"

    return f"""
WITH d AS (
  SELECT {g}CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM ({values_sql}) v
  WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(CAST(x AS DOUBLE)) AND NOT isnan(CAST(y AS DOUBLE))
),
s AS (SELECT {g}{lo_w("x")}, {lo_w("y")} FROM d {gb}),
n AS (
  SELECT {dg}({edges("x")}) AS xbin, ({edges("y")}) AS ybin, count(*) AS n
  FROM d JOIN s ON {join_s} GROUP BY ALL
),
c AS (
  SELECT s.*, CAST(i AS INTEGER) AS xbin, CAST(j AS INTEGER) AS ybin
  FROM s, range(0, {bins}) a(i), range(0, {bins}) b(j)
)
SELECT {cg}c.xbin, c.ybin, c.xlo + c.xbin * c.xw AS x_lo, c.xlo + (c.xbin + 1) * c.xw AS x_hi,
  c.ylo + c.ybin * c.yw AS y_lo, c.ylo + (c.ybin + 1) * c.yw AS y_hi, coalesce(n.n, 0) AS n
FROM c LEFT JOIN n ON {join_c}
"""


SCATTER_DENSITIES_SQL = histogram_2d_sql(
    """SELECT 'time_score' AS panel, created_on AS x, score AS y FROM post_features
    UNION ALL SELECT 'time_comments', created_on, num_comments FROM post_features
    UNION ALL SELECT 'title_length_score', title_length, score FROM post_features
    UNION ALL SELECT 'post_frequency_score', post_count, score FROM post_features
      WHERE author <> '[deleted]' AND post_count < 3000""",
    ["panel"],
    10,
)
