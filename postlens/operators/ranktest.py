"""Two-sided Mann-Whitney U test, computed on Spark.

For each distinct value let ``t`` be its count over both groups, ``a`` its
count in group 1 and ``before`` the number of values below it. Tied values
share the mid-rank ``before + (t + 1) / 2``; then

    u1 = sum(a * rank) - n1 (n1 + 1) / 2
    sigma^2 = n1 n2 / 12 * (n + 1 - sum(t^3 - t) / (n (n - 1)))
    z = (|u1 - n1 n2 / 2| - 0.5) / sigma
    p = min(1, erfc(z / sqrt 2))

with the continuity correction 0.5 and the normal approximation at every
sample size (Mann and Whitney, 1947).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.numeric import erfc
from postlens.operators.ranking import with_rank_offsets

RESULT_COLUMNS = ["n1", "n2", "u1", "z", "p_value"]


def mann_whitney_u(
    df: DataFrame,
    value: Column | str,
    in_first: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank-sum test of ``value`` between rows where ``in_first`` is true
    (group 1) and false (group 2), per group of ``by``.

    NULL values and rows whose group flag is NULL are skipped. An empty group
    makes ``u1``, ``z`` and ``p_value`` NULL; ``p_value`` is 1 when every
    value ties. Rows are first collapsed to one row per distinct value, and
    ranks come from bucketed running totals, so no task sees a whole group.
    """
    by = list(by)
    v = F.col(value) if isinstance(value, str) else value
    obs = df.select(*by, v.cast("double").alias("_v"), in_first.alias("_g1")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v") & F.col("_g1").isNotNull()
    )
    per_value = obs.groupBy(*by, "_v").agg(
        F.count(F.lit(1)).alias("_t"),
        F.count_if(F.col("_g1")).alias("_a"),
    )
    ranked, _ = with_rank_offsets(per_value, "_v", "_t", by)
    t = F.col("_t").cast("double")
    rank = F.col("before").cast("double") + (t + 1.0) / 2.0
    sums = ranked.groupBy(*by).agg(
        F.sum("_a").alias("n1"),
        F.sum("_t").alias("_n"),
        F.sum(F.col("_a") * rank).alias("_ranksum"),
        F.sum(t * t * t - t).alias("_ties"),
    )
    n1 = F.col("n1").cast("double")
    n2 = F.col("n2").cast("double")
    n = F.col("_n").cast("double")
    stats = sums.select(
        *by,
        F.col("n1").cast("bigint").alias("n1"),
        (F.col("_n") - F.col("n1")).cast("bigint").alias("n2"),
        "_ranksum",
        "_ties",
        "_n",
    )
    has_both = (F.col("n1") > 0) & (F.col("n2") > 0)
    stats = stats.select(
        *by,
        "n1",
        "n2",
        F.when(has_both, F.col("_ranksum") - n1 * (n1 + 1.0) / 2.0).alias("u1"),
        F.when(
            has_both,
            n1 * n2 / 12.0 * ((n + 1.0) - F.col("_ties") / (n * (n - 1.0))),
        ).alias("_var"),
    )
    sigma = F.sqrt(F.greatest(F.col("_var"), F.lit(0.0)))
    stats = stats.select(
        *by,
        "n1",
        "n2",
        "u1",
        F.when(
            sigma > 0, (F.abs(F.col("u1") - n1 * n2 / 2.0) - 0.5) / sigma
        ).alias("z"),
        F.col("_var"),
    )
    stats = stats.withColumn("_x", F.col("z") / F.lit(math.sqrt(2.0)))
    p = F.when(F.col("u1").isNull(), F.lit(None).cast("double")).when(
        F.col("z").isNull(), F.lit(1.0)
    ).otherwise(F.least(F.lit(1.0), erfc(F.col("_x"))))
    return stats.select(*by, "n1", "n2", "u1", "z", p.alias("p_value"))
