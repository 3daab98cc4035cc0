"""Exact and approximate quantiles per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.keyed import MAX_BROADCAST_GROUPS, join_on_keys
from postlens.runtime import Versions

# Ranges that a scan counts values in, per group and wanted position.
RANGES = 65_536


def _label(q: float) -> str:
    return "q" + format(q, "g").replace("0.", "").replace(".", "_")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation, one row per group.

    The quantile at ``q`` sits at 0-based position ``(n - 1) * q`` of the
    group's sorted non-NULL values and interpolates between its neighbours
    (1, 2, 3, 10 give quartiles 1.75, 2.5 and 4.75).

    Positions are found by narrowing: a scan counts the values of each group in
    ``RANGES`` equal ranges, and the next one looks only into those ranges that
    hold a wanted position, until these hold a single value each. Values are
    never sorted or moved, only counts are. Each scan serves all groups and
    positions; two are enough for whole numbers within ``RANGES ** 2`` of each
    other, and every further one narrows ranges as much again.

    ``df`` is read by every scan, so it should be a stored table. ``stats`` may
    give ``n``, ``min`` and ``max`` of each group where they are known already.
    """
    by = list(by)
    names = list(names) if names else [_label(q) for q in probs]
    values = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    if stats is None:
        stats = values.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max"))
    steps = Versions(df.sparkSession, "quantiles")
    # Two positions per quantile: those of the values below and above it.
    exact = (F.col("n") - 1) * F.col("_q.q")
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(q)).alias("q")) for i, q in enumerate(probs)])
    state = stats.where("n > 0").withColumn("_q", F.explode(wanted)).select(
        *by, "_q.i", (exact % 1).alias("part"), F.explode(F.array_distinct(F.array(F.floor(exact), F.ceil(exact)))).alias("k"),
        F.col("min").alias("lo"), F.col("max").alias("hi"), F.lit(0).cast("bigint").alias("before"),
    )
    state = steps.write(state)
    size = F.struct(F.count_if(F.col("lo") < F.col("hi")).alias("open"), F.count(F.lit(1)).alias("rows"))
    while (now := state.agg(size).first()[0])["open"]:
        state = steps.write(_narrow(values, state, by, now["rows"] <= MAX_BROADCAST_GROUPS))
    low, high = F.min("lo"), F.max("lo")
    between = F.when(low == high, low).otherwise(low + (high - low) * F.first("part"))
    settled = state.groupBy(*by, "i").agg(between.alias("value"))
    return settled.groupBy(*by).agg(*[F.max(F.when(F.col("i") == i, F.col("value"))).alias(name) for i, name in enumerate(names)])


def _narrow(values: DataFrame, state: DataFrame, by: list[str], small: bool) -> DataFrame:
    """One scan: cut each open range of ``state`` into ``RANGES``, and keep the ones with a position.

    ``state`` has a row per group and wanted position ``k``, with the range ``lo``
    to ``hi`` that holds it and the number of values ``before`` the range. It is
    broadcast if ``small``.
    """
    open_ = state.where("lo < hi").select(*by, "lo", "hi").distinct()
    inside = join_on_keys(values, open_, by, broadcast_right=small).where(F.col("_v").between(F.col("lo"), F.col("hi")))
    # The ends stand alone, so that every scan makes ranges smaller, even where
    # differences are too large or too small for doubles.
    v, lo, hi = F.col("_v") / 4, F.col("lo") / 4, F.col("hi") / 4
    cut = F.least(F.floor((v - lo) / (hi - lo) * RANGES), F.lit(RANGES))
    nth = F.when(F.col("_v") == F.col("lo"), -1).when(F.col("_v") == F.col("hi"), RANGES + 1).otherwise(cut)
    counts = inside.groupBy(*by, "lo", "hi", nth.alias("_nth")).agg(F.count(F.lit(1)).alias("_size"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    # At most RANGES + 3 rows of a range reach one task here.
    earlier = Window.partitionBy(*by, "lo", "hi").orderBy("_nth").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_start", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    found = join_on_keys(state, counts, [*by, "lo", "hi"], "left")
    start = F.col("before") + F.col("_start")
    holds = F.col("_nth").isNull() | (start <= F.col("k")) & (F.col("k") < start + F.col("_size"))
    moved = {"lo": F.coalesce("_lo", "lo"), "hi": F.coalesce("_hi", "hi"), "before": F.coalesce(start, "before")}
    return found.where(holds).select(*by, "i", "part", "k", *[c.alias(name) for name, c in moved.items()])


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate quantiles, one row per group and probability.

    Each returned value occurs in the group, and its rank lies within
    ``rank_error * n`` of ``q * n``. The sketch is merged with partial
    aggregation, so memory per group is bounded whatever its size.
    """
    by = list(by)
    accuracy = int(max(1, round(1.0 / rank_error))) * 10
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("_vals"),
    )
    return agg.select(
        *by,
        F.posexplode("_vals").alias("_i", "value"),
        "n",
    ).select(
        *by,
        F.element_at(F.array(*[F.lit(float(q)) for q in probs]), F.col("_i") + 1).alias("q"),
        "n",
        "value",
    )
