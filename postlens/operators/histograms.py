"""Equal-width histograms, 2-D bin counts and kernel density estimates.

These are the numbers behind the study's charts. Rows never move: each row
is binned where it is read, counts are combined map-side, and only a few
numbers per group and bin are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.keyed import attach_group_stats, join_on_keys


def _range_stats(values: DataFrame, by: Sequence[str], value: str, prefix: str, bins: int) -> DataFrame:
    """Per group: lo, hi and bin width; a constant value spans lo-0.5 to hi+0.5."""
    lo, hi = F.min(value), F.max(value)
    stats = values.groupBy(*by).agg(lo.alias("_min"), hi.alias("_max"))
    same = F.col("_min") == F.col("_max")
    stats = stats.select(
        *by,
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias(f"{prefix}lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias(f"{prefix}hi"),
    )
    return stats.withColumn(f"{prefix}w", (F.col(f"{prefix}hi") - F.col(f"{prefix}lo")) / F.lit(float(bins)))


def bin_index(value: Column, lo: Column, width: Column, bins: int) -> Column:
    """Number of inner edges ``lo + i*width`` (i = 1..bins-1) at or below ``value``.

    The comparisons are unrolled into plain expressions, so they compile with
    the rest of the stage. The last bin is closed: the maximum falls in it.
    """
    terms = [F.when(value >= lo + F.lit(float(i)) * width, 1).otherwise(0) for i in range(1, bins)]
    total = F.lit(0)
    for t in terms:
        total = total + t
    return total.cast("int")


def histogram(
    df: DataFrame,
    value: Column | str,
    bins: int = 10,
    by: Sequence[str] = (),
    bounded_groups: bool = True,
) -> DataFrame:
    """Equal-width histogram of ``value`` per group.

    Bins span each group's own min to max. Every bin of a non-empty group
    appears (empty ones with ``n`` 0); a group without non-NULL values gives
    no rows. Columns: ``by``..., ``bin`` (0-based), ``bin_lo``, ``bin_hi``,
    ``n``. ``bounded_groups`` says the groups are a small fixed set of
    labels, so their statistics can be broadcast without a size check.
    """
    by = list(by)
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*by, v.cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    stats = _range_stats(values, by, "_v", "_", bins)
    binned = attach_group_stats(values, stats, by, bounded=bounded_groups)
    counts = binned.groupBy(*by, bin_index(F.col("_v"), F.col("_lo"), F.col("_w"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = stats.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    # Counts have at most groups x bins rows.
    out = join_on_keys(grid, counts, [*by, "bin"], "left", broadcast_right=bounded_groups)
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def histogram_2d(
    df: DataFrame,
    x: Column | str,
    y: Column | str,
    bins: int = 10,
    by: Sequence[str] = (),
    bounded_groups: bool = True,
) -> DataFrame:
    """Counts of rows per cell of a ``bins`` x ``bins`` grid, per group.

    Each axis is binned over the group's own min and max of that axis as in
    ``histogram``. All cells of a non-empty group appear. Columns: ``by``...,
    ``xbin``, ``ybin``, ``x_lo``, ``x_hi``, ``y_lo``, ``y_hi``, ``n``.
    """
    by = list(by)
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    values = df.select(*by, xc.cast("double").alias("_x"), yc.cast("double").alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull() & ~F.isnan("_x") & ~F.isnan("_y")
    )
    xs = _range_stats(values, by, "_x", "_x", bins)
    ys = _range_stats(values, by, "_y", "_y", bins)
    stats = join_on_keys(xs, ys, by, broadcast_right=True)
    binned = attach_group_stats(values, stats, by, bounded=bounded_groups)
    counts = binned.groupBy(
        *by,
        bin_index(F.col("_x"), F.col("_xlo"), F.col("_xw"), bins).alias("xbin"),
        bin_index(F.col("_y"), F.col("_ylo"), F.col("_yw"), bins).alias("ybin"),
    ).agg(F.count(F.lit(1)).alias("n"))
    cells = F.sequence(F.lit(0), F.lit(bins - 1))
    grid = stats.select(
        *by, "_xlo", "_xw", "_ylo", "_yw", F.explode(cells).alias("xbin")
    ).select("*", F.explode(cells).alias("ybin"))
    out = join_on_keys(grid, counts, [*by, "xbin", "ybin"], "left", broadcast_right=bounded_groups)
    return out.select(
        *by,
        F.col("xbin").cast("int").alias("xbin"),
        F.col("ybin").cast("int").alias("ybin"),
        (F.col("_xlo") + F.col("xbin") * F.col("_xw")).alias("x_lo"),
        (F.col("_xlo") + (F.col("xbin") + 1) * F.col("_xw")).alias("x_hi"),
        (F.col("_ylo") + F.col("ybin") * F.col("_yw")).alias("y_lo"),
        (F.col("_ylo") + (F.col("ybin") + 1) * F.col("_yw")).alias("y_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


# Bandwidths beyond which a kernel is 0 in double precision: exp(-39^2 / 2)
# lies below the smallest positive number.
KERNEL_REACH = 39.0


def kernel_density(df: DataFrame, value: Column | str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points, min to max.

    Bandwidth is Scott's rule ``h = s * n^(-1/5)`` with ``s`` the sample
    standard deviation. Each row adds its kernel to the points within
    ``KERNEL_REACH`` bandwidths where it is read, and partial aggregation keeps
    the shuffle to ``points`` numbers per task. No rows if fewer than two values or ``s`` is 0. Columns:
    ``point``, ``x``, ``density``.
    """
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(v.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    stats = values.agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("_v").alias("_s"),
        F.min("_v").alias("_lo"),
        F.max("_v").alias("_hi"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumns(
        {
            "_h": F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)),
            "_step": (F.col("_hi") - F.col("_lo")) / F.lit(float(max(points - 1, 1))),
        }
    )
    with_stats = attach_group_stats(values, stats, [], bounded=True)
    # Numbers of the first and last point that the row's kernel reaches.
    place, reach = (F.col("_v") - F.col("_lo")) / F.col("_step"), KERNEL_REACH * F.col("_h") / F.col("_step")
    first = F.greatest(F.ceil(place - reach), F.lit(0)).cast("int")
    last = F.least(F.floor(place + reach), F.lit(points - 1)).cast("int")
    reached = with_stats.withColumns({"_first": first, "_last": last}).where("_first <= _last")
    grid = reached.select("_v", "_h", "_lo", "_step", F.explode(F.sequence("_first", "_last")).alias("point"))
    x = F.col("_lo") + F.col("point") * F.col("_step")
    z = (x - F.col("_v")) / F.col("_h")
    sums = grid.groupBy("point").agg(F.sum(F.exp(-0.5 * z * z)).alias("_k"))
    every = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    out = join_on_keys(every, sums, ["point"], "left").withColumn("_k", F.coalesce("_k", F.lit(0.0)))
    norm = F.lit(1.0 / math.sqrt(2.0 * math.pi))
    return out.select(
        F.col("point").cast("int").alias("point"),
        (F.col("_lo") + F.col("point") * F.col("_step")).alias("x"),
        (norm * F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density"),
    )
