"""Joins of per-key statistics back onto rows, safe under skewed keys.

A statistic computed per group (a mean, a min and max, a post count) has to
be joined back onto the group's rows. A plain shuffle join sends every row of
a key to one task, so one hot key (the placeholder author, a bot, a big
community) would stall the job. The helpers here either broadcast the small
side when its size is bounded, or split off the hottest keys and broadcast
only those.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Statistics of at most this many groups are broadcast after a size check.
MAX_BROADCAST_GROUPS = 200_000


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_right: bool = False,
) -> DataFrame:
    """Join on null-safe equality of ``keys``, keeping one copy of each key.

    NULL keys match each other, as groups of ``groupBy`` do. With no keys,
    both sides get a constant key, so the join is still an equi-join.
    """
    keys = list(keys)
    if not keys:
        left = left.withColumn("_one", F.lit(1))
        right = right.withColumn("_one", F.lit(1))
        keys = ["_one"]
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])
    return joined.drop("_one") if "_one" in joined.columns else joined


def attach_group_stats(
    rows: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    bounded: bool = False,
    how: str = "inner",
    max_groups: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Join one row of statistics per group onto every row of that group.

    ``bounded`` says the caller knows the number of groups is small (a fixed
    set of labels); the statistics are then broadcast. Otherwise their row
    count is checked first: at most ``max_groups`` groups are broadcast,
    more are shuffle-joined, where adaptive execution splits skewed
    partitions.
    """
    if not keys:
        return join_on_keys(rows, stats, keys, how, broadcast_right=True)
    small = bounded or stats.count() <= max_groups
    return join_on_keys(rows, stats, keys, how, broadcast_right=small)


def attach_key_stats(
    rows: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    hot_threshold: int = 100_000,
    max_hot_keys: int = 10_000,
    spread: int = 1024,
) -> DataFrame:
    """Inner-join per-key statistics onto rows in one pass, safe under hot keys.

    ``stats`` has one row per non-NULL key; ``weight_col`` is the number of
    rows of that key in ``rows``, and every non-key column is attached. Keys
    with at least ``hot_threshold`` rows (the largest ``max_hot_keys`` of
    them: a bounded table) are joined by broadcast. In the shuffle join of
    all other keys, hot rows get a NULL join key and a spread value, so they
    match nothing there and scatter over ``spread`` partitions (by a hash of
    the row) instead of meeting in one task. Rows are read once.
    """
    keys = list(keys)
    values = [c for c in stats.columns if c not in keys]
    hot = (
        stats.where(F.col(weight_col) >= hot_threshold)
        .orderBy(F.col(weight_col).desc())
        .limit(max_hot_keys)
        .select(
            *[F.col(k).alias(f"_hk_{k}") for k in keys],
            F.lit(True).alias("_is_hot"),
            *[F.col(c).alias(f"_hot_{c}") for c in values],
        )
    )
    hot_cond = reduce(lambda a, b: a & b, [rows[k] == hot[f"_hk_{k}"] for k in keys])
    tagged = rows.join(F.broadcast(hot), hot_cond, "left").drop(*[f"_hk_{k}" for k in keys])
    is_hot = F.col("_is_hot").isNotNull()
    join_cols = {f"_jk_{k}": F.when(~is_hot, F.col(k)) for k in keys}
    # The spread is a hash of the row, so a retried task sends every row to
    # the same place again; exact copies stay together but only pass through.
    row_hash = F.xxhash64(*[F.col(c) for c in rows.columns])
    join_cols["_spread"] = F.when(is_hot, F.pmod(row_hash, F.lit(spread))).otherwise(0)
    tagged = tagged.withColumns(join_cols)
    # Zero, but computed from the row: a literal would be folded into a
    # post-join filter and the spread would no longer steer the shuffle.
    cold_spread = F.least(F.col(weight_col), F.lit(0)).cast("bigint")
    cold = stats.select(
        *[F.col(k).alias(f"_ck_{k}") for k in keys],
        cold_spread.alias("_cspread"),
        F.lit(True).alias("_is_cold"),
        *[F.col(c).alias(f"_cold_{c}") for c in values],
    )
    cold_cond = reduce(
        lambda a, b: a & b,
        [tagged[f"_jk_{k}"] == cold[f"_ck_{k}"] for k in keys] + [tagged["_spread"] == cold["_cspread"]],
    )
    joined = tagged.join(cold, cold_cond, "left").where(is_hot | F.col("_is_cold").isNotNull())
    result = joined.withColumns(
        {c: F.when(is_hot, F.col(f"_hot_{c}")).otherwise(F.col(f"_cold_{c}")) for c in values}
    )
    helpers = [
        *join_cols, *[f"_ck_{k}" for k in keys], "_cspread", "_is_hot", "_is_cold",
        *[f"_hot_{c}" for c in values], *[f"_cold_{c}" for c in values],
    ]
    return result.drop(*helpers)


def attach_key_counts(
    rows: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    hot_threshold: int = 100_000,
    max_hot_keys: int = 10_000,
) -> DataFrame:
    """Attach a per-key row count (see ``attach_key_stats``)."""
    return attach_key_stats(rows, counts, keys, count_col, hot_threshold, max_hot_keys)
