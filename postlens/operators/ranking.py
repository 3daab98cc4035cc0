"""Global ranks within groups without a single-task window.

Ranking all values of a group needs a running total in value order. A window
ordered over a whole group puts the group in one task. Instead, values are
cut into order-preserving buckets whose edges come from an approximate
quantile sketch (computed with partial aggregation, so a hot group costs no
more than a cold one). Running totals are then taken inside each bucket and
over the small table of bucket totals, and added together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.keyed import attach_group_stats, join_on_keys

# Buckets per group, and the accuracy of the sketch that places their edges.
# Edges only balance the buckets; ranks are exact whatever the edges are.
DEFAULT_BUCKETS = 1024
SKETCH_ACCURACY = 10_000

# Groups whose sketch edges may be broadcast (about 8 KB each).
MAX_EDGE_GROUPS = 2_000


def _count_below(edges: Column, value: Column, size: int) -> Column:
    """Number of sorted ``edges`` below ``value``, by binary search.

    ``size`` is the array length; the search takes log2(size) steps of
    built-in expressions.
    """
    steps = []
    step = 1
    while step * 2 <= size:
        step *= 2
    while step >= 1:
        steps.append(step)
        step //= 2
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda pos, s: F.when(
            (pos + s <= F.size(edges)) & (F.element_at(edges, pos + s) < value), pos + s
        ).otherwise(pos),
    )


def with_rank_offsets(
    per_value: DataFrame,
    value: str,
    weight: str,
    by: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> tuple[DataFrame, DataFrame]:
    """Add ``before``: the total ``weight`` of rows of the group with a smaller value.

    ``per_value`` has one row per (``by``..., ``value``) with a row count or
    other non-negative ``weight``; ``value`` must be numeric. Returns the
    ranked rows (with ``_bucket``) and the bucket table (``by``, ``_bucket``,
    ``_bucket_weight``, ``_bucket_before``), which lets callers find the
    bucket holding a given position without scanning values.
    """
    by = list(by)
    probs = [i / buckets for i in range(1, buckets)]
    edges = per_value.groupBy(*by).agg(
        F.percentile_approx(value, probs, SKETCH_ACCURACY).alias("_edges")
    )
    # One row of edges (8 KB) per group: broadcast only for a checked
    # number of groups.
    with_edges = attach_group_stats(per_value, edges, by, max_groups=MAX_EDGE_GROUPS)
    bucketed = with_edges.withColumn(
        "_bucket", _count_below(F.col("_edges"), F.col(value), buckets - 1)
    ).drop("_edges")

    totals = bucketed.groupBy(*by, "_bucket").agg(F.sum(weight).alias("_bucket_weight"))
    # At most `buckets` rows per group reach one task here.
    bucket_order = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_table = totals.withColumn(
        "_bucket_before", F.coalesce(F.sum("_bucket_weight").over(bucket_order), F.lit(0))
    )
    in_bucket = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = bucketed.withColumn(
        "_local_before", F.coalesce(F.sum(weight).over(in_bucket), F.lit(0))
    )
    ranked = join_on_keys(
        local, bucket_table.select(*by, "_bucket", "_bucket_before"), [*by, "_bucket"]
    )
    ranked = ranked.withColumn("before", F.col("_bucket_before") + F.col("_local_before")).drop(
        "_bucket_before", "_local_before"
    )
    return ranked, bucket_table
