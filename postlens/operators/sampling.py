"""Reproducible sampling and splitting by seeded hashes of a row key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.defaults import SAMPLE_SALT, SPLIT_SALT, TRAIN_HASH_BOUND
from postlens.functions.hashing import salted_md5
from postlens.operators.keyed import join_on_keys

# Hex digits of the hash prefix that picks a bucket: 16^5 = 1,048,576
# buckets. The bucket table has at most that many rows, whatever the data
# size, and the boundary bucket holds about 1/16^5 of the rows.
BUCKET_DIGITS = 5


def split_label(key: Column | str = "id", salt: str = SPLIT_SALT, bound: str = TRAIN_HASH_BOUND) -> Column:
    """``train`` when the first 8 hex digits of the salted hash sort below
    ``bound``, else ``test``. The label depends only on the key, so repeated
    rows fall on the same side and partitioning never matters."""
    prefix = F.substring(salted_md5(key, salt), 1, 8)
    return F.when(prefix < F.lit(bound), F.lit("train")).otherwise(F.lit("test"))


def sample_lowest_hash(
    df: DataFrame, k: int, key: str = "id", salt: str = SAMPLE_SALT, ties: Sequence[str] = ()
) -> DataFrame:
    """Exactly ``k`` rows: those with the smallest salted hash of ``key``.

    Ties in the hash are broken by the key, then by the columns ``ties``
    (ascending), then by a hash of all other columns. So rows of one key may
    differ, and the sample still depends on the rows alone; only exact copies
    can stand in for each other. Raises ``ValueError`` if ``k`` exceeds the row
    count.

    The hash order is cut into buckets by hash prefix. One small job sums
    the buckets (a table of at most 16^BUCKET_DIGITS rows) and finds the
    boundary bucket; rows of earlier buckets are then taken as they are
    read. Only the keys of the boundary bucket are ranked (small rows, copies
    collapsed into a count), and the drawn rows are joined back by key, so
    neither wide rows nor a key with many copies land whole in one task.
    """
    if k < 0:
        raise ValueError("sample size must not be negative")
    cols = list(df.columns)
    hashed = df.withColumn("_h", salted_md5(key, salt)).withColumn(
        "_b", F.conv(F.substring("_h", 1, BUCKET_DIGITS), 16, 10).cast("int")
    )
    if k == 0:
        return df.limit(0)
    totals = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_bn"))
    # One task sees at most 16^BUCKET_DIGITS bucket totals.
    order = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = totals.withColumn("_before", F.coalesce(F.sum("_bn").over(order), F.lit(0)))
    boundary = cum.where(
        (F.col("_before") < k) & (F.lit(k) <= F.col("_before") + F.col("_bn"))
    ).select("_b", "_before").first()
    if boundary is None:
        raise ValueError(f"sample size {k} exceeds the number of rows to draw from")
    bucket, before = int(boundary["_b"]), int(boundary["_before"])

    # Buckets wholly before the boundary: every row is drawn.
    whole = hashed.where(F.col("_b") < bucket).select(*cols)

    # The boundary bucket: rank its keys (small rows, copies counted) in
    # hash order, and take as many copies of each as still fit.
    edge = hashed.where(F.col("_b") == bucket)
    others = [c for c in cols if c not in (key, *ties)]
    edge = edge.withColumn("_content", F.xxhash64(*others) if others else F.lit(0))
    order = ["_h", key, *ties, "_content"]
    copies = edge.groupBy(*order).agg(F.count(F.lit(1)).alias("_c"), F.first(F.struct(*cols)).alias("_row"))
    in_order = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = copies.select(*order, "_c").withColumn("_kb", F.coalesce(F.sum("_c").over(in_order), F.lit(0)) + F.lit(before))
    take = F.least(F.col("_c"), F.lit(k) - F.col("_kb"))
    picked = ranked.where(take > 0).select(*order, take.cast("int").alias("_take"))
    # One row stands for its copies, and is repeated as often as drawn.
    drawn = join_on_keys(copies.select(*order, "_row"), picked, order)
    partial = drawn.select("_row", F.explode(F.array_repeat(F.lit(True), F.col("_take")))).select("_row.*")
    return whole.unionByName(partial)
