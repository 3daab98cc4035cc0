"""Connected components of an edge table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (long columns a, b) to the smallest it reaches.

    Returns ``node`` and ``root`` (with root < node; roots have no row). Each
    round points the larger neighbours of a node at its smallest one, then the
    smaller ones too, until the edges are stars. A round is written to the
    shared work folder, so a lost executor repeats one round at most. Minimums
    are combined before the shuffle, and joins leave a hot centre to adaptive
    skew handling.
    """

    def stars(pairs: DataFrame) -> DataFrame:
        """Point both ends of each directed pair (u, v) at u's smallest neighbour."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        return pairs.join(least, "u")

    now = materialize(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "components")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stars(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        small = stars(large)
        smaller = small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = materialize(small.select("u", F.col("m").alias("v")).unionByName(smaller).distinct(), "components")
        new = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = new
