"""Correlations between many numeric columns at once, of values and of ranks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.describe import unpivot_measures
from postlens.operators.keyed import MAX_BROADCAST_GROUPS, attach_key_stats
from postlens.operators.ranking import with_rank_offsets
from postlens.runtime import materialize

RESULT = "column_a string, column_b string, pearson double, spearman double"


def value_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``measure, value, rows, rank``: the mean rank of every distinct value of every column.

    Ranks start at 1, and rows of one value share the mean of their ranks.
    Written once, since every column is joined from it.
    """
    counts = unpivot_measures(df, columns).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("rows"))
    ranked, _ = with_rank_offsets(materialize(counts, "value_counts"), "value", "rows", ["measure"])
    rank = F.col("before") + (F.col("rows") + 1) / 2.0
    return materialize(ranked.select("measure", "value", "rows", rank.alias("rank")), "value_ranks")


def with_ranks(df: DataFrame, columns: Sequence[str], ranks: DataFrame, distinct: dict[str, int]) -> DataFrame:
    """Add ``rank_<column>`` to every row.

    Columns of at most ``MAX_BROADCAST_GROUPS`` values are joined by broadcast,
    without moving a row; others by shuffles that spread common values.
    """
    for column in columns:
        of_column = ranks.where(F.col("measure") == column).select(F.col("value").alias(column), F.col("rank").alias(f"rank_{column}"), "rows")
        if distinct[column] <= MAX_BROADCAST_GROUPS:
            df = df.join(F.broadcast(of_column.drop("rows")), column)
        else:
            df = attach_key_stats(df, of_column, [column], "rows").drop("rows")
    return df


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Linear and rank correlation of every pair of different columns.

    One row per pair, ``column_a`` being the earlier one. ``pearson`` correlates
    the values, ``spearman`` their ranks over the whole table, where tied values
    share their mean rank. Both are NULL if either column holds a single value.
    Rows with a NULL in any of the columns are left out.

    All values and ranks go into one matrix of correlations, computed in one
    pass; only that matrix, whose size depends on the columns alone, reaches the
    driver.
    """
    spark, columns = df.sparkSession, list(columns)
    rows = materialize(df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna(), "correlated_columns")
    ranks = value_ranks(rows, columns)
    distinct = dict(ranks.groupBy("measure").count().collect())  # one row per column
    varying = [c for c in columns if distinct.get(c, 0) > 1]
    found = {}
    if varying:
        ranked = with_ranks(rows.select(*varying), varying, ranks, distinct)
        both = VectorAssembler(inputCols=[*varying, *[f"rank_{c}" for c in varying]], outputCol="both").transform(ranked)
        matrix = Correlation.corr(both.select("both"), "both").first()[0].toArray()
        n = len(varying)
        # Rounding can carry a perfect correlation past 1.
        inside = lambda r: max(-1.0, min(1.0, float(r)))
        found = {(varying[i], varying[j]): (inside(matrix[i, j]), inside(matrix[n + i, n + j])) for i, j in combinations(range(n), 2)}
    return spark.createDataFrame([(a, b, *found.get((a, b), (None, None))) for a, b in combinations(columns, 2)], RESULT)
