"""Summary statistics of one or many numeric columns, per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.keyed import join_on_keys
from postlens.operators.quantiles import exact_quantiles
from postlens.runtime import materialize

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("p25", "p50", "p75")


def unpivot_measures(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), name: str = "measure") -> DataFrame:
    """Long form: one row per input row and column, value as double."""
    by = list(by)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("m"), F.col(c).cast("double").alias("v")) for c in columns]
    )
    return df.select(*by, F.explode(pairs).alias("_p")).select(
        *by, F.col("_p.m").alias(name), F.col("_p.v").alias("value")
    )


def describe(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    probs: Sequence[float] = QUARTILES,
    prob_names: Sequence[str] = QUARTILE_NAMES,
) -> DataFrame:
    """Count, mean, sample deviation, min, quantiles and max of each column.

    One row per group and column (``measure``). ``n`` counts non-NULL values;
    ``std`` is NULL below two values; quantiles interpolate linearly (see
    ``exact_quantiles``). Every statistic is a double.
    """
    by = list(by)
    long = unpivot_measures(df, columns, by)
    keys = [*by, "measure"]
    known = F.when(~F.isnan("value"), F.col("value"))
    moments = materialize(
        long.groupBy(*keys).agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.struct(F.count(known).alias("n"), F.min(known).alias("min"), F.max(known).alias("max")).alias("_known"),
        ),
        "moments",
    )
    quants = exact_quantiles(long, "value", probs, keys, prob_names, moments.select(*keys, "_known.*"))
    out = join_on_keys(moments, quants, keys, "left")
    # Quartiles sit between min and max; other quantiles follow max.
    return out.select(
        *keys, "n", "mean", "std", "min", *_quartiles_first(prob_names), "max", *_others(prob_names)
    )


def _quartiles_first(names: Sequence[str]) -> list[str]:
    return [n for n in names if n in QUARTILE_NAMES]


def _others(names: Sequence[str]) -> list[str]:
    return [n for n in names if n not in QUARTILE_NAMES]
