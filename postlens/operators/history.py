"""What came before each row of a key: running totals that no task holds whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def earlier_totals(rows: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """``*keys, time, earlier_rows, earlier_mean, last_time`` for every time of every key.

    They describe the rows of the key with a smaller ``time`` (whole seconds):
    how many there are, the mean of ``value``, and the latest time; the last two
    are NULL where there are none. Rows of one second don't precede each other.

    Rows are first added up by second, then by day. A window therefore holds at
    most the seconds of one day or the days of one key, however many rows a key has.
    """
    keys = list(keys)
    seconds = (
        rows.groupBy(*keys, time)
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
        .withColumn("_day", F.floor(F.col(time) / SECONDS_PER_DAY))
    )
    days = seconds.groupBy(*keys, "_day").agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"), F.max(time).alias("_last"))

    def before(partition: Sequence[str], order: str, last: str, prefix: str) -> dict:
        window = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return {
            f"{prefix}_rows": F.coalesce(F.sum("_rows").over(window), F.lit(0)),
            f"{prefix}_sum": F.coalesce(F.sum("_sum").over(window), F.lit(0)),
            f"{prefix}_last": F.max(last).over(window),
        }

    earlier_days = days.withColumns(before(keys, "_day", "_last", "_days")).drop("_rows", "_sum", "_last")
    same_day = seconds.withColumns(before([*keys, "_day"], time, time, "_own"))
    both = same_day.join(earlier_days, [*keys, "_day"])
    count = F.col("_days_rows") + F.col("_own_rows")
    return both.select(
        *keys,
        time,
        count.alias("earlier_rows"),
        F.when(count > 0, (F.col("_days_sum") + F.col("_own_sum")) / count).alias("earlier_mean"),
        F.coalesce("_own_last", "_days_last").alias("last_time"),
    )
