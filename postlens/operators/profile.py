"""Shape of a table: row count, column count and column types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: ``position`` (1-based),
    ``column_name``, ``data_type`` (lower-case SQL name), and the table's
    ``row_count`` and ``column_count`` on every row.

    Column facts come from the schema; the row count is one aggregate.
    """
    fields = df.schema.fields
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        T.StructType(
            [
                T.StructField("position", T.IntegerType(), False),
                T.StructField("column_name", T.StringType(), False),
                T.StructField("data_type", T.StringType(), False),
            ]
        ),
    )
    rows = df.select(F.count(F.lit(1))).scalar()
    return meta.select(
        "position",
        "column_name",
        "data_type",
        rows.cast("bigint").alias("row_count"),
        F.lit(len(fields)).cast("int").alias("column_count"),
    )
