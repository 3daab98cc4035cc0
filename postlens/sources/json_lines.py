"""JSON Lines datasets, plain or gzip, as the pipeline stages exchange them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_json_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder of JSON Lines with a declared schema.

    No type inference pass is made. A value of the wrong JSON type becomes
    NULL and a broken line becomes a row of NULL columns (permissive mode).
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def scan_json_inferred(spark: SparkSession, path: str, pattern: str = "*.json.gz") -> DataFrame:
    """Read the files of a folder matching ``pattern`` and infer column types.

    Inference costs an extra pass over the data; the typed reader is the
    default for the pipeline stages.
    """
    return spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").json(path)


def write_json_gzip(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write gzip JSON Lines, replacing the folder as a whole.

    Spark writes into a staging folder and commits all parts at the end, so
    a rerun after a stop replaces the previous output entirely. gzip files
    cannot be split, so the data is written as many parts, never one.
    """
    writer = df.write.mode("overwrite").option("compression", "gzip")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
