"""Tables that a stream keeps current: one row per key, replaced as a whole.

Each batch writes the table as a new version, and then an entry that makes this
version the valid one. A stop in between leaves the version before it valid, and
the repeated batch writes its own folder anew, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.runtime import remove_folder

# Versions that a running stream leaves in place, for readers of the last but one.
KEPT_VERSIONS = 2


def replace_table(path: str) -> Callable[[DataFrame, int], None]:
    """A function for ``foreachBatch`` of a stream in complete mode.

    Versions beyond the newest two are deleted if this function wrote them;
    those of earlier runs stay until their owner removes them.
    """
    root = path.rstrip("/")
    written: list[int] = []

    def write(table: DataFrame, batch_id: int) -> None:
        spark = table.sparkSession
        table.write.mode("overwrite").parquet(f"{root}/versions/{batch_id}")
        valid = spark.range(batch_id, batch_id + 1, 1, 1).select(F.col("id").alias("version"))
        valid.write.mode("overwrite").parquet(f"{root}/valid/{batch_id}")
        written.append(batch_id)
        if len(written) > KEPT_VERSIONS:
            old = written.pop(0)
            for part in ("valid", "versions"):
                remove_folder(spark, f"{root}/{part}/{old}")

    return write


def read_current(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The valid version of a table; empty before the first batch is complete."""
    root = path.rstrip("/")
    try:
        entries = spark.read.schema("version long").option("recursiveFileLookup", "true").parquet(f"{root}/valid")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    version = entries.agg(F.max("version")).first()[0]
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/versions/{version}")
