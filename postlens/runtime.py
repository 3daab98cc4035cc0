"""Session helpers: the shared work folder and the session used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. When the session has
    none, a folder under the session's warehouse directory is registered as
    the checkpoint directory, so ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/postlens-work"
        try:
            spark.sparkContext.setCheckpointDir(root)
        except (AttributeError, NotImplementedError, PySparkException):
            # Sessions without a local SparkContext (Spark Connect) still
            # get the folder for written tables.
            pass
    return root.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except (AttributeError, NotImplementedError, PySparkException):
        return None


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as parquet under the work root and read it back.

    Used where a result feeds several later passes: it is computed once, and
    a lost executor recomputes only from this table.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, job)}/table"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Versions:
    """An intermediate table that each step of a job replaces.

    ``write`` computes the next version from the one before, and then deletes
    that one, which only this object wrote. So a long job holds two versions at
    most, and a lost executor recomputes from the last one.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_folder(spark, job)
        self.number = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back; DataFrames of older versions end here."""
        path = f"{self.folder}/version-{self.number}"
        df.write.parquet(path)
        if self.number:
            remove_folder(self.spark, f"{self.folder}/version-{self.number - 1}")
        self.number += 1
        return self.spark.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made itself in this run.

    Sessions without a local JVM (Spark Connect) leave it in place.
    """
    try:
        jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    except (AttributeError, PySparkException):
        return
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(conf).delete(folder, True)


def build_session(app_name: str = "postlens") -> SparkSession:
    """Session for the command-line jobs: adaptive execution on, UTC clock,
    streaming state in RocksDB so large author-count state spills to disk.

    Settings already given by ``spark-submit`` take precedence.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    return builder.getOrCreate()
