"""Folders for intermediate and default results, in the folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_checkpoints(spark: SparkSession) -> str:
    """Make sure that the session can checkpoint; returns the folder.

    It is the session's ``spark.checkpoint.dir``. Only a local session without one gets a new temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="reviewlens-"))
    return context.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str, within: str | None = None) -> str:
    """A path in the shared folder, or in another one, that no earlier run has used."""
    return f"{within or use_checkpoints(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` written once into the shared folder and read back.

    What follows neither repeats the work nor loses it with an executor, and Spark knows the real size
    of the rows when it picks a join.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, whichever kind it is."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
