"""Stage tables: write once, reuse afterwards, and cut lineage.

A stage table is a Parquet folder in a shared location. It is complete only
when Spark's commit marker ``_SUCCESS`` exists, so a job stopped halfway
rebuilds that stage and reuses every finished one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import work_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder holds a committed Spark output."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def content_state(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Bytes, number of files and time of the last change of a file or folder; None if it does not exist.

    Rewriting a table changes at least one of them, and none needs a look at single files.
    """
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    summary = fs.getContentSummary(hpath)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(hpath).getModificationTime()


def materialize_stage(df: DataFrame, path: str, overwrite: bool = False,
                      partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` unless a committed table is already there.

    Returns the table read back, so later stages start from files rather
    than from the lineage that produced them.
    """
    spark = df.sparkSession
    if overwrite or not is_complete(spark, path):
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    if partition_by:
        # an empty partitioned table has no file to take the columns from
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
    return spark.read.parquet(path)


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint location.

    Used where later steps must see exactly one evaluation of a plan, for
    example a sampled range partitioning whose bounds would change if the plan
    ran again.
    """
    return materialize_with_path(df, purpose)[0]


def materialize_with_path(df: DataFrame, purpose: str = "stage") -> tuple[DataFrame, str]:
    """``materialize`` that also returns the folder, so its writer can drop it later."""
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def drop_stage(spark: SparkSession, path: str) -> None:
    """Delete a stage table this job wrote earlier."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
