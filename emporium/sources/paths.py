"""Path checks that work on any Hadoop-compatible store (local, HDFS, object
stores), through the session's own file-system client."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _resolve(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _resolve(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (for example its staging area)."""
    fs, p = _resolve(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
