"""Snapshots, published tables, CSV exports and JDBC databases."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append",
               "errorifexists": "errorifexists", "overwrite": "overwrite"}


def save_snapshot(df: DataFrame, root: str, name: str) -> str:
    """Overwrite the named Parquet snapshot under ``root``; returns its path."""
    path = os.path.join(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def load_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named snapshot; raises if it was never written."""
    path = os.path.join(root, name)
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        raise FileNotFoundError(f"no snapshot {name!r} under {root}") from exc


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_table(df: DataFrame, table: str, if_exists: str = "replace") -> int:
    """Save as a catalog table with ``fail``, ``replace`` or ``append``;
    returns the number of rows written."""
    if if_exists not in WRITE_MODES:
        raise ValueError(f"if_exists must be one of {sorted(WRITE_MODES)}")
    spark = df.sparkSession
    before = spark.table(table).count() if if_exists == "append" and spark.catalog.tableExists(table) else 0
    df.write.mode(WRITE_MODES[if_exists]).saveAsTable(table)
    return spark.table(table).count() - before


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None, batchsize: int = 10_000) -> None:
    """Write ``df`` to a database table over JDBC, one connection per task."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}")
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(WRITE_MODES[mode]).save()


def read_jdbc(spark: SparkSession, url: str, *, table: str | None = None, query: str | None = None,
              properties: dict | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a table or query result over JDBC; a partition column splits the
    read across tasks."""
    reader = spark.read.format("jdbc").option("url", url)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
