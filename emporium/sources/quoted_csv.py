"""CSV files whose quoted fields hold line breaks, read by many tasks at once.

Spark's own multi-line mode reads each file in one task.  Here a file is read
line by line in blocks.  A line break ends a record only where the number of
quotes before it is even, so the counts of the blocks before tell each block
whether it begins inside a quoted field.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.sources.paths import exists

BLOCK = ["_file", "_block"]


def records(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path`` as text, one a row, with ``_file`` and their number in it (``_record``, from 0)."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("_quotes"))
    in_block, in_file = Window.partitionBy(*BLOCK).orderBy("_line"), Window.partitionBy("_file").orderBy("_block")
    # One row per block; a window over a file's blocks stays small.
    blocks = lines.groupBy(*BLOCK).agg(F.sum("_quotes").alias("_n")).withColumn("_before", F.sum("_n").over(in_file) - F.col("_n"))
    ended = lines.join(blocks, BLOCK).withColumn("_ends", ((F.col("_before") + F.sum("_quotes").over(in_block)) % 2 == 0).cast("long"))
    counts = ended.groupBy(*BLOCK).agg(F.sum("_ends").alias("_m")).withColumn("_past", F.sum("_m").over(in_file) - F.col("_m"))
    number = F.col("_past") + F.sum("_ends").over(in_block) - F.col("_ends")
    numbered = ended.join(counts, BLOCK).withColumn("_record", number)
    pieces = F.array_sort(F.collect_list(F.struct("_block", "_line", "value")))
    return numbered.groupBy("_file", "_record").agg(
        F.rtrim(F.array_join(F.transform(pieces, lambda x: x.value), "\n"), F.lit("\r")).alias("record"), F.max("_ends").alias("_whole"))


def header(spark: SparkSession, path: str) -> list[str]:
    """Column names of the first file's first line."""
    first = spark.read.option("lineSep", "\n").text(path).where("_metadata.file_block_start = 0").first()
    return next(csv.reader([first.value.rstrip("\r").removeprefix("\ufeff")]), []) if first else []


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of CSV files with the same header row each, every field as text and empty ones null.

    Quotes within a quoted field are doubled.  Nothing else is changed: white
    space, backslashes and line breaks within fields stay.  A missing path and
    a quote that is never closed raise.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"no file {path}")
    if not (names := header(spark, path)):
        raise ValueError(f"no header row in {path}")
    found = records(spark, path).where("_record > 0 AND record != ''")
    whole = F.when(F.col("_whole") == 1, F.col("record")).otherwise(
        F.raise_error(F.concat(F.lit("a quoted field is never closed in "), "_file")))
    ddl = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    options = {"escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "FAILFAST"}
    return found.select(F.from_csv(whole, ddl, options).alias("row")).select("row.*")
