"""Shared steps of the text operators: reading, batching, cutting lineage."""

from __future__ import annotations

import gc
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from emporium.session import checkpoint_dir

#: Characters that a task works on at a time.
BLOCK_CHARS = 1 << 21
#: Spark's setting that deletes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def release(spark: SparkSession) -> None:
    """Lets Spark delete the checkpoint files of steps that nothing refers to any more."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Lost executors then cost no recomputation of earlier steps, so the shuffle
    files of those steps are deleted as soon as the checkpoint is complete.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        out = df.select("*").checkpoint()  # a plan of its own: ``df`` keeps its shuffle files
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    release(spark)
    return out


def blocks(frames: Iterator[pd.DataFrame], column: str = "text", chars: int = BLOCK_CHARS) -> Iterator[pd.DataFrame]:
    """Cuts Arrow batches so that each piece holds about ``chars`` characters, or one longer text; nulls become ''."""
    for frame in frames:
        frame = frame.assign(**{column: frame[column].fillna("")})
        group = np.cumsum(frame[column].str.len().to_numpy(np.int64)) // chars
        for _, part in frame.groupby(group, sort=False):
            yield part.reset_index(drop=True)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
