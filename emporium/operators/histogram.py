"""Equal-width histograms with every bin present."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(df: DataFrame, value: str | Column, bins: int) -> DataFrame:
    """Bins ``b = 0..bins−1`` over [min, max] of the non-null values.

    Bin ``b`` spans ``lo = min + b·w`` to ``hi = min + (b+1)·w``, holds
    ``lo ≤ v < hi`` and the last bin also holds the maximum.  Empty bins get
    ``n = 0``.  A constant column gives one bin with ``lo = hi``.  Columns:
    ``bin, lo, hi, n``.
    """
    spark = df.sparkSession
    v = df.select((F.col(value) if isinstance(value, str) else value).cast("double").alias("v")) \
        .where(F.col("v").isNotNull())
    stats = v.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    stats = stats.where(F.col("lo0").isNotNull()).withColumn(
        "w", (F.col("hi0") - F.col("lo0")) / F.lit(float(bins)))
    last = bins - 1

    def edge(b: Column) -> Column:
        return F.col("lo0") + b * F.col("w")

    guess = F.least(F.lit(last), F.greatest(F.lit(0), F.floor((F.col("v") - F.col("lo0")) / F.col("w")).cast("int")))
    # Float division can land one bin off; settle each value against the
    # same edge formula the output reports.
    settled = (F.when(F.col("w") == 0, F.lit(0))
               .when((F.col("_g") > 0) & (F.col("v") < edge(F.col("_g"))), F.col("_g") - 1)
               .when((F.col("_g") < last) & (F.col("v") >= edge(F.col("_g") + 1)), F.col("_g") + 1)
               .otherwise(F.col("_g")))
    counted = (v.crossJoin(F.broadcast(stats))
               .withColumn("_g", F.when(F.col("w") == 0, F.lit(0)).otherwise(guess))
               .withColumn("bin", settled)
               .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    grid = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
            .crossJoin(F.broadcast(stats))
            .where((F.col("w") > 0) | (F.col("bin") == 0))
            .select("bin", edge(F.col("bin")).alias("lo"),
                    F.when(F.col("w") == 0, F.col("hi0")).otherwise(edge(F.col("bin") + 1)).alias("hi")))
    return (grid.join(counted, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
