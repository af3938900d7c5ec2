"""Properties of the ranking, quantile and histogram operators.

Rows are dealt out over several key ranges; the results must agree with
Spark's single-task window functions and with numpy."""

import decimal
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators.histogram import equal_width_histogram
from emporium.operators.quantiles import exact_quantiles
from emporium.operators.ranking import asc, desc, ntile_of, percent_ranks, rank_bin_score, row_numbers


def _frame(spark, n, seed, with_nulls=True):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        v = rnd.choice([None, 1, 1, 1, 2, 3, 5, 8]) if with_nulls else rnd.randint(0, 5)
        rows.append((f"id{i:05d}", v, decimal.Decimal(rnd.randint(0, 500)) / 100))
    return spark.createDataFrame(rows, "id string, v int, m decimal(18,2)")


@pytest.mark.parametrize("keys", [
    [asc("v"), asc("id")],
    [desc("v"), asc("id")],
    [asc("v", nulls_first=False), asc("id")],
    [desc("v", nulls_first=True), desc("id")],
])
def test_bucketed_row_numbers_match_window(spark, keys):
    df = _frame(spark, 997, 1)
    got, n = row_numbers(df, keys, out="rn", ranges=17)
    assert n == 997
    want = df.withColumn("want", F.row_number().over(Window.orderBy(*[k.sort_column() for k in keys])))
    bad = got.join(want, "id").where(F.col("rn") != F.col("want")).count()
    assert bad == 0


def test_ntile_matches_spark(spark):
    for n in (1, 4, 7, 10, 23, 101):
        df = spark.range(n).withColumn("rn", F.col("id") + 1)
        got = df.select(ntile_of("rn", n, 5).alias("t"), F.ntile(5).over(Window.orderBy("id")).alias("w"))
        assert got.where(F.col("t") != F.col("w")).count() == 0, n


def test_rank_bin_score_formula(spark):
    # Seven distinct values in five bins: 1,1,2,3,4,5,5.
    df = spark.range(1, 8).withColumnRenamed("id", "rn")
    assert [r.s for r in df.select(rank_bin_score("rn", 7, 5).alias("s")).orderBy("rn").collect()] == [1, 1, 2, 3, 4, 5, 5]
    one = spark.range(1, 2).withColumnRenamed("id", "rn")
    assert one.select(rank_bin_score("rn", 1, 5).alias("s")).first().s == 3
    for n in (2, 9, 40, 333):
        got = [r.s for r in spark.range(1, n + 1).withColumnRenamed("id", "rn")
               .select(rank_bin_score("rn", n, 5).alias("s")).orderBy("rn").collect()]
        want = [max(1, math.ceil(5 * (r - 1) / (n - 1))) for r in range(1, n + 1)]
        assert got == want


def test_percent_rank_matches_spark(spark):
    df = _frame(spark, 400, 3, with_nulls=False)
    got = percent_ranks(df, "v", out="pr", ranges=3)
    want = df.withColumn("w", F.percent_rank().over(Window.orderBy("v")))
    assert got.join(want.select("id", "w"), "id").where(F.abs(F.col("pr") - F.col("w")) > 1e-12).count() == 0


@pytest.mark.parametrize("ranges", [1, 100])
def test_exact_quantiles_match_numpy(spark, ranges):
    df = _frame(spark, 800, 5)
    df = df.withColumn("g", (F.abs(F.hash("id")) % 3).cast("string"))
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "m", probs, ["g"], ranges=ranges).collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        vals = np.array(sorted(float(x) for x in part.m))
        for i, p in enumerate(probs):
            assert float(got[g][f"q{i}"]) == pytest.approx(np.quantile(vals, p), abs=1e-9)
        assert got[g].n == len(vals)


def test_quantiles_of_a_double_column_and_single_value(spark):
    df = spark.createDataFrame([(1.5,), (None,), (1.5,)], "x double")
    r = exact_quantiles(df, "x", [0.5, 0.99]).first()
    assert (r.q0, r.q1, r.n) == (1.5, 1.5, 2)


def test_histogram_bins_cover_every_value(spark):
    vals = [float(x) for x in np.random.default_rng(1).gamma(2.0, 50.0, 500)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    h = equal_width_histogram(df, "v", 60).orderBy("bin").collect()
    assert [r.bin for r in h] == list(range(60))
    assert sum(r.n for r in h) == 500
    for r in h:
        inside = [v for v in vals if r.lo <= v < r.hi or (r.bin == 59 and v == max(vals))]
        assert len(inside) == r.n


def test_histogram_of_a_constant_column_has_one_bin(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    h = equal_width_histogram(df, "v", 60).collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in h] == [(0, 3.0, 3.0, 2)]
