"""Exact linear-interpolated quantiles that scale past one task per group.

Values are first reduced to distinct (group, value) counts with partial
aggregation, so a hot group never lands whole in one task.  A weighted
prefix sum over (group, value) then gives every distinct value its rank
range, and only the rows holding the two ranks around each target position
survive to the final per-group aggregate.  The position of quantile ``p`` in
a group of ``n`` values is ``p·(n−1)`` (0-based), interpolated linearly, the
rule used by pandas, numpy and ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from emporium.operators.ranking import Key, prefix_sums

POS = "decimal(38,12)"


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), names: Sequence[str] | None = None,
                    **kw) -> DataFrame:
    """One row per group that has non-null values, with one column per
    probability (named by ``names``, default ``q0, q1, ...``) plus ``n``.

    Decimal and integral inputs interpolate exactly in decimal arithmetic;
    floating inputs interpolate in double.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    group_cols = list(group_cols)
    vtype = df.schema[value].dataType
    floating = isinstance(vtype, (DoubleType, FloatType))
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_w")))
    keys = [Key(g) for g in group_cols] + [Key(value)]
    ranked, _ = prefix_sums(counts, keys, weight="_w", out="_cum", **kw)
    sizes = ranked.groupBy(*[F.col(g).alias(f"_of_{g}") for g in group_cols]).agg(
        F.min(F.col("_cum") - F.col("_w")).alias("_start"), F.sum("_w").alias("n"))
    if group_cols:
        same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group_cols]
        joined = ranked.join(sizes, same)
    else:
        joined = ranked.crossJoin(F.broadcast(sizes))  # one row
    lo = F.col("_cum") - F.col("_w") - F.col("_start")
    hi = F.col("_cum") - F.col("_start")
    targets, aggs, finals = [], [], []
    for i, p in enumerate(probs):
        pos = (F.lit(Decimal(str(p))).cast(POS) * (F.col("n") - 1).cast(POS))
        i0 = F.floor(pos)
        i1 = F.ceil(pos)
        frac = (pos - i0).cast(POS)
        hit0 = (lo <= i0) & (i0 < hi)
        hit1 = (lo <= i1) & (i1 < hi)
        targets += [hit0, hit1]
        aggs += [F.max(F.when(hit0, F.col(value))).alias(f"_v0_{i}"),
                 F.max(F.when(hit1, F.col(value))).alias(f"_v1_{i}"),
                 F.max(frac).alias(f"_f_{i}")]
        v0, v1, f = F.col(f"_v0_{i}"), F.col(f"_v1_{i}"), F.col(f"_f_{i}")
        if floating:
            finals.append((v0 + (v1 - v0) * f.cast("double")).alias(names[i]))
        else:
            d = vtype if isinstance(vtype, DecimalType) else DecimalType(20, 0)
            exact = v0.cast(d) + (v1.cast(d) - v0.cast(d)) * f
            finals.append(exact.cast(DecimalType(38, 12)).alias(names[i]))
    hit_any = targets[0]
    for t in targets[1:]:
        hit_any = hit_any | t
    picked = joined.where(hit_any).groupBy(*group_cols, "n").agg(*aggs)
    return picked.select(*group_cols, "n", *finals)
