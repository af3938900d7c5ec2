"""The low-review model ranks later orders better than chance."""

from pyspark.sql import functions as F

from emporium.functions.columns import ntz_literal
from emporium.plans.review_model import CUTOFF, review_score_model
from tests.conftest import dataset


def _auc(pairs):
    pairs = sorted(pairs)
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = [ranks[k] for k, (_, y) in enumerate(pairs) if y == 1]
    n1, n0 = len(pos), len(pairs) - len(pos)
    return (sum(pos) - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_held_out_auc(spark):
    base = dataset("sf0.01")
    scored = review_score_model(spark, base)
    labels = (spark.read.parquet(f"{base}/mkt_order_reviews.parquet").groupBy("order_id")
              .agg((F.avg("review_score") <= 2).cast("int").alias("y")))
    rows = scored.join(labels, "order_id").collect()
    assert all(0.0 <= r.p_low <= 1.0 for r in rows)
    orders = spark.read.parquet(f"{base}/mkt_orders.parquet")
    later = orders.where(F.col("order_purchase_timestamp") >= ntz_literal(CUTOFF)) \
        .join(labels, "order_id", "left_semi").count()
    assert len(rows) == later
    assert _auc([(r.p_low, r.y) for r in rows]) >= 0.6
