"""What was known about an order's sellers when it was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import fractional_days
from emporium.operators.lines import ORDER_KEY
from emporium.operators.ranking import earlier_totals
from emporium.sources.market import Market

SELLER = "seller_id"
COUNTS = ("prior_orders", "prior_delivered", "prior_late", "prior_reviews", "score")


def seller_events(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """seller_id, at, what became known then (COUNTS) and ``last``, the purchase time of an order placed then.

    A delivery or review counts from the moment when both it and the order's
    purchase are past, as some are dated before the purchase.
    """
    bought, arrived = F.col("at"), F.col("arrived")
    late = (arrived.cast("date") > F.col("due").cast("date")).cast("int")
    none, one = F.lit(0), F.lit(1)

    def event(at: F.Column, *counts: F.Column, last: F.Column | None = None) -> F.Column:
        known = [F.coalesce(c, none).cast("long").alias(name) for name, c in zip(COUNTS, counts, strict=True)]
        return F.struct(at.alias("at"), *known, (F.lit(None).cast("timestamp_ntz") if last is None else last).alias("last"))

    of_orders = sales.select(SELLER, F.inline(F.array(
        event(bought, one, none, none, none, none, last=bought), event(F.when(arrived.isNotNull(), F.greatest(bought, arrived)), none, one, late, none, none))))
    of_reviews = sales.join(reviews, ORDER_KEY).select(SELLER, F.inline(F.array(
        event(F.greatest("at", "reviewed"), none, none, none, F.col("n"), F.col("score")))))
    return of_orders.unionByName(of_reviews).where(F.col("at").isNotNull()).groupBy(SELLER, "at").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.max("last").alias("last"))


def seller_track_record(spark: SparkSession, base: str) -> DataFrame:
    """For each order and seller in it: the seller's earlier orders, deliveries, delays and reviews as known at the time of purchase.

    Only what is dated before the purchase counts, so the columns can serve
    as inputs of a model that predicts how the order will go.
    """
    m = Market(spark, base)
    arrived = F.when(F.col("order_status") == "delivered", F.col("order_delivered_customer_date"))
    orders = m.orders.select(ORDER_KEY, F.col("order_purchase_timestamp").cast("timestamp_ntz").alias("at"), arrived.cast("timestamp_ntz").alias("arrived"),
                             F.col("order_estimated_delivery_date").alias("due"))
    sales = m.items.select(ORDER_KEY, SELLER).distinct().join(orders, ORDER_KEY)
    reviews = m.reviews.groupBy(ORDER_KEY, F.col("review_creation_date").cast("timestamp_ntz").alias("reviewed")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("score"))
    known = earlier_totals(seller_events(sales, reviews), SELLER, "at", COUNTS, ["last"])
    return sales.select(ORDER_KEY, SELLER, "at").join(known, [SELLER, "at"]).select(
        ORDER_KEY, SELLER, *COUNTS[:4], F.try_divide(F.col("score").cast("double"), F.col("prior_reviews")).alias("prior_avg_score"),
        fractional_days("last", "at").alias("days_since_last"))


SELLER_TRACK_RECORD_SQL = """
WITH s AS (SELECT DISTINCT i.order_id, i.seller_id, o.order_purchase_timestamp AS t, o.order_estimated_delivery_date AS due,
                  CASE WHEN o.order_status = 'delivered' THEN o.order_delivered_customer_date END AS arrived
           FROM mkt_order_items i JOIN mkt_orders o USING (order_id)),
p AS (SELECT a.order_id, a.seller_id, a.t, COUNT(b.order_id) AS prior_orders, COUNT(*) FILTER (WHERE b.arrived < a.t) AS prior_delivered,
             COUNT(*) FILTER (WHERE b.arrived < a.t AND CAST(b.arrived AS DATE) > CAST(b.due AS DATE)) AS prior_late, MAX(b.t) AS last_t
      FROM s a LEFT JOIN s b ON b.seller_id = a.seller_id AND b.t < a.t GROUP BY 1, 2, 3),
r AS (SELECT a.order_id, a.seller_id, COUNT(*) AS n, AVG(v.review_score) AS score
      FROM s a JOIN s b ON b.seller_id = a.seller_id AND b.t < a.t
      JOIN mkt_order_reviews v ON v.order_id = b.order_id AND v.review_creation_date < a.t GROUP BY 1, 2)
SELECT p.order_id, p.seller_id, prior_orders, prior_delivered, prior_late, COALESCE(r.n, 0) AS prior_reviews, r.score AS prior_avg_score,
       date_diff('microsecond', last_t, p.t) / 86400000000.0 AS days_since_last
FROM p LEFT JOIN r ON r.order_id = p.order_id AND r.seller_id = p.seller_id
"""
