"""Per-person and per-seller scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, epoch_micros
from emporium.operators.lines import ORDER_KEY, buyers, order_lines
from emporium.sources.market import Market


def customer_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per person: orders, first and last purchase, total paid,
    reviews and the state of the latest order's buyer row."""
    m = Market(spark, base)
    pay = m.payments.groupBy(ORDER_KEY).agg(F.sum("payment_value").alias("_paid"))
    rev = m.reviews.groupBy(ORDER_KEY).agg(F.count(F.lit(1)).alias("_nrev"), F.sum("review_score").alias("_srev"))
    orders = (m.orders.select(ORDER_KEY, "customer_id", "order_purchase_timestamp")
              .join(pay, ORDER_KEY, "left").join(rev, ORDER_KEY, "left")
              .join(buyers(m).select("customer_id", "customer_unique_id", "customer_state"), "customer_id"))
    latest_first = F.struct((-epoch_micros("order_purchase_timestamp")).alias("t"), F.col(ORDER_KEY).alias("o"))
    per = orders.groupBy("customer_unique_id").agg(
        F.count_distinct(ORDER_KEY).alias("n_orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast(MONEY).alias("total_paid"),
        F.coalesce(F.sum("_nrev"), F.lit(0)).cast("long").alias("n_reviews"),
        F.sum("_srev").alias("_srev"),
        F.min_by("customer_state", latest_first).alias("latest_state"))
    return per.select("customer_unique_id", "n_orders", "first_purchase", "last_purchase", "total_paid", "n_reviews",
                      F.try_divide(F.col("_srev").cast("double"), F.when(F.col("n_reviews") > 0, F.col("n_reviews")))
                      .alias("avg_review"), "latest_state")


CUSTOMER_SUMMARY_SQL = """
WITH p AS (SELECT order_id, SUM(payment_value) AS paid FROM mkt_order_payments GROUP BY 1),
r AS (SELECT order_id, COUNT(*) AS nrev, SUM(review_score) AS srev FROM mkt_order_reviews GROUP BY 1),
o AS (SELECT o.order_id, o.order_purchase_timestamp AS ts, c.customer_unique_id, c.customer_state, p.paid, r.nrev, r.srev
      FROM mkt_orders o JOIN mkt_customers c ON o.customer_id = c.customer_id
      LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id),
ls AS (SELECT customer_unique_id, customer_state AS latest_state FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY ts DESC, order_id) AS rn FROM o) WHERE rn = 1)
SELECT o.customer_unique_id, COUNT(DISTINCT order_id) AS n_orders, MIN(ts) AS first_purchase, MAX(ts) AS last_purchase,
       CAST(COALESCE(SUM(paid), 0) AS DECIMAL(18,2)) AS total_paid, CAST(COALESCE(SUM(nrev), 0) AS BIGINT) AS n_reviews,
       CAST(SUM(srev) AS DOUBLE) / NULLIF(COALESCE(SUM(nrev), 0), 0) AS avg_review, ANY_VALUE(ls.latest_state) AS latest_state
FROM o JOIN ls USING (customer_unique_id) GROUP BY 1
"""


def seller_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Per seller: lines, orders, item revenue, on-time share of delivered
    lines and the mean review of its orders."""
    m = Market(spark, base)
    lines = order_lines(m, "seller_id", "price")
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    on_time = delivered & (F.col("order_delivered_customer_date").cast("date")
                           <= F.col("order_estimated_delivery_date").cast("date"))
    # Seller-order pairs first: the hot seller is pre-aggregated per
    # partition before its orders are counted.
    per_pair = lines.groupBy("seller_id", ORDER_KEY).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("price").alias("_rev"),
        F.count_if(delivered).alias("_dl"), F.count_if(on_time).alias("_ot"))
    rev = m.reviews.groupBy(ORDER_KEY).agg(F.avg("review_score").alias("_review"))
    per_pair = per_pair.join(rev, ORDER_KEY, "left")
    per = per_pair.groupBy("seller_id").agg(
        F.sum("_lines").cast("long").alias("n_lines"), F.count(F.lit(1)).alias("n_orders"),
        F.sum("_rev").cast(MONEY).alias("revenue"), F.sum("_dl").cast("long").alias("delivered_lines"),
        F.sum("_ot").alias("_ot"), F.avg("_review").alias("avg_review"))
    return per.join(m.sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        "seller_id", "seller_state", "n_lines", "n_orders", "revenue", "delivered_lines",
        F.try_divide(F.col("_ot") * F.lit(100.0), F.when(F.col("delivered_lines") > 0, F.col("delivered_lines")))
        .alias("on_time_pct"), "avg_review")


SELLER_SCORECARD_SQL = """
WITH l AS (SELECT DISTINCT i.* FROM mkt_order_items i),
lo AS (SELECT l.seller_id, l.order_id, l.price, o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AS dl,
              CAST(o.order_delivered_customer_date AS DATE) <= CAST(o.order_estimated_delivery_date AS DATE) AS ot
       FROM l JOIN mkt_orders o USING (order_id)),
r AS (SELECT order_id, AVG(review_score) AS rv FROM mkt_order_reviews GROUP BY 1),
so AS (SELECT DISTINCT lo.seller_id, lo.order_id, r.rv FROM lo LEFT JOIN r USING (order_id)),
a AS (SELECT seller_id, COUNT(*) AS n_lines, COUNT(DISTINCT order_id) AS n_orders, CAST(SUM(price) AS DECIMAL(18,2)) AS revenue,
             COUNT(*) FILTER (WHERE dl) AS delivered_lines, COUNT(*) FILTER (WHERE dl AND ot) AS ot FROM lo GROUP BY 1),
b AS (SELECT seller_id, AVG(rv) AS avg_review FROM so GROUP BY 1)
SELECT a.seller_id, s.seller_state, n_lines, n_orders, revenue, delivered_lines,
       100.0 * ot / NULLIF(delivered_lines, 0) AS on_time_pct, b.avg_review
FROM a JOIN b USING (seller_id) LEFT JOIN mkt_sellers s ON s.seller_id = a.seller_id
"""
