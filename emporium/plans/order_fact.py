"""Order-level facts: each order's lines, payments and reviews once, and the payments beside them.

Reports on orders read these instead of summing an order's payment over its
lines.  Both facts are published together, after the row counts have shown
that no join lost or doubled an order or a payment.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, fractional_days
from emporium.operators.lines import ORDER_KEY, order_payments, order_reviews
from emporium.plans.star import write_verified
from emporium.session import work_dir
from emporium.sources.market import Market
from emporium.sources.paths import remove_own


def order_fact(m: Market) -> DataFrame:
    """One row for each order of any status; sums of lines are 0 and payment columns null where it has none."""
    lines = m.items.select(ORDER_KEY, "order_item_id", "price", "freight_value").distinct().groupBy(ORDER_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("price").alias("item_total"), F.sum("freight_value").alias("freight_total"))
    people = m.customers.select("customer_id", "customer_unique_id", "customer_state")
    bought, approved, shipped, delivered = (F.col(c) for c in (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"))
    joined = (m.orders.join(lines, ORDER_KEY, "left").join(order_payments(m.payments), ORDER_KEY, "left")
              .join(order_reviews(m.reviews), ORDER_KEY, "left").join(people, "customer_id", "left"))
    return joined.select(
        ORDER_KEY, "customer_id", "customer_unique_id", "customer_state", bought.cast("date").alias("date_id"), "order_status",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("item_total", "freight_total")],
        "payment_value", "payment_type", "payment_installments", "review_score",
        fractional_days(bought, approved).alias("approval_days"), fractional_days(approved, shipped).alias("handling_days"),
        fractional_days(shipped, delivered).alias("transit_days"),
        F.datediff(delivered.cast("date"), F.col("order_estimated_delivery_date").cast("date")).alias("days_late"))


def payments_fact(m: Market) -> DataFrame:
    """Every payment with the buyer key and date of its order, null if the order is unknown."""
    orders = m.orders.select(ORDER_KEY, "customer_id", F.col("order_purchase_timestamp").cast("date").alias("date_id"))
    return m.payments.join(orders, ORDER_KEY, "left").select(*m.payments.columns, "customer_id", "date_id")


def order_fact_build(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publishes the order fact and the payments fact under ``root``, replacing earlier ones; returns the order fact.

    Both are first written aside.  If a join changed the number of orders or
    payments, the job fails and the published facts stay as they were.
    """
    m, root = Market(spark, base), root or work_dir(spark, "orders")
    staging, staged = os.path.join(root, "_staging", uuid.uuid4().hex), {}
    try:
        for name, df, source in (("fact_order", order_fact(m), m.orders), ("fact_payment", payments_fact(m), m.payments)):
            path, expected = os.path.join(staging, name), source.count()
            if (written := write_verified(df, path)) != expected:
                raise RuntimeError(f"{name}: {expected} source rows became {written}")
            staged[name] = spark.read.parquet(path)
        for name, df in staged.items():
            write_verified(df, os.path.join(root, name))
    finally:
        remove_own(spark, staging)
    return spark.read.parquet(os.path.join(root, "fact_order"))


ORDER_FACT_BUILD_SQL = """
WITH l AS (SELECT order_id, COUNT(*) AS n_lines, SUM(price) AS item_total, SUM(freight_value) AS freight_total
           FROM (SELECT DISTINCT * FROM mkt_order_items) GROUP BY 1),
p AS (SELECT order_id, CAST(SUM(payment_value) AS DECIMAL(18,2)) AS payment_value, MAX(payment_installments) AS payment_installments
      FROM mkt_order_payments GROUP BY 1),
t AS (SELECT order_id, payment_type FROM (
        SELECT order_id, payment_type, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY COUNT(*) DESC, payment_type) AS r
        FROM mkt_order_payments GROUP BY 1, 2) WHERE r = 1),
r AS (SELECT order_id, CAST(ROUND_EVEN(AVG(review_score), 0) AS INT) AS review_score FROM mkt_order_reviews GROUP BY 1)
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state, CAST(o.order_purchase_timestamp AS DATE) AS date_id, o.order_status,
       COALESCE(l.n_lines, 0) AS n_lines, CAST(COALESCE(l.item_total, 0) AS DECIMAL(18,2)) AS item_total,
       CAST(COALESCE(l.freight_total, 0) AS DECIMAL(18,2)) AS freight_total,
       p.payment_value, t.payment_type, p.payment_installments, r.review_score,
       date_diff('microsecond', o.order_purchase_timestamp, o.order_approved_at) / 86400000000.0 AS approval_days,
       date_diff('microsecond', o.order_approved_at, o.order_delivered_carrier_date) / 86400000000.0 AS handling_days,
       date_diff('microsecond', o.order_delivered_carrier_date, o.order_delivered_customer_date) / 86400000000.0 AS transit_days,
       date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days_late
FROM mkt_orders o LEFT JOIN mkt_customers c ON c.customer_id = o.customer_id LEFT JOIN l ON l.order_id = o.order_id
LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN t ON t.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id
"""
