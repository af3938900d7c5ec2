"""Orders on their way and overdue, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.sources.market import Market

COUNTS = ("new_orders", "open_orders", "overdue_orders")


def daily_open_orders(spark: SparkSession, base: str) -> DataFrame:
    """For each day and buyer state: orders purchased, still open, and open past their estimated date.

    An order adds one on the day it becomes open or overdue and takes it back
    on the day it arrives.  Summed by day and state, these changes are few rows,
    whose running totals are the counts.
    """
    m = Market(spark, base)
    status, delivered = F.col("order_status"), F.col("order_delivered_customer_date").cast("date")
    followed = ~status.isin("canceled", "unavailable") & ~((status == "delivered") & delivered.isNull())
    orders = m.orders.join(m.customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        "customer_state", F.col("order_purchase_timestamp").cast("date").alias("bought"), delivered.alias("arrived"),
        F.date_add(F.col("order_estimated_delivery_date").cast("date"), 1).alias("late"), followed.alias("followed"))

    def change(day: F.Column, *counts: F.Column) -> F.Column:
        return F.struct(day.alias("day"), *[c.cast("int").alias(n) for c, n in zip(counts, COUNTS, strict=True)])

    none, one, bought, arrived = F.lit(0), F.lit(1), F.col("bought"), F.col("arrived")
    overdue_from = F.greatest("bought", "late")
    is_open = F.col("followed") & (arrived.isNull() | (arrived > bought))
    is_late = is_open & F.col("late").isNotNull() & (arrived.isNull() | (arrived > overdue_from))
    opened, overdue = F.when(is_open, 1).otherwise(0), F.when(is_late, 1).otherwise(0)
    changes = orders.select("customer_state", F.inline(F.array(
        change(bought, one, opened, none), change(overdue_from, none, none, overdue), change(arrived, none, -opened, -overdue)))) \
        .groupBy("customer_state", "day").agg(*[F.sum(c).alias(c) for c in COUNTS])
    span = orders.agg(F.min("bought").alias("first"), F.max("bought").alias("last"))  # one row
    days = orders.select("customer_state").distinct().crossJoin(F.broadcast(span)).select(
        F.col("customer_state").alias("state"), F.explode(F.sequence("first", "last")).alias("on"))
    w = Window.partitionBy("state").orderBy("on")
    found = days.join(changes, F.col("state").eqNullSafe(F.col("customer_state")) & (F.col("on") == F.col("day")), "left")
    total = {c: F.coalesce(F.col(c), F.lit(0)) for c in COUNTS}
    return found.select(F.col("on").alias("day"), F.col("state").alias("customer_state"), total["new_orders"].cast("long").alias("new_orders"),
                        *[F.sum(total[c]).over(w).alias(c) for c in COUNTS[1:]])


DAILY_OPEN_ORDERS_SQL = """
WITH o AS (SELECT c.customer_state, CAST(o.order_purchase_timestamp AS DATE) AS bought, CAST(o.order_delivered_customer_date AS DATE) AS arrived,
                  CAST(o.order_estimated_delivery_date AS DATE) AS due,
                  o.order_status NOT IN ('canceled', 'unavailable') AND NOT (o.order_status = 'delivered' AND o.order_delivered_customer_date IS NULL) AS followed
           FROM mkt_orders o LEFT JOIN mkt_customers c ON c.customer_id = o.customer_id),
d AS (SELECT CAST(unnest(generate_series(MIN(bought), MAX(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
g AS (SELECT day, customer_state FROM d CROSS JOIN (SELECT DISTINCT customer_state FROM o))
SELECT g.day, g.customer_state, COUNT(*) FILTER (WHERE o.bought = g.day) AS new_orders,
       COUNT(*) FILTER (WHERE o.followed AND (o.arrived > g.day OR o.arrived IS NULL)) AS open_orders,
       COUNT(*) FILTER (WHERE o.followed AND (o.arrived > g.day OR o.arrived IS NULL) AND o.due < g.day) AS overdue_orders
FROM g LEFT JOIN o ON o.customer_state IS NOT DISTINCT FROM g.customer_state AND o.bought <= g.day GROUP BY 1, 2
"""
