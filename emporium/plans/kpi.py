"""Headline KPIs over the raw tables (no line fan-out), monthly activity,
payment growth and the rolling 30-day revenue, plus sketch-based
approximations for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, fractional_days, month_start, round_half_up
from emporium.operators.lines import ORDER_KEY, buyers
from emporium.plans.sales import growth_pct, order_values
from emporium.sources.market import Market


def raw_kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row of headline KPIs computed on the raw tables."""
    m = Market(spark, base)
    pay = m.payments
    orders = m.orders
    revenue = pay.agg(F.sum("payment_value").cast(MONEY).alias("total_revenue"))
    n_orders = orders.agg(F.count_distinct(ORDER_KEY).alias("total_orders"))
    paid = (pay.join(orders.select(ORDER_KEY).distinct(), ORDER_KEY, "left_semi")
            .groupBy(ORDER_KEY).agg(F.sum("payment_value").alias("pv"))
            .agg(F.try_divide(F.sum("pv").cast("double"),
                              F.when(F.count(F.lit(1)) > 0, F.count(F.lit(1)))).alias("aov")))
    people = m.customers.agg(F.count_distinct("customer_unique_id").alias("active_customers"))
    per_person = (orders.select(ORDER_KEY, "customer_id").join(buyers(m), "customer_id")
                  .groupBy("customer_unique_id").agg(F.count_distinct(ORDER_KEY).alias("k")))
    repeat = per_person.agg(F.try_divide(F.count_if(F.col("k") > 1) * F.lit(100.0),
                                         F.when(F.count(F.lit(1)) > 0, F.count(F.lit(1)))).alias("repeat_rate_pct"))
    review = m.reviews.agg(round_half_up(F.avg("review_score"), 2).alias("avg_review_score"))
    delivered = F.col("order_status") == "delivered"
    delivery = orders.agg(
        F.try_divide(F.count_if(F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"))
                     * F.lit(100.0), F.when(F.count_if(delivered) > 0, F.count_if(delivered))).alias("on_time_pct"),
        round_half_up(F.avg(F.when(delivered, fractional_days("order_purchase_timestamp",
                                                              "order_delivered_customer_date"))), 2)
        .alias("avg_delivery_days"))
    out = revenue
    for part in (n_orders, paid, people, repeat, review, delivery):
        out = out.crossJoin(part)
    return out.select("total_revenue", "total_orders", "aov", "active_customers", "repeat_rate_pct",
                      "avg_review_score", "on_time_pct", "avg_delivery_days")


RAW_KPI_SUMMARY_SQL = """
SELECT (SELECT CAST(SUM(payment_value) AS DECIMAL(18,2)) FROM mkt_order_payments) AS total_revenue,
  (SELECT COUNT(DISTINCT order_id) FROM mkt_orders) AS total_orders,
  (SELECT CAST(SUM(payment_value) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id), 0) FROM mkt_order_payments
     WHERE order_id IN (SELECT order_id FROM mkt_orders)) AS aov,
  (SELECT COUNT(DISTINCT customer_unique_id) FROM mkt_customers) AS active_customers,
  (SELECT 100.0 * COUNT(*) FILTER (WHERE k > 1) / NULLIF(COUNT(*), 0) FROM
     (SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS k FROM mkt_orders o JOIN mkt_customers c ON o.customer_id = c.customer_id GROUP BY 1)) AS repeat_rate_pct,
  (SELECT ROUND(AVG(review_score), 2) FROM mkt_order_reviews) AS avg_review_score,
  (SELECT 100.0 * COUNT(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date)
     / NULLIF(COUNT(*) FILTER (WHERE order_status = 'delivered'), 0) FROM mkt_orders) AS on_time_pct,
  (SELECT ROUND(AVG(epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 86400000000.0), 2)
     FROM mkt_orders WHERE order_status = 'delivered') AS avg_delivery_days
"""


def _monthly_people(m: Market) -> DataFrame:
    """Distinct (purchase month, person) pairs over orders with a buyer row."""
    return (m.orders.select("customer_id", month_start("order_purchase_timestamp").alias("month"))
            .join(buyers(m).select("customer_id", "customer_unique_id"), "customer_id")
            .select("month", "customer_unique_id"))


def monthly_active_customers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct people ordering in each purchase month (exact)."""
    pairs = _monthly_people(Market(spark, base)).distinct()
    return pairs.groupBy("month").agg(F.count(F.lit(1)).alias("mac"))


MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, COUNT(DISTINCT c.customer_unique_id) AS mac
FROM mkt_orders o JOIN mkt_customers c ON o.customer_id = c.customer_id GROUP BY 1
"""


def approx_monthly_active_customers(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Distinct people per month from mergeable HLL sketches.

    With ``lg_k = 14`` the relative standard error is about 0.8%; small
    months stay in the sketch's exact list mode.  Sketches are built per
    partition and merged, so no month is gathered in one task.
    """
    pairs = _monthly_people(Market(spark, base))
    return pairs.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_k)).alias("mac_estimate"))


def approx_order_value_percentiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of order value per state from quantile
    summaries (rank error at most n ÷ accuracy); counts are exact."""
    orders = order_values(Market(spark, base))
    return orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("order_value", [0.5, 0.9], accuracy).alias("_q"),
    ).select("customer_state", "n_orders",
             F.col("_q")[0].cast(MONEY).alias("median_order_value"),
             F.col("_q")[1].cast(MONEY).alias("p90_order_value"))


def _payments_by_purchase(m: Market) -> DataFrame:
    """Payment rows on their order's purchase timestamp; unknown orders drop."""
    return m.payments.select(ORDER_KEY, "payment_value").join(
        m.orders.select(ORDER_KEY, "order_purchase_timestamp"), ORDER_KEY, "inner")


def monthly_payment_growth(spark: SparkSession, base: str) -> DataFrame:
    """Monthly payment revenue from the raw tables and its growth."""
    per = _payments_by_purchase(Market(spark, base)).groupBy(
        month_start("order_purchase_timestamp").alias("month")).agg(F.sum("payment_value").alias("revenue"))
    w = Window.orderBy("month")
    return per.select("month", F.col("revenue").cast(MONEY).alias("revenue"),
                      growth_pct(F.col("revenue"), F.lag("revenue").over(w)).alias("mom_growth_pct"))


MONTHLY_PAYMENT_GROWTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, SUM(p.payment_value) AS revenue
           FROM mkt_order_payments p JOIN mkt_orders o USING (order_id) GROUP BY 1)
SELECT month, CAST(revenue AS DECIMAL(18,2)) AS revenue,
  CAST(ROUND(100 * (revenue - LAG(revenue) OVER (ORDER BY month)) / NULLIF(LAG(revenue) OVER (ORDER BY month), 0), 2) AS DECIMAL(18,2)) AS mom_growth_pct
FROM m
"""


def rolling_30d_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Payment revenue over each day and the 29 days before it, for every
    day from the first to the last purchase."""
    m = Market(spark, base)
    daily = _payments_by_purchase(m).groupBy(
        F.col("order_purchase_timestamp").cast("date").alias("d")).agg(F.sum("payment_value").alias("v"))
    bounds = m.orders.agg(F.min("order_purchase_timestamp").cast("date").alias("lo"),
                          F.max("order_purchase_timestamp").cast("date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("d"))
    # One row per calendar day: the ordered window is bounded by the calendar.
    w = Window.orderBy(F.unix_date("d")).rangeBetween(-29, 0)
    return days.join(daily, "d", "left").select(
        "d", F.sum("v").over(w).cast(MONEY).alias("rolling_30d_revenue"))


ROLLING_30D_REVENUE_SQL = """
WITH b AS (SELECT CAST(MIN(order_purchase_timestamp) AS DATE) AS lo, CAST(MAX(order_purchase_timestamp) AS DATE) AS hi FROM mkt_orders),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
daily AS (SELECT CAST(o.order_purchase_timestamp AS DATE) AS d, SUM(p.payment_value) AS v
          FROM mkt_order_payments p JOIN mkt_orders o USING (order_id) GROUP BY 1)
SELECT days.d, CAST((SELECT SUM(v) FROM daily WHERE daily.d BETWEEN days.d - 29 AND days.d) AS DECIMAL(18,2)) AS rolling_30d_revenue
FROM days
"""
