"""Dashboard views over the order-line fact.

Revenue in these views is the order's payment repeated on each of its
lines and summed over lines, so an order with three lines counts three
times.  This line-weighted figure is what the published dashboard shows;
``kpi.raw_kpi_summary`` and ``sales.category_mix`` give the unweighted ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, round_half_up, rounded_ratio
from emporium.operators.lines import (ORDER_KEY, buyers, order_lines, order_payments, order_reviews, order_totals,
                                      with_category)
from emporium.plans.sales import growth_pct
from emporium.plans.star import dim_geolocation
from emporium.sources.market import Market


def _orders_with_lines(m: Market) -> DataFrame:
    """Per order with lines: line count, payment, review score and attributes."""
    pay = order_payments(m.payments).select(ORDER_KEY, "payment_value", "payment_type")
    rev = order_reviews(m.reviews).select(ORDER_KEY, "review_score")
    return order_totals(m).join(pay, ORDER_KEY, "left").join(rev, ORDER_KEY, "left")


PAYMENT_BASES = ("line", "order")


def _line_weighted(c: str, basis: str = "line") -> F.Column:
    """The order value ``c`` counted once per line (``line``, as the
    dashboard shows it) or once per order (``order``)."""
    if basis not in PAYMENT_BASES:
        raise ValueError(f"payment_basis must be one of {PAYMENT_BASES}")
    return F.col(c) * F.col("n_lines") if basis == "line" else F.col(c)


def kpi_overview(spark: SparkSession, base: str, payment_basis: str = "line") -> DataFrame:
    """Headline row: orders, line-weighted revenue, order value, buyer keys, review."""
    return overview_of(_orders_with_lines(Market(spark, base)), payment_basis)


def overview_of(orders: DataFrame, payment_basis: str = "line") -> DataFrame:
    weight = F.col("n_lines") if payment_basis == "line" else F.lit(1)
    reviewed_lines = F.sum(F.when(F.col("review_score").isNotNull(), weight))
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(_line_weighted("payment_value", payment_basis)).cast(MONEY).alias("total_revenue"),
        F.count_distinct("customer_id").alias("active_customers"),
        (F.sum(_line_weighted("review_score", payment_basis)) / reviewed_lines).alias("avg_review_score"),
    ).select("total_orders", "total_revenue",
             F.try_divide(F.col("total_revenue").cast("double"),
                          F.when(F.col("total_orders") > 0, F.col("total_orders"))).alias("aov"),
             "active_customers", "avg_review_score")


_LINE_BASE = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
p AS (SELECT order_id, SUM(payment_value) AS pv FROM mkt_order_payments GROUP BY 1),
pt AS (SELECT order_id, payment_type, COUNT(*) AS k FROM mkt_order_payments GROUP BY 1, 2),
mt AS (SELECT order_id, payment_type FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY k DESC, payment_type) AS r FROM pt) WHERE r = 1),
rv AS (SELECT order_id, CAST(ROUND_EVEN(AVG(review_score), 0) AS INT) AS review_score FROM mkt_order_reviews GROUP BY 1),
fl AS (SELECT l.*, o.customer_id, o.order_status, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
              o.order_delivered_customer_date, o.order_estimated_delivery_date, p.pv, mt.payment_type, rv.review_score
       FROM l JOIN mkt_orders o USING (order_id) LEFT JOIN p ON p.order_id = l.order_id
       LEFT JOIN mt ON mt.order_id = l.order_id LEFT JOIN rv ON rv.order_id = l.order_id)
"""

KPI_OVERVIEW_SQL = _LINE_BASE + """
SELECT COUNT(DISTINCT order_id) AS total_orders, CAST(SUM(pv) AS DECIMAL(18,2)) AS total_revenue,
       CAST(SUM(pv) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id), 0) AS aov,
       COUNT(DISTINCT customer_id) AS active_customers, AVG(review_score) AS avg_review_score
FROM fl
"""


def revenue_by_month(spark: SparkSession, base: str, payment_basis: str = "line") -> DataFrame:
    """Monthly line-weighted revenue, distinct orders and growth."""
    return months_of(_orders_with_lines(Market(spark, base)), payment_basis)


def months_of(orders: DataFrame, payment_basis: str = "line") -> DataFrame:
    per = orders.groupBy(F.year("purchase_date").alias("year"), F.month("purchase_date").alias("month")).agg(
        F.sum(_line_weighted("payment_value", payment_basis)).alias("revenue"), F.count(F.lit(1)).alias("order_count"))
    w = Window.orderBy("year", "month")
    return per.select("year", "month", F.make_date("year", "month", F.lit(1)).alias("month_start"),
                      F.col("revenue").cast(MONEY).alias("revenue"), "order_count",
                      growth_pct(F.col("revenue"), F.lag("revenue").over(w)).alias("mom_growth_pct"))


REVENUE_BY_MONTH_SQL = _LINE_BASE + """,
m AS (SELECT CAST(year(purchase_date) AS INT) AS year, CAST(month(purchase_date) AS INT) AS month,
             SUM(pv) AS revenue, COUNT(DISTINCT order_id) AS order_count FROM fl GROUP BY 1, 2)
SELECT year, month, make_date(year, month, 1) AS month_start, CAST(revenue AS DECIMAL(18,2)) AS revenue, order_count,
  CAST(ROUND(100 * (revenue - LAG(revenue) OVER w) / NULLIF(LAG(revenue) OVER w, 0), 2) AS DECIMAL(18,2)) AS mom_growth_pct
FROM m WINDOW w AS (ORDER BY year, month)
"""


def revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Line-weighted revenue per category with share, orders and mean review."""
    m = Market(spark, base)
    per_pair = order_lines(m, "product_id").groupBy(ORDER_KEY, "product_id").agg(F.count(F.lit(1)).alias("n"))
    per_order = with_category(per_pair, m).groupBy("category", ORDER_KEY).agg(F.sum("n").alias("n_lines"))
    per_order = per_order.join(order_payments(m.payments).select(ORDER_KEY, "payment_value"), ORDER_KEY, "left") \
        .join(order_reviews(m.reviews).select(ORDER_KEY, "review_score"), ORDER_KEY, "left")
    return categories_of(per_order)


def categories_of(per_order: DataFrame) -> DataFrame:
    """Revenue by category from one row per category and order: ``n_lines``, ``payment_value`` and ``review_score``."""
    per = per_order.groupBy("category").agg(
        F.sum(_line_weighted("payment_value")).alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum(_line_weighted("review_score")).alias("_rs"),
        F.sum(F.when(F.col("review_score").isNotNull(), F.col("n_lines"))).alias("_rn"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select(
        "category", F.col("revenue").cast(MONEY).alias("revenue"),
        rounded_ratio(F.col("revenue") * 100, total).cast(MONEY).alias("pct_of_total"),
        "order_count",
        round_half_up(F.try_divide(F.col("_rs").cast("decimal(20,0)"), F.col("_rn")), 2).cast(MONEY).alias("avg_review"))


REVENUE_BY_CATEGORY_SQL = _LINE_BASE + """,
c AS (SELECT p.product_id, COALESCE(t.product_category_name_english, 'unknown') AS category
      FROM mkt_products p LEFT JOIN mkt_category_translation t ON p.product_category_name = t.product_category_name),
r AS (SELECT c.category, SUM(pv) AS revenue, COUNT(DISTINCT order_id) AS order_count, AVG(review_score) AS ar
      FROM fl JOIN c USING (product_id) GROUP BY 1)
SELECT category, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(ROUND(100 * revenue / NULLIF(SUM(revenue) OVER (), 0), 2) AS DECIMAL(18,2)) AS pct_of_total,
       order_count, CAST(ROUND(ar, 2) AS DECIMAL(18,2)) AS avg_review FROM r
"""


def state_positions(geo_dim: DataFrame) -> DataFrame:
    """Unweighted mean of zip centroids per (modal) zip state."""
    return geo_dim.groupBy(F.col("geolocation_state").alias("customer_state")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))


def revenue_by_state(spark: SparkSession, base: str, payment_basis: str = "line") -> DataFrame:
    """Line-weighted revenue, orders and people per buyer state, with the
    state's mean zip position."""
    m = Market(spark, base)
    return states_of(_orders_with_lines(m).join(buyers(m), "customer_id", "inner"), dim_geolocation(m.geolocation), payment_basis)


def states_of(orders: DataFrame, geo_dim: DataFrame, payment_basis: str = "line") -> DataFrame:
    """Revenue by state from orders that have their buyer's columns."""
    per_person = orders.groupBy("customer_state", "customer_unique_id").agg(
        F.sum(_line_weighted("payment_value", payment_basis)).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    per = per_person.groupBy("customer_state").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("orders").cast("long").alias("orders"),
        F.count(F.lit(1)).alias("customers"))
    return per.join(state_positions(geo_dim), "customer_state", "left") \
        .select("customer_state", "revenue", "orders", "customers", "lat", "lng")


REVENUE_BY_STATE_SQL = _LINE_BASE + """,
gz AS (SELECT geolocation_zip_code_prefix AS z, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng FROM mkt_geolocation GROUP BY 1),
gs AS (SELECT z, s FROM (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS s,
          ROW_NUMBER() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY COUNT(*) DESC, geolocation_state) AS r
          FROM mkt_geolocation GROUP BY 1, 2) WHERE r = 1),
st AS (SELECT gs.s AS customer_state, AVG(gz.lat) AS lat, AVG(gz.lng) AS lng FROM gz JOIN gs USING (z) GROUP BY 1),
r AS (SELECT cu.customer_state, CAST(SUM(pv) AS DECIMAL(18,2)) AS revenue, COUNT(DISTINCT order_id) AS orders,
             COUNT(DISTINCT cu.customer_unique_id) AS customers
      FROM fl JOIN mkt_customers cu ON fl.customer_id = cu.customer_id GROUP BY 1)
SELECT r.customer_state, revenue, orders, customers, st.lat, st.lng FROM r LEFT JOIN st USING (customer_state)
"""


def delivery_metrics(spark: SparkSession, base: str) -> DataFrame:
    """One row: delivered orders, on-time rate, mean delivery days, late orders;
    each delivered order with lines counts once."""
    return deliveries_of(_orders_with_lines(Market(spark, base)))


def deliveries_of(orders: DataFrame) -> DataFrame:
    orders = orders.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
    delivered = F.col("order_delivered_customer_date").cast("date")
    estimated = F.col("order_estimated_delivery_date").cast("date")
    per = orders.agg(F.count(F.lit(1)).alias("delivered_orders"),
                     F.count_if(delivered <= estimated).alias("_on_time"),
                     F.sum(F.datediff(delivered, F.col("purchase_date"))).alias("_days"),
                     F.count_if(delivered > estimated).alias("late_orders_count"))
    n = F.when(F.col("delivered_orders") > 0, F.col("delivered_orders"))
    return per.select(
        "delivered_orders",
        round_half_up(F.try_divide(F.col("_on_time").cast("decimal(20,0)") * 100, n), 2).cast(MONEY).alias("on_time_rate"),
        round_half_up(F.try_divide(F.col("_days").cast("decimal(20,0)"), n), 2).cast(MONEY).alias("avg_delivery_days"),
        "late_orders_count")


DELIVERY_METRICS_SQL = """
WITH k AS (SELECT * FROM mkt_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
           AND order_id IN (SELECT order_id FROM mkt_order_items))
SELECT COUNT(*) AS delivered_orders,
  CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) <= CAST(order_estimated_delivery_date AS DATE)) / NULLIF(COUNT(*), 0), 2) AS DECIMAL(18,2)) AS on_time_rate,
  CAST(ROUND(AVG(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE))), 2) AS DECIMAL(18,2)) AS avg_delivery_days,
  COUNT(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)) AS late_orders_count
FROM k
"""


def payment_type_split(spark: SparkSession, base: str, payment_basis: str = "line") -> DataFrame:
    """Line-weighted revenue per payment type, unrounded, with its share."""
    return payment_types_of(_orders_with_lines(Market(spark, base)), payment_basis)


def payment_types_of(orders: DataFrame, payment_basis: str = "line") -> DataFrame:
    orders = orders.where(F.col("payment_type").isNotNull())
    per = orders.groupBy("payment_type").agg(F.sum(_line_weighted("payment_value", payment_basis)).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select("payment_type", F.col("revenue").cast(MONEY).alias("revenue"),
                      rounded_ratio(F.col("revenue") * 100, total).cast(MONEY).alias("pct_of_total"))


PAYMENT_TYPE_SPLIT_SQL = _LINE_BASE + """,
r AS (SELECT payment_type, SUM(pv) AS revenue FROM fl WHERE payment_type IS NOT NULL GROUP BY 1)
SELECT payment_type, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(ROUND(100 * revenue / NULLIF(SUM(revenue) OVER (), 0), 2) AS DECIMAL(18,2)) AS pct_of_total FROM r
"""
