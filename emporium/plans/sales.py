"""Item-revenue reports over distinct order lines.

Revenue here is the sum of line prices.  A line is a distinct row of the
order-lines table; where a report says so, lines whose order is unknown are
left out and the line takes its order's purchase date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, round_half_up, rounded_ratio
from emporium.operators.lines import (ORDER_KEY, buyers, distinct_lines, order_lines, order_payments, order_reviews,
                                      order_totals, product_totals, with_category, with_seller_state)
from emporium.operators.quantiles import exact_quantiles
from emporium.operators.ranking import asc, desc, ntile_of, row_numbers, smaller_counts
from emporium.sources.market import Market

DEC2 = "decimal(18,2)"


def mean_money(total: str, count: str) -> F.Column:
    """Exact mean ``total ÷ count`` rounded half away from zero to cents."""
    return rounded_ratio(total, count).cast(MONEY)


def growth_pct(current: F.Column, previous: F.Column) -> F.Column:
    """100 × (current − previous) ÷ previous, half away from zero, 2 dp;
    null for a missing or zero previous value."""
    return rounded_ratio((current - previous) * F.lit(100), previous).cast(MONEY)


def top_categories_revenue(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Ten categories with the most item revenue, with mean price and lines."""
    m = Market(spark, base)
    per_product = distinct_lines(m.items, "product_id", "price").groupBy("product_id").agg(
        F.sum("price").alias("price"), F.count(F.lit(1)).alias("n"))
    per_cat = with_category(per_product, m).groupBy("category").agg(
        F.sum("price").alias("total_revenue"), F.sum("n").alias("items_sold"))
    return (per_cat.orderBy(F.desc("total_revenue"), F.asc("category")).limit(top)
            .select("category", F.col("total_revenue").cast(MONEY).alias("total_revenue"),
                    mean_money("total_revenue", "items_sold").alias("avg_item_price"),
                    "items_sold"))


TOP_CATEGORIES_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
c AS (SELECT p.product_id, COALESCE(t.product_category_name_english, 'unknown') AS category
      FROM mkt_products p LEFT JOIN mkt_category_translation t
      ON p.product_category_name = t.product_category_name)
SELECT category, CAST(SUM(price) AS DECIMAL(18,2)) AS total_revenue,
       CAST(ROUND(SUM(price) / COUNT(*), 2) AS DECIMAL(18,2)) AS avg_item_price,
       COUNT(*) AS items_sold
FROM l JOIN c USING (product_id)
GROUP BY category ORDER BY total_revenue DESC, category LIMIT 10
"""


def state_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Item revenue, distinct orders and distinct people per buyer state."""
    m = Market(spark, base)
    per_order = order_totals(m, "price").withColumnRenamed("price", "revenue").join(buyers(m), "customer_id")
    per_person = per_order.groupBy("customer_state", "customer_unique_id").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    return (per_person.groupBy("customer_state").agg(
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.sum("orders").cast("long").alias("n_orders"),
        F.count(F.lit(1)).alias("n_customers"))
        .orderBy(F.desc("total_revenue"), "customer_state"))


STATE_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items)
SELECT c.customer_state, CAST(SUM(l.price) AS DECIMAL(18,2)) AS total_revenue,
       COUNT(DISTINCT l.order_id) AS n_orders, COUNT(DISTINCT c.customer_unique_id) AS n_customers
FROM l JOIN mkt_orders o USING (order_id) JOIN mkt_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_state
"""


def _monthly_price(m: Market) -> DataFrame:
    return order_totals(m, "price").groupBy(F.year("purchase_date").alias("year"), F.month("purchase_date").alias("month")) \
        .agg(F.sum("price").alias("revenue"))


def monthly_revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly item revenue with a three-row running total and growth over
    the previous observed month."""
    monthly = _monthly_price(Market(spark, base))
    # One row per calendar month: a single ordered window is bounded.
    w = Window.orderBy("year", "month")
    prev = F.lag("revenue").over(w)
    return monthly.select(
        "year", "month", F.col("revenue").cast(MONEY).alias("revenue"),
        F.sum("revenue").over(w.rowsBetween(-2, 0)).cast(MONEY).alias("running_3mo_total"),
        prev.cast(MONEY).alias("prev_month_revenue"),
        growth_pct(F.col("revenue"), prev).alias("mom_growth_pct"),
    )


MONTHLY_REVENUE_TREND_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
m AS (SELECT CAST(year(o.order_purchase_timestamp) AS INT) AS year,
             CAST(month(o.order_purchase_timestamp) AS INT) AS month, SUM(l.price) AS revenue
      FROM l JOIN mkt_orders o USING (order_id) GROUP BY 1, 2)
SELECT year, month, CAST(revenue AS DECIMAL(18,2)) AS revenue,
  CAST(SUM(revenue) OVER (ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_3mo_total,
  CAST(LAG(revenue) OVER (ORDER BY year, month) AS DECIMAL(18,2)) AS prev_month_revenue,
  CAST(ROUND(100 * (revenue - LAG(revenue) OVER (ORDER BY year, month))
       / NULLIF(LAG(revenue) OVER (ORDER BY year, month), 0), 2) AS DECIMAL(18,2)) AS mom_growth_pct
FROM m
"""


def top_products_per_category(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """The three highest-revenue products of every category."""
    m = Market(spark, base)
    per = with_category(product_totals(m, "price"), m).withColumnRenamed("price", "revenue")
    # The rank filter lets Spark keep a per-partition top-k before the
    # window shuffle, so a large category never lands whole in one task.
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_id"))
    return (per.withColumn("product_rank", F.row_number().over(w))
            .where(F.col("product_rank") <= top)
            .select("category", "product_id", F.col("revenue").cast(MONEY).alias("revenue"),
                    F.col("product_rank").cast("int").alias("product_rank")))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
c AS (SELECT p.product_id, COALESCE(t.product_category_name_english, 'unknown') AS category
      FROM mkt_products p LEFT JOIN mkt_category_translation t
      ON p.product_category_name = t.product_category_name),
r AS (SELECT c.category, l.product_id, SUM(l.price) AS revenue
      FROM l JOIN mkt_orders o USING (order_id) JOIN c USING (product_id) GROUP BY 1, 2),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS product_rank FROM r)
SELECT category, product_id, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(product_rank AS INT) AS product_rank
FROM k WHERE product_rank <= 3
"""


def line_payments_by_order(m: Market) -> DataFrame:
    """Per order with lines: its line count and summed payment (null when
    unpaid), the base of the line-weighted payment reports."""
    return order_totals(m).join(order_payments(m.payments), ORDER_KEY, "left")


def top_spenders(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """People by summed line payments, keeping the top five dense ranks.

    Each order's payment counts once per line.  A person whose lines carry
    no payment has a null total, which ranks above every value.
    """
    m = Market(spark, base)
    orders = line_payments_by_order(m).join(buyers(m), "customer_id", "inner")
    people = orders.groupBy("customer_unique_id").agg(
        F.sum(F.col("payment_value") * F.col("n_lines")).cast(MONEY).alias("total_spend"),
        F.count(F.lit(1)).alias("n_orders"))
    # Dense ranks 1..top need only the top distinct totals (at most ``top`` rows).
    best = (people.select("total_spend").distinct()
            .orderBy(F.col("total_spend").desc_nulls_first()).limit(top))
    best = best.withColumn("spend_rank", F.dense_rank().over(
        Window.orderBy(F.col("total_spend").desc_nulls_first())).cast("int"))
    best = best.withColumnRenamed("total_spend", "_spend")
    return (people.join(F.broadcast(best), people["total_spend"].eqNullSafe(best["_spend"]))
            .select("customer_unique_id", "total_spend", "n_orders", "spend_rank"))


TOP_SPENDERS_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
p AS (SELECT order_id, SUM(payment_value) AS pv FROM mkt_order_payments GROUP BY 1),
s AS (SELECT c.customer_unique_id, CAST(SUM(p.pv) AS DECIMAL(18,2)) AS total_spend,
             COUNT(DISTINCT l.order_id) AS n_orders
      FROM l JOIN mkt_orders o USING (order_id) JOIN mkt_customers c ON o.customer_id = c.customer_id
      LEFT JOIN p ON p.order_id = l.order_id GROUP BY 1),
r AS (SELECT *, CAST(DENSE_RANK() OVER (ORDER BY total_spend DESC NULLS FIRST) AS INT) AS spend_rank FROM s)
SELECT * FROM r WHERE spend_rank <= 5
"""


def top_decile_products(spark: SparkSession, base: str) -> DataFrame:
    """Products in the top decile of item revenue, with percent rank and decile."""
    m = Market(spark, base)
    per = product_totals(m, "price").select("product_id", F.col("price").cast(MONEY).alias("revenue"))
    ranked, n = row_numbers(per, [asc("revenue"), asc("product_id")], out="_rn")
    ranked = ranked.withColumn("decile", ntile_of("_rn", n, 10))
    # Percent rank is the share of the other products that earn less; a single product has rank 0.
    others, smaller = max(n - 1, 1), F.col("_smaller")
    return (smaller_counts(ranked, "revenue").where(F.lit(n > 1) & (smaller * 10 >= 9 * others))
            .select("product_id", "revenue",
                    rounded_ratio(smaller * 100, F.lit(others), 2).cast("double").alias("percentile"), "decile"))


TOP_DECILE_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
r AS (SELECT l.product_id, CAST(SUM(l.price) AS DECIMAL(18,2)) AS revenue
      FROM l JOIN mkt_orders o USING (order_id) GROUP BY 1),
k AS (SELECT *, PERCENT_RANK() OVER (ORDER BY revenue) AS pr, RANK() OVER (ORDER BY revenue) - 1 AS smaller,
             GREATEST(COUNT(*) OVER () - 1, 1) AS others,
             CAST(NTILE(10) OVER (ORDER BY revenue, product_id) AS INT) AS decile FROM r)
SELECT product_id, revenue, ((20000 * smaller + others) // (2 * others)) / 100.0 AS percentile, decile FROM k WHERE pr >= 0.9
"""


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Monthly cohorts by first purchase month and their later activity."""
    m = Market(spark, base)
    with_lines = m.orders.join(m.items.select(ORDER_KEY), ORDER_KEY, "left_semi")
    active = (with_lines.join(buyers(m), "customer_id", "inner")
              .select("customer_unique_id",
                      F.trunc(F.col("order_purchase_timestamp").cast("date"), "MM").alias("month"))
              .distinct())
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    cells = (active.join(first, "customer_unique_id")
             .withColumn("cohort_index", F.months_between("month", "cohort_month").cast("int"))
             .groupBy("cohort_month", "cohort_index")
             .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = (cells.where(F.col("cohort_index") == 0)
             .select("cohort_month", F.col("active_customers").alias("cohort_size")))
    return (cells.join(sizes, "cohort_month")
            .select("cohort_month", "cohort_index", "active_customers", "cohort_size",
                    rounded_ratio(F.col("active_customers") * 100, "cohort_size", 2).cast(MONEY)
                    .alias("retention_rate_pct")))


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT c.customer_unique_id AS p,
                  CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
           FROM mkt_orders o JOIN mkt_customers c ON o.customer_id = c.customer_id
           WHERE o.order_id IN (SELECT order_id FROM mkt_order_items)),
f AS (SELECT p, MIN(month) AS cohort_month FROM a GROUP BY 1),
x AS (SELECT f.cohort_month,
             CAST((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month) AS INT) AS cohort_index,
             COUNT(*) AS active_customers
      FROM a JOIN f USING (p) GROUP BY 1, 2),
s AS (SELECT cohort_month, active_customers AS cohort_size FROM x WHERE cohort_index = 0)
SELECT x.cohort_month, x.cohort_index, x.active_customers, s.cohort_size,
       CAST(((20000 * x.active_customers + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS DECIMAL(18,2)) AS retention_rate_pct
FROM x JOIN s USING (cohort_month)
"""


def rfm_tile_scores(spark: SparkSession, base: str, tiles: int = 5) -> DataFrame:
    """Recency, frequency and line-weighted payment per person, each cut
    into five equal tiles; the cell joins the three digits."""
    m = Market(spark, base)
    orders = line_payments_by_order(m)
    snapshot = orders.agg(F.max("purchase_date").alias("_snap"))
    people = (orders.join(buyers(m), "customer_id", "inner")
              .groupBy("customer_unique_id").agg(
                  F.max("purchase_date").alias("_last"),
                  F.count(F.lit(1)).alias("frequency"),
                  round_half_up(F.sum(F.col("payment_value") * F.col("n_lines")), 2)
                  .cast(MONEY).alias("monetary"))
              .crossJoin(F.broadcast(snapshot))
              .select("customer_unique_id",
                      F.datediff("_snap", "_last").alias("recency_days"), "frequency", "monetary"))
    tie = asc("customer_unique_id")
    people, n = row_numbers(people, [desc("recency_days"), tie], out="_r")
    people, _ = row_numbers(people, [asc("frequency"), tie], out="_f")
    people, _ = row_numbers(people, [asc("monetary", nulls_first=False), tie], out="_m")
    r, f, mm = ntile_of("_r", n, tiles), ntile_of("_f", n, tiles), ntile_of("_m", n, tiles)
    return people.select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        r.alias("r_score"), f.alias("f_score"), mm.alias("m_score"),
        F.concat(r.cast("string"), f.cast("string"), mm.cast("string")).alias("rfm_cell"))


RFM_TILE_SCORES_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
p AS (SELECT order_id, SUM(payment_value) AS pv FROM mkt_order_payments GROUP BY 1),
lo AS (SELECT l.order_id, o.customer_id, CAST(o.order_purchase_timestamp AS DATE) AS d, p.pv
       FROM l JOIN mkt_orders o USING (order_id) LEFT JOIN p ON p.order_id = l.order_id),
snap AS (SELECT MAX(d) AS s FROM lo),
c AS (SELECT cu.customer_unique_id, CAST(date_diff('day', MAX(lo.d), ANY_VALUE(snap.s)) AS INT) AS recency_days,
             COUNT(DISTINCT lo.order_id) AS frequency, CAST(ROUND(SUM(lo.pv), 2) AS DECIMAL(18,2)) AS monetary
      FROM lo JOIN mkt_customers cu ON lo.customer_id = cu.customer_id CROSS JOIN snap GROUP BY 1),
s AS (SELECT *, CAST(NTILE(5) OVER (ORDER BY recency_days DESC, customer_unique_id) AS INT) AS r_score,
             CAST(NTILE(5) OVER (ORDER BY frequency, customer_unique_id) AS INT) AS f_score,
             CAST(NTILE(5) OVER (ORDER BY monetary NULLS LAST, customer_unique_id) AS INT) AS m_score FROM c)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell FROM s
"""


def _delivered_lines(m: Market, *columns: str) -> DataFrame:
    return order_lines(m, *columns).where((F.col("order_status") == "delivered")
                                & F.col("order_delivered_customer_date").isNotNull())


def on_time_by_seller_state(spark: SparkSession, base: str) -> DataFrame:
    """Share of delivered lines that arrived by the estimated date, per seller state."""
    m = Market(spark, base)
    on_time = (F.col("order_delivered_customer_date").cast("date")
               <= F.col("order_estimated_delivery_date").cast("date"))
    per_seller = _delivered_lines(m, "seller_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(on_time).alias("on_time"))
    per = with_seller_state(per_seller, m).groupBy("seller_state").agg(
        F.sum("n").alias("n_deliveries"), F.sum("on_time").alias("n_on_time"))
    return per.withColumn("on_time_delivery_pct", round_half_up(
        F.col("n_on_time").cast("decimal(20,0)") * 100 / F.col("n_deliveries"), 2).cast(MONEY))


ON_TIME_BY_SELLER_STATE_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items)
SELECT s.seller_state, COUNT(*) AS n_deliveries,
  COUNT(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE) <= CAST(o.order_estimated_delivery_date AS DATE)) AS n_on_time,
  CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE) <= CAST(o.order_estimated_delivery_date AS DATE)) / COUNT(*), 2) AS DECIMAL(18,2)) AS on_time_delivery_pct
FROM l JOIN mkt_orders o USING (order_id) JOIN mkt_sellers s ON s.seller_id = l.seller_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1
"""


def delivery_days_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Mean delivery time in calendar days per category over delivered lines."""
    m = Market(spark, base)
    days = F.datediff(F.col("order_delivered_customer_date").cast("date"), F.col("purchase_date"))
    per_product = _delivered_lines(m, "product_id").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(days).alias("days"))
    per = with_category(per_product, m).groupBy("category").agg(F.sum("n").alias("n_items"), F.sum("days").alias("_days"))
    return per.select("category", "n_items", round_half_up(
        F.col("_days").cast("decimal(20,0)") / F.col("n_items"), 2).cast(MONEY).alias("avg_delivery_days"))


DELIVERY_DAYS_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
c AS (SELECT p.product_id, COALESCE(t.product_category_name_english, 'unknown') AS category
      FROM mkt_products p LEFT JOIN mkt_category_translation t
      ON p.product_category_name = t.product_category_name)
SELECT c.category, COUNT(*) AS n_items,
  CAST(ROUND(AVG(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE))), 2) AS DECIMAL(18,2)) AS avg_delivery_days
FROM l JOIN mkt_orders o USING (order_id) JOIN c USING (product_id)
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1
"""


def _line_payment_types(m: Market) -> DataFrame:
    return line_payments_by_order(m).where(F.col("payment_type").isNotNull()).groupBy("payment_type").agg(
            F.sum(F.col("payment_value") * F.col("n_lines")).alias("revenue"))


def payment_type_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Line-weighted payment revenue per payment type with its share."""
    per = _line_payment_types(Market(spark, base))
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select("payment_type", round_half_up("revenue", 2).cast(MONEY).alias("revenue"),
                      rounded_ratio(F.col("revenue") * 100, total).cast(MONEY).alias("pct_of_revenue"))


PAYMENT_TYPE_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
n AS (SELECT order_id, COUNT(*) AS n_lines FROM l JOIN mkt_orders o USING (order_id) GROUP BY 1),
pt AS (SELECT order_id, payment_type, COUNT(*) AS k FROM mkt_order_payments GROUP BY 1, 2),
mt AS (SELECT order_id, payment_type FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY k DESC, payment_type) AS r FROM pt) WHERE r = 1),
p AS (SELECT order_id, SUM(payment_value) AS pv FROM mkt_order_payments GROUP BY 1),
r AS (SELECT mt.payment_type, SUM(p.pv * n.n_lines) AS revenue FROM n JOIN p USING (order_id) JOIN mt USING (order_id) GROUP BY 1)
SELECT payment_type, CAST(ROUND(revenue, 2) AS DECIMAL(18,2)) AS revenue,
       CAST(ROUND(100 * revenue / SUM(revenue) OVER (), 2) AS DECIMAL(18,2)) AS pct_of_revenue FROM r
"""


def installments_by_review(spark: SparkSession, base: str) -> DataFrame:
    """Line-weighted mean installments and payment per order review score."""
    m = Market(spark, base)
    orders = line_payments_by_order(m).join(order_reviews(m.reviews), ORDER_KEY).where(F.col("review_score").isNotNull())
    n = F.col("n_lines")
    per = orders.groupBy("review_score").agg(
        F.sum(n).alias("n_items"),
        F.sum(n * F.col("payment_installments")).alias("_inst"), F.sum(F.when(F.col("payment_installments").isNotNull(), n)).alias("_ni"),
        F.sum(n * F.col("payment_value")).alias("_pay"), F.sum(F.when(F.col("payment_value").isNotNull(), n)).alias("_np"))
    return per.select(
        "review_score", "n_items",
        round_half_up(F.try_divide(F.col("_inst").cast("decimal(20,0)"), F.col("_ni")), 2)
        .cast(MONEY).alias("avg_installments"),
        round_half_up(F.try_divide(F.col("_pay"), F.col("_np")), 2).cast(MONEY).alias("avg_payment_value"))


INSTALLMENTS_BY_REVIEW_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
p AS (SELECT order_id, SUM(payment_value) AS pv, MAX(payment_installments) AS inst FROM mkt_order_payments GROUP BY 1),
r AS (SELECT order_id, CAST(ROUND_EVEN(AVG(review_score), 0) AS INT) AS review_score FROM mkt_order_reviews GROUP BY 1)
SELECT r.review_score, COUNT(*) AS n_items,
       CAST(ROUND(AVG(p.inst), 2) AS DECIMAL(18,2)) AS avg_installments,
       CAST(ROUND(AVG(p.pv), 2) AS DECIMAL(18,2)) AS avg_payment_value
FROM l JOIN mkt_orders o USING (order_id) JOIN r ON r.order_id = l.order_id LEFT JOIN p ON p.order_id = l.order_id
GROUP BY 1
"""


def monthly_seasonality(spark: SparkSession, base: str) -> DataFrame:
    """Item revenue by month of the year across years, with the mean per year."""
    monthly = _monthly_price(Market(spark, base))
    per = monthly.groupBy("month").agg(F.count(F.lit(1)).alias("n_years_with_sales"),
                                       F.sum("revenue").alias("_total"))
    name = F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMMM")
    return per.select("month", name.alias("month_name"), "n_years_with_sales",
                      round_half_up("_total", 2).cast(MONEY).alias("total_revenue"),
                      round_half_up(F.col("_total") / F.col("n_years_with_sales"), 2)
                      .cast(MONEY).alias("avg_revenue_per_year"))


MONTHLY_SEASONALITY_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
m AS (SELECT year(o.order_purchase_timestamp) AS y, CAST(month(o.order_purchase_timestamp) AS INT) AS month,
             SUM(l.price) AS revenue FROM l JOIN mkt_orders o USING (order_id) GROUP BY 1, 2)
SELECT month, monthname(make_date(2000, month, 1)) AS month_name, COUNT(*) AS n_years_with_sales,
       CAST(ROUND(SUM(revenue), 2) AS DECIMAL(18,2)) AS total_revenue,
       CAST(ROUND(SUM(revenue) / COUNT(*), 2) AS DECIMAL(18,2)) AS avg_revenue_per_year
FROM m GROUP BY 1
"""


def best_category_per_quarter(spark: SparkSession, base: str) -> DataFrame:
    """The highest-revenue category of every calendar quarter."""
    m = Market(spark, base)
    per_product = order_lines(m, "product_id", "price").groupBy(
        F.year("purchase_date").alias("year"), F.quarter("purchase_date").alias("quarter"), "product_id").agg(F.sum("price").alias("price"))
    per = with_category(per_product, m).groupBy("year", "quarter", "category").agg(F.sum("price").alias("revenue"))
    w = Window.partitionBy("year", "quarter").orderBy(F.desc("revenue"), F.asc("category"))
    return (per.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("year", "quarter", "category", F.col("revenue").cast(MONEY).alias("revenue")))


BEST_CATEGORY_PER_QUARTER_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
c AS (SELECT p.product_id, COALESCE(t.product_category_name_english, 'unknown') AS category
      FROM mkt_products p LEFT JOIN mkt_category_translation t
      ON p.product_category_name = t.product_category_name),
r AS (SELECT CAST(year(o.order_purchase_timestamp) AS INT) AS year, CAST(quarter(o.order_purchase_timestamp) AS INT) AS quarter,
             c.category, SUM(l.price) AS revenue
      FROM l JOIN mkt_orders o USING (order_id) JOIN c USING (product_id) GROUP BY 1, 2, 3)
SELECT year, quarter, category, CAST(revenue AS DECIMAL(18,2)) AS revenue FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, quarter ORDER BY revenue DESC, category) AS rn FROM r) WHERE rn = 1
"""


def order_values(m: Market) -> DataFrame:
    """Per order with lines: summed line price and the buyer's state."""
    return order_totals(m, "price").withColumnRenamed("price", "order_value").join(buyers(m).select("customer_id", "customer_state"), "customer_id", "inner")


def order_value_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Mean, median and 90th percentile of order value per buyer state (exact)."""
    orders = order_values(Market(spark, base))
    stats = orders.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n_orders"),
                                                 F.sum("order_value").alias("_total"))
    q = exact_quantiles(orders, "order_value", [0.5, 0.9], ["customer_state"], names=["_p50", "_p90"])
    return stats.join(q.drop("n"), "customer_state").select(
        "customer_state", "n_orders",
        rounded_ratio("_total", "n_orders").cast(MONEY).alias("mean_order_value"),
        round_half_up("_p50", 2).cast(MONEY).alias("median_order_value"),
        round_half_up("_p90", 2).cast(MONEY).alias("p90_order_value"))


ORDER_VALUE_BY_STATE_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
v AS (SELECT l.order_id, c.customer_state, SUM(l.price) AS ov
      FROM l JOIN mkt_orders o USING (order_id) JOIN mkt_customers c ON o.customer_id = c.customer_id GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_state ORDER BY ov) - 1 AS i,
             COUNT(*) OVER (PARTITION BY customer_state) AS n FROM v),
q AS (SELECT customer_state, p, CAST(p AS DECIMAL(38,12)) * (n - 1) AS pos FROM (SELECT DISTINCT customer_state, n FROM r)
      CROSS JOIN (VALUES (0.5), (0.9)) t(p)),
x AS (SELECT q.customer_state, q.p,
             MAX(CASE WHEN r.i = FLOOR(q.pos) THEN r.ov END) AS v0, MAX(CASE WHEN r.i = CEIL(q.pos) THEN r.ov END) AS v1,
             ANY_VALUE(q.pos - FLOOR(q.pos)) AS f
      FROM q JOIN r USING (customer_state) GROUP BY 1, 2),
y AS (SELECT customer_state, p, v0 + (v1 - v0) * f AS val FROM x)
SELECT customer_state, COUNT(*) AS n_orders,
  CAST(ROUND(SUM(ov) / COUNT(*), 2) AS DECIMAL(18,2)) AS mean_order_value,
  CAST(ROUND((SELECT val FROM y WHERE y.customer_state = v.customer_state AND p = 0.5), 2) AS DECIMAL(18,2)) AS median_order_value,
  CAST(ROUND((SELECT val FROM y WHERE y.customer_state = v.customer_state AND p = 0.9), 2) AS DECIMAL(18,2)) AS p90_order_value
FROM v GROUP BY 1
"""


def category_mix(spark: SparkSession, base: str) -> DataFrame:
    """Each category's share of item revenue, every distinct line once."""
    m = Market(spark, base)
    per = with_category(product_totals(m, "price"), m).groupBy("category").agg(F.sum("price").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select("category", F.col("revenue").cast(MONEY).alias("revenue"),
                      rounded_ratio(F.col("revenue") * 100, total).cast(MONEY).alias("mix_pct"))


CATEGORY_MIX_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
c AS (SELECT p.product_id, COALESCE(t.product_category_name_english, 'unknown') AS category
      FROM mkt_products p LEFT JOIN mkt_category_translation t
      ON p.product_category_name = t.product_category_name),
r AS (SELECT c.category, SUM(l.price) AS revenue FROM l JOIN mkt_orders o USING (order_id) JOIN c USING (product_id) GROUP BY 1)
SELECT category, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(ROUND(100 * revenue / SUM(revenue) OVER (), 2) AS DECIMAL(18,2)) AS mix_pct FROM r
"""
