"""Further reports in the same domain: the worst-null columns, delivery
performance per seller-to-buyer state lane and the spacing of repeat orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, rounded_ratio
from emporium.operators.lines import ORDER_KEY, buyers, order_lines, with_seller_state
from emporium.operators.ranking import asc, row_numbers
from emporium.plans.profiling import null_profile
from emporium.sources.market import RAW_TABLES, Market


def null_ranking(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """Columns of the raw tables that have nulls, worst share first."""
    m = Market(spark, base)
    prof = reduce(DataFrame.unionByName, [null_profile(name, m.table(name)) for name in RAW_TABLES])
    return (prof.where(F.col("nulls") > 0).orderBy(F.desc("null_pct"), F.desc("nulls"), "table_name", "column_name").limit(top)
            .select("table_name", "column_name", "nulls", "null_pct"))


def delivery_lane_times(spark: SparkSession, base: str) -> DataFrame:
    """Per (seller state, buyer state) lane over delivered lines with a
    delivery date: lines, orders, mean calendar delivery days and on-time share."""
    m = Market(spark, base)
    lines = order_lines(m, "seller_id").where((F.col("order_status") == "delivered")
                                              & F.col("order_delivered_customer_date").isNotNull())
    per_order = with_seller_state(lines, m).groupBy(ORDER_KEY, "customer_id", "seller_state").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.first(F.datediff(F.col("order_delivered_customer_date").cast("date"), F.col("purchase_date"))).alias("_days"),
        F.first((F.col("order_delivered_customer_date").cast("date")
                 <= F.col("order_estimated_delivery_date").cast("date")).cast("int")).alias("_on_time"))
    lanes = per_order.join(buyers(m).select("customer_id", "customer_state"), "customer_id").groupBy(
        "seller_state", "customer_state").agg(
        F.sum("_lines").cast("long").alias("n_lines"), F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("_days") * F.col("_lines")).alias("_d"), F.sum(F.col("_on_time") * F.col("_lines")).alias("_o"))
    return lanes.select(
        "seller_state", "customer_state", "n_lines", "n_orders",
        rounded_ratio("_d", "n_lines").cast(MONEY).alias("avg_delivery_days"),
        rounded_ratio(F.col("_o") * 100, "n_lines").cast(MONEY).alias("on_time_pct"))


DELIVERY_LANE_TIMES_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
k AS (SELECT s.seller_state, c.customer_state, l.order_id,
             date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS d,
             CAST(o.order_delivered_customer_date AS DATE) <= CAST(o.order_estimated_delivery_date AS DATE) AS ot
      FROM l JOIN mkt_orders o USING (order_id) JOIN mkt_sellers s ON s.seller_id = l.seller_id
      JOIN mkt_customers c ON c.customer_id = o.customer_id
      WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL)
SELECT seller_state, customer_state, COUNT(*) AS n_lines, COUNT(DISTINCT order_id) AS n_orders,
       CAST(ROUND(AVG(d), 2) AS DECIMAL(18,2)) AS avg_delivery_days,
       CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE ot) / COUNT(*), 2) AS DECIMAL(18,2)) AS on_time_pct
FROM k GROUP BY 1, 2
"""

# Bands of days between consecutive orders of one person: label, lower and
# upper bound (inclusive); the last band is open-ended.
GAP_BANDS = (("same week", 0, 7), ("within a month", 8, 30), ("within a quarter", 31, 90),
             ("within half a year", 91, 182), ("within a year", 183, 365), ("over a year", 366, None))


def repeat_purchase_gaps(spark: SparkSession, base: str) -> DataFrame:
    """How many days pass between a person's consecutive orders, in bands.

    Orders are numbered globally in (person, purchase time, order id) order
    and each is paired with the one numbered just before it, so a person with
    a huge order history is spread over many tasks rather than one window.
    """
    m = Market(spark, base)
    orders = m.orders.select(ORDER_KEY, "customer_id", "order_purchase_timestamp").join(
        buyers(m).select("customer_id", "customer_unique_id"), "customer_id")
    numbered, _ = row_numbers(orders, [asc("customer_unique_id"), asc("order_purchase_timestamp"), asc(ORDER_KEY)],
                              out="_rn")
    prev = numbered.select((F.col("_rn") + 1).alias("_rn"), F.col("customer_unique_id").alias("_p"),
                           F.col("order_purchase_timestamp").alias("_prev_ts"))
    gaps = numbered.join(prev, "_rn").where(F.col("_p") == F.col("customer_unique_id")).select(
        F.datediff(F.col("order_purchase_timestamp").cast("date"), F.col("_prev_ts").cast("date")).alias("gap"))
    band = F.lit(None).cast("string")
    for label, lo, hi in reversed(GAP_BANDS):
        cond = (F.col("gap") >= lo) if hi is None else F.col("gap").between(lo, hi)
        band = F.when(cond, F.lit(label)).otherwise(band)
    counted = gaps.groupBy(band.alias("gap_band")).agg(F.count(F.lit(1)).alias("n"))
    bands = spark.createDataFrame([(label, lo, hi) for label, lo, hi in GAP_BANDS],
                                  "gap_band string, lower_days int, upper_days int")
    total = counted.agg(F.sum("n").alias("_all"))
    # Six bands: both small lookups have a fixed size.
    return (F.broadcast(bands).join(counted, "gap_band", "left").crossJoin(F.broadcast(total))
            .select("gap_band", "lower_days", "upper_days", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.try_divide(F.coalesce("n", F.lit(0)) * F.lit(100.0), F.col("_all")).alias("pct")))


REPEAT_PURCHASE_GAPS_SQL = """
WITH o AS (SELECT c.customer_unique_id AS p, o.order_purchase_timestamp AS ts, o.order_id
           FROM mkt_orders o JOIN mkt_customers c ON o.customer_id = c.customer_id),
g AS (SELECT date_diff('day', CAST(LAG(ts) OVER (PARTITION BY p ORDER BY ts, order_id) AS DATE), CAST(ts AS DATE)) AS gap FROM o),
b(gap_band, lower_days, upper_days) AS (VALUES ('same week', 0, 7), ('within a month', 8, 30), ('within a quarter', 31, 90),
   ('within half a year', 91, 182), ('within a year', 183, 365), ('over a year', 366, NULL)),
c AS (SELECT b.gap_band, COUNT(g.gap) AS n FROM b LEFT JOIN g ON g.gap >= b.lower_days AND (b.upper_days IS NULL OR g.gap <= b.upper_days)
      GROUP BY 1)
SELECT b.gap_band, CAST(b.lower_days AS INT) AS lower_days, CAST(b.upper_days AS INT) AS upper_days, c.n,
       100.0 * c.n / NULLIF((SELECT SUM(n) FROM c), 0) AS pct FROM b JOIN c USING (gap_band)
"""


def _null_ranking_sql() -> str:
    from emporium.plans.profiling import COLUMN_PROFILE_SQL

    return ("WITH cp AS (" + COLUMN_PROFILE_SQL + ")\nSELECT table_name, column_name, nulls, null_pct FROM cp "
            "WHERE nulls > 0 ORDER BY null_pct DESC, nulls DESC, table_name, column_name LIMIT 20")


NULL_RANKING_SQL = _null_ranking_sql()


def _clipped(df: DataFrame, column: str, cap: float) -> DataFrame:
    v = F.col(column).cast("double")
    return df.select(F.when(v > F.lit(cap), F.lit(cap)).otherwise(v).alias("v"))


def discrepancy_histogram(spark: SparkSession, base: str, cap: float = 50.0, bins: int = 60) -> DataFrame:
    """Payment-versus-items discrepancy percentages, capped at 50, in 60 bins."""
    from emporium.operators.histogram import equal_width_histogram
    from emporium.plans.quality import reconciliation

    return equal_width_histogram(_clipped(reconciliation(Market(spark, base)), "discrepancy_pct", cap), "v", bins)


def frequency_histogram(spark: SparkSession, base: str, cap: float = 10.0, bins: int = 10) -> DataFrame:
    """Orders per RFM customer, capped at 10, in 10 bins."""
    from emporium.operators.histogram import equal_width_histogram
    from emporium.plans.rfm import rfm_metrics

    return equal_width_histogram(_clipped(rfm_metrics(Market(spark, base)), "frequency", cap), "v", bins)


def recency_histogram(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    """Days since each RFM customer's latest order, in 50 bins."""
    from emporium.operators.histogram import equal_width_histogram
    from emporium.plans.rfm import rfm_metrics

    return equal_width_histogram(rfm_metrics(Market(spark, base)), "recency", bins)


def _histogram_sqls() -> tuple[str, str, str]:
    from emporium.plans.profiling import histogram_sql
    from emporium.plans.quality import PAYMENT_RECONCILIATION_SQL

    people = """
SELECT c.customer_unique_id, COUNT(*) AS frequency, MAX(CAST(o.order_purchase_timestamp AS DATE)) AS last_d
FROM mkt_orders o JOIN mkt_customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_id IN (SELECT order_id FROM mkt_order_items) GROUP BY 1
"""
    disc = histogram_sql("SELECT CASE WHEN discrepancy_pct > 50 THEN 50.0 ELSE discrepancy_pct END AS v FROM ("
                         + PAYMENT_RECONCILIATION_SQL + ") r WHERE discrepancy_pct IS NOT NULL", 60)
    freq = histogram_sql("SELECT CAST(CASE WHEN frequency > 10 THEN 10 ELSE frequency END AS DOUBLE) AS v FROM ("
                         + people + ") p", 10)
    rec = histogram_sql("SELECT CAST(date_diff('day', last_d, (SELECT MAX(last_d) FROM (" + people
                        + ") q)) AS DOUBLE) AS v FROM (" + people + ") p", 50)
    return disc, freq, rec


DISCREPANCY_HISTOGRAM_SQL, FREQUENCY_HISTOGRAM_SQL, RECENCY_HISTOGRAM_SQL = _histogram_sqls()
