"""Data-quality audits of the raw tables: key uniqueness, missing delivery
dates, review comments, delivery-time anomalies, payment reconciliation,
coordinate density and category coverage.  Audits report; only the star
publish fails on violations."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, fractional_days, round_half_even, rounded_ratio
from emporium.operators.lines import ORDER_KEY
from emporium.operators.quantiles import exact_quantiles
from emporium.plans.star import write_verified
from emporium.session import work_dir
from emporium.sources.market import Market

log = logging.getLogger(__name__)

# Tables and the key column checked for repeats.
KEY_COLUMNS = (
    ("mkt_orders", "order_id"),
    ("mkt_customers", "customer_id"),
    ("mkt_products", "product_id"),
    ("mkt_sellers", "seller_id"),
    ("mkt_order_reviews", "review_id"),
)


def duplicate_keys(df: DataFrame, table: str, key: str, examples: int = 5) -> DataFrame:
    """Surplus occurrences of ``key`` (null is one value) and up to five
    repeated values, most frequent first, ties by value."""
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    surplus = per.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicates"))
    top = (per.where(F.col("n") > 1).orderBy(F.desc("n"), F.asc(key)).limit(examples)
           .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("o"), F.col(key).cast("string").alias("k"))))
                .alias("_ex")))
    return surplus.crossJoin(top).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "duplicates",
        F.coalesce(F.transform("_ex", lambda x: x["k"]), F.array().cast("array<string>")).alias("examples"),
        (F.col("duplicates") == 0).alias("ok"))


def duplicate_key_count(spark: SparkSession, base: str) -> DataFrame:
    """Repeated key values in the five keyed tables; repeats only warn."""
    m = Market(spark, base)
    parts = [duplicate_keys(m.table(t), t, k) for t, k in KEY_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_KEY_COUNT_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column,
  (SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM {t} GROUP BY {k})) AS duplicates,
  COALESCE((SELECT list(CAST(k AS VARCHAR) ORDER BY n DESC, k ASC NULLS FIRST) FROM
     (SELECT {k} AS k, COUNT(*) AS n FROM {t} GROUP BY 1 HAVING COUNT(*) > 1 ORDER BY n DESC, k ASC NULLS FIRST LIMIT 5)), []) AS examples,
  (SELECT COALESCE(SUM(n - 1), 0) = 0 FROM (SELECT COUNT(*) AS n FROM {t} GROUP BY {k})) AS ok"""
    for t, k in KEY_COLUMNS)


def key_uniqueness_report(spark: SparkSession, base: str) -> DataFrame:
    """PASS/FAIL uniqueness of the order, buyer and order-line keys."""
    m = Market(spark, base)
    single = [(m.orders, "mkt_orders", "order_id"), (m.customers, "mkt_customers", "customer_id")]
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct"))
             .select(F.lit(t).alias("table_name"), F.lit(key).alias("key"), "rows", "distinct")
             for df, t, key in single]
    parts.append(m.items.agg(F.count(F.lit(1)).alias("rows"),
                             F.count_distinct(F.struct("order_id", "order_item_id")).alias("distinct"))
                 .select(F.lit("mkt_order_items").alias("table_name"), F.lit("(order_id, order_item_id)").alias("key"),
                         "rows", "distinct"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    dup = F.col("rows") - F.col("distinct")
    return out.select("table_name", "key", "rows", "distinct", dup.alias("duplicates"),
                      F.when(dup == 0, "PASS").otherwise("FAIL").alias("status"))


KEY_UNIQUENESS_REPORT_SQL = """
SELECT 'mkt_orders' AS table_name, 'order_id' AS key, COUNT(*) AS rows, COUNT(DISTINCT order_id) AS "distinct",
       COUNT(*) - COUNT(DISTINCT order_id) AS duplicates, CASE WHEN COUNT(*) = COUNT(DISTINCT order_id) THEN 'PASS' ELSE 'FAIL' END AS status FROM mkt_orders
UNION ALL SELECT 'mkt_customers', 'customer_id', COUNT(*), COUNT(DISTINCT customer_id), COUNT(*) - COUNT(DISTINCT customer_id),
       CASE WHEN COUNT(*) = COUNT(DISTINCT customer_id) THEN 'PASS' ELSE 'FAIL' END FROM mkt_customers
UNION ALL SELECT 'mkt_order_items', '(order_id, order_item_id)', COUNT(*), COUNT(DISTINCT (order_id, order_item_id)),
       COUNT(*) - COUNT(DISTINCT (order_id, order_item_id)),
       CASE WHEN COUNT(*) = COUNT(DISTINCT (order_id, order_item_id)) THEN 'PASS' ELSE 'FAIL' END FROM mkt_order_items
"""


def null_delivery_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Orders without a customer delivery date, by status."""
    o = Market(spark, base).orders
    return o.where(F.col("order_delivered_customer_date").isNull()).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n"))


NULL_DELIVERY_BY_STATUS_SQL = """
SELECT order_status, COUNT(*) AS n FROM mkt_orders WHERE order_delivered_customer_date IS NULL GROUP BY 1
"""


def review_comment_presence(spark: SparkSession, base: str) -> DataFrame:
    """Reviews with and without a comment: count, share and mean score."""
    r = Market(spark, base).reviews
    per = r.groupBy(F.col("review_comment_message").isNotNull().alias("has_comment")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("_s"), F.count("review_score").alias("_k"))
    total = F.sum("n").over(Window.partitionBy())
    return per.select("has_comment", "n",
                      rounded_ratio(F.col("n") * 100, total, 1, half_even=True).cast("double").alias("pct"),
                      rounded_ratio("_s", "_k", half_even=True)
                      .cast("double").alias("avg_score"))


REVIEW_COMMENT_PRESENCE_SQL = """
SELECT review_comment_message IS NOT NULL AS has_comment, COUNT(*) AS n,
       CAST(ROUND_EVEN(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 1) AS DOUBLE) AS pct,
       CAST(ROUND_EVEN(CAST(SUM(review_score) AS DECIMAL(38,10)) / COUNT(review_score), 2) AS DOUBLE) AS avg_score
FROM mkt_order_reviews GROUP BY 1
"""


def _delivered_with_days(m: Market) -> DataFrame:
    return m.orders.where(F.col("order_status") == "delivered").withColumn(
        "delivery_days", fractional_days("order_purchase_timestamp", "order_delivered_customer_date"))


def anomalies() -> tuple:
    """The two delivery-time anomalies as (name, condition) pairs."""
    return (("negative_delivery", F.col("delivery_days") < 0), ("over_90_days", F.col("delivery_days") > 90))


def delivery_anomaly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Delivered orders with negative or over-90-day delivery times."""
    d = _delivered_with_days(Market(spark, base))
    one = d.agg(F.count(F.lit(1)).alias("_all"), *[F.count_if(c).alias(name) for name, c in anomalies()])
    rows = F.array(*[F.struct(F.lit(name).alias("anomaly"), F.col(name).alias("n")) for name, _ in anomalies()])
    return one.select("_all", F.inline(rows)).select(
        "anomaly", "n", rounded_ratio(F.col("n") * 100, "_all", 3, half_even=True).cast("double").alias("pct_of_delivered"))


_DELIVERED_SQL = """
WITH d AS (SELECT *, epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 86400000000.0 AS delivery_days
           FROM mkt_orders WHERE order_status = 'delivered')
"""

DELIVERY_ANOMALY_COUNTS_SQL = _DELIVERED_SQL + """
SELECT 'negative_delivery' AS anomaly, COUNT(*) FILTER (WHERE delivery_days < 0) AS n,
       CAST(ROUND_EVEN(100.0 * COUNT(*) FILTER (WHERE delivery_days < 0) / COUNT(*), 3) AS DOUBLE) AS pct_of_delivered FROM d
UNION ALL SELECT 'over_90_days', COUNT(*) FILTER (WHERE delivery_days > 90),
       CAST(ROUND_EVEN(100.0 * COUNT(*) FILTER (WHERE delivery_days > 90) / COUNT(*), 3) AS DOUBLE) FROM d
"""


def delivery_anomaly_examples(spark: SparkSession, base: str, per_anomaly: int = 5) -> DataFrame:
    """The five lowest order ids of each delivery anomaly."""
    d = _delivered_with_days(Market(spark, base))
    cols = ["order_id", "order_purchase_timestamp", "order_delivered_customer_date", "delivery_days"]
    parts = [d.where(cond).select(*cols).orderBy("order_id").limit(per_anomaly)
             .select(F.lit(name).alias("anomaly"), *cols) for name, cond in anomalies()]
    return parts[0].unionByName(parts[1])


DELIVERY_ANOMALY_EXAMPLES_SQL = _DELIVERED_SQL + """
SELECT * FROM (SELECT 'negative_delivery' AS anomaly, order_id, order_purchase_timestamp, order_delivered_customer_date, delivery_days
               FROM d WHERE delivery_days < 0 ORDER BY order_id LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'over_90_days', order_id, order_purchase_timestamp, order_delivered_customer_date, delivery_days
               FROM d WHERE delivery_days > 90 ORDER BY order_id LIMIT 5)
"""


def reconciliation(m: Market) -> DataFrame:
    """Per order on both sides: payments against Σ(price + freight)."""
    items = m.items.groupBy(ORDER_KEY).agg(F.sum(F.col("price") + F.col("freight_value")).alias("item_total"))
    pays = m.payments.groupBy(ORDER_KEY).agg(F.sum("payment_value").alias("payment_total"))
    r = items.join(pays, ORDER_KEY).withColumn("discrepancy", F.col("payment_total") - F.col("item_total"))
    share = F.abs("discrepancy").cast("double") * 100 / F.col("item_total").cast("double")
    pct = F.when(F.col("item_total") > 0, share).otherwise(F.lit(0.0))
    mismatch = (F.col("item_total") > 0) & (F.abs("discrepancy") * 10 > F.col("item_total"))
    return r.select(ORDER_KEY, F.col("item_total").cast(MONEY).alias("item_total"),
                    F.col("payment_total").cast(MONEY).alias("payment_total"),
                    F.col("discrepancy").cast(MONEY).alias("discrepancy"),
                    pct.alias("discrepancy_pct"), mismatch.alias("mismatch"))


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Reconcile each order's payments with its items and flag mismatches over 10%."""
    return reconciliation(Market(spark, base))


PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, SUM(price + freight_value) AS item_total FROM mkt_order_items GROUP BY 1),
p AS (SELECT order_id, SUM(payment_value) AS payment_total FROM mkt_order_payments GROUP BY 1),
r AS (SELECT order_id, item_total, payment_total, payment_total - item_total AS discrepancy,
             CASE WHEN item_total > 0 THEN 100 * ABS(payment_total - item_total) / item_total ELSE 0 END AS pct
      FROM i JOIN p USING (order_id))
SELECT order_id, CAST(item_total AS DECIMAL(18,2)) AS item_total, CAST(payment_total AS DECIMAL(18,2)) AS payment_total,
       CAST(discrepancy AS DECIMAL(18,2)) AS discrepancy, CAST(pct AS DOUBLE) AS discrepancy_pct, pct > 10 AS mismatch FROM r
"""


def reconciliation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders compared, mismatches, their share and the median |discrepancy|;
    one row also when no order is on both sides."""
    r = reconciliation(Market(spark, base))
    counts = r.agg(F.count(F.lit(1)).alias("orders_reconciled"), F.count_if("mismatch").alias("mismatches"))
    med = exact_quantiles(r.select(F.abs("discrepancy").alias("a")), "a", [0.5], names=["_med"]).select("_med")
    return counts.join(F.broadcast(med), how="left").select(
        "orders_reconciled", "mismatches",
        rounded_ratio(F.col("mismatches") * 100, "orders_reconciled", half_even=True).cast("double").alias("mismatch_pct"),
        round_half_even("_med", 2).cast("double").alias("median_abs_discrepancy"))


RECONCILIATION_SUMMARY_SQL = "WITH rc AS (" + PAYMENT_RECONCILIATION_SQL.strip() + """),
a AS (SELECT ABS(discrepancy) AS a, ROW_NUMBER() OVER (ORDER BY ABS(discrepancy)) - 1 AS i, COUNT(*) OVER () AS n FROM rc)
SELECT (SELECT COUNT(*) FROM rc) AS orders_reconciled, (SELECT COUNT(*) FILTER (WHERE mismatch) FROM rc) AS mismatches,
  (SELECT CAST(ROUND_EVEN(100.0 * COUNT(*) FILTER (WHERE mismatch) / COUNT(*), 2) AS DOUBLE) FROM rc) AS mismatch_pct,
  (SELECT CAST(ROUND_EVEN((MAX(a) FILTER (WHERE i = (n - 1) // 2) + MAX(a) FILTER (WHERE i = n // 2)) / 2, 2) AS DOUBLE) FROM a) AS median_abs_discrepancy
"""


def geolocation_density(spark: SparkSession, base: str) -> DataFrame:
    """Points per zip prefix and the bounding box of the densest zip; one row
    also for an empty table."""
    g = Market(spark, base).geolocation
    per = g.groupBy("geolocation_zip_code_prefix").agg(F.count(F.lit(1)).alias("n"))
    overall = per.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("zips"), F.max("n").alias("max_points_per_zip"))
    densest = per.orderBy(F.desc("n"), F.asc("geolocation_zip_code_prefix")).limit(1).select(
        F.col("geolocation_zip_code_prefix").alias("densest_zip"))
    box = g.join(F.broadcast(densest), g["geolocation_zip_code_prefix"] == densest["densest_zip"]).groupBy("densest_zip").agg(
        F.min("geolocation_lat").alias("min_lat"), F.max("geolocation_lat").alias("max_lat"),
        F.min("geolocation_lng").alias("min_lng"), F.max("geolocation_lng").alias("max_lng"))
    return overall.join(F.broadcast(box), how="left").select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "zips", F.try_divide("rows", "zips").alias("mean_points_per_zip"),
        "max_points_per_zip", "densest_zip", "min_lat", "max_lat", "min_lng", "max_lng")


GEOLOCATION_DENSITY_SQL = """
WITH per AS (SELECT geolocation_zip_code_prefix AS z, COUNT(*) AS n FROM mkt_geolocation GROUP BY 1),
d AS (SELECT z FROM per ORDER BY n DESC, z LIMIT 1)
SELECT (SELECT COUNT(*) FROM mkt_geolocation) AS rows, (SELECT COUNT(*) FROM per) AS zips,
  (SELECT COUNT(*) FROM mkt_geolocation) * 1.0 / (SELECT COUNT(*) FROM per) AS mean_points_per_zip,
  (SELECT MAX(n) FROM per) AS max_points_per_zip, d.z AS densest_zip,
  MIN(geolocation_lat) AS min_lat, MAX(geolocation_lat) AS max_lat, MIN(geolocation_lng) AS min_lng, MAX(geolocation_lng) AS max_lng
FROM mkt_geolocation g JOIN d ON g.geolocation_zip_code_prefix = d.z GROUP BY d.z
"""


def untranslated_categories(spark: SparkSession, base: str) -> DataFrame:
    """Product categories without an English translation, with set sizes."""
    m = Market(spark, base)
    used = m.products.select("product_category_name").where(F.col("product_category_name").isNotNull()).distinct()
    known = m.translation.select("product_category_name").distinct()
    missing = used.join(known, "product_category_name", "left_anti")
    sizes = (used.agg(F.count(F.lit(1)).alias("n_product_categories"))
             .crossJoin(known.agg(F.count(F.lit(1)).alias("n_translated")))
             .crossJoin(missing.agg(F.count(F.lit(1)).alias("n_missing"))))
    return missing.crossJoin(F.broadcast(sizes))


UNTRANSLATED_CATEGORIES_SQL = """
WITH u AS (SELECT DISTINCT product_category_name FROM mkt_products WHERE product_category_name IS NOT NULL),
k AS (SELECT DISTINCT product_category_name FROM mkt_category_translation),
mi AS (SELECT * FROM u WHERE product_category_name NOT IN (SELECT product_category_name FROM k WHERE product_category_name IS NOT NULL))
SELECT product_category_name, (SELECT COUNT(*) FROM u) AS n_product_categories, (SELECT COUNT(*) FROM k) AS n_translated,
       (SELECT COUNT(*) FROM mi) AS n_missing FROM mi
"""


def valid_deliveries(m: Market, max_days: float = 90.0) -> DataFrame:
    """Delivered orders whose delivery took between 0 and ``max_days`` days."""
    d = _delivered_with_days(m)
    return d.where(F.col("delivery_days").between(0, max_days))


def valid_delivery_snapshot(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Save delivered orders with a plausible delivery time as a snapshot and
    log the kept share of delivered orders."""
    m = Market(spark, base)
    root = root or work_dir(spark, "snapshots")
    path = os.path.join(root, "orders_valid_delivery")
    kept = write_verified(valid_deliveries(m), path)
    delivered = m.orders.where(F.col("order_status") == "delivered").count()
    share = kept / delivered if delivered else None
    log.info("orders_valid_delivery: kept %d of %d delivered orders (share %s)", kept, delivered, share)
    return spark.read.parquet(path)


VALID_DELIVERY_SNAPSHOT_SQL = _DELIVERED_SQL + """
SELECT * FROM d WHERE delivery_days BETWEEN 0 AND 90
"""
