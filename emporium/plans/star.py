"""Star schema: five dimensions and an order-line fact.

The fact keeps one row per distinct order line and repeats its order's
payment, review, status and delivery dates on every line.  Publishing checks
primary and foreign keys before anything is written, writes each table, and
compares the rows written with the rows read back.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import english_category
from emporium.operators.lines import ORDER_KEY, distinct_lines, payments_and_reviews
from emporium.plans.views import assert_left_join_kept_rows
from emporium.session import checkpoint_dir, work_dir
from emporium.sources.market import Market
from emporium.sources.paths import remove_own

log = logging.getLogger(__name__)

FACT_COLUMNS = [
    "order_id", "order_item_id", "customer_id", "product_id", "seller_id", "date_id",
    "price", "freight_value", "payment_value", "payment_type", "payment_installments",
    "review_score", "order_status", "delivered_customer_date", "order_estimated_delivery_date",
]


class ConstraintViolation(RuntimeError):
    """A key check failed; nothing was published."""


def dim_customer(m: Market) -> DataFrame:
    return m.customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                              "customer_city", "customer_state")


def dim_seller(m: Market) -> DataFrame:
    return m.sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_product(m: Market) -> DataFrame:
    """Products with English category (``unknown`` when null or untranslated),
    corrected length headers and volume in cm³."""
    p = m.products.join(m.translation, "product_category_name", "left")
    return p.select(
        "product_id",
        english_category("product_category_name_english").alias("product_category_name_english"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm"))
        .cast("decimal(38,6)").alias("product_volume_cm3"),
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last purchase, inclusive."""
    bounds = orders.agg(F.min("order_purchase_timestamp").cast("date").alias("lo"),
                        F.max("order_purchase_timestamp").cast("date").alias("hi"))
    d = F.col("date_id")
    return (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("date_id"))
            .select(d, F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
                    F.quarter(d).alias("quarter"), F.year(d).alias("year"),
                    F.date_format(d, "EEEE").alias("day_of_week"),
                    (F.weekday(d) >= 5).alias("is_weekend"),
                    F.date_format(d, "MMMM").alias("month_name")))


def dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: mean coordinates and the most common city and
    state (chosen independently; the smallest text wins a tie)."""
    return geolocation.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("geolocation_lat"),
        F.avg("geolocation_lng").alias("geolocation_lng"),
        F.mode("geolocation_city", True).alias("geolocation_city"),
        F.mode("geolocation_state", True).alias("geolocation_state"),
    )


def fact_lines(m: Market) -> DataFrame:
    """The distinct lines that the fact holds one row for."""
    return distinct_lines(m.items, "product_id", "seller_id", "price", "freight_value")


def fact_order_item(m: Market) -> DataFrame:
    """The order-line fact over distinct lines.

    Orders, payments and reviews meet first, one row per order each, so that
    the lines take part in a single join, whose large orders adaptive execution
    can split.
    """
    orders = m.orders.select(
        ORDER_KEY, "customer_id", "order_status",
        F.col("order_purchase_timestamp").cast("date").alias("date_id"),
        F.col("order_delivered_customer_date").cast("date").alias("delivered_customer_date"),
        F.col("order_estimated_delivery_date").cast("date").alias("order_estimated_delivery_date"))
    facts = orders.join(payments_and_reviews(m.payments, m.reviews), ORDER_KEY, "full")
    return fact_lines(m).join(facts, ORDER_KEY, "left").select(*FACT_COLUMNS)


def star_tables(m: Market) -> dict[str, DataFrame]:
    return {
        "dim_customer": dim_customer(m),
        "dim_product": dim_product(m),
        "dim_seller": dim_seller(m),
        "dim_date": dim_date(m.orders),
        "dim_geolocation": dim_geolocation(m.geolocation),
        "fact_order_item": fact_order_item(m),
    }


def _pk_check(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows with a null key part, plus each key value's rows beyond the first."""
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    keyed = df.select(*keys, null_part.alias("_null"))
    per = keyed.groupBy(*keys, "_null").agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(F.col("_n") - 1)), F.lit(0))
                   .cast("long").alias("violations")) \
        .select(F.lit("pk_" + "_".join(keys)).alias("check_name"), F.lit(table).alias("table_name"), "violations")


def _fk_check(fact: DataFrame, dim: DataFrame, column: str, dim_table: str) -> DataFrame:
    """Fact rows whose non-null key is absent from the dimension.  Fact keys
    are counted per distinct value first (map-side), so the anti-join moves
    one row per product, seller or day rather than one per line."""
    keys = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    orphans = keys.join(dim.select(column).distinct(), column, "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit("fk_" + column).alias("check_name"), F.lit("fact_order_item").alias("table_name"), "violations")


def constraint_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, not-null and foreign-key violation counts of a star."""
    fact = tables["fact_order_item"]
    parts = [
        _pk_check(tables["dim_customer"], "dim_customer", ["customer_id"]),
        _pk_check(tables["dim_product"], "dim_product", ["product_id"]),
        _pk_check(tables["dim_seller"], "dim_seller", ["seller_id"]),
        _pk_check(tables["dim_date"], "dim_date", ["date_id"]),
        _pk_check(tables["dim_geolocation"], "dim_geolocation", ["geolocation_zip_code_prefix"]),
        _pk_check(fact, "fact_order_item", ["order_id", "order_item_id"]),
        fact.agg(F.count_if(F.col("order_id").isNull()).alias("violations")).select(
            F.lit("fact_order_id_not_null").alias("check_name"), F.lit("fact_order_item").alias("table_name"),
            "violations"),
        _fk_check(fact, tables["dim_customer"], "customer_id", "dim_customer"),
        _fk_check(fact, tables["dim_product"], "product_id", "dim_product"),
        _fk_check(fact, tables["dim_seller"], "seller_id", "dim_seller"),
        _fk_check(fact, tables["dim_date"], "date_id", "dim_date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_constraint_check(spark: SparkSession, base: str) -> DataFrame:
    """Key violations of the star, with the fact over every raw line."""
    m = Market(spark, base)
    orders = m.orders.select(ORDER_KEY, "customer_id", F.col("order_purchase_timestamp").cast("date").alias("date_id"))
    keys = m.items.select(ORDER_KEY, "order_item_id", "product_id", "seller_id").join(orders, ORDER_KEY, "left")
    checkpoint_dir(spark)
    return constraint_checks(star_tables(m) | {"fact_order_item": keys.checkpoint()})  # read by six checks


def assert_constraints(checks: DataFrame) -> None:
    """Raise ``ConstraintViolation`` when any check counts a violation."""
    bad = [r for r in checks.where(F.col("violations") > 0).collect()]
    if bad:
        detail = ", ".join(f"{r.check_name}@{r.table_name}={r.violations}" for r in bad)
        raise ConstraintViolation(f"star not published: {detail}")


def write_verified(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Overwrite ``path`` with ``df``; fail unless the read-back row count
    equals the rows written (counted while writing)."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = obs.get["rows"]
    read_back = df.sparkSession.read.parquet(path).count()
    if read_back != written:
        raise RuntimeError(f"{path}: wrote {written} rows, read back {read_back}")
    return written


def publish_star(tables: dict[str, DataFrame], root: str, lines: DataFrame | None = None,
                 reports: Callable[[dict[str, DataFrame], Callable[[str, DataFrame], DataFrame]], dict[str, DataFrame]] | None = None,
                 check: Callable[[dict[str, DataFrame]], None] | None = None) -> dict[str, int]:
    """Write every table once to a staging area of this run, check keys on the
    staged copies, then publish them under ``root`` (dimensions before the
    fact, the fact partitioned by purchase month) and verify read-back counts.
    The fact is computed once; a failed check leaves the published tables as
    they were.  Given ``lines``, the fact must have as many rows.  ``reports`` may
    derive more tables from the staged star, once its keys are right; it also gets
    a function that stages a named table.  ``check`` may raise on the staged copies."""
    spark = next(iter(tables.values())).sparkSession
    staging = os.path.join(root, "_staging", uuid.uuid4().hex)

    def stage(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(os.path.join(staging, name))
        return spark.read.parquet(os.path.join(staging, name))

    try:
        staged = {name: stage(name, df) for name, df in tables.items()}
        if lines is not None:
            assert_left_join_kept_rows(lines, staged["fact_order_item"], "fact_order_item")
        assert_constraints(constraint_checks(staged))
        if reports:
            staged |= {name: stage(name, df) for name, df in reports(staged, stage).items()}
        if check:
            check(staged)
        counts = {}
        for name, df in staged.items():
            path = os.path.join(root, name)
            if name == "fact_order_item":
                counts[name] = write_verified(df.withColumn("purchase_month", F.trunc("date_id", "MM")), path,
                                              ["purchase_month"])
            else:
                counts[name] = write_verified(df, path)
            log.info("published %s: %d rows", name, counts[name])
        return counts
    finally:
        remove_own(spark, staging)


def build_star_schema(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Build, check and publish the star; returns the published fact."""
    root = root or work_dir(spark, "star")
    m = Market(spark, base)
    publish_star(star_tables(m), root, fact_lines(m))
    return spark.read.parquet(os.path.join(root, "fact_order_item")).select(*FACT_COLUMNS)


BUILD_STAR_SCHEMA_SQL = """
WITH l AS (SELECT DISTINCT * FROM mkt_order_items),
p AS (SELECT order_id, CAST(SUM(payment_value) AS DECIMAL(18,2)) AS payment_value, MAX(payment_installments) AS payment_installments
      FROM mkt_order_payments GROUP BY 1),
pt AS (SELECT order_id, payment_type, COUNT(*) AS k FROM mkt_order_payments GROUP BY 1, 2),
mt AS (SELECT order_id, payment_type FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY k DESC, payment_type) AS r FROM pt) WHERE r = 1),
rv AS (SELECT order_id, CAST(ROUND_EVEN(AVG(review_score), 0) AS INT) AS review_score FROM mkt_order_reviews GROUP BY 1)
SELECT l.order_id, l.order_item_id, o.customer_id, l.product_id, l.seller_id, CAST(o.order_purchase_timestamp AS DATE) AS date_id,
       l.price, l.freight_value, p.payment_value, mt.payment_type, p.payment_installments, rv.review_score, o.order_status,
       CAST(o.order_delivered_customer_date AS DATE) AS delivered_customer_date,
       CAST(o.order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date
FROM l LEFT JOIN mkt_orders o ON o.order_id = l.order_id LEFT JOIN p ON p.order_id = l.order_id
LEFT JOIN mt ON mt.order_id = l.order_id LEFT JOIN rv ON rv.order_id = l.order_id
"""


def dim_product_build(spark: SparkSession, base: str) -> DataFrame:
    """The product dimension."""
    return dim_product(Market(spark, base))


DIM_PRODUCT_BUILD_SQL = """
SELECT p.product_id, COALESCE(t.product_category_name_english, 'unknown') AS product_category_name_english,
       p.product_name_lenght AS product_name_length, p.product_description_lenght AS product_description_length,
       p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
       CAST(p.product_length_cm * p.product_height_cm * p.product_width_cm AS DECIMAL(38,6)) AS product_volume_cm3
FROM mkt_products p LEFT JOIN mkt_category_translation t ON p.product_category_name = t.product_category_name
"""


def dim_date_build(spark: SparkSession, base: str) -> DataFrame:
    """The calendar dimension."""
    return dim_date(Market(spark, base).orders)


DIM_DATE_BUILD_SQL = """
WITH b AS (SELECT CAST(MIN(order_purchase_timestamp) AS DATE) AS lo, CAST(MAX(order_purchase_timestamp) AS DATE) AS hi FROM mkt_orders),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_id FROM b)
SELECT date_id, CAST(day(date_id) AS INT) AS day, CAST(month(date_id) AS INT) AS month, CAST(quarter(date_id) AS INT) AS quarter,
       CAST(year(date_id) AS INT) AS year, dayname(date_id) AS day_of_week, isodow(date_id) >= 6 AS is_weekend,
       monthname(date_id) AS month_name FROM d
"""


def dim_geolocation_build(spark: SparkSession, base: str) -> DataFrame:
    """The zip-prefix dimension."""
    return dim_geolocation(Market(spark, base).geolocation)


DIM_GEOLOCATION_BUILD_SQL = """
WITH a AS (SELECT geolocation_zip_code_prefix, AVG(geolocation_lat) AS geolocation_lat, AVG(geolocation_lng) AS geolocation_lng
           FROM mkt_geolocation GROUP BY 1),
c AS (SELECT z, v FROM (SELECT geolocation_zip_code_prefix AS z, geolocation_city AS v,
        ROW_NUMBER() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY COUNT(*) DESC, geolocation_city) AS r
        FROM mkt_geolocation GROUP BY 1, 2) WHERE r = 1),
s AS (SELECT z, v FROM (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS v,
        ROW_NUMBER() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY COUNT(*) DESC, geolocation_state) AS r
        FROM mkt_geolocation GROUP BY 1, 2) WHERE r = 1)
SELECT a.*, c.v AS geolocation_city, s.v AS geolocation_state
FROM a JOIN c ON c.z = a.geolocation_zip_code_prefix JOIN s ON s.z = a.geolocation_zip_code_prefix
"""


STAR_CONSTRAINT_CHECK_SQL = """
WITH f AS (SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id,
                  CAST(o.order_purchase_timestamp AS DATE) AS date_id
           FROM mkt_order_items i LEFT JOIN mkt_orders o ON o.order_id = i.order_id),
dd AS (SELECT CAST(unnest(generate_series(CAST(MIN(order_purchase_timestamp) AS DATE), CAST(MAX(order_purchase_timestamp) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date_id FROM mkt_orders),
g AS (SELECT DISTINCT geolocation_zip_code_prefix FROM mkt_geolocation)
SELECT 'pk_customer_id' AS check_name, 'dim_customer' AS table_name,
       CAST(COUNT(*) - COUNT(DISTINCT customer_id) AS BIGINT) AS violations FROM mkt_customers
UNION ALL SELECT 'pk_product_id', 'dim_product', COUNT(*) - COUNT(DISTINCT product_id) FROM mkt_products
UNION ALL SELECT 'pk_seller_id', 'dim_seller', COUNT(*) - COUNT(DISTINCT seller_id) FROM mkt_sellers
UNION ALL SELECT 'pk_date_id', 'dim_date', COUNT(*) - COUNT(DISTINCT date_id) FROM dd
UNION ALL SELECT 'pk_geolocation_zip_code_prefix', 'dim_geolocation', COUNT(*) - COUNT(DISTINCT geolocation_zip_code_prefix) FROM g
UNION ALL SELECT 'pk_order_id_order_item_id', 'fact_order_item',
       COUNT(*) - COUNT(DISTINCT (order_id, order_item_id)) FILTER (WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) FROM f
UNION ALL SELECT 'fact_order_id_not_null', 'fact_order_item', COUNT(*) FILTER (WHERE order_id IS NULL) FROM f
UNION ALL SELECT 'fk_customer_id', 'fact_order_item', COUNT(*) FROM f WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM mkt_customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'fk_product_id', 'fact_order_item', COUNT(*) FROM f WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM mkt_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'fk_seller_id', 'fact_order_item', COUNT(*) FROM f WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM mkt_sellers WHERE seller_id IS NOT NULL)
UNION ALL SELECT 'fk_date_id', 'fact_order_item', COUNT(*) FROM f WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dd)
"""
