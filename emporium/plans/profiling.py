"""Profiles and descriptive statistics of the raw tables.

Quantiles are exact with linear interpolation at position ``q·(n−1)`` and come
from the distributed quantile operator; histograms have every bin present.
"""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, floor_days, month_start, round_half_even, rounded_ratio
from emporium.operators.histogram import equal_width_histogram
from emporium.operators.lines import ORDER_KEY
from emporium.operators.quantiles import exact_quantiles
from emporium.sources.market import RAW_TABLES, Market
from emporium.sources.schemas import DECLARED


def _table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column: type, filled and null counts, null share, distinct values."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(f"`{c}`")).alias(f"_nn{i}"), F.count_distinct(F.col(f"`{c}`")).alias(f"_nu{i}")]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
                        F.col(f"_nn{i}").alias("non_null"), F.col(f"_nu{i}").alias("n_unique"))
               for i, c in enumerate(cols)]
    nulls = F.col("_rows") - F.col("non_null")
    return one.select("_rows", F.inline(F.array(*entries))).select(
        F.lit(name).alias("table_name"), "column_name", "dtype", "non_null", nulls.alias("nulls"),
        F.when(F.col("_rows") == 0, F.lit(0.0))
        .otherwise(rounded_ratio(nulls * 100, "_rows", half_even=True).cast("double"))
        .alias("null_pct"),
        "n_unique")


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column: nulls and their share of the rows."""
    one = df.agg(F.count(F.lit(1)).alias("_rows"), F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(f"`{c}`").isNull()).alias("nulls")) for c in df.columns]).alias("_columns"))
    return one.select("_rows", F.inline("_columns")).select(
        F.lit(name).alias("table_name"), "column_name", "nulls",
        F.coalesce(rounded_ratio(F.col("nulls") * 100, "_rows", half_even=True).cast("double"), F.lit(0.0)).alias("null_pct"))


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile every column of every raw table."""
    m = Market(spark, base)
    parts = [_table_profile(name, m.table(name)) for name in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, columns and null cells of each raw table."""
    m = Market(spark, base)
    parts = []
    for name in RAW_TABLES:
        df = m.table(name)
        nulls = [F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns]
        total = nulls[0]
        for n in nulls[1:]:
            total = total + n
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), total.cast("long").alias("total_nulls"))
                     .select(F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"),
                             "total_nulls"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def purchase_window(spark: SparkSession, base: str) -> DataFrame:
    """First and last purchase, whole elapsed days and months (days ÷ 30.4)."""
    o = Market(spark, base).orders
    span = o.agg(F.min("order_purchase_timestamp").alias("earliest"), F.max("order_purchase_timestamp").alias("latest"))
    return span.select("earliest", "latest", floor_days("earliest", "latest").alias("span_days")) \
        .withColumn("span_months", F.col("span_days") / F.lit(30.4))


PURCHASE_WINDOW_SQL = """
SELECT MIN(order_purchase_timestamp) AS earliest, MAX(order_purchase_timestamp) AS latest,
  CAST(FLOOR(epoch_us(MAX(order_purchase_timestamp) - MIN(order_purchase_timestamp)) / 86400000000.0) AS INT) AS span_days,
  FLOOR(epoch_us(MAX(order_purchase_timestamp) - MIN(order_purchase_timestamp)) / 86400000000.0) / 30.4 AS span_months
FROM mkt_orders
"""


def _measures(m: Market) -> DataFrame:
    """Long form (measure, value) of payment value, item price and freight;
    every raw row counts."""
    return (m.payments.select(F.lit("payment_value").alias("measure"), F.col("payment_value").alias("value"))
            .unionByName(m.items.select(F.lit("price").alias("measure"), F.col("price").alias("value")))
            .unionByName(m.items.select(F.lit("freight_value").alias("measure"), F.col("freight_value").alias("value"))))


def _r2(c: F.Column) -> F.Column:
    return round_half_even(c, 2).cast("double")


def numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles plus p95, 2 dp."""
    values = _measures(Market(spark, base))
    basic = values.groupBy("measure").agg(
        F.count("value").alias("n"), F.sum("value").alias("_s"),
        F.stddev_samp(F.col("value").cast("double")).alias("_std"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))
    q = exact_quantiles(values, "value", [0.25, 0.5, 0.75, 0.95], ["measure"], names=["_p25", "_p50", "_p75", "_p95"])
    return basic.join(q.drop("n"), "measure", "left").select(
        "measure", "n", _r2(F.col("_s") / F.col("n")).alias("mean"), _r2(F.col("_std")).alias("std"),
        _r2(F.col("_min")).alias("min"), _r2(F.col("_p25")).alias("p25"), _r2(F.col("_p50")).alias("p50"),
        _r2(F.col("_p75")).alias("p75"), _r2(F.col("_p95")).alias("p95"), _r2(F.col("_max")).alias("max"))


_MEASURES_SQL = """
WITH v AS (SELECT 'payment_value' AS measure, payment_value AS value FROM mkt_order_payments
           UNION ALL SELECT 'price', price FROM mkt_order_items
           UNION ALL SELECT 'freight_value', freight_value FROM mkt_order_items),
r AS (SELECT measure, value, ROW_NUMBER() OVER (PARTITION BY measure ORDER BY value) - 1 AS i,
             COUNT(*) OVER (PARTITION BY measure) AS n FROM v WHERE value IS NOT NULL),
qs AS (SELECT * FROM (VALUES (0.25), (0.5), (0.75), (0.95)) t(p)),
q AS (SELECT measure, p, MAX(CASE WHEN i = FLOOR(CAST(p AS DECIMAL(38,12)) * (n - 1)) THEN value END)
        + (MAX(CASE WHEN i = CEIL(CAST(p AS DECIMAL(38,12)) * (n - 1)) THEN value END)
           - MAX(CASE WHEN i = FLOOR(CAST(p AS DECIMAL(38,12)) * (n - 1)) THEN value END))
          * ANY_VALUE(CAST(p AS DECIMAL(38,12)) * (n - 1) - FLOOR(CAST(p AS DECIMAL(38,12)) * (n - 1))) AS qv
      FROM r CROSS JOIN qs GROUP BY 1, 2)
"""

NUMERIC_SUMMARY_SQL = _MEASURES_SQL + """
SELECT v.measure, COUNT(value) AS n, CAST(ROUND_EVEN(SUM(value) / COUNT(value), 2) AS DOUBLE) AS mean,
  ROUND_EVEN(STDDEV_SAMP(CAST(value AS DOUBLE)), 2) AS std, CAST(ROUND_EVEN(MIN(value), 2) AS DOUBLE) AS min,
  CAST(ROUND_EVEN(ANY_VALUE((SELECT qv FROM q WHERE q.measure = v.measure AND p = 0.25)), 2) AS DOUBLE) AS p25,
  CAST(ROUND_EVEN(ANY_VALUE((SELECT qv FROM q WHERE q.measure = v.measure AND p = 0.5)), 2) AS DOUBLE) AS p50,
  CAST(ROUND_EVEN(ANY_VALUE((SELECT qv FROM q WHERE q.measure = v.measure AND p = 0.75)), 2) AS DOUBLE) AS p75,
  CAST(ROUND_EVEN(ANY_VALUE((SELECT qv FROM q WHERE q.measure = v.measure AND p = 0.95)), 2) AS DOUBLE) AS p95,
  CAST(ROUND_EVEN(MAX(value), 2) AS DOUBLE) AS max
FROM v GROUP BY 1
"""


def box_stats(spark: SparkSession, base: str, k: float = 1.5) -> DataFrame:
    """Quartiles and the most extreme values inside the 1.5·IQR fences."""
    values = _measures(Market(spark, base))
    q = exact_quantiles(values, "value", [0.25, 0.5, 0.75], ["measure"], names=["q1", "median", "q3"])
    reach = F.lit(decimal.Decimal(str(k))) * (F.col("q3") - F.col("q1"))
    # Exact decimal fences, so a value on a fence counts as inside.
    fenced = q.select("measure", (F.col("q1") - reach).alias("_lo"), (F.col("q3") + reach).alias("_hi"))
    # One row per measure: broadcasting the fences is bounded.
    v = values.withColumnRenamed("value", "v").join(F.broadcast(fenced), "measure")
    whiskers = v.groupBy("measure").agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"))
    return q.join(whiskers, "measure").select(
        "measure", *[F.col(c).cast("double").alias(c) for c in ("q1", "median", "q3", "lower_whisker", "upper_whisker")])


BOX_STATS_SQL = _MEASURES_SQL + """,
b AS (SELECT measure, CAST(MAX(CASE WHEN p = 0.25 THEN qv END) AS DOUBLE) AS q1, CAST(MAX(CASE WHEN p = 0.5 THEN qv END) AS DOUBLE) AS median,
             CAST(MAX(CASE WHEN p = 0.75 THEN qv END) AS DOUBLE) AS q3 FROM q GROUP BY 1)
SELECT b.measure, q1, median, q3,
  MIN(CAST(v.value AS DOUBLE)) FILTER (WHERE CAST(v.value AS DOUBLE) >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  MAX(CAST(v.value AS DOUBLE)) FILTER (WHERE CAST(v.value AS DOUBLE) <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
FROM b JOIN v USING (measure) GROUP BY 1, 2, 3, 4
"""


def payment_histogram(spark: SparkSession, base: str, bins: int = 60) -> DataFrame:
    """Histogram of payment values in 60 equal-width bins."""
    return equal_width_histogram(Market(spark, base).payments, "payment_value", bins)


def log_payment_histogram(spark: SparkSession, base: str, bins: int = 60) -> DataFrame:
    """Histogram of log10 of positive payment values in 60 equal-width bins."""
    pay = Market(spark, base).payments.where(F.col("payment_value") > 0)
    return equal_width_histogram(pay, F.log10(F.col("payment_value").cast("double")), bins)


def histogram_sql(values_sql: str, bins: int) -> str:
    """DuckDB SQL of an equal-width histogram over the column ``v`` of ``values_sql``."""
    return f"""
WITH v AS ({values_sql}),
s AS (SELECT MIN(v) AS lo0, MAX(v) AS hi0, (MAX(v) - MIN(v)) / {float(bins)} AS w FROM v),
g AS (SELECT CAST(b.range AS INT) AS bin, s.lo0 + CAST(b.range AS INT) * s.w AS lo,
             CASE WHEN s.w = 0 THEN s.hi0 ELSE s.lo0 + (CAST(b.range AS INT) + 1) * s.w END AS hi, s.w, s.hi0
      FROM range({bins}) b, s WHERE s.lo0 IS NOT NULL AND (s.w > 0 OR b.range = 0))
SELECT g.bin, g.lo, g.hi, (SELECT COUNT(*) FROM v WHERE g.w = 0 OR (v.v >= g.lo AND v.v < g.hi)
                                                   OR (g.bin = {bins - 1} AND v.v = g.hi0)) AS n FROM g
"""


PAYMENT_HISTOGRAM_SQL = histogram_sql(
    "SELECT CAST(payment_value AS DOUBLE) AS v FROM mkt_order_payments WHERE payment_value IS NOT NULL", 60)
LOG_PAYMENT_HISTOGRAM_SQL = histogram_sql(
    "SELECT log10(CAST(payment_value AS DOUBLE)) AS v FROM mkt_order_payments WHERE payment_value > 0", 60)


def value_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Frequency tables of review score, order status and payment type."""
    m = Market(spark, base)
    parts = []
    for col_name, df, scale in (("review_score", m.reviews, 1), ("order_status", m.orders, 2),
                                ("payment_type", m.payments, 2)):
        counts = (df.where(F.col(col_name).isNotNull())
                  .groupBy(F.col(col_name).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n")))
        total = F.sum("n").over(Window.partitionBy())
        parts.append(counts.select(F.lit(col_name).alias("column_name"), "value", "n",
                                   rounded_ratio(F.col("n") * 100, total, scale, half_even=True)
                                   .cast("double").alias("pct")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


VALUE_FREQUENCY_SQL = """
SELECT 'review_score' AS column_name, CAST(review_score AS VARCHAR) AS value, COUNT(*) AS n,
       CAST(ROUND_EVEN(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 1) AS DOUBLE) AS pct
FROM mkt_order_reviews WHERE review_score IS NOT NULL GROUP BY 2
UNION ALL SELECT 'order_status', order_status, COUNT(*), CAST(ROUND_EVEN(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 2) AS DOUBLE)
FROM mkt_orders WHERE order_status IS NOT NULL GROUP BY 2
UNION ALL SELECT 'payment_type', payment_type, COUNT(*), CAST(ROUND_EVEN(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 2) AS DOUBLE)
FROM mkt_order_payments WHERE payment_type IS NOT NULL GROUP BY 2
"""


def _ranked_top(counts: DataFrame, key: str, top: int, denominator: DataFrame) -> DataFrame:
    best = counts.where(F.col(key).isNotNull()).orderBy(F.desc("n"), F.asc(key)).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc(key))).cast("int"))
    return ranked.crossJoin(F.broadcast(denominator)).select(
        "rank", key, "n", rounded_ratio(F.col("n") * 100, "_all", half_even=True)
        .cast("double").alias("pct"))


def top_categories_by_lines(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """Twenty categories with the most raw order lines and their share of
    all lines; untranslated categories keep their source name."""
    m = Market(spark, base)
    cat = m.products.join(m.translation, "product_category_name", "left").select(
        "product_id", F.coalesce("product_category_name_english", "product_category_name").alias("category"))
    per_product = m.items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_product.join(cat, "product_id", "left").groupBy("category").agg(F.sum("n").alias("n"))
    total = m.items.agg(F.count(F.lit(1)).alias("_all"))
    return _ranked_top(counts, "category", top, total)


TOP_CATEGORIES_BY_LINES_SQL = """
WITH c AS (SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name) AS category
           FROM mkt_products p LEFT JOIN mkt_category_translation t ON p.product_category_name = t.product_category_name),
n AS (SELECT c.category, COUNT(*) AS n FROM mkt_order_items i LEFT JOIN c USING (product_id) GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, category) AS INT) AS rank, category, n,
       CAST(ROUND_EVEN(100.0 * n / (SELECT COUNT(*) FROM mkt_order_items), 2) AS DOUBLE) AS pct
FROM n WHERE category IS NOT NULL ORDER BY n DESC, category LIMIT 20
"""


def top_customer_states(spark: SparkSession, base: str, top: int = 15) -> DataFrame:
    """Fifteen states with the most buyer rows and their share of all rows."""
    c = Market(spark, base).customers
    counts = c.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n"))
    return _ranked_top(counts, "customer_state", top, c.agg(F.count(F.lit(1)).alias("_all")))


TOP_CUSTOMER_STATES_SQL = """
WITH n AS (SELECT customer_state, COUNT(*) AS n FROM mkt_customers GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, customer_state) AS INT) AS rank, customer_state, n,
       CAST(ROUND_EVEN(100.0 * n / (SELECT COUNT(*) FROM mkt_customers), 2) AS DOUBLE) AS pct
FROM n WHERE customer_state IS NOT NULL ORDER BY n DESC, customer_state LIMIT 15
"""


def _trimmed_trend(m: Market) -> DataFrame:
    orders = m.orders.select(ORDER_KEY, month_start("order_purchase_timestamp").alias("purchase_month"))
    paid = m.payments.groupBy(ORDER_KEY).agg(F.sum("payment_value").alias("pv"))
    per = orders.join(paid, ORDER_KEY, "left").groupBy("purchase_month").agg(
        F.count_distinct(ORDER_KEY).alias("orders"),
        F.coalesce(F.sum("pv"), F.lit(0)).cast(MONEY).alias("revenue"))
    edges = orders.agg(F.min("purchase_month").alias("_lo"), F.max("purchase_month").alias("_hi"))
    return per.crossJoin(F.broadcast(edges)).where(
        (F.col("purchase_month") > F.col("_lo")) & (F.col("purchase_month") < F.col("_hi"))).drop("_lo", "_hi")


def trimmed_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly orders and payments without the first and last (partial) months."""
    return _trimmed_trend(Market(spark, base))


TRIMMED_MONTHLY_TREND_SQL = """
WITH o AS (SELECT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m FROM mkt_orders),
p AS (SELECT order_id, SUM(payment_value) AS pv FROM mkt_order_payments GROUP BY 1),
t AS (SELECT o.m AS purchase_month, COUNT(DISTINCT o.order_id) AS orders, CAST(COALESCE(SUM(p.pv), 0) AS DECIMAL(18,2)) AS revenue
      FROM o LEFT JOIN p USING (order_id) GROUP BY 1)
SELECT * FROM t WHERE purchase_month > (SELECT MIN(m) FROM o) AND purchase_month < (SELECT MAX(m) FROM o)
"""


def peak_month(spark: SparkSession, base: str) -> DataFrame:
    """The month with the most orders inside the trimmed trend (earliest on a tie)."""
    return (_trimmed_trend(Market(spark, base)).orderBy(F.desc("orders"), F.asc("purchase_month")).limit(1)
            .select("purchase_month", "orders"))


PEAK_MONTH_SQL = "WITH tt AS (" + TRIMMED_MONTHLY_TREND_SQL.strip() + """)
SELECT purchase_month, orders FROM tt ORDER BY orders DESC, purchase_month LIMIT 1
"""

FEATURES = ["price", "freight_value", "payment_value", "review_score", "payment_installments",
            "product_weight_g", "product_volume_l"]


def order_features(m: Market) -> DataFrame:
    """Per order present in lines, payments and reviews: item sums, payment
    sum and largest installments, unrounded mean review."""
    prod = m.products.select(
        "product_id", "product_weight_g",
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).cast("double").alias("_cm3"))
    items = m.items.select(ORDER_KEY, "product_id", "price", "freight_value").join(prod, "product_id", "left")
    zero = F.lit(0.0)
    per_items = items.groupBy(ORDER_KEY).agg(
        F.coalesce(F.sum(F.col("price").cast("double")), zero).alias("price"),
        F.coalesce(F.sum(F.col("freight_value").cast("double")), zero).alias("freight_value"),
        F.coalesce(F.sum("product_weight_g"), zero).alias("product_weight_g"),
        F.coalesce(F.sum(F.col("_cm3") / 1000), zero).alias("product_volume_l"))
    per_pay = m.payments.groupBy(ORDER_KEY).agg(
        F.sum(F.col("payment_value").cast("double")).alias("payment_value"),
        F.max("payment_installments").alias("payment_installments"))
    per_rev = m.reviews.groupBy(ORDER_KEY).agg(F.avg("review_score").alias("review_score"))
    return per_items.join(per_pay, ORDER_KEY).join(per_rev, ORDER_KEY).select(
        ORDER_KEY, "price", "freight_value", "product_weight_g", "product_volume_l",
        "payment_value", "payment_installments", "review_score")


def order_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The per-order feature table."""
    return order_features(Market(spark, base))


ORDER_FEATURE_TABLE_SQL = """
WITH i AS (SELECT i.order_id, COALESCE(SUM(CAST(i.price AS DOUBLE)), 0) AS price, COALESCE(SUM(CAST(i.freight_value AS DOUBLE)), 0) AS freight_value,
                  COALESCE(SUM(p.product_weight_g), 0) AS product_weight_g,
                  COALESCE(SUM(CAST(p.product_length_cm * p.product_height_cm * p.product_width_cm AS DOUBLE) / 1000), 0) AS product_volume_l
           FROM mkt_order_items i LEFT JOIN mkt_products p USING (product_id) GROUP BY 1),
pa AS (SELECT order_id, SUM(CAST(payment_value AS DOUBLE)) AS payment_value, MAX(payment_installments) AS payment_installments FROM mkt_order_payments GROUP BY 1),
r AS (SELECT order_id, AVG(review_score) AS review_score FROM mkt_order_reviews GROUP BY 1)
SELECT i.order_id, price, freight_value, product_weight_g, product_volume_l, payment_value, payment_installments, review_score
FROM i JOIN pa USING (order_id) JOIN r USING (order_id)
"""


def order_feature_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the seven order features,
    with pairwise removal of nulls; null for constant or too few pairs."""
    f = order_features(Market(spark, base)).select(*[F.col(c).cast("double").alias(c) for c in FEATURES])
    aggs = []
    for i, a in enumerate(FEATURES):
        for b in FEATURES[i:]:
            r = F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            aggs.append(r.alias(f"{a}__{b}"))
    one = f.agg(*aggs)
    pairs = []
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES):
            src = f"{a}__{b}" if i <= j else f"{b}__{a}"
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(src).alias("r")))
    return one.select(F.inline(F.array(*pairs)))


def amounts(m: Market) -> DataFrame:
    """Every payment value, freight and price with its table, column, order and number within the order."""
    targets = [(m.payments, "mkt_order_payments", "payment_value", "payment_sequential"),
               (m.items, "mkt_order_items", "freight_value", "order_item_id"), (m.items, "mkt_order_items", "price", "order_item_id")]
    parts = [df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), ORDER_KEY,
                       F.col(number).alias("row_no"), F.col(column).alias("value")) for df, table, column, number in targets]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def with_fences(values: DataFrame, k: float) -> DataFrame:
    """``values`` with the exact fences ``_lo`` and ``_hi`` of their table and column, k interquartile ranges off the quartiles."""
    q = exact_quantiles(values, "value", [0.25, 0.75], ["table_name", "column_name"], names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    # Exact decimal fences, so half-way cents round the same way every time.
    factor = F.lit(decimal.Decimal(str(k)))
    fences = q.select("table_name", "column_name",
                      (F.col("q1") - factor * iqr).alias("_lo"), (F.col("q3") + factor * iqr).alias("_hi"))
    # One row per target: broadcasting the fences is bounded.
    return values.join(F.broadcast(fences), ["table_name", "column_name"], "left")


def outlier_rows(spark: SparkSession, base: str, k: float = 1.5) -> DataFrame:
    """The payments and order lines whose amount lies outside the 1.5·IQR fences, one row for each such amount."""
    value = F.col("value")
    side = F.when(value < F.col("_lo"), "low").when(value > F.col("_hi"), "high")
    return (with_fences(amounts(Market(spark, base)), k).withColumn("side", side).where(F.col("side").isNotNull())
            .select("table_name", "column_name", ORDER_KEY, "row_no", "value", "side"))


def iqr_outlier_report(spark: SparkSession, base: str, k: float = 1.5) -> DataFrame:
    """Values outside the 1.5·IQR fences for payment value, freight and price."""
    flagged = with_fences(amounts(Market(spark, base)), k)
    per = flagged.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).alias("outliers"),
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
    return per.select("table_name", "column_name",
                      round_half_even("_lo", 2).cast("double").alias("lower_fence"),
                      round_half_even("_hi", 2).cast("double").alias("upper_fence"), "outliers",
                      rounded_ratio(F.col("outliers") * 100, "_rows", half_even=True)
                      .cast("double").alias("pct_of_rows"))


_FENCES_SQL = """
WITH v AS (SELECT 'mkt_order_payments' AS table_name, 'payment_value' AS column_name, order_id, payment_sequential AS row_no, payment_value AS value FROM mkt_order_payments
           UNION ALL SELECT 'mkt_order_items', 'freight_value', order_id, order_item_id, freight_value FROM mkt_order_items
           UNION ALL SELECT 'mkt_order_items', 'price', order_id, order_item_id, price FROM mkt_order_items),
r AS (SELECT table_name, column_name, value, ROW_NUMBER() OVER (PARTITION BY table_name, column_name ORDER BY value) - 1 AS i,
             COUNT(*) OVER (PARTITION BY table_name, column_name) AS n FROM v WHERE value IS NOT NULL),
qs AS (SELECT * FROM (VALUES (0.25), (0.75)) t(p)),
q AS (SELECT table_name, column_name, p,
             MAX(CASE WHEN i = FLOOR(CAST(p AS DECIMAL(38,12)) * (n - 1)) THEN value END)
             + (MAX(CASE WHEN i = CEIL(CAST(p AS DECIMAL(38,12)) * (n - 1)) THEN value END)
                - MAX(CASE WHEN i = FLOOR(CAST(p AS DECIMAL(38,12)) * (n - 1)) THEN value END))
             * ANY_VALUE(CAST(p AS DECIMAL(38,12)) * (n - 1) - FLOOR(CAST(p AS DECIMAL(38,12)) * (n - 1))) AS qv
      FROM r CROSS JOIN qs GROUP BY 1, 2, 3),
f AS (SELECT table_name, column_name, MAX(qv) FILTER (WHERE p = 0.25) - 1.5 * (MAX(qv) FILTER (WHERE p = 0.75) - MAX(qv) FILTER (WHERE p = 0.25)) AS lo,
             MAX(qv) FILTER (WHERE p = 0.75) + 1.5 * (MAX(qv) FILTER (WHERE p = 0.75) - MAX(qv) FILTER (WHERE p = 0.25)) AS hi
      FROM q GROUP BY 1, 2)
"""

IQR_OUTLIER_REPORT_SQL = _FENCES_SQL + """SELECT v.table_name, v.column_name, CAST(ROUND_EVEN(ANY_VALUE(f.lo), 2) AS DOUBLE) AS lower_fence,
       CAST(ROUND_EVEN(ANY_VALUE(f.hi), 2) AS DOUBLE) AS upper_fence,
       COUNT(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS outliers,
       CAST(ROUND_EVEN(100.0 * COUNT(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) / COUNT(*), 2) AS DOUBLE) AS pct_of_rows
FROM v LEFT JOIN f USING (table_name, column_name) GROUP BY 1, 2
"""

OUTLIER_ROWS_SQL = _FENCES_SQL + """
SELECT v.table_name, v.column_name, v.order_id, v.row_no, v.value, CASE WHEN v.value < f.lo THEN 'low' ELSE 'high' END AS side
FROM v JOIN f USING (table_name, column_name) WHERE v.value < f.lo OR v.value > f.hi
"""


def _feature_pairs_sql() -> str:
    base = ORDER_FEATURE_TABLE_SQL.strip()
    parts = []
    for a in FEATURES:
        for b in FEATURES:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            r = (f"CASE WHEN COUNT(*) FILTER (WHERE {both}) >= 2 AND VAR_POP(CAST({a} AS DOUBLE)) FILTER (WHERE {both}) > 0 "
                 f"AND VAR_POP(CAST({b} AS DOUBLE)) FILTER (WHERE {both}) > 0 THEN "
                 + ("1.0" if a == b else f"CORR(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) FILTER (WHERE {both})")
                 + " END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM ft")
    return f"WITH ft AS ({base})\n" + "\nUNION ALL ".join(parts)


ORDER_FEATURE_CORRELATION_SQL = _feature_pairs_sql()


def _table_summary_sql() -> str:
    parts = []
    for name in RAW_TABLES:
        cols = list(DECLARED[name])
        nulls = " + ".join(f"COUNT(*) FILTER (WHERE \"{c}\" IS NULL)" for c in cols)
        parts.append(f"SELECT '{name}' AS table_name, COUNT(*) AS rows, {len(cols)} AS columns, "
                     f"CAST({nulls} AS BIGINT) AS total_nulls FROM {name}")
    return "\nUNION ALL ".join(parts)


TABLE_SUMMARY_SQL = _table_summary_sql()


def _column_profile_sql() -> str:
    parts = []
    for name in RAW_TABLES:
        for c, t in DECLARED[name].items():
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, '{t.simpleString()}' AS dtype, "
                f"COUNT(\"{c}\") AS non_null, COUNT(*) - COUNT(\"{c}\") AS nulls, "
                f"CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE CAST(ROUND_EVEN(100.0 * (COUNT(*) - COUNT(\"{c}\")) / COUNT(*), 2) AS DOUBLE) END AS null_pct, "
                f"COUNT(DISTINCT \"{c}\") AS n_unique FROM {name}")
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()
