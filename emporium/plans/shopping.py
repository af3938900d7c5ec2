"""The shopper survey: cleaning and the behaviour reports built on it.

Cleaning renames the amount column, fills a missing rating with its
category's median, bins ages at the quartiles of all ages, maps the purchase
frequency to days and drops the promo flag, which duplicates the discount
flag.  Medians and quartiles are exact.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from emporium.functions.columns import MONEY, lookup, round_half_up, rounded_ratio
from emporium.functions.naming import normalized_names
from emporium.operators.quantiles import exact_quantiles
from emporium.sources.market import Market

log = logging.getLogger(__name__)

# Days between purchases for each stated purchase frequency.
FREQUENCY_DAYS = {
    "Weekly": 7, "Fortnightly": 14, "Bi-Weekly": 14, "Monthly": 30,
    "Quarterly": 90, "Every 3 Months": 90, "Annually": 365,
}

CLEAN_COLUMNS = [
    "customer_id", "age", "gender", "item_purchased", "category", "purchase_amount", "location", "size",
    "color", "season", "review_rating", "subscription_status", "shipping_type", "discount_applied",
    "previous_purchases", "payment_method", "frequency_of_purchases", "age_group", "purchase_frequency_days",
]


def flags_agree(df: DataFrame, a: str = "discount_applied", b: str = "promo_code_used") -> DataFrame:
    """One row: whether two flag columns agree on every row (null disagrees)."""
    return df.agg(F.coalesce(F.bool_and(F.coalesce(F.col(a) == F.col(b), F.lit(False))), F.lit(True)).alias("agree"))


def named(raw: DataFrame) -> DataFrame:
    """The survey under its clean column names; reports that need no medians or quartiles start from here."""
    return raw.toDF(*normalized_names(raw.columns)).withColumnRenamed("purchase_amount_usd", "purchase_amount")


def with_ratings(df: DataFrame) -> DataFrame:
    """Missing ratings filled with the median of their category."""
    medians = exact_quantiles(df, "review_rating", [0.5], ["category"], names=["_median"]).select(
        "category", F.col("_median").cast("double").alias("_median"))
    return df.join(medians, "category", "left").withColumn("review_rating", F.coalesce("review_rating", "_median")).drop("_median")


def with_age_groups(df: DataFrame) -> DataFrame:
    """Ages binned at the quartiles of all ages."""
    quartiles = exact_quantiles(df, "age", [0.25, 0.5, 0.75], names=["_q1", "_q2", "_q3"]).drop("n")
    age = F.col("age")
    group = (F.when(age <= F.col("_q1"), "Young Adult").when(age <= F.col("_q2"), "Adult")
             .when(age <= F.col("_q3"), "Middle-aged").when(age.isNotNull(), "Senior"))
    # Quartiles are one row.
    return df.crossJoin(F.broadcast(quartiles)).withColumn("age_group", group).drop("_q1", "_q2", "_q3")


def clean_survey(raw: DataFrame) -> DataFrame:
    """The cleaned survey table."""
    out = with_age_groups(with_ratings(named(raw))).withColumn(
        "purchase_frequency_days", lookup(FREQUENCY_DAYS, "frequency_of_purchases").cast("int")).drop("promo_code_used")
    extra = [c for c in out.columns if c not in CLEAN_COLUMNS]
    return out.select(*[c for c in CLEAN_COLUMNS if c in out.columns], *extra)


def survey(spark: SparkSession, base: str) -> DataFrame:
    return named(Market(spark, base).survey)


def shopping_table_cleanup(spark: SparkSession, base: str, jdbc_url: str | None = None,
                           jdbc_table: str = "customer", jdbc_properties: dict | None = None) -> DataFrame:
    """Clean the survey, report whether the promo flag duplicates the discount
    flag, and, given a database URL, replace the database table and read its
    first rows back."""
    raw = Market(spark, base).survey
    if "promo_code_used" in raw.columns and "discount_applied" in raw.columns:
        agree = flags_agree(raw).first()["agree"]
        log.info("discount_applied equals promo_code_used on every row: %s", agree)
    out = clean_survey(raw)
    if jdbc_url:
        from emporium.sources.sinks import read_jdbc, write_jdbc
        write_jdbc(out, jdbc_url, jdbc_table, mode="overwrite", properties=jdbc_properties)
        head = read_jdbc(spark, jdbc_url, query=f"SELECT * FROM {jdbc_table}", properties=jdbc_properties).limit(5)
        log.info("read back %d rows from %s", head.count(), jdbc_table)
    return out


_CLEAN_SQL = """
WITH med AS (SELECT category, quantile_cont(review_rating, 0.5) AS m FROM shopping_survey WHERE review_rating IS NOT NULL GROUP BY 1),
q AS (SELECT quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS q2, quantile_cont(age, 0.75) AS q3 FROM shopping_survey),
cl AS (SELECT s.customer_id, s.age, s.gender, s.item_purchased, s.category, s.purchase_amount_usd AS purchase_amount, s.location, s.size,
              s.color, s.season, COALESCE(s.review_rating, med.m) AS review_rating, s.subscription_status, s.shipping_type,
              s.discount_applied, s.previous_purchases, s.payment_method, s.frequency_of_purchases,
              CASE WHEN s.age <= q.q1 THEN 'Young Adult' WHEN s.age <= q.q2 THEN 'Adult' WHEN s.age <= q.q3 THEN 'Middle-aged'
                   WHEN s.age IS NOT NULL THEN 'Senior' END AS age_group,
              CAST(CASE s.frequency_of_purchases WHEN 'Weekly' THEN 7 WHEN 'Fortnightly' THEN 14 WHEN 'Bi-Weekly' THEN 14
                   WHEN 'Monthly' THEN 30 WHEN 'Quarterly' THEN 90 WHEN 'Every 3 Months' THEN 90 WHEN 'Annually' THEN 365 END AS INT)
                   AS purchase_frequency_days
       FROM shopping_survey s LEFT JOIN med ON med.category = s.category CROSS JOIN q)
"""

SHOPPING_TABLE_CLEANUP_SQL = _CLEAN_SQL + "SELECT * FROM cl"


def revenue_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Total purchase amount by gender."""
    return survey(spark, base).groupBy("gender").agg(F.sum("purchase_amount").cast("long").alias("revenue"))


REVENUE_BY_GENDER_SQL = _CLEAN_SQL + "SELECT gender, CAST(SUM(purchase_amount) AS BIGINT) AS revenue FROM cl GROUP BY 1"


def discounted_big_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Discounted purchases at or above the mean purchase amount."""
    s = survey(spark, base)
    mean = s.agg(F.avg("purchase_amount").alias("_mean"))
    return (s.crossJoin(F.broadcast(mean))
            .where((F.col("discount_applied") == "Yes") & (F.col("purchase_amount") >= F.col("_mean")))
            .select("customer_id", "purchase_amount"))


DISCOUNTED_BIG_PURCHASES_SQL = _CLEAN_SQL + """
SELECT customer_id, purchase_amount FROM cl
WHERE discount_applied = 'Yes' AND purchase_amount >= (SELECT AVG(purchase_amount) FROM cl)
"""


def top_rated_items(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """Five items with the highest mean rating."""
    per = with_ratings(survey(spark, base)).groupBy("item_purchased").agg(F.avg("review_rating").alias("_mean"))
    return (per.orderBy(F.col("_mean").desc_nulls_last(), F.asc("item_purchased")).limit(top)
            .select("item_purchased", round_half_up("_mean", 2).cast(MONEY).alias("average_rating")))


TOP_RATED_ITEMS_SQL = _CLEAN_SQL + """
SELECT item_purchased, CAST(ROUND(AVG(review_rating), 2) AS DECIMAL(18,2)) AS average_rating FROM cl
GROUP BY 1 ORDER BY AVG(review_rating) DESC NULLS LAST, item_purchased LIMIT 5
"""


def _mean_amount(c: str = "purchase_amount") -> F.Column:
    return rounded_ratio(F.sum(c), F.count(c)).cast(MONEY)


def shipping_type_spend(spark: SparkSession, base: str) -> DataFrame:
    """Mean purchase amount for Standard against Express shipping."""
    s = survey(spark, base).where(F.col("shipping_type").isin("Standard", "Express"))
    return s.groupBy("shipping_type").agg(_mean_amount().alias("avg_purchase_amount"))


SHIPPING_TYPE_SPEND_SQL = _CLEAN_SQL + """
SELECT shipping_type, CAST(ROUND(AVG(purchase_amount), 2) AS DECIMAL(18,2)) AS avg_purchase_amount FROM cl
WHERE shipping_type IN ('Standard', 'Express') GROUP BY 1
"""


def subscription_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers against other shoppers: head count, mean and total spend."""
    s = survey(spark, base)
    per = s.groupBy("subscription_status").agg(
        F.count(F.lit(1)).alias("total_customers"), _mean_amount().alias("avg_spend"),
        F.sum("purchase_amount").cast("long").alias("total_revenue"))
    return per.orderBy(F.asc("total_revenue"), F.desc("avg_spend"))


SUBSCRIPTION_COMPARISON_SQL = _CLEAN_SQL + """
SELECT subscription_status, COUNT(*) AS total_customers, CAST(ROUND(AVG(purchase_amount), 2) AS DECIMAL(18,2)) AS avg_spend,
       CAST(SUM(purchase_amount) AS BIGINT) AS total_revenue FROM cl GROUP BY 1 ORDER BY total_revenue, avg_spend DESC
"""


def item_discount_rate(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """Five items with the highest share of discounted purchases."""
    s = survey(spark, base)
    per = s.groupBy("item_purchased").agg(rounded_ratio(
        F.count_if(F.col("discount_applied") == "Yes") * 100, F.count(F.lit(1)))
        .cast(MONEY).alias("discount_rate"))
    return per.orderBy(F.desc("discount_rate"), F.asc("item_purchased")).limit(top)


ITEM_DISCOUNT_RATE_SQL = _CLEAN_SQL + """
SELECT item_purchased, CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE discount_applied = 'Yes') / COUNT(*), 2) AS DECIMAL(18,2)) AS discount_rate
FROM cl GROUP BY 1 ORDER BY discount_rate DESC, item_purchased LIMIT 5
"""


def shopper_segments(spark: SparkSession, base: str) -> DataFrame:
    """New (one previous purchase), Returning (2–10) and Loyal (the rest)."""
    p = F.col("previous_purchases")
    seg = F.when(p == 1, "New").when(p.between(2, 10), "Returning").otherwise("Loyal")
    return survey(spark, base).groupBy(seg.alias("customer_segment")).agg(F.count(F.lit(1)).alias("n"))


SHOPPER_SEGMENTS_SQL = _CLEAN_SQL + """
SELECT CASE WHEN previous_purchases = 1 THEN 'New' WHEN previous_purchases BETWEEN 2 AND 10 THEN 'Returning' ELSE 'Loyal' END
       AS customer_segment, COUNT(*) AS n FROM cl GROUP BY 1
"""


def top_items_per_category(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """The three most purchased items in each category."""
    per = survey(spark, base).groupBy("category", "item_purchased").agg(F.count(F.lit(1)).alias("total_orders"))
    w = Window.partitionBy("category").orderBy(F.desc("total_orders"), F.asc("item_purchased"))
    return (per.withColumn("item_rank", F.row_number().over(w).cast("int")).where(F.col("item_rank") <= top)
            .select("item_rank", "category", "item_purchased", "total_orders"))


TOP_ITEMS_PER_CATEGORY_SQL = _CLEAN_SQL + """
SELECT * FROM (SELECT CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY COUNT(*) DESC, item_purchased) AS INT) AS item_rank,
                      category, item_purchased, COUNT(*) AS total_orders FROM cl GROUP BY 2, 3) WHERE item_rank <= 3
"""


def repeat_buyers_by_subscription(spark: SparkSession, base: str, more_than: int = 5) -> DataFrame:
    """Shoppers with more than five previous purchases, by subscription."""
    s = survey(spark, base).where(F.col("previous_purchases") > more_than)
    return s.groupBy("subscription_status").agg(F.count(F.lit(1)).alias("repeat_buyers"))


REPEAT_BUYERS_BY_SUBSCRIPTION_SQL = _CLEAN_SQL + """
SELECT subscription_status, COUNT(*) AS repeat_buyers FROM cl WHERE previous_purchases > 5 GROUP BY 1
"""


def revenue_by_age_group(spark: SparkSession, base: str) -> DataFrame:
    """Total purchase amount per age group, highest first."""
    per = with_age_groups(survey(spark, base)).groupBy("age_group").agg(F.sum("purchase_amount").cast("long").alias("total_revenue"))
    return per.orderBy(F.desc("total_revenue"))


REVENUE_BY_AGE_GROUP_SQL = _CLEAN_SQL + """
SELECT age_group, CAST(SUM(purchase_amount) AS BIGINT) AS total_revenue FROM cl GROUP BY 1 ORDER BY 2 DESC
"""


def describe(df: DataFrame) -> DataFrame:
    """Per column: count; for text the distinct count and the most common
    value (smallest on a tie) with its count; for numbers mean, sample
    deviation, min, quartiles and max."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    text = [f.name for f in df.schema.fields if f.name not in numeric]
    parts = []
    if text:
        long = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in text]).unpivot(
            [], text, "column_name", "value")
        counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("k"))
        per = counts.groupBy("column_name").agg(
            F.sum("k").alias("count"), F.count(F.lit(1)).alias("unique"),
            F.min_by(F.struct("value", "k"), F.struct((-F.col("k")).alias("o"), F.col("value"))).alias("_top"))
        missing = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in text]).unpivot([], text, "column_name", "count")
        per = missing.join(per.drop("count"), "column_name", "left")
        parts.append(per.select("column_name", F.col("count").cast("long").alias("count"),
                                F.col("unique").cast("long").alias("unique"), F.col("_top.value").alias("top"),
                                F.col("_top.k").cast("long").alias("freq"),
                                *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")]))
    if numeric:
        long = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in numeric]).unpivot(
            [], numeric, "column_name", "value")
        stats = long.groupBy("column_name").agg(
            F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"), F.max("value").alias("max"))
        q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"], names=["p25", "p50", "p75"]).drop("n")
        parts.append(stats.join(q, "column_name", "left").select(
            "column_name", "count", F.lit(None).cast("long").alias("unique"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("long").alias("freq"), "mean", "std", "min",
            *[F.col(c).cast("double").alias(c) for c in ("p25", "p50", "p75")], "max"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shopping_describe(spark: SparkSession, base: str) -> DataFrame:
    """Describe every column of the raw survey."""
    return describe(Market(spark, base).survey)


def _describe_sql(table: str) -> str:
    from pyspark.sql.types import NumericType as _Numeric

    from emporium.sources.schemas import DECLARED

    parts = []
    for c, t in DECLARED[table].items():
        q = f'"{c}"'
        if isinstance(t, _Numeric):
            v = f"CAST({q} AS DOUBLE)"
            parts.append(
                f"SELECT '{c}' AS column_name, COUNT({q}) AS count, CAST(NULL AS BIGINT) AS unique, CAST(NULL AS VARCHAR) AS top, "
                f"CAST(NULL AS BIGINT) AS freq, AVG({v}) AS mean, STDDEV_SAMP({v}) AS std, MIN({v}) AS min, "
                f"quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, "
                f"MAX({v}) AS max FROM {table}")
        else:
            top = f"(SELECT {q} AS v, COUNT(*) AS k FROM {table} WHERE {q} IS NOT NULL GROUP BY 1 ORDER BY k DESC, v LIMIT 1)"
            parts.append(
                f"SELECT '{c}', (SELECT COUNT({q}) FROM {table}), (SELECT COUNT(DISTINCT {q}) FROM {table}), "
                f"(SELECT v FROM {top}), (SELECT k FROM {top}), NULL, NULL, NULL, NULL, NULL, NULL, NULL")
    return "\nUNION ALL ".join(parts)


SHOPPING_DESCRIBE_SQL = _describe_sql("shopping_survey")
