"""How likely people are to buy again.

A logistic regression learns from an earlier date: what was known about each
person then, and whether they purchased in the time after it.  The same facts
as of the later date then give the scores.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import fractional_days, ntz_literal
from emporium.operators.lines import ORDER_KEY, distinct_lines
from emporium.session import checkpoint_dir
from emporium.sources.market import Market

log = logging.getLogger(__name__)

CUTOFF = dt.datetime(2018, 5, 1)
PERIOD = dt.timedelta(days=168)
PERSON = "customer_unique_id"
FEATURES = ["bought_before", "log_orders", "log_days_since", "log_days_known", "log_paid", "log_lines", "late_share", "score", "unreviewed"]


def people_as_of(m: Market, day: dt.datetime) -> DataFrame:
    """One row per person with an order before ``day``: FEATURES, from what was known by then.

    The status of an order is left out, as the table only holds today's.
    """
    now = ntz_literal(day)
    orders = m.orders.where(F.col("order_purchase_timestamp") < now).join(m.customers.select("customer_id", PERSON), "customer_id")
    lines = distinct_lines(m.items).groupBy(ORDER_KEY).agg(F.count(F.lit(1)).alias("n_lines"))
    paid = m.payments.groupBy(ORDER_KEY).agg(F.sum("payment_value").cast("double").alias("paid"))
    reviews = m.reviews.where(F.col("review_creation_date") < now).groupBy(ORDER_KEY).agg(F.avg("review_score").alias("score"))
    arrived = F.when(F.col("order_delivered_customer_date") < now, F.col("order_delivered_customer_date"))
    people = orders.join(lines, ORDER_KEY, "left").join(paid, ORDER_KEY, "left").join(reviews, ORDER_KEY, "left").groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("n"), F.max("order_purchase_timestamp").alias("last"), F.min("order_purchase_timestamp").alias("first"),
        F.sum("paid").alias("paid"), F.sum("n_lines").alias("n_lines"), F.avg("score").alias("score"),
        F.avg((arrived > F.col("order_estimated_delivery_date")).cast("int")).alias("late_share"))
    facts = {"bought_before": F.col("n") > 1, "log_orders": F.log1p("n"), "log_days_since": F.log1p(fractional_days("last", now)),
             "log_days_known": F.log1p(fractional_days("first", now)), "log_paid": F.log1p("paid"), "log_lines": F.log1p("n_lines"),
             "late_share": F.col("late_share"), "score": F.col("score"), "unreviewed": F.col("score").isNull()}
    return people.select(PERSON, *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in facts.items()])


def buyers_between(m: Market, first: dt.datetime, end: dt.datetime) -> DataFrame:
    """People with a purchase from ``first`` until just before ``end``."""
    at = F.col("order_purchase_timestamp")
    return m.orders.where((at >= ntz_literal(first)) & (at < ntz_literal(end))).join(
        m.customers.select("customer_id", PERSON), "customer_id").select(PERSON).distinct()


def return_scores(m: Market, cutoff: dt.datetime = CUTOFF, period: dt.timedelta = PERIOD) -> DataFrame:
    """customer_unique_id and p_return, the probability of a purchase within ``period`` from ``cutoff``.

    Where nobody had purchased a ``period`` earlier, there is nothing to learn
    from, and p_return is 0.
    """
    before = cutoff - period
    back = buyers_between(m, before, cutoff).withColumn("label", F.lit(1.0))
    known = people_as_of(m, before).join(back, PERSON, "left").select(*FEATURES, F.coalesce("label", F.lit(0.0)).alias("label")).checkpoint()
    people = people_as_of(m, cutoff)
    if known.isEmpty():
        log.warning("no purchases before %s to learn from", before)
        return people.select(PERSON, F.lit(0.0).alias("p_return"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                             LogisticRegression(regParam=0.001, maxIter=50)]).fit(known)
    return model.transform(people).select(PERSON, vector_to_array("probability")[1].alias("p_return"))


def repeat_buyer_model(spark: SparkSession, base: str) -> DataFrame:
    """How likely each person is to buy again in the 24 weeks from the cutoff, learned from the 24 weeks before it."""
    # Closures of Spark ML capture the session; a new one keeps observations of earlier jobs out of them.
    spark = spark.newSession()
    checkpoint_dir(spark)
    return return_scores(Market(spark, base))
