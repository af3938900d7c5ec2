"""Predict a low review (mean score ≤ 2) from what is known about an order
before it is reviewed, trained on earlier orders and applied to later ones.

Features come from the order, its lines and its payments only: status,
delivery timing against the estimate, missing deliveries, basket size and
value, freight share and payment shape.  The model is a Spark ML pipeline
(vector assembly, scaling, logistic regression), trained and scored on the
cluster.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import fractional_days, ntz_literal
from emporium.operators.lines import ORDER_KEY
from emporium.sources.market import Market

CUTOFF = _dt.datetime(2018, 5, 1)
STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")
FEATURES = [
    "is_delivered", "no_delivery_date", "days_late", "is_late", "delivery_days", "days_promised",
    "n_lines", "n_sellers", "log_items_value", "freight_share", "log_payment", "n_payments",
    "max_installments", "pays_voucher", "payment_gap",
] + [f"status_{s}" for s in STATUSES]


def order_features(m: Market) -> DataFrame:
    """One row per order with the model's features (no review data)."""
    lines = m.items.groupBy(ORDER_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("seller_id").alias("n_sellers"),
        F.sum("price").alias("_items"), F.sum("freight_value").alias("_freight"))
    pays = m.payments.groupBy(ORDER_KEY).agg(
        F.sum("payment_value").alias("_paid"), F.count(F.lit(1)).alias("n_payments"),
        F.max("payment_installments").alias("max_installments"),
        F.max((F.col("payment_type") == "voucher").cast("int")).alias("pays_voucher"))
    o = m.orders
    delivered_at = F.col("order_delivered_customer_date")
    late_days = fractional_days("order_estimated_delivery_date", delivered_at)
    base = o.join(lines, ORDER_KEY, "left").join(pays, ORDER_KEY, "left")
    total = F.coalesce(F.col("_items"), F.lit(0)) + F.coalesce(F.col("_freight"), F.lit(0))
    cols = {
        "is_delivered": (F.col("order_status") == "delivered").cast("double"),
        "no_delivery_date": delivered_at.isNull().cast("double"),
        "days_late": F.coalesce(late_days, F.lit(0.0)),
        "is_late": F.coalesce((late_days > 0).cast("double"), F.lit(0.0)),
        "delivery_days": F.coalesce(fractional_days("order_purchase_timestamp", delivered_at), F.lit(0.0)),
        "days_promised": fractional_days("order_purchase_timestamp", "order_estimated_delivery_date"),
        "n_lines": F.coalesce("n_lines", F.lit(0)).cast("double"),
        "n_sellers": F.coalesce("n_sellers", F.lit(0)).cast("double"),
        "log_items_value": F.log1p(F.coalesce(F.col("_items").cast("double"), F.lit(0.0))),
        "freight_share": F.coalesce(F.try_divide(F.col("_freight").cast("double"), total.cast("double")), F.lit(0.0)),
        "log_payment": F.log1p(F.coalesce(F.col("_paid").cast("double"), F.lit(0.0))),
        "n_payments": F.coalesce("n_payments", F.lit(0)).cast("double"),
        "max_installments": F.coalesce("max_installments", F.lit(0)).cast("double"),
        "pays_voucher": F.coalesce("pays_voucher", F.lit(0)).cast("double"),
        "payment_gap": F.coalesce((F.col("_paid") - total).cast("double"), F.lit(0.0)),
    }
    for s in STATUSES:
        cols[f"status_{s}"] = (F.col("order_status") == s).cast("double")
    return base.select(ORDER_KEY, "order_purchase_timestamp", *[c.alias(n) for n, c in cols.items()])


def labelled_orders(m: Market) -> DataFrame:
    """Reviewed orders with label 1 when their mean score is at most 2."""
    labels = m.reviews.groupBy(ORDER_KEY).agg((F.avg("review_score") <= 2).cast("double").alias("label"))
    return order_features(m).join(labels, ORDER_KEY, "inner")


def fit_low_review_model(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
              StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)]
    return Pipeline(stages=stages).fit(train)


def review_score_model(spark: SparkSession, base: str, cutoff: _dt.datetime = CUTOFF) -> DataFrame:
    """Probability of a low review for reviewed orders purchased on or after
    ``cutoff``, from a model trained on orders purchased before it."""
    # ML training closures capture the session; a sibling session keeps
    # state from earlier jobs (such as row-count observations) out of them.
    spark = spark.newSession()
    data = labelled_orders(Market(spark, base))
    cut = ntz_literal(cutoff)
    model = fit_low_review_model(data.where(F.col("order_purchase_timestamp") < cut))
    scored = model.transform(data.where(F.col("order_purchase_timestamp") >= cut))
    return scored.select(ORDER_KEY, vector_to_array("probability")[1].alias("p_low"))
