"""Delivery dates that new orders can be promised.

A linear model learns how long deliveries take from what is known at purchase.
A margin on top, read from orders that the model hasn't seen, makes the chosen
share of promises hold, however well or badly the model fits.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import ntz_literal
from emporium.operators.lines import ORDER_KEY
from emporium.operators.quantiles import exact_quantiles
from emporium.plans.freight import great_circle_km
from emporium.session import checkpoint_dir
from emporium.sources.market import Market

log = logging.getLogger(__name__)

CUTOFF = dt.datetime(2018, 5, 1)
KEPT = 0.9
#: Orders of the last days before the cutoff are not learned from: of these, only the quick ones have arrived.
SETTLING_DAYS = 60
FEATURES = ["estimated_days", "log_km", "far_unknown", "same_state", "log_weight", "log_freight", "n_sellers", "weekday", "december"]


def longest_ways(m: Market) -> DataFrame:
    """order_id, n_sellers, freight, the distance to the farthest seller, and whether one is in the buyer's state."""
    places = m.geolocation.groupBy("geolocation_zip_code_prefix").agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))

    def place(table: DataFrame, of: str, key: str) -> DataFrame:
        at = places.select(F.col("geolocation_zip_code_prefix").alias(f"{of}_zip_code_prefix"), F.col("lat").alias(f"{of}_lat"), F.col("lng").alias(f"{of}_lng"))
        return table.select(key, f"{of}_state", f"{of}_zip_code_prefix").join(at, f"{of}_zip_code_prefix", "left")

    parcels = m.items.select(ORDER_KEY, "order_item_id", "seller_id", "freight_value").distinct().groupBy(ORDER_KEY, "seller_id").agg(
        F.sum("freight_value").cast("double").alias("freight"))
    buyers = m.orders.select(ORDER_KEY, "customer_id").join(place(m.customers, "customer", "customer_id"), "customer_id")
    km = great_circle_km(*map(F.col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))
    return (parcels.join(place(m.sellers, "seller", "seller_id"), "seller_id", "left").join(buyers, ORDER_KEY).groupBy(ORDER_KEY).agg(
        F.count(F.lit(1)).alias("n_sellers"), F.sum("freight").alias("freight"), F.max(km).alias("km"),
        F.max((F.col("seller_state") == F.col("customer_state")).cast("int")).alias("same_state")))


def purchase_facts(m: Market) -> DataFrame:
    """One row per order: FEATURES, all known at purchase, and the times to learn from."""
    weights = (m.items.select(ORDER_KEY, "order_item_id", "product_id").distinct().groupBy(ORDER_KEY, "product_id").agg(F.count(F.lit(1)).alias("n"))
               .join(m.products.select("product_id", "product_weight_g"), "product_id")
               .groupBy(ORDER_KEY).agg(F.sum(F.col("n") * F.col("product_weight_g")).cast("double").alias("weight")))
    bought = F.col("order_purchase_timestamp")
    day = bought.cast("date")
    known = {
        "estimated_days": F.datediff(F.col("order_estimated_delivery_date").cast("date"), day), "log_km": F.log1p("km"),
        "far_unknown": F.col("km").isNull().cast("int"), "same_state": F.col("same_state"), "log_weight": F.log1p("weight"),
        "log_freight": F.log1p("freight"), "n_sellers": F.col("n_sellers"), "weekday": F.weekday(day), "december": (F.month(day) == 12).cast("int")}
    return m.orders.join(longest_ways(m), ORDER_KEY, "left").join(weights, ORDER_KEY, "left").select(
        ORDER_KEY, bought.alias("bought"), day.alias("day"), F.when(F.col("order_status") == "delivered", F.col("order_delivered_customer_date")).alias("arrived"),
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in known.items()])


def fit_delivery_time(past: DataFrame) -> PipelineModel:
    """A model of the logarithm of delivery days plus one half."""
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LinearRegression(labelCol="log_days", predictionCol="expected", regParam=0.01)]).fit(past)


def promised_dates(facts: DataFrame, cutoff: dt.datetime = CUTOFF, kept: float = KEPT) -> DataFrame:
    """order_id and promised_date for orders purchased from ``cutoff`` on, of which a share ``kept`` should arrive in time.

    Each half of the earlier orders is predicted by a model of the other half.
    The margin is the ``kept`` quantile of what those predictions fell short by.
    Without earlier deliveries in both halves the present estimate stays.
    """
    cut = ntz_literal(cutoff)
    half = F.pmod(F.xxhash64(ORDER_KEY), F.lit(2))
    days = F.greatest(F.datediff(F.col("arrived").cast("date"), "day"), F.lit(0))
    past = facts.where((F.col("arrived") < cut) & (F.col("bought") < ntz_literal(cutoff - dt.timedelta(days=SETTLING_DAYS)))) \
        .withColumn("log_days", F.log(days + 0.5)).withColumn("half", half).select(*FEATURES, "log_days", "half").checkpoint()
    new = facts.where(F.col("bought") >= cut)
    if past.select("half").distinct().count() < 2:
        log.warning("too few earlier deliveries to learn from; promising the present estimates")
        return new.select(ORDER_KEY, F.date_add("day", F.greatest("estimated_days", F.lit(0)).cast("int")).alias("promised_date"))
    parts = [past.where(F.col("half") == k) for k in (0, 1)]
    short = [fit_delivery_time(parts[1 - k]).transform(parts[k]).select((F.col("log_days") - F.col("expected")).alias("short")) for k in (0, 1)]
    margin = exact_quantiles(short[0].unionByName(short[1]), "short", [kept], names=["margin"]).select("margin")  # one row
    # Kept just where an order's own log_days is no more than the prediction and the margin.
    promised = F.greatest(F.floor(F.exp(F.col("expected") + F.col("margin")) - 0.5), F.lit(0)).cast("int")
    return fit_delivery_time(past).transform(new).crossJoin(F.broadcast(margin)).select(ORDER_KEY, F.date_add("day", promised).alias("promised_date"))


def delivery_promise(spark: SparkSession, base: str) -> DataFrame:
    """A date for each order purchased since the cutoff by which nine of ten arrive, learned from deliveries before it."""
    # Closures of Spark ML capture the session; a new one keeps observations of earlier jobs out of them.
    spark = spark.newSession()
    checkpoint_dir(spark)
    return promised_dates(purchase_facts(Market(spark, base)))
