"""Groups of people with similar buying behaviour, learned from recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.lines import ORDER_KEY, buyers
from emporium.plans.rfm import compute_rfm
from emporium.session import checkpoint_dir
from emporium.sources.market import Market

METRICS = ["recency", "frequency", "monetary"]
SEEDS = (1, 2)  # starts; the tightest grouping is kept


def delivered_orders(m: Market) -> DataFrame:
    """Delivered orders that have lines, with their person, date and summed payment."""
    paid = m.payments.groupBy(ORDER_KEY).agg(F.sum("payment_value").alias("payment_value"))
    return (m.orders.where(F.col("order_status") == "delivered").join(m.items.select(ORDER_KEY), ORDER_KEY, "left_semi")
            .join(buyers(m).select("customer_id", "customer_unique_id"), "customer_id").join(paid, ORDER_KEY, "left")
            .select(ORDER_KEY, "customer_unique_id", F.col("order_purchase_timestamp").cast("date").alias("date_id"), "payment_value"))


def cluster_people(people: DataFrame, clusters: int = 5, seeds: tuple[int, ...] = SEEDS) -> DataFrame:
    """``customer_unique_id`` and ``cluster`` from 1, by k-means over the scaled logarithms of METRICS.

    People with equal metrics count as one weighted point, so they share a
    cluster and training reads each different point once.
    """
    checkpoint_dir(people.sparkSession)
    logs = people.select("customer_unique_id", *[F.log1p(F.col(c).cast("double")).alias(c) for c in METRICS]).checkpoint()
    moments = logs.agg(*[f(c).alias(f"{c}_{n}") for c in METRICS for f, n in ((F.avg, "mean"), (F.stddev_pop, "std"))]).first()
    scaled = logs.select("customer_unique_id", *[
        ((F.col(c) - (moments[f"{c}_mean"] or 0.0)) / (moments[f"{c}_std"] or 1.0)).alias(c) for c in METRICS])
    points = VectorAssembler(inputCols=METRICS, outputCol="point").transform(
        scaled.groupBy(*METRICS).agg(F.count(F.lit(1)).cast("double").alias("people"))).persist()
    try:
        if points.limit(clusters + 1).count() <= clusters:  # so few different points are a cluster each
            own = points.select(*METRICS, F.row_number().over(Window.orderBy(*METRICS)).alias("cluster"))
            return scaled.join(F.broadcast(own), METRICS).select("customer_unique_id", "cluster")
        models = [KMeans(k=clusters, featuresCol="point", weightCol="people", initSteps=5, maxIter=100,
                         tol=1e-6, seed=s).fit(points) for s in seeds]
    finally:
        points.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    found = best.transform(VectorAssembler(inputCols=METRICS, outputCol="point").transform(scaled))
    return found.select("customer_unique_id", (F.col("prediction") + 1).cast("int").alias("cluster"))


def customer_clusters(spark: SparkSession, base: str) -> DataFrame:
    """People with a delivered order in five groups."""
    spark = spark.newSession()  # training closures capture the session; this one holds no state of other jobs
    return cluster_people(compute_rfm(delivered_orders(Market(spark, base))))
