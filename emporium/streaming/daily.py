"""Structured Streaming jobs that keep per-day totals as files arrive.

Each job reads one raw table as a file stream (in arrival order, as many files
per micro-batch as fit its size), aggregates by calendar day in Spark's
checkpointed state store and, after every micro-batch, rewrites the complete per-day table.
There is no watermark: late rows are always counted.  The state holds one
row per day, so it stays small however much data arrives.  A restart resumes
from the last committed micro-batch; rewriting the whole table makes a
replayed micro-batch harmless, so no row is counted twice.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY
from emporium.session import work_dir
from emporium.sources.market import Market, table_path
from emporium.sources.paths import is_dir

#: Tasks that keep the per-day totals; they receive at most one row per day from each task before them.
STATE_PARTITIONS = 16
BATCH_BYTES = 256 << 30


def file_stream(spark: SparkSession, base: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the files of raw table ``name`` in arrival order, about ``batch_bytes`` at a time."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder for files of that name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run_to_table(agg: DataFrame, name: str, root: str, finish: Callable[[DataFrame], DataFrame],
                 state_partitions: int = STATE_PARTITIONS, until_done: bool = True) -> str:
    """Run a streaming aggregate, rewriting ``root/name/table`` with the
    complete result after each micro-batch.  Returns the table path."""
    spark = agg.sparkSession
    table = os.path.join(root, name, "table")
    checkpoint = os.path.join(root, name, "checkpoint")

    def write(batch: DataFrame, _epoch: int) -> None:
        finish(batch).write.mode("overwrite").parquet(table)

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    # The state store keeps this partition count for the life of the checkpoint.
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        writer = (agg.writeStream.outputMode("complete").foreachBatch(write)
                  .option("checkpointLocation", checkpoint).queryName(f"{name}_{os.getpid()}"))
        query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    if until_done:
        query.awaitTermination()
    return table


def _root(spark: SparkSession, base: str) -> str:
    return work_dir(spark, "streams", hashlib.sha1(base.encode()).hexdigest()[:12])


def daily_payments_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming aggregate: payments per purchase day of their order.

    The join has the session's number of shuffle partitions, whatever number
    the state keeps.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = Market(spark, base).orders.select(
        "order_id", F.col("order_purchase_timestamp").cast("date").alias("purchase_date")).repartition(tasks, "order_id")
    pays = file_stream(spark, base, "mkt_order_payments").select("order_id", "payment_value").repartition(tasks, "order_id")
    return pays.join(orders, "order_id", "inner").groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("payment_value").alias("revenue"))


def stream_daily_payments(spark: SparkSession, base: str) -> DataFrame:
    """Running payment totals per purchase day, kept as payments stream in."""
    table = run_to_table(daily_payments_stream(spark, base), "daily_payments", _root(spark, base),
                         lambda b: b.select("purchase_date", "n_payments", F.col("revenue").cast(MONEY).alias("revenue")))
    return spark.read.parquet(table)


STREAM_DAILY_PAYMENTS_SQL = """
SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, COUNT(*) AS n_payments,
       CAST(SUM(p.payment_value) AS DECIMAL(18,2)) AS revenue
FROM mkt_order_payments p JOIN mkt_orders o USING (order_id) GROUP BY 1
"""


def review_scores_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming aggregate: reviews per creation day."""
    r = file_stream(spark, base, "mkt_order_reviews")
    return r.groupBy(F.col("review_creation_date").cast("date").alias("review_date")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_score"),
        F.count_if(F.col("review_score").isin(1, 2)).alias("n_low"),
        F.count_if(F.col("review_comment_message").isNotNull()).alias("n_with_comment"))


def stream_review_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per-day review counts, mean score, low scores and comments."""
    table = run_to_table(review_scores_stream(spark, base), "review_scores", _root(spark, base), lambda b: b)
    return spark.read.parquet(table)


STREAM_REVIEW_SCORES_SQL = """
SELECT CAST(review_creation_date AS DATE) AS review_date, COUNT(*) AS n_reviews, AVG(review_score) AS avg_score,
       COUNT(*) FILTER (WHERE review_score IN (1, 2)) AS n_low,
       COUNT(*) FILTER (WHERE review_comment_message IS NOT NULL) AS n_with_comment
FROM mkt_order_reviews GROUP BY 1
"""


def delivery_sla_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming aggregate: orders, deliveries and on-time deliveries per purchase day."""
    o = file_stream(spark, base, "mkt_orders")
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    on_time = delivered & (F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"))
    return o.groupBy(F.col("order_purchase_timestamp").cast("date").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if(delivered).alias("n_delivered"),
        F.count_if(on_time).alias("n_on_time"))


def stream_delivery_sla(spark: SparkSession, base: str) -> DataFrame:
    """Per-day orders, deliveries and on-time deliveries, kept as orders stream in."""
    table = run_to_table(delivery_sla_stream(spark, base), "delivery_sla", _root(spark, base), lambda b: b)
    return spark.read.parquet(table)


STREAM_DELIVERY_SLA_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, COUNT(*) AS n_orders,
       COUNT(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL) AS n_delivered,
       COUNT(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
                        AND order_delivered_customer_date <= order_estimated_delivery_date) AS n_on_time
FROM mkt_orders GROUP BY 1
"""
