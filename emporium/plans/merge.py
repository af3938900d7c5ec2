"""Incremental upkeep of the published star, some months at a time.

A batch holds the raw rows of the orders purchased in its months: orders, their
lines, payments, reviews and buyer rows.  Applying it upserts fact rows by
(order_id, order_item_id) and buyer rows by customer_id into the partitions of
these months: present rows are replaced, new rows inserted, none deleted.  A
ledger records the months once their partitions are committed, so a run that
was stopped resumes with the months it lacks, and applying a month again writes
the same rows.  Other months are never rewritten.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.star import BUILD_STAR_SCHEMA_SQL, FACT_COLUMNS, dim_date, dim_geolocation, dim_product, dim_seller, fact_order_item
from emporium.session import work_dir
from emporium.sources.market import Market
from emporium.sources.paths import exists, remove_own

log = logging.getLogger(__name__)

FACT_KEYS = ["order_id", "order_item_id"]
PARTITION = "purchase_month"
UNASSIGNED = "unassigned"  # the month of rows whose order is unknown
MONTHS_AT_A_TIME = 12


def _exists(spark: SparkSession, path: str) -> bool:
    return exists(spark, path)


def _partition_dir(path: str, value) -> str:
    return os.path.join(path, f"{PARTITION}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}")


def upsert_partition(new_rows: DataFrame, path: str, keys: list[str], staging: str) -> None:
    """Replace rows with the same key in the partitions that ``new_rows``
    touches, insert the rest and leave every other partition alone."""
    spark = new_rows.sparkSession
    # A batch touches the few months of its orders.
    months = [r[0] for r in new_rows.select(PARTITION).distinct().collect()]
    if any(_exists(spark, _partition_dir(path, v)) for v in months):
        # Literal months prune the scan to the partitions the batch rewrites.
        known = F.col(PARTITION).isin([v for v in months if v is not None])
        current = spark.read.parquet(path).where(known | F.col(PARTITION).isNull() if None in months else known)
        kept = current.join(new_rows.select(*keys), keys, "left_anti")
        merged = kept.unionByName(new_rows.select(*current.columns))
        # The merge reads the partition it replaces, so it lands in staging first.
        merged.write.mode("overwrite").parquet(staging)
        merged = spark.read.parquet(staging)
    else:
        merged = new_rows
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))
    remove_own(spark, staging)


def applied_months(spark: SparkSession, root: str) -> set[str]:
    ledger = os.path.join(root, "_ledger")
    return {r.month for r in spark.read.parquet(ledger).select("month").distinct().collect()} if _exists(spark, ledger) else set()


def purchase_month(time: str = "order_purchase_timestamp") -> Column:
    return F.date_format(time, "yyyy-MM")


def rows_of_months(m: Market, months: Sequence[str]) -> Market:
    """The raw rows that belong to the orders of ``months``."""
    orders = m.orders.withColumn("_month", purchase_month())

    def belonging(name: str, key: str) -> DataFrame:
        months_of = orders.select(key, "_month")
        return m.table(name).join(months_of, key, "left").where(F.coalesce("_month", F.lit(UNASSIGNED)).isin(*months)).drop("_month")

    return Market.of(m.spark, {
        "mkt_orders": orders.where(F.col("_month").isin(*months)).drop("_month"), "mkt_customers": belonging("mkt_customers", "customer_id"),
        **{name: belonging(name, "order_id") for name in ("mkt_order_items", "mkt_order_payments", "mkt_order_reviews")}})


@dataclass(frozen=True)
class Arrived:
    """Fact and buyer rows that wait in a folder of this run, by month."""

    fact: DataFrame
    customers: DataFrame

    @classmethod
    def of(cls, m: Market, folder: str) -> "Arrived":
        """Computes the rows of all orders of ``m`` once, however many batches they are applied in."""
        month_of_order = m.orders.select("customer_id", F.trunc(F.col("order_purchase_timestamp").cast("date"), "MM").alias(PARTITION))

        def kept(df: DataFrame, name: str) -> DataFrame:
            path = os.path.join(folder, name)
            df.write.partitionBy(PARTITION).parquet(path)
            return m.spark.read.schema(df.schema).parquet(path)

        return cls(kept(fact_order_item(m).withColumn(PARTITION, F.trunc("date_id", "MM")), "fact_order_item"),
                   kept(m.customers.join(month_of_order, "customer_id", "left"), "dim_customer"))


def apply_months(arriving: Market | Arrived, months: Sequence[str], root: str) -> None:
    """Upsert the orders of ``months`` into the fact and the buyer dimension
    under ``root``, then record the months in the ledger."""
    spark = arriving.fact.sparkSession if isinstance(arriving, Arrived) else arriving.spark
    staging = os.path.join(root, "_staging", uuid.uuid4().hex)
    try:
        rows = arriving if isinstance(arriving, Arrived) else Arrived.of(rows_of_months(arriving, months), os.path.join(staging, "arrived"))
        wanted = F.coalesce(F.date_format(PARTITION, "yyyy-MM"), F.lit(UNASSIGNED)).isin(*months)
        for name, df, keys in (("fact_order_item", rows.fact, FACT_KEYS), ("dim_customer", rows.customers, ["customer_id"])):
            upsert_partition(df.where(wanted), os.path.join(root, name), keys, os.path.join(staging, name))
    finally:
        remove_own(spark, staging)
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(month, now) for month in months], "month string, applied_at timestamp_ntz").coalesce(1) \
        .write.mode("append").parquet(os.path.join(root, "_ledger"))
    log.info("applied %s", ", ".join(months))


def publish_lookup_dims(m: Market, root: str) -> None:
    """Products, sellers and zips are lookup tables, not batched."""
    for name, df in (("dim_product", dim_product(m)), ("dim_seller", dim_seller(m)),
                     ("dim_geolocation", dim_geolocation(m.geolocation))):
        df.write.mode("overwrite").parquet(os.path.join(root, name))


def refresh_calendar(spark: SparkSession, root: str) -> None:
    """Extend the calendar to the purchase days the fact now covers."""
    fact = spark.read.parquet(os.path.join(root, "fact_order_item"))
    days = fact.select(F.col("date_id").cast("timestamp_ntz").alias("order_purchase_timestamp"))
    dim_date(days).write.mode("overwrite").parquet(os.path.join(root, "dim_date"))


def merge_new_months(m: Market, root: str, again: Sequence[str] = (), at_a_time: int = MONTHS_AT_A_TIME) -> DataFrame:
    """Apply the months that the ledger under ``root`` lacks, oldest first, and those of ``again``, whose rows have
    changed since; refresh the other dimensions and return the fact."""
    months = {r[0] for r in m.orders.select(purchase_month()).distinct().collect()} | {UNASSIGNED}
    missing = sorted(months - (applied_months(m.spark, root) - set(again)))
    if missing:
        staging = os.path.join(root, "_staging", uuid.uuid4().hex)
        try:
            arrived = Arrived.of(m if len(missing) == len(months) else rows_of_months(m, missing), staging)
            for k in range(0, len(missing), at_a_time):
                apply_months(arrived, missing[k:k + at_a_time], root)
        finally:
            remove_own(m.spark, staging)
        publish_lookup_dims(m, root)
        refresh_calendar(m.spark, root)
    return read_fact(m.spark, root)


def star_incremental_merge(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Bring the fact of the raw tables under ``base`` up to date; a second call resumes or finds nothing to do."""
    own = hashlib.sha256(base.encode()).hexdigest()[:16]
    return merge_new_months(Market(spark, base), root or work_dir(spark, "merge", own))


STAR_INCREMENTAL_MERGE_SQL = BUILD_STAR_SCHEMA_SQL


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "fact_order_item")).select(*FACT_COLUMNS)
