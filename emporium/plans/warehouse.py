"""The whole warehouse in one run: star schema, dashboard views and RFM customer table."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY
from emporium.operators.lines import ORDER_KEY
from emporium.plans import dashboard
from emporium.plans.rfm import RFM_COLUMNS, person_metrics, score_rfm
from emporium.plans.star import ConstraintViolation, fact_lines, publish_star, star_tables
from emporium.session import work_dir
from emporium.sources.market import Market

#: The money column that each published table is summed up by.
TOTALS = {"fact_order_item": "price", "v_kpi_overview": "total_revenue", "v_revenue_by_month": "revenue", "v_revenue_by_category": "revenue",
          "v_revenue_by_state": "revenue", "v_payment_type_split": "revenue", "dim_customer_rfm": "monetary"}


def summed_up(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, rows and total for each of ``tables``."""
    rows = [df.agg(F.count(F.lit(1)).alias("rows"), (F.sum(TOTALS[name]) if name in TOTALS else F.lit(None)).cast(MONEY).alias("total"))
            .select(F.lit(name).alias("table_name"), "rows", "total") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, rows)


def assert_same_revenue(staged: dict[str, DataFrame]) -> None:
    """Fail unless the overview and the months have the same revenue."""
    found = {r.table_name: r.total or 0 for r in summed_up({name: staged[name] for name in ("v_kpi_overview", "v_revenue_by_month")}).collect()}
    if len(set(found.values())) > 1:
        raise ConstraintViolation(f"warehouse not published: revenue differs, {found}")


def lines_of_known_orders(fact: DataFrame) -> DataFrame:
    return fact.where(F.coalesce("customer_id", "order_status", F.col("date_id").cast("string")).isNotNull())


def orders_with_buyers(star: dict[str, DataFrame]) -> DataFrame:
    """One row per order of the fact: its number of lines, payment, review, dates and buyer."""
    orders = lines_of_known_orders(star["fact_order_item"]).groupBy(
        ORDER_KEY, "customer_id", "order_status", F.col("date_id").alias("purchase_date"), "payment_value", "payment_type", "review_score",
        F.col("delivered_customer_date").alias("order_delivered_customer_date"), "order_estimated_delivery_date",
    ).agg(F.count(F.lit(1)).alias("n_lines")).drop(ORDER_KEY)
    return orders.join(star["dim_customer"].select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")


def reports(star: dict[str, DataFrame], stage: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """The dashboard views and the RFM customer table, all from the fact's orders, which are put together once."""
    orders = stage("orders_with_buyers", orders_with_buyers(star))
    bought = orders.where(F.col("customer_id").isNotNull())
    categories = star["dim_product"].select("product_id", F.col("product_category_name_english").alias("category"))
    per_category = lines_of_known_orders(star["fact_order_item"]).join(categories, "product_id").groupBy(
        "category", ORDER_KEY, "payment_value", "review_score").agg(F.count(F.lit(1)).alias("n_lines"))
    delivered = bought.where((F.col("order_status") == "delivered") & F.col("customer_unique_id").isNotNull())
    metrics = person_metrics(delivered.select("customer_unique_id", F.col("purchase_date").alias("_d"), F.col("payment_value").alias("_amount")))
    return {
        "v_kpi_overview": dashboard.overview_of(orders),
        "v_revenue_by_month": dashboard.months_of(orders),
        "v_revenue_by_category": dashboard.categories_of(per_category),
        "v_revenue_by_state": dashboard.states_of(bought, star["dim_geolocation"]),
        "v_delivery_metrics": dashboard.deliveries_of(orders),
        "v_payment_type_split": dashboard.payment_types_of(orders),
        "dim_customer_rfm": score_rfm(metrics).select(*RFM_COLUMNS),
    }


def warehouse_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publishes the star schema, the six dashboard views as tables and the RFM customer table, and returns their rows and totals.

    All are computed in a staging area of this run and checked there.  When a
    check fails, the run fails and the tables of the run before stay as they are.
    """
    root = root or work_dir(spark, "warehouse")
    m = Market(spark, base)
    counts = publish_star(star_tables(m), root, fact_lines(m), reports, assert_same_revenue)
    published = {name: spark.read.parquet(os.path.join(root, name)) for name in counts}
    published["dim_customer_rfm"].write.mode("overwrite").option("header", True).csv(os.path.join(root, "dim_customer_rfm_csv"))
    return summed_up(published)
