"""Order-grain building blocks shared by the line-level reports.

Lines are summed by the key of a lookup before they are joined with it.  A
product, seller or order with a large share of all lines is then combined where
its rows are read, and the same plan serves every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, english_category
from emporium.sources.market import Market

ORDER_KEY = "order_id"


def distinct_lines(items: DataFrame, *columns: str) -> DataFrame:
    """Order lines with the given columns, exact repeated rows counted once.

    Rows with the same order and item number are copies, so the columns that a
    report doesn't need are not read.  Whole rows are hashed, which spreads
    even a huge order.
    """
    return items.select(ORDER_KEY, "order_item_id", *columns).distinct()


def order_payments(payments: DataFrame) -> DataFrame:
    """One row per order: summed payment, modal payment type (smallest text on
    a tie) and largest installment count."""
    return payments.groupBy(ORDER_KEY).agg(
        F.sum("payment_value").cast(MONEY).alias("payment_value"),
        F.mode("payment_type", True).alias("payment_type"),
        F.max("payment_installments").alias("payment_installments"),
        F.count(F.lit(1)).alias("n_payments"),
    )


def order_reviews(reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: mean score rounded half to even, the
    unrounded mean and the number of review rows."""
    return reviews.groupBy(ORDER_KEY).agg(
        F.bround(F.avg("review_score"), 0).cast("int").alias("review_score"),
        F.avg("review_score").alias("review_mean"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def payments_and_reviews(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with payments or reviews: the payment columns of ``order_payments`` and the rounded score of
    ``order_reviews``, grouped together so that neither has to be joined with the other."""
    rows = payments.select(ORDER_KEY, "payment_value", "payment_type", "payment_installments").unionByName(
        reviews.select(ORDER_KEY, "review_score"), allowMissingColumns=True)
    return rows.groupBy(ORDER_KEY).agg(
        F.sum("payment_value").cast(MONEY).alias("payment_value"),
        F.mode("payment_type", True).alias("payment_type"),
        F.max("payment_installments").alias("payment_installments"),
        F.bround(F.avg("review_score"), 0).cast("int").alias("review_score"),
    )


def known_orders(m: Market) -> DataFrame:
    """Orders with their buyer key, status and dates."""
    return m.orders.select(
        ORDER_KEY, "customer_id", "order_status", F.col("order_purchase_timestamp").cast("date").alias("purchase_date"),
        "order_delivered_customer_date", "order_estimated_delivery_date")


def order_lines(m: Market, *columns: str) -> DataFrame:
    """Distinct lines of known orders with the given columns and their order's attributes."""
    return distinct_lines(m.items, *columns).join(known_orders(m), ORDER_KEY)


def order_totals(m: Market, *sums: str) -> DataFrame:
    """One row per known order that has lines: ``n_lines``, the sums of the given line columns and the order's attributes.

    Lines are summed before they meet their order, so one with very many lines is a single row by then.
    """
    per_order = distinct_lines(m.items, *sums).groupBy(ORDER_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"), *[F.sum(c).alias(c) for c in sums])
    return per_order.join(known_orders(m), ORDER_KEY)


def product_totals(m: Market, *sums: str) -> DataFrame:
    """``product_id``, ``n_lines`` and the sums of the given columns over the distinct lines of known orders."""
    return (distinct_lines(m.items, "product_id", *sums).join(m.orders.select(ORDER_KEY), ORDER_KEY, "left_semi")
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"), *[F.sum(c).alias(c) for c in sums]))


def product_categories(m: Market) -> DataFrame:
    """``product_id`` → English category, ``unknown`` when null or untranslated."""
    return (
        m.products.select("product_id", "product_category_name")
        .join(m.translation, "product_category_name", "left")
        .select("product_id", english_category("product_category_name_english").alias("category"))
    )


def with_category(per_product: DataFrame, m: Market) -> DataFrame:
    """Attach the English category; rows whose product is missing drop out.
    Sum the lines of a product first, so that a best-seller is a few rows."""
    return per_product.join(product_categories(m), "product_id")


def with_seller_state(per_seller: DataFrame, m: Market) -> DataFrame:
    """Attach the seller's state; sum the lines of a seller first."""
    return per_seller.join(m.sellers.select("seller_id", "seller_state"), "seller_id")


def buyers(m: Market) -> DataFrame:
    """Buyer rows: per-order ``customer_id`` → person and location."""
    return m.customers.select("customer_id", "customer_unique_id", "customer_state",
                              "customer_zip_code_prefix", "customer_city")
