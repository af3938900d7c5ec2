"""Declared schemas of the raw extracts.

Columns bind by (normalised) header name; columns not listed pass through
with the type they arrive with.
"""

from __future__ import annotations

from pyspark.sql.types import (DataType, DecimalType, DoubleType, IntegerType, LongType, StringType,
                               TimestampNTZType)

S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()
TS = TimestampNTZType()
MONEY = DecimalType(18, 2)

DECLARED: dict[str, dict[str, DataType]] = {
    "mkt_orders": {
        "order_id": S, "customer_id": S, "order_status": S, "order_purchase_timestamp": TS,
        "order_approved_at": TS, "order_delivered_carrier_date": TS, "order_delivered_customer_date": TS,
        "order_estimated_delivery_date": TS,
    },
    "mkt_customers": {
        "customer_id": S, "customer_unique_id": S, "customer_zip_code_prefix": S, "customer_city": S,
        "customer_state": S,
    },
    "mkt_order_items": {
        "order_id": S, "order_item_id": I, "product_id": S, "seller_id": S, "shipping_limit_date": TS,
        "price": MONEY, "freight_value": MONEY,
    },
    "mkt_order_payments": {
        "order_id": S, "payment_sequential": I, "payment_type": S, "payment_installments": I,
        "payment_value": MONEY,
    },
    "mkt_order_reviews": {
        "review_id": S, "order_id": S, "review_score": I, "review_comment_title": S,
        "review_comment_message": S, "review_creation_date": TS, "review_answer_timestamp": TS,
    },
    "mkt_products": {
        "product_id": S, "product_category_name": S, "product_name_lenght": I, "product_description_lenght": I,
        "product_photos_qty": I, "product_weight_g": D, "product_length_cm": MONEY, "product_height_cm": MONEY,
        "product_width_cm": MONEY,
    },
    "mkt_sellers": {"seller_id": S, "seller_zip_code_prefix": S, "seller_city": S, "seller_state": S},
    "mkt_geolocation": {
        "geolocation_zip_code_prefix": S, "geolocation_lat": D, "geolocation_lng": D,
        "geolocation_city": S, "geolocation_state": S,
    },
    "mkt_category_translation": {"product_category_name": S, "product_category_name_english": S},
    "shopping_survey": {
        "customer_id": L, "age": I, "gender": S, "item_purchased": S, "category": S, "purchase_amount_usd": I,
        "location": S, "size": S, "color": S, "season": S, "review_rating": D, "subscription_status": S,
        "shipping_type": S, "discount_applied": S, "promo_code_used": S, "previous_purchases": I,
        "payment_method": S, "frequency_of_purchases": S,
    },
}

TIME_SUFFIXES = ("_date", "_timestamp")


def is_time_column(name: str) -> bool:
    return name.endswith(TIME_SUFFIXES)
