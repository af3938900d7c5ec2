"""Build small raw-table folders for tests from a few literal rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import StructField, StructType

from emporium.sources.market import RAW_TABLES, table_path
from emporium.sources.schemas import DECLARED


def schema(name: str) -> StructType:
    return StructType([StructField(c, t, True) for c, t in DECLARED[name].items()])


def write_tables(spark, rows: dict[str, list[dict]], parent: str | None = None) -> str:
    """Write every raw table (empty unless given rows) under a new folder."""
    base = tempfile.mkdtemp(prefix="tables-", dir=parent)
    for name in RAW_TABLES:
        sch = schema(name)
        data = [tuple(r.get(f.name) for f in sch.fields) for r in rows.get(name, [])]
        spark.createDataFrame(data, sch).coalesce(1).write.parquet(table_path(base, name))
    return base


def order(order_id, customer_id, purchase, status="delivered", delivered=None, estimated=None):
    return {"order_id": order_id, "customer_id": customer_id, "order_status": status,
            "order_purchase_timestamp": purchase, "order_delivered_customer_date": delivered,
            "order_estimated_delivery_date": estimated or purchase}


def buyer(customer_id, person, state="SP", zip_code="01310"):
    return {"customer_id": customer_id, "customer_unique_id": person, "customer_zip_code_prefix": zip_code,
            "customer_city": "sao paulo", "customer_state": state}


def line(order_id, item, price, product="p1", seller="s1", freight=0):
    from decimal import Decimal
    return {"order_id": order_id, "order_item_id": item, "product_id": product, "seller_id": seller,
            "price": Decimal(str(price)), "freight_value": Decimal(str(freight))}


def payment(order_id, seq, value, kind="credit_card", installments=1):
    from decimal import Decimal
    return {"order_id": order_id, "payment_sequential": seq, "payment_type": kind,
            "payment_installments": installments, "payment_value": Decimal(str(value))}


def review(review_id, order_id, score, comment=None, created=None):
    import datetime as dt
    created = created or dt.datetime(2018, 1, 1)
    return {"review_id": review_id, "order_id": order_id, "review_score": score, "review_comment_message": comment,
            "review_creation_date": created, "review_answer_timestamp": created}


def product(product_id, category=None):
    return {"product_id": product_id, "product_category_name": category}
