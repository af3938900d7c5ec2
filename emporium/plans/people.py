"""The person dimension: where each person has lived, from the buyer rows of their orders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.lines import ORDER_KEY, buyers
from emporium.operators.ranking import asc, run_numbers
from emporium.plans.star import write_verified
from emporium.session import work_dir
from emporium.sources.market import Market

PERSON, ZIP = "customer_unique_id", "customer_zip_code_prefix"


def address_versions(m: Market) -> DataFrame:
    """One row for each stretch of a person's orders that went to the same zip prefix.

    Orders count by purchase time, then id.  A version holds from its first
    order until the next version's, and a return to an earlier zip is a new
    version.  City and state are those of its last order.
    """
    orders = m.orders.select(ORDER_KEY, "customer_id", F.col("order_purchase_timestamp").alias("at")).join(buyers(m), "customer_id")
    stretches = run_numbers(orders, [asc(PERSON), asc("at"), asc(ORDER_KEY)], [PERSON, ZIP])
    latest = F.max_by(F.struct("customer_city", "customer_state"), F.struct("at", ORDER_KEY))
    versions = stretches.groupBy("_run", PERSON, ZIP).agg(
        latest.alias("place"), F.min("at").alias("valid_from"), F.count(F.lit(1)).alias("n_orders"))
    # Runs are numbered person by person, so the one that follows is the next number.
    first = versions.groupBy(PERSON).agg(F.min("_run").alias("_first"))
    following = versions.select(PERSON, (F.col("_run") - 1).alias("_run"), F.col("valid_from").alias("valid_to"),
                                F.lit(False).alias("is_current"))
    return versions.join(first, PERSON).join(following, [PERSON, "_run"], "left").select(
        PERSON, (F.col("_run") - F.col("_first") + 1).cast("int").alias("version"), ZIP, "place.customer_city",
        "place.customer_state", "valid_from", "valid_to", F.coalesce("is_current", F.lit(True)).alias("is_current"), "n_orders")


def person_address_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publishes the person dimension with all address versions, replacing an earlier one, and returns it."""
    path = os.path.join(root or work_dir(spark, "star"), "dim_person")
    write_verified(address_versions(Market(spark, base)), path)
    return spark.read.parquet(path)


PERSON_ADDRESS_HISTORY_SQL = """
WITH o AS (SELECT c.*, o.order_id, o.order_purchase_timestamp AS bought FROM mkt_orders o JOIN mkt_customers c USING (customer_id)),
s AS (SELECT *, CASE WHEN customer_zip_code_prefix IS NOT DISTINCT FROM LAG(customer_zip_code_prefix) OVER w
                     AND ROW_NUMBER() OVER w > 1 THEN 0 ELSE 1 END AS starts
      FROM o WINDOW w AS (PARTITION BY customer_unique_id ORDER BY bought, order_id)),
v AS (SELECT *, SUM(starts) OVER (PARTITION BY customer_unique_id ORDER BY bought, order_id ROWS UNBOUNDED PRECEDING) AS version FROM s),
g AS (SELECT customer_unique_id, CAST(version AS INT) AS version, ANY_VALUE(customer_zip_code_prefix) AS customer_zip_code_prefix,
             LAST(customer_city ORDER BY bought, order_id) AS customer_city, LAST(customer_state ORDER BY bought, order_id) AS customer_state,
             MIN(bought) AS valid_from, COUNT(*) AS n_orders FROM v GROUP BY 1, 2)
SELECT customer_unique_id, version, customer_zip_code_prefix, customer_city, customer_state, valid_from,
       LEAD(valid_from) OVER p AS valid_to, LEAD(version) OVER p IS NULL AS is_current, n_orders
FROM g WINDOW p AS (PARTITION BY customer_unique_id ORDER BY version)
"""
