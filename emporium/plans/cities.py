"""One spelling for every city."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.plans.comments import decomposed
from emporium.sources.ingest import OUTER_SPACE
from emporium.sources.market import Market

PLACES = {"customers": "customer", "sellers": "seller", "geolocation": "geolocation"}


def city_key(decomposed_city: F.Column) -> F.Column:
    """What all spellings of a city share: its letters and digits in lower case, without accents, in words."""
    bare = F.lower(F.regexp_replace(decomposed_city, r"\p{M}+", ""))
    return F.trim(F.regexp_replace(bare, r"[^\p{L}\p{Nd}]+", " "))


def city_name_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Every spelling of a city among buyers, sellers and coordinates, its rows, and the spelling to use: the most common one."""
    m = Market(spark, base)
    counts = [getattr(m, table).groupBy(F.col(f"{of}_state").alias("state"), F.col(f"{of}_city").alias("city")).agg(F.count(F.lit(1)).alias("n_rows"))
              for table, of in PLACES.items()]
    spellings = reduce(DataFrame.unionByName, counts).groupBy("state", "city").agg(F.sum("n_rows").alias("n_rows"))
    # Few rows are left to look at: one for each spelling.
    same = Window.partitionBy("state", "_key")
    most_common = F.min(F.struct(-F.col("n_rows"), "city")).over(same)["city"]
    return spellings.withColumn("_key", city_key(decomposed("city"))).select(
        "state", "city", F.regexp_replace(most_common, OUTER_SPACE, "").alias("standard_city"), "n_rows")


CITY_NAME_CLEANUP_SQL = r"""
WITH r AS (SELECT customer_state AS state, customer_city AS city FROM mkt_customers
           UNION ALL SELECT seller_state, seller_city FROM mkt_sellers
           UNION ALL SELECT geolocation_state, geolocation_city FROM mkt_geolocation),
n AS (SELECT state, city, COUNT(*) AS n_rows, trim(regexp_replace(lower(strip_accents(city)), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS key FROM r GROUP BY 1, 2)
SELECT state, city, trim(FIRST_VALUE(city) OVER (PARTITION BY state, key ORDER BY n_rows DESC, city)) AS standard_city, n_rows FROM n
"""
