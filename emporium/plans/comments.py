"""Words of review comments and the scores they go with."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from emporium.sources.market import Market


@F.pandas_udf(StringType())
def decomposed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Letters and their accents as characters of their own (Unicode NFD), which Spark has no function for."""
    for part in texts:
        yield part.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")


def words(text: F.Column) -> F.Column:
    """The different words of a decomposed text, without accents and in lower case."""
    bare = F.lower(F.regexp_replace(text, r"\p{M}+", ""))
    return F.array_distinct(F.regexp_extract_all(bare, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))


def review_comment_words(spark: SparkSession, base: str) -> DataFrame:
    """For each word: the reviews whose comment holds it, how many of them score 2 or less, and their mean score."""
    reviews = Market(spark, base).reviews.where(F.col("review_comment_message").isNotNull())
    # Plain ASCII comments, the most, need no decomposition and stay out of Python.
    plain = ~F.col("review_comment_message").rlike(r"[^\x00-\x7F]")
    found = [part.select("review_score", F.explode(words(text)).alias("word")) for part, text in (
        (reviews.where(plain), F.col("review_comment_message")), (reviews.where(~plain), decomposed("review_comment_message")))]
    return found[0].unionByName(found[1]).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("review_score") <= 2).alias("n_low"),
        F.avg("review_score").alias("avg_score"))
