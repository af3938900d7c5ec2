"""Connected components by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.texts import settled


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every linked node with the smallest node of its component."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = places[:len(a)], places[len(a):]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[one], root[two]), np.maximum(root[one], root[two])
        if (low == high).all():
            return nodes, nodes[root]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def forests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replaces each batch of links by as many links to roots as it has nodes at most."""
    for frame in frames:
        nodes, roots = union_find(frame["a"].to_numpy(), frame["b"].to_numpy())
        yield pd.DataFrame({"a": nodes, "b": roots})[nodes != roots]


def connected(links: DataFrame) -> DataFrame:
    """node and root, the component's smallest node, for every node of ``links`` (a, b: long).

    Tasks first solve their own batches.  Passes over what remains hang each
    node's larger neighbours, then its smaller ones, on the smallest, until
    all links lead to roots.
    """
    links = settled(links.where("a <> b").mapInPandas(forests, "a long, b long").distinct())
    before = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            break
        before = seen
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where(
            "a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = settled(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
