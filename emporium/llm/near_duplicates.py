"""Documents that share most of their word n-grams, found by MinHash banding.

Texts are reduced to one per set of copies.  Their signatures are cut into
bands, texts that agree in a band become candidates, and the full n-gram sets
decide.  Bands are so long that unrelated texts don't meet, and so many that
pairs at the threshold do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.components import connected
from emporium.llm.minhash import band_keys, bands_for, candidate_groups, mixed, signatures
from emporium.llm.texts import blocks, documents, settled
from emporium.llm.verified import similar_links

WORDS, THRESHOLD, RECALL, BAND_ROWS = 5, 0.8, 0.999, 8


def word_grams(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's n-grams of lower-case words, end to end, and their number; a shorter text is one n-gram."""
    split = [t.lower().split() for t in texts]
    n = np.array([len(w) for w in split], np.int64)
    hashes = pd.util.hash_array(np.array([w for s in split for w in s], object), categorize=False).astype(np.uint64) \
        if n.sum() else np.zeros(0, np.uint64)
    short = words - 1
    padded = np.zeros(len(hashes) + short * len(texts), np.uint64)  # room for the windows of short texts
    at = np.arange(len(hashes)) + np.repeat(np.arange(len(texts)) * short, n)
    padded[at] = hashes
    code = np.zeros(len(padded), np.uint64)
    for k in range(words):
        code[:len(padded) - k] = mixed(code[:len(padded) - k] ^ padded[k:])
    grams = np.where(n > 0, np.maximum(n - short, 1), 0)
    starts = np.cumsum(n + short) - n - short
    inside = np.repeat(starts, grams) + np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams, grams)
    return code[inside], grams


def gram_sets(texts: list[str]) -> list[np.ndarray]:
    grams, n = word_grams(texts)
    return [np.unique(x) for x in np.split(grams, np.cumsum(n)[:-1])]


def text_keys(docs: DataFrame, threshold: float, recall: float) -> DataFrame:
    """doc_id, the text's digest and its band keys."""
    size = BAND_ROWS * bands_for(threshold, BAND_ROWS, recall)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            grams, n = word_grams(part["text"].tolist())
            keys = np.empty(len(part), object)
            keys[:] = [np.zeros(0, np.int64)] * len(part)
            full = np.flatnonzero(n)
            for k, row in zip(full, band_keys(signatures(grams, n[full], size), BAND_ROWS), strict=True):
                keys[k] = row
            yield part[["doc_id", "digest"]].assign(keys=keys)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(run, f"doc_id {kind}, digest binary, keys array<long>")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id, n_links and n_copies for every row of ``docs``; digest tells texts apart, and root classes.

    class_id is the smallest doc_id among all texts that links connect,
    n_links the number of different texts that share ``threshold`` or more of
    their n-grams with this one, and n_copies the rows with this very text.
    A null text counts as empty, and empty texts are copies of each other.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    texts = text_keys(rows, threshold, recall).groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"), F.first("keys").alias("keys"))
    texts = settled(texts).withColumn("item", F.monotonically_increasing_id())
    groups = candidate_groups(texts.select("item", "keys"))
    wanted = texts.join(groups, "item").select("item", "group", F.col("digest").alias("_digest"), "first_id")
    here = (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))  # one copy of a text is enough
    candidates = rows.join(wanted, here).select("item", "group", "text")
    links = settled(similar_links(candidates, lambda t: gram_sets(t), threshold))
    roots = connected(links.select(F.col("item").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    found = texts.join(counts, "item", "left").join(roots.withColumnRenamed("node", "item"), "item", "left").withColumn(
        "root", F.coalesce("root", "item"))
    classes = found.groupBy("root").agg(F.min("first_id").alias("class_id"))
    named = found.join(classes, "root").select("digest", "root", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    return rows.select("doc_id", "digest").join(named, "digest").select("doc_id", "class_id", "n_links", "n_copies", "digest", "root")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the smallest doc_id of their class; of repeated rows, one."""
    key = F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "digest")
    first = near_duplicates(docs).groupBy("root").agg(F.min(place).alias("d")).select(
        F.struct(F.coalesce(F.col("d.doc_id").cast("string"), F.lit("")), "d.digest").alias("_kept"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("_key"))
    kept = rows.join(first, F.col("_key") == F.col("_kept"), "left_semi")
    return kept.dropDuplicates(["_key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    return near_duplicates(documents(spark, base)).drop("digest", "root")
