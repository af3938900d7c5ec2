"""Draws the documents that look most like a target text collection.

Runs of one to three words are hashed into buckets.  A bucket's gain is the log
ratio of its shares in the target and in the documents.  The sum of gains over
a document plus Gumbel noise is its score, so taking the highest scores draws
without replacement by importance weight.

A text's separators are first collapsed to single spaces.  One scan with
overlapping matches then starts at every word and gives the spans of all runs
that begin there, which go straight to the checksum.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.texts import blocks, documents, settled
from emporium.operators.ranking import asc, desc, row_numbers

BUCKETS = 10_000
SEED = 42
PERCENT = 5  # of the documents that are long enough are drawn
LEAST_WORDS = 20
#: Lower-cases A-Z and makes every other ASCII character but letters and digits a space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
#: The space before a word, and up to three words: each group adds one to the run before it.
RUNS = regex.compile(rb" ([^ ]+)( [^ ]+)?( [^ ]+)?(?![^ ])")


def features(text: str) -> np.ndarray:
    """The bucket of every run of one to three words, repeats included."""
    spaced, sums = b" " + b" ".join(text.encode().translate(PLAIN).split()), array("L")
    for match in RUNS.finditer(spaced, overlapped=True):
        one, two, three = match.groups()
        sums.append(one := crc32(one))
        if two:
            sums.append(two := crc32(two, one))
            if three:
                sums.append(crc32(three, two))
    return (np.array(sums, np.int64) % BUCKETS).astype(np.uint16)


def scan(docs: DataFrame) -> DataFrame:
    """doc_id and the buckets of all features, two bytes each."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            yield pd.DataFrame({"doc_id": part["doc_id"], "buckets": [features(t).tobytes() for t in part["text"]]})

    return docs.mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, buckets binary")


def bucket_counts(scanned: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for frame in frames:
            total += np.bincount(np.frombuffer(b"".join(frame["buckets"]), np.uint16), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(BUCKETS, np.int64)  # one row for each bucket comes back, however many documents there are
    found = scanned.select("buckets").mapInPandas(run, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the log ratio of its shares, rounded down; one is added to every count."""
    t_all, s_all = int(target.sum()) + BUCKETS, int(source.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(((t + 1) * s_all) / ((s + 1) * t_all)))
                     for t, s in zip(target.tolist(), source.tolist(), strict=True)], np.int64)


def noise(doc_id: object, seed: int) -> int:
    """A thousandfold Gumbel variate that depends on nothing but the seed and the id."""
    share = (int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
    return math.floor(-1000 * math.log(-math.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank for every row of ``docs``; those with a rank are drawn.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are
    drawn, the highest score first and ties by doc_id.  A null text has no
    words and weighs 0.  Repeated rows take a place each.  Only doc_id and text
    are read.
    """
    scanned = settled(scan(docs.select("doc_id", "text")))
    gain = gains(bucket_counts(scan(target.select(F.lit(0).alias("doc_id"), "text"))), bucket_counts(scanned))
    least = 3 * least_words - 3  # so many features have texts of at least two words

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ends = np.cumsum(frame["buckets"].str.len().to_numpy(np.int64) // 2)
            sums = np.concatenate([[0], np.cumsum(gain[np.frombuffer(b"".join(frame["buckets"]), np.uint16)])])
            weight = np.diff(sums[ends], prepend=0)
            ids = frame["doc_id"].astype(object).where(frame["doc_id"].notna(), None)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_features": np.diff(ends, prepend=0), "weight": weight,
                                "score": weight + np.array([noise(i, seed) for i in ids], np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = scanned.mapInPandas(run, f"doc_id {kind}, n_features long, weight long, score long")
    placed, _ = row_numbers(scored.withColumn("short", F.col("n_features") < least),
                            [asc("short"), desc("score"), asc("doc_id"), asc("n_features")], out="place")
    drawn = placed.agg(F.count_if(~F.col("short")).alias("n")).first().n * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts."""
    return resample(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
