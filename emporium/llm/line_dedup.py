"""Removing lines that repeat, exactly or nearly, across all documents.

Lines get MinHash signatures over their character shingles.  Bands propose
candidates, exact Jaccard similarities decide, and union-find joins what is
linked.  Of each component the first line by document and place stays.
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

SHINGLE, THRESHOLD, RECALL, BAND_ROWS = 8, 0.8, 0.985, 5  # SHINGLE is a power of two
BLOCK = 1 << 18  # characters hashed at a time


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's character n-grams, end to end, and their number; a shorter line is padded to one."""
    padded = [x.ljust(SHINGLE, "\n") for x in lines]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = np.array([len(x) for x in padded], np.int64)
    code, reach = points, 1
    while reach < SHINGLE:  # each step joins two halves
        code = code[:-reach] * np.uint64(pow(0x100000001B3, reach, 1 << 64)) + code[reach:]
        reach *= 2
    inside = np.ones(len(code), bool)
    for k in range(1, SHINGLE):
        inside[np.cumsum(n)[:-1] - k] = False
    return mixed(code[inside]), n - SHINGLE + 1


def line_ids(lines: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(lines, object), categorize=False).astype(np.int64)


def filled_lines(text: str) -> list[tuple[int, str]]:
    """Number and content, without white space around it, of the lines that have any."""
    return [(k, x) for k, line in enumerate(text.split("\n")) if (x := line.strip())]


def first_lines(docs: DataFrame, threshold: float) -> DataFrame:
    """item and root for every line that is linked with a different one, where root stands for its component."""
    size = BAND_ROWS * bands_for(threshold, BAND_ROWS, RECALL)

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames, chars=BLOCK):
            if lines := list({x for t in part["text"] for _, x in filled_lines(t)}):
                yield pd.DataFrame({"item": line_ids(lines),
                                    "keys": list(band_keys(signatures(*shingles(lines), size), BAND_ROWS))})

    def contents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            if lines := list({x for t in part["text"] for _, x in filled_lines(t)}):
                yield pd.DataFrame({"item": line_ids(lines), "text": lines})

    def sets(lines: list[str]) -> list[np.ndarray]:
        grams, n = shingles(lines)
        return [np.unique(x) for x in np.split(grams, np.cumsum(n)[:-1])]

    groups = candidate_groups(settled(docs.select("text").mapInPandas(keys, "item long, keys array<long>")))
    candidates = docs.select("text").mapInPandas(contents, "item long, text string").join(groups, "item").dropDuplicates(["item"])
    links = settled(similar_links(candidates, sets, threshold))
    return connected(links.select(F.col("item").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("item"), "root")


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, digest (of the text) and dropped, the numbers of the lines to remove, for texts that lose any."""
    def occurrences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            found = [filled_lines(t) for t in part["text"]]
            n = [len(x) for x in found]
            lines = [y for x in found for y in x]
            if lines:
                yield pd.DataFrame({"doc_id": part["doc_id"].repeat(n), "digest": part["digest"].repeat(n),
                                    "line": [k for k, _ in lines], "item": line_ids([x for _, x in lines])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    place = F.struct("doc_id", "digest", "line")
    rows = docs.mapInPandas(occurrences, f"doc_id {kind}, digest long, line int, item long").join(
        first_lines(docs, threshold), "item", "left").select(F.coalesce("root", "item").alias("group"), place.alias("place"))
    first = rows.groupBy("group").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last")
    return rows.join(first, "group").where("place <> first").select("place.*").groupBy("doc_id", "digest").agg(
        F.collect_set("line").alias("dropped"))


def without_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with all their columns, where ``text`` keeps one line of each component of similar lines.

    The first line by doc_id and place stays, compared without white space
    around it; empty lines stay too.  Rows with equal doc_id and text count
    as one document and keep the same lines.  A null text stays null, and a
    document whose lines all stand elsewhere keeps an empty text.
    """
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    known = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    dropped = repeated_lines(known, threshold).select(F.struct("doc_id", "digest").alias("_at"), "dropped")
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", digest.alias("digest")).alias("_key"))
    kept = F.array_join(F.filter(F.split("row.text", "\n", -1), lambda x, k: ~F.array_contains("dropped", k)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(kept)
    return rows.join(dropped, F.col("_key") == F.col("_at"), "left").select(
        *[text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the lines that repeat."""
    return without_repeated_lines(documents(spark, base))
