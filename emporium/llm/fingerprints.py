"""Document fingerprints made of prefix polynomial hashes.

A fingerprint holds the text's length, its hash, and the hashes of its first
and last L code points for a ladder of lengths L that grow by an eighth.  Two
fingerprints show by binary search how far their texts agree from the start
and from the end, whatever their lengths.  The hashes and lengths of pieces
between places that the content itself marks show what agrees in between.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.prefix_hashes import BASES, PrefixHashes
from emporium.llm.texts import blocks, documents

LADDER = [1, 2, 4, 6, 8, 10, 12, 14]
while LADDER[-1] < 1 << 31:
    LADDER.append(LADDER[-1] * 9 // 8 + 1)
LADDER = np.array(LADDER)
WINDOW, EVERY = 8, 64  # a piece starts where the hash of so many code points is a multiple of EVERY
SPLIT_SAMPLE = 100  # sampled keys for each range of documents


def pieces(hashes: PrefixHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and length of all pieces, in order; an edit changes only the pieces around it."""
    n = hashes.lengths
    places = np.maximum(n - WINDOW + 1, 0)
    owner = np.repeat(np.arange(len(n)), places)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(places) - places, places)
    seen = hashes.spans(owner, at, WINDOW)
    cut = (seen % EVERY == 0) & (at > 0)
    cut[1:] &= seen[1:] != seen[:-1]  # a run of one sign is one piece
    full = np.flatnonzero(n)
    owner, start = np.append(full, owner[cut]), np.append(0 * full, at[cut])
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    stop = n[owner]
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    stop[inner] = start[inner + 1]
    return owner, start, stop - start


def fingerprints(texts: list[str]) -> list[str]:
    """A fingerprint of each text; equal texts have equal fingerprints."""
    one, two = (PrefixHashes(texts, b) for b in BASES)
    index, n = np.arange(len(texts)), one.lengths
    whole = (one.spans(index, 0 * n, n) << 31) | two.spans(index, 0 * n, n)
    steps = np.searchsorted(LADDER, n, side="right")
    owner = np.repeat(index, steps)
    length = LADDER[np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps)]
    heads = one.spans(owner, 0 * length, length).astype("<u4")
    tails = one.spans(owner, n[owner] - length, length).astype("<u4")
    ends = np.cumsum(steps)
    owner, start, size = pieces(one)
    inside, size = one.spans(owner, start, size).astype("<u4"), size.astype("<u4")
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [".".join([f"{n[k]:x}", f"{whole[k]:016x}", *(base64.b64encode(x.tobytes()).decode() for x in (
        heads[e - s:e], tails[e - s:e], inside[bounds[k]:bounds[k + 1]], size[bounds[k]:bounds[k + 1]]))])
            for k, (s, e) in enumerate(zip(steps, ends, strict=True))]


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """The longest ladder length up to which two rows of span hashes agree."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[middle - 1] == b[middle - 1] else (low, middle - 1)
    return int(LADDER[low - 1]) if low else 0


def between(inside: np.ndarray, size: np.ndarray, head: int, tail: int) -> tuple[np.ndarray, np.ndarray]:
    """The different pieces of a text, and how much of it each covers outside its first and last code points."""
    stop = np.cumsum(size.astype(np.int64))
    left = np.minimum(stop, stop[-1:] - tail) - np.maximum(stop - size, head)
    keys, place = np.unique(inside[left > 0], return_inverse=True)
    return keys, np.bincount(place, left[left > 0], len(keys))


def likeness(a: str, b: str) -> float:
    """Share of the longer text, from 0 to 1, that agrees from the start, from the end or in pieces between."""
    if a == b:
        return 1.0
    (n, _, *one), (m, _, *two) = a.split("."), b.split(".")
    n, m = int(n, 16), int(m, 16)
    one, two = ([np.frombuffer(base64.b64decode(x), "<u4") for x in marks] for marks in (one, two))
    head, tail = agreement(one[0], two[0]), agreement(one[1], two[1])
    same = head + tail
    if same < min(n, m):
        (keys, here), (others, there) = (between(*marks[2:], head, tail) for marks in (one, two))
        _, i, j = np.intersect1d(keys, others, assume_unique=True, return_indices=True)
        same += int(np.minimum(here[i], there[j]).sum())
    return min(same, n, m) / max(n, m)


def compared(rows: list[tuple]) -> pd.DataFrame:
    """Results for (doc_id, text, next text) rows."""
    edited = [t[:len(t) - len(t) // 3] + after[:len(t) // 3] for _, t, after in rows]
    marks = fingerprints([t for _, t, _ in rows] + edited + [after for _, _, after in rows])
    n = len(rows)
    return pd.DataFrame({
        "doc_id": [r[0] for r in rows], "n_chars": [len(r[1]) for r in rows],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": marks[:n], "edited_fingerprint": marks[n:2 * n],
        "near_edited": [likeness(a, b) for a, b in zip(marks[:n], marks[n:2 * n], strict=True)],
        "near_next": [likeness(a, b) for a, b in zip(marks[:n], marks[2 * n:], strict=True)]})


def with_neighbours(docs: DataFrame) -> DataFrame:
    """doc_id, text and _range, where the rows of a range follow each other by descending doc_id (equal ids: by a
    hash of the text) and end with the first row of the next range, marked as _guest.

    Ranges are cut at sampled keys, so that no task has to sort the whole table, and each text moves once.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "_key", F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
                         F.xxhash64("text").alias("h")))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = docs.count()
    keys = sorted((r[0][0], r[0][1]) for r in
                  rows.sample(min(1.0, ranges * SPLIT_SAMPLE / max(n, 1)), seed=7).select("_key").collect())
    cuts = sorted({keys[len(keys) * k // ranges] for k in range(1, ranges)}, reverse=True) if keys else []
    kind = "struct<id:bigint,h:bigint>"
    known = F.from_json(F.lit(json.dumps([{"id": i, "h": h} for i, h in cuts])), f"array<{kind}>")
    key = F.col("_key").cast(kind)
    rows = rows.withColumn("_key", key).withColumn("_range", F.size(F.filter(known, lambda cut: cut > F.col("_key"))))
    heads = sorted(rows.groupBy("_range").agg(F.max("_key").alias("k")).collect())
    guests = [(tuple(after[1]), before[0]) for before, after in zip(heads, heads[1:] + heads[:1], strict=True)]
    guests = F.broadcast(spark.createDataFrame(guests, f"_key {kind}, _host int"))  # a row for each range
    places = F.array(F.struct("_range", F.lit(False).alias("_guest")),
                     F.struct(F.col("_host").alias("_range"), F.lit(True).alias("_guest")))
    return rows.join(guests, "_key", "left").withColumn("_place", F.explode(places)).where(
        "_place._range is not null").select("doc_id", "text", "_key", "_place.*")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """A row for every row of ``docs``: its fingerprint, that of an edited text, and how alike they are.

    The edited text ends with the start of the next document by descending
    doc_id, in place of its own last third; the last document is followed by
    the first.  A null text is empty and two empty texts are alike.  Rows
    with one doc_id follow each other by a hash of their text, and rows
    without doc_id come last.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, done = None, None
        for part in blocks(frames):
            pairs = []
            for doc_id, text, at, guest in part.itertuples(index=False):
                if before is not None and before[2] == at and done != at:
                    pairs.append((before[0], before[1], text))
                done = at if guest else None
                before = (doc_id, text, at)
            if pairs:
                yield compared(pairs).astype({"doc_id": part["doc_id"].dtype}, errors="ignore")

    kind = docs.schema["doc_id"].dataType.simpleString()
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = with_neighbours(docs).repartition(n, "_range").sortWithinPartitions("_range", "_guest", F.desc("_key"))
    return rows.select("doc_id", "text", "_range", "_guest").mapInPandas(
        run, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_documents(documents(spark, base))
