"""MinHash signatures, banding, and the groups of candidates that share a band."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected

ROUNDS = 16


def bands_for(threshold: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` values that a pair at ``threshold`` needs to share one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each value (the finaliser of splitmix64)."""
    x = x.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(grams: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values for each non-empty set; the sets lie end to end in ``grams``.

    Each round deals a set's members out to the places of its signature,
    where the least hash stays.  Places that a round leaves empty are filled
    by later rounds, and at last by a hash of their own.  Long sets thus need
    one pass, not one for each place, and two sets agree at a place with the
    probability of their Jaccard similarity.
    """
    out = np.full(len(lengths) * size, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    for k in range(ROUNDS):
        if not len(owner):
            break
        h = mixed(grams, k + 1)
        place = owner * size + ((h >> np.uint64(40)) % np.uint64(size)).astype(np.int64)
        value = np.uint64(k << 40) | (h & np.uint64((1 << 40) - 1))
        np.minimum.at(out, place, value)
        empty = (out.reshape(-1, size) == np.iinfo(np.uint64).max).any(1)
        grams, owner = grams[empty[owner]], owner[empty[owner]]
    table = out.reshape(-1, size)
    for i, start, stop in zip(*(x.tolist() for x in runs(owner)), strict=True):
        places = np.flatnonzero(table[i] == np.iinfo(np.uint64).max)
        own = mixed(grams[start:stop, None] + mixed(places, 99)[None, :])
        table[i, places] = own.min(0) >> np.uint64(1)
    return table


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value, start and end of each run of equal ``values``."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[starts], starts, np.append(starts[1:], len(values))[:len(starts)]


def band_keys(table: np.ndarray, rows: int) -> np.ndarray:
    """One key per band for each signature."""
    bands = table.shape[1] // rows
    parts = table[:, :bands * rows].reshape(len(table), bands, rows)
    key = np.tile(mixed(np.arange(bands)), (len(table), 1))
    for k in range(rows):
        key = mixed(key ^ parts[:, :, k])
    return key.astype(np.int64)


def candidate_groups(items: DataFrame) -> DataFrame:
    """item and group for all of ``items`` (item long, keys array<long>) that share a key with another one.

    Within a key every item links to the smallest one, so that a key common
    to many items makes as many links, not as many pairs.
    """
    keyed = items.select("item", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("item").alias("hub"), F.max("item").alias("last")).where("hub < last")
    few = hubs.select("key", "hub").hint("shuffle_hash")  # most keys have one item
    links = keyed.join(few, "key").where("item > hub").select(F.col("item").alias("a"), F.col("hub").alias("b"))
    return connected(links).select(F.col("node").alias("item"), F.col("root").alias("group"))
