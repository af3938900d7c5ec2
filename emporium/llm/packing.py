"""Packing documents into training sequences with a grouping genetic algorithm.

A solution is a set of bins, and crossover works on whole bins: well-filled
bins of one parent enter the other, bins there that share documents with them
go, and the displaced documents are placed again by best fit.  Blocks of a few
thousand pieces evolve on several islands each.  After an epoch every island
gets its block's best solutions from the others and goes on from them.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.texts import documents, settled, tokenizer_definition
from emporium.llm.word_ids import WordIds

CAPACITY = 4096
END_OF_DOCUMENT = 1
BLOCK_PIECES, ISLANDS, EPOCHS, POPULATION, CROSSOVERS = 8192, 3, 2, 4, 24

Bins = list[list[int]]


@lru_cache(1)
def word_ids(definition: str) -> WordIds:
    """The worker's own encoder, kept from task to task."""
    return WordIds(definition)


def best_fit(sizes: list[int], items: list[int], bins: Bins, capacity: int) -> Bins:
    """Places ``items`` in the given order, each where the least room stays; opens bins as needed."""
    free = sorted((capacity - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for i in items:
        at = bisect_left(free, (sizes[i], -1))
        if at < len(free):
            room, k = free.pop(at)
            bins[k].append(i)
        else:
            room, k = capacity, len(bins)
            bins.append([i])
        insort(free, (room - sizes[i], k))
    return bins


def fitness(sizes: list[int], bins: Bins, capacity: int) -> tuple[int, float]:
    """Fewer bins first, then unevenly filled ones, which leave usable room."""
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(sizes: list[int], ours: Bins, theirs: Bins, capacity: int, rng: random.Random) -> Bins:
    """``ours`` with some of the fullest bins of ``theirs`` put in whole."""
    fullest = sorted(theirs, key=lambda b: -sum(sizes[i] for i in b))[:max(1, len(theirs) // 2)]
    gift = [list(b) for b in rng.sample(fullest, max(1, len(fullest) // 2))]
    taken = {i for b in gift for i in b}
    stay, displaced = gift, []
    for b in ours:
        if taken.isdisjoint(b):
            stay.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    return best_fit(sizes, sorted(displaced, key=lambda i: -sizes[i]), stay, capacity)


def evolve(sizes: list[int], elites: list[Bins], capacity: int, seed: int) -> Bins:
    """One epoch of an island; it ends early once no packing can have fewer bins."""
    rng, least = random.Random(seed), -(-sum(sizes) // capacity)
    population = list(elites) or [best_fit(sizes, sorted(range(len(sizes)), key=lambda i: -sizes[i]), [], capacity)]
    if min(map(len, population)) > least:
        while len(population) < POPULATION:
            blur = [s * rng.uniform(0.8, 1.2) for s in sizes]
            population.append(best_fit(sizes, sorted(range(len(sizes)), key=lambda i: -blur[i]), [], capacity))
        for _ in range(CROSSOVERS):
            mother, father = rng.sample(population, 2)
            child = crossover(sizes, mother, father, capacity, rng)
            population.append(child)
            population.remove(min(population, key=lambda b: fitness(sizes, b, capacity)))
            if len(child) <= least:
                break
    return max(population, key=lambda b: fitness(sizes, b, capacity))


def tokenized_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's ids, ended by END_OF_DOCUMENT and cut every ``capacity`` tokens: where each piece
    starts, its length and the checksum of its ids."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(definition)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                ids = np.append(words.encode(text or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for k in range(0, len(ids), capacity):
                    part = ids[k:k + capacity]
                    rows.append((doc_id, k // capacity, k, len(part), zlib.crc32(part.tobytes())))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
        words.forget_rare()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (any columns, with ``length``) with the sequence and the offset in it that each one gets."""
    rows = settled(pieces.select(F.struct("*").alias("row")))
    blocks = max(1, -(-rows.count() // BLOCK_PIECES))
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))
    blocked = settled(rows.withColumn("block", block).groupBy("block").agg(F.collect_list("row").alias("rows")))

    def epoch(number: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for block, island, sizes, elites in frame.itertuples(index=False):
                    sizes, found = list(map(int, sizes)), []
                    for bin_of in [] if elites is None else elites:
                        bins: Bins = [[] for _ in range(max(bin_of, default=-1) + 1)]
                        for i, b in enumerate(bin_of):
                            bins[b].append(i)
                        found.append(bins)
                    best = evolve(sizes, found, capacity, hash((block, island, number)))
                    bin_of = np.empty(len(sizes), np.int32)
                    for k, b in enumerate(best):
                        bin_of[b] = k
                    yield pd.DataFrame({"block": [block], "island": [island], "bins": [len(best)], "bin_of": [bin_of]})
        return run

    sizes, elites = blocked.select("block", F.col("rows.length").alias("sizes")), None
    for number in range(EPOCHS):
        start = sizes.withColumn("elites", F.lit(None).cast("array<array<int>>")) if elites is None \
            else sizes.join(elites.groupBy("block").agg(F.collect_list("bin_of").alias("elites")), "block")
        islands = start.select("block", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"), "sizes", "elites")
        elites = settled(islands.repartition(blocks * ISLANDS, "block", "island").mapInPandas(
            epoch(number), "block long, island int, bins int, bin_of array<int>"))
    best = elites.groupBy("block").agg(F.min_by("bin_of", F.struct("bins", "island")).alias("bin_of"))
    placed = blocked.join(best, "block").select("block", F.explode(F.arrays_zip("rows", "bin_of")).alias("x")).select(
        "x.rows.*", (F.col("block") * F.lit(BLOCK_PIECES * 16) + F.col("x.bin_of")).alias("sequence_id"),
        F.monotonically_increasing_id().alias("_order"))
    before = Window.partitionBy("sequence_id").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("_order")


def pack_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every row of ``docs``: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is the end mark alone.  Only documents longer than
    ``capacity`` are cut.  Repeated rows are packed as often as they occur,
    an empty table gives no rows, and other columns are not read.
    """
    return pack_pieces(tokenized_pieces(docs, definition, capacity), capacity)


def packed_training_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(documents(spark, base), tokenizer_definition("word_bpe_49k.json"))
