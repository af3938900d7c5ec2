"""Exact Jaccard similarities within groups of candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import union_find
from emporium.llm.minhash import runs

BLOCK_ITEMS, BLOCK_SIZE = 1024, 1 << 23  # items and characters of a group that one task compares with each other at a time
COLUMNS, BATCH_CHARS = 4096, 1 << 21


def similar_pairs(sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of distinct-valued sets whose Jaccard similarity is ``threshold`` or more."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        near = np.zeros(int(common >= threshold * (sizes.sum() - common) - 1e-3), np.int64)
        return near, near + 1
    members, places = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(places, minlength=len(members)) > 1
    column = np.cumsum(shared) - 1
    use = shared[places]
    owner, places = owner[use], column[places[use]]
    order = np.argsort(places, kind="stable")
    owner, places = owner[order], places[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = int(shared.sum())
    for start in range(0, width, COLUMNS):
        a, b = np.searchsorted(places, [start, start + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, width - start)), np.float32)
        has[owner[a:b], places[a:b] - start] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    return np.nonzero(np.triu(common >= np.float32(threshold) * union - 1e-3, 1))


def group_runs(frame: pd.DataFrame) -> list[tuple[int, int]]:
    """Where each (group, low, high) of the ordered ``frame`` starts and ends."""
    _, starts, stops = runs(frame.groupby(["group", "low", "high"], sort=False).ngroup().to_numpy())
    return list(zip(starts.tolist(), stops.tolist(), strict=True))


def similar_links(items: DataFrame, grams: Callable[[list[str]], list[np.ndarray]], threshold: float) -> DataFrame:
    """item, root and n_links for ``items`` (item, group: long, text), compared with all others of their group.

    Groups are dealt out in blocks, and each pair of blocks is compared in
    one place, so that no task holds a large group.  A row counts the links
    that one such place found for an item, and names the smallest item that
    they connect it with.
    """
    sizes = items.groupBy("group").agg(F.greatest(
        F.lit(1), F.ceil(F.count("*") / BLOCK_ITEMS), F.ceil(F.sum(F.length("text")) / BLOCK_SIZE)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = items.join(sizes, "group").withColumn("block", block).withColumn("other", other).select(
        "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "item", "text")
    n = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        """Links within each of the groups that ``frame`` holds one after the other."""
        frame = frame.drop_duplicates(["group", "low", "high", "item"])
        sets, pairs = grams(frame["text"].tolist()), []
        for start, stop in group_runs(frame):
            if stop - start > 1:
                one, two = similar_pairs(sets[start:stop], threshold)
                pairs.append((one + start, two + start))
        one, two = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*pairs, strict=True)) if pairs else (np.zeros(0, np.int64),) * 2
        block, item = frame["block"].to_numpy(), frame["item"].to_numpy()
        # Pairs within a block are compared where it meets itself.
        here = (block[one] != block[two]) | (frame["low"].to_numpy() == frame["high"].to_numpy())[one]
        one, two = one[here], two[here]
        links = np.bincount(np.concatenate([one, two]), minlength=len(item))
        nodes, roots = union_find(item[one], item[two])
        linked = np.flatnonzero(links)
        return pd.DataFrame({"item": item[linked], "root": roots[np.searchsorted(nodes, item[linked])], "n_links": links[linked]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            if sum(h["text"].str.len().sum() for h in held) >= BATCH_CHARS:
                rows = pd.concat(held, ignore_index=True)
                last = group_runs(rows)[-1][0]
                if last:
                    yield compare(rows.iloc[:last])
                held = [rows.iloc[last:]]
        if held and len(rows := pd.concat(held, ignore_index=True)):
            yield compare(rows)

    return dealt.repartition(n, "group", "low", "high").sortWithinPartitions("group", "low", "high").mapInPandas(
        run, "item long, root long, n_links long")
