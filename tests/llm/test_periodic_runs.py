"""Periodic runs against a search that tries every period at every place; texts are made up here."""

import random

import numpy as np
import pytest

from emporium.llm.common_extensions import CommonExtensions
from emporium.llm.periodic_runs import periodic_runs, runs_of


def all_runs(words, least):
    """Start, length and smallest period of every run, found word by word."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        k = 0
        while k + period < len(words):
            start = k
            while k + period < len(words) and words[k] == words[k + period]:
                k += 1
            if k + period - start >= max(least, 2 * period):
                found.setdefault((start, k + period), period)
            k += 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(rng.randint(1, 7)):
        words = rng.choices(range(rng.choice([1, 2, 3, 12])), k=rng.choice([0, 1, 5, 12, 40, 150, 300]))
        period = rng.randint(1, 40)
        texts.append([words[k % period] for k in range(len(words))] if rng.random() < 0.4 else words)
    least = rng.choice([2, 6, 12])
    runs = runs_of([np.array(t, np.int64) for t in texts], least)
    for k, text in enumerate(texts):
        assert list(map(tuple, runs.loc[runs["text"] == k, ["start", "length", "period"]].to_numpy())) == all_runs(text, least)


def test_common_extensions_equal_brute_force():
    rng = np.random.default_rng(3)
    items = np.append(np.tile(rng.integers(0, 2, 90), 5), 7)
    one, two = rng.integers(0, len(items), (2, 2000))
    one, two = one[one != two], two[one != two]
    want = [next(k for k in range(len(items)) if items[a + k] != items[b + k]) for a, b in zip(one, two, strict=True)]
    assert CommonExtensions(items).lengths(one, two).tolist() == want


def test_runs_of_odd_documents(spark):
    once = [f"w{k}" for k in range(40)]
    texts = [None, "", " \n", "one", " ".join(["again"] * 30), " ".join([*once, *once, "end"]), "\t".join(once), "é " * 12 + "😀",
             "ab " * 200_000, "x" * 1_000_000]
    rows = [(k, t, "other") for k, t in enumerate(texts)] + [(4, texts[4], "other"), (None, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    same = [(0, 30, 1)], "again"
    assert found == sorted([
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "one"), (4, *same), (4, *same), (None, *same),
        (5, [(0, 80, 40)], " ".join([*once, "end"])), (6, [], " ".join(once)), (7, [(0, 12, 1)], "é 😀"),
        (8, [(0, 200_000, 1)], "ab"), (9, [], "x" * 1_000_000)], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
