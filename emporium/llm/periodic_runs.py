"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch of words with smallest period q that spans two periods or
more and that no neighbouring word extends.  For each q, positions are tried in
steps so short that every run holds one of them.  Where a word equals the one q
later, the longest common extensions to both sides give the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from emporium.llm.common_extensions import CommonExtensions
from emporium.llm.texts import blocks

LEAST_WORDS = 12  # shorter stretches are no runs
PAIRS = 1 << 20  # pairs of positions that are compared at a time


def grid(sizes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions to try and their periods, in order of the period.

    ``sizes`` are the lengths of the texts, longest first, that stand behind
    one another with one item before each.  Periods too long for a text skip it.
    """
    periods = np.arange(1, max(int(sizes.max(initial=0)), 1) // 2 + 1)
    shortest = np.maximum(least, 2 * periods)
    ends = np.concatenate([[0], np.cumsum(sizes + 1)])[np.searchsorted(-sizes, -shortest, side="right")]
    steps = shortest - periods
    counts = np.maximum(-(-(ends - periods) // steps), 0)
    before = np.concatenate([[0], np.cumsum(counts)])
    first = 0
    while first < len(periods):
        last = max(int(np.searchsorted(before, before[first] + PAIRS, side="right")) - 1, first + 1)
        chosen = slice(first, last)
        number = np.arange(before[first], before[last]) - np.repeat(before[chosen], counts[chosen])
        yield number * np.repeat(steps[chosen], counts[chosen]) + 1, np.repeat(periods[chosen], counts[chosen])
        first = last


def runs_of(texts: list[np.ndarray], least: int = LEAST_WORDS) -> pd.DataFrame:
    """Columns text, start, length and period of all runs in lists of word numbers, by text, start and period."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    sizes = np.array([len(texts[k]) for k in order], np.int64)
    marks = iter(range(-2, -len(texts) - 4, -1))  # each stands once, so that no stretch crosses it
    parts = [part for k in order for part in ([next(marks)], texts[k])]
    items = np.concatenate([*parts, [next(marks)]]).astype(np.int32)
    found = [np.zeros((3, 0), np.int64)]
    onward = backward = None
    for one, period in grid(sizes, least):
        inside = one + period < len(items)
        one, period = one[inside], period[inside]
        same = items[one] == items[one + period]
        one, period = one[same], period[same]
        if not len(one):
            continue
        onward = onward or CommonExtensions(items)
        backward = backward or CommonExtensions(items[::-1])
        start = one - backward.lengths(len(items) - one, len(items) - one - period)
        end = one + period + onward.lengths(one, one + period)
        long = end - start >= np.maximum(least, 2 * period)
        triples = np.stack([start[long], end[long], period[long]])
        found.append(triples[:, np.unique(triples[0] * len(items) + triples[1], return_index=True)[1]])
    start, end, period = np.concatenate(found, 1)
    # Multiples of the smallest period give the same stretch; the first one found has the smallest.
    first = np.unique(start * len(items) + end, return_index=True)[1]
    start, end, period = start[first], end[first], period[first]
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1] + 1
    place = np.searchsorted(begins, start, side="right") - 1
    out = pd.DataFrame({"text": np.array(order, np.int64)[place], "start": start - begins[place] if len(start) else start,
                        "length": end - start, "period": period})
    return out.sort_values(["text", "start", "period"], ignore_index=True)


def without_repeats(words: list[bytes], runs: pd.DataFrame) -> list[bytes]:
    """The words that no run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs["start"] + runs["period"], 1)
    np.add.at(edges, runs["start"] + runs["length"], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """For every row of ``docs``: doc_id, its runs of at least ``least`` words and the text without their repeats.

    ``runs`` holds start (word number from 0), length and period, by start and
    then period.  ``collapsed`` joins by one space the words that no run holds
    after its first period.  Words are what stands between ASCII white space.
    A null text has no words and no runs.  Repeated rows get equal results, and
    other columns are not read.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            words = [t.encode().split() for t in part["text"]]
            number: dict[bytes, int] = {}
            runs = runs_of([np.array([number.setdefault(w, len(number)) for w in ws], np.int64) for ws in words], least)
            out = {"doc_id": part["doc_id"], "collapsed": [b" ".join(ws).decode() for ws in words]}
            columns = {c: [np.zeros(0, np.int64)] * len(words) for c in ("start", "length", "period")}
            for k, own in runs.groupby("text"):
                out["collapsed"][k] = b" ".join(without_repeats(words[k], own)).decode()
                for c, cells in columns.items():
                    cells[k] = own[c].to_numpy()
            yield pd.DataFrame({**out, **columns})

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, collapsed string, start array<long>, length array<long>, period array<long>")
    return found.selectExpr("doc_id", "arrays_zip(start, length, period) AS runs", "collapsed")
