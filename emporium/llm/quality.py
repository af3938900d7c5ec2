"""Quality rules in a short-circuit cascade.

A sample shows what each rule costs and how many documents it rejects.  Rules
then run by rejections per second of work, and a document leaves the cascade
at the first rule that rejects it.  The order changes the cost and never the
verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.texts import blocks, documents

SAMPLE_ROWS = 2000  # about so many documents show the rules' cost and selectivity
WINDOW = 8
SYMBOL = re.compile(r"[#*$%&|<>]")
SPACES = re.compile(r"[\x20\x09-\x0D]")


class Text:
    """A document's measures, each computed when a rule first asks for it."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()  # splits at the six ASCII white-space characters

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - len(SPACES.findall(self.text))

    @cached_property
    def n_symbols(self) -> int:
        return len(SYMBOL.findall(self.text))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [x for x in self.text.split("\n") if x.encode().split()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of eight words that occur twice or more."""
        number: dict[bytes, int] = {}
        ids = np.array([number.setdefault(w, len(number)) for w in self.words], np.int64)
        for reach in (1, 2, 4):  # pairs of equal halves make equal windows
            if len(ids) <= reach:
                return 0
            ids = np.unique(ids[:-reach] * (int(ids.max()) + 1) + ids[reach:], return_inverse=True)[1]
        again = np.bincount(ids)[ids] > 1
        edges = np.zeros(len(again) + WINDOW, np.int64)
        edges[:len(again)] += again
        edges[WINDOW:] -= again
        return int((np.cumsum(edges) > 0).sum())

    @cached_property
    def base_failed(self) -> bool:
        return self.n_words < 20 or 100 * self.n_repeat_words > 30 * self.n_words

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before."""
        return sum(a == b for a, b in zip(self.words, self.words[1:], strict=False))

    @cached_property
    def capital_share(self) -> float:
        letters = sum(map(str.isalpha, self.text))
        return sum(map(str.isupper, self.text)) / max(letters, 1)


Rule = Callable[[Text], bool]
#: Each rule rejects the documents for which it is true.
RULES: dict[str, Rule] = {
    "too_few_words": lambda t: t.n_words < 20,
    "repeated_windows": lambda t: 100 * t.n_repeat_words > 30 * t.n_words,
    "symbols": lambda t: t.n_symbols > 0.3 * t.n_words,
    "stutters": lambda t: t.n_stutters > 0.3 * t.n_words,
    "capitals": lambda t: t.capital_share > 0.6,
    "word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words,
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def cascade_order(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, measured on about ``sample_rows`` documents."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            found = []
            for name, rule in rules.items():
                begun = time.perf_counter()
                rejected = sum(rule(Text(t)) for t in part["text"])
                found.append((name, float(rejected), time.perf_counter() - begun))
            yield pd.DataFrame(found, columns=["rule", "rejected", "seconds"])

    sample = docs.select("text").sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=11)
    sums = sample.mapInPandas(run, "rule string, rejected double, seconds double").groupBy("rule").agg(
        (F.sum("rejected") / F.greatest(F.sum("seconds"), F.lit(1e-9))).alias("worth")).collect()
    worth = dict(map(tuple, sums))
    return sorted(rules, key=lambda name: -worth.get(name, 0.0))


def rejected_by(text: Text, rules: dict[str, Rule], order: list[str]) -> str | None:
    return next((name for name in order if rules[name](text)), None)


def judge(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """doc_id, the measures of MEASURES and kept (no rule rejects the text) for every row of ``docs``.

    A null text has no words and is rejected.  Repeated rows get equal
    results, and other columns are not read.
    """
    order = cascade_order(docs, rules)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            texts = [Text(t) for t in part["text"]]
            kept = [rejected_by(t, rules, order) is None for t in texts]
            yield pd.DataFrame({"doc_id": part["doc_id"], **{m: [getattr(t, m) for t in texts] for m in MEASURES},
                                "kept": kept})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES[:-1]) + ", base_failed boolean, kept boolean")


def accepted(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The rows of ``docs``, with all their columns, that no rule rejects."""
    order = cascade_order(docs, rules)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("")
            yield frame[[rejected_by(Text(t), rules, order) is None for t in texts]]

    return docs.mapInPandas(run, docs.schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(documents(spark, base))
