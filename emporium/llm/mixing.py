"""Mixing documents to target weights of domains by soft membership.

Some documents have a known domain.  A naive Bayes classifier over telling
words learns from them and gives every document the probabilities of its
domains.  Least squares then finds a rate for each document, zero or more, so
that the words expected of each domain match the target weights.  Projected
gradient steps need only the residual of each domain, so a step is one
aggregation, and a document's rate follows from its own probabilities and the
few residuals of all steps.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.texts import documents, settled

log = logging.getLogger(__name__)

LABELLED_ROWS, TELLING_WORDS = 10_000, 200  # the classifier learns from at most so many rows and uses so many words a domain
#: A telling word is in so many of a domain's texts, so much rarer in others, and so unlikely to be so by chance (a
#: likelihood ratio, here one in a thousand).  None of these grows with the domain, so the words of rare languages count.
LEAST_TEXTS, LEAST_LIFT, LEAST_RATIO = 3, 4.0, 10.8
STEPS, TOLERANCE = 30, 1e-4
#: Share of the words that each domain shall have.
WEIGHTS = {"sound": 0.94, "rough": 0.05, "toxic": 0.01}
#: Domains that may have less than their share: where they are scarce, no other document has to go.
CEILINGS = frozenset({"rough", "toxic"})


@dataclass
class Classifier:
    domains: list[str]
    base: list[float] = field(default_factory=list)
    words: list[str] = field(default_factory=list)
    adds: list[list[float]] = field(default_factory=list)  # for each domain, what each word adds to its score


def cues(text: str) -> Column:
    """The text's lower-case words as they stand between white space, with the signs attached to them."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")


def fit(docs: DataFrame, labelled: DataFrame, rows: int = LABELLED_ROWS) -> Classifier:
    """Learns from at most ``rows`` of ``labelled`` (doc_id, domain), drawn by a hash of doc_id."""
    drawn = labelled.where("doc_id is not null and domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    drawn = settled(drawn.orderBy(F.xxhash64("doc_id")).limit(rows))
    known = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    known = settled(known.dropDuplicates(["text"]).select("domain", F.array_distinct(cues("text")).alias("cues")))
    totals = dict(sorted(map(tuple, known.groupBy("domain").count().collect())))
    domains, n = list(totals), sum(totals.values())
    if len(domains) < 2:
        return Classifier(domains, [0.0] * len(domains))
    counts = known.select("domain", F.explode("cues").alias("cue")).where("cue <> ''").groupBy("cue").agg(
        *[F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)])

    counts = settled(counts)

    def telling(k: int) -> DataFrame:  # the words that speak most clearly for the domain
        here, size = F.col(f"n{k}"), totals[domains[k]]
        outside = reduce(Column.__add__, [F.col(f"n{j}") for j in range(len(domains)) if j != k])
        by_chance = (here + outside) * (size / n)
        ratio = 2 * (here * F.log(here / by_chance) + F.when(outside > 0, outside * F.log(
            outside / (here + outside - by_chance))).otherwise(0.0))
        lift = (here + 0.5) / (size + 1) / ((outside + 0.5) / (n - size + 1))
        return counts.where((here >= LEAST_TEXTS) & (lift >= LEAST_LIFT)).withColumn("ratio", ratio).where(
            F.col("ratio") >= LEAST_RATIO).orderBy(F.desc("ratio"), "cue").limit(TELLING_WORDS).drop("ratio")

    best = list({r["cue"]: r for k in range(len(domains)) for r in telling(k).collect()}.values())
    shares = [[(r[f"n{k}"] + 0.5) / (totals[d] + 1) for r in best] for k, d in enumerate(domains)]
    return Classifier(domains, [math.log(totals[d] / n) + sum(math.log(1 - p) for p in s) for d, s in zip(domains, shares, strict=True)],
                      [r["cue"] for r in best], [[math.log(p / (1 - p)) for p in s] for s in shares])


def numbers(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def with_posteriors(rows: DataFrame, model: Classifier) -> DataFrame:
    """``rows`` with ``p``, the probability of each domain given the text's ``_cues``."""
    words = F.array(*map(F.lit, model.words)).cast("array<string>")
    score = numbers(model.base)
    if model.words:
        adds = F.array(*map(numbers, zip(*model.adds, strict=True)))
        score = F.aggregate(F.array_intersect("_cues", words), score, lambda total, word: F.zip_with(
            total, F.element_at(adds, F.array_position(words, word).cast("int")), lambda a, b: a + b))
    rows = rows.withColumn("_score", score)  # a column of its own, computed once for the two uses below
    return rows.withColumn("p", F.transform("_score", lambda own: 1 / F.aggregate(
        "_score", F.lit(0.0), lambda total, other: total + F.exp(F.least(other - own, F.lit(700.0)))))).drop("_score")


def rate_after(steps: list[list[float]], p: Column) -> Column:
    """A document's rate after the gradient steps, each projected to zero or more."""
    if not steps:
        return F.lit(1.0)
    history = F.array(*map(numbers, steps))
    return F.aggregate(history, F.lit(1.0), lambda x, step: F.greatest(F.lit(0.0), x - F.aggregate(
        F.zip_with(p, step, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)))


def wanted_words(expected: np.ndarray, share: np.ndarray, ceiling: np.ndarray) -> np.ndarray:
    """Words to keep of each domain, given those it is expected to have.

    The total is the largest for which no domain needs more words than it
    has, apart from those whose share is a ceiling.  Of these, the scarce ones
    stay whole, and the total shrinks so that the others keep to their share.
    """
    present = (expected > 0) & (share > 0)
    firm = present & ~ceiling
    if not firm.any():  # nothing to measure the ceilings by
        return expected
    ratio = np.divide(expected, share, out=np.zeros(len(share)), where=present)
    part = share[firm].sum()
    total = ratio[firm].min()
    words = total * part
    for k in sorted(np.flatnonzero(present & ceiling), key=lambda k: ratio[k]):
        if ratio[k] < total:
            words, part = words + expected[k], part + share[k]
            total = words / part
    return np.where(firm, share * ratio[firm].min(), np.minimum(expected, share * total))


def solve(groups: DataFrame, domains: list[str], weights: dict[str, float]) -> list[list[float]]:
    """Gradient steps for ``groups`` (p, n: words of all documents with these probabilities).

    Each gradient is scaled by the inverse of the domains' overlap among
    documents whose rate is above zero, so that a few steps suffice however
    unsure the classifier is.
    """
    places = range(len(domains))

    def measured(steps: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        p, n, x = F.col("p"), F.col("n"), F.col("x")
        row = groups.withColumn("x", rate_after(steps, p)).agg(
            *[F.sum(n * x * p[k]) for k in places],
            *[F.sum(F.when(x > 0, n * p[j] * p[k])) for j in places for k in places]).first()
        found = np.array([float(v or 0.0) for v in row])
        return found[:len(domains)], found[len(domains):].reshape(len(domains), -1)

    steps: list[list[float]] = []
    if not domains:
        return steps
    expected, overlap = measured(steps)
    share = np.array([weights.get(d, 0.0) for d in domains])
    wanted = wanted_words(expected, share, np.array([d in CEILINGS for d in domains]))
    while wanted.any() and np.abs(expected - wanted).max() > TOLERANCE * wanted.sum() and len(steps) < STEPS:
        steps.append((np.linalg.pinv(overlap) @ (expected - wanted)).tolist())
        expected, overlap = measured(steps)
    if wanted.any() and (gap := np.abs(expected - wanted).max() / wanted.sum()) > TOLERANCE:
        log.warning("after %d steps a domain is still off its weight by %.2g of all words", len(steps), gap)
    return steps


def judged(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` as a column ``row``, with n_words, the domains' probabilities ``p`` and a draw from 0 to 1."""
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rows = docs.select(F.struct("*").alias("row"), cues("text").alias("_cues"), draw.alias("draw"))
    n_words = F.when(F.col("row.text").isNull(), 0).otherwise(F.size("_cues")).cast("long")
    return with_posteriors(rows, model).select("row", n_words.alias("n_words"), "p", "draw")


def rated(rows: DataFrame, steps: list[list[float]]) -> DataFrame:
    """``rows`` with their rate, and copies: the rate rounded down or up by the draw, so that it is right on average."""
    rows = rows.withColumn("rate", rate_after(steps, F.col("p")))
    whole = F.round("rate")
    even = F.when((whole > 0) & (F.abs(F.col("rate") - whole) < 0.005), whole).otherwise(F.col("rate"))  # small rates count
    return rows.withColumn("copies", F.floor(even + F.col("draw")).cast("int"))


def mixture(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """doc_id, n_words, posteriors (by domain), rate and copies for every row of ``docs``.

    A null text has no words.  Repeated rows get equal results.  Without
    labelled documents every rate is 1.
    """
    model = fit(docs, labelled)
    rows = settled(judged(docs.select("doc_id", "text"), model).select("row.doc_id", "n_words", "p", "draw"))
    steps = solve(settled(rows.groupBy("p").agg(F.sum("n_words").alias("n"))), model.domains, weights)
    names = F.array(*map(F.lit, model.domains)).cast("array<string>")
    return rated(rows, steps).select("doc_id", "n_words", F.map_from_arrays(names, "p").alias("posteriors"), "rate", "copies")


def mixed_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """The rows of ``docs``, with all their columns, each as often as its rate says."""
    model = fit(docs, labelled)
    rows = judged(docs, model)
    steps = solve(settled(rows.groupBy("p").agg(F.sum("n_words").alias("n"))), model.domains, weights)
    return rated(rows, steps).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def labelled_domains(spark: SparkSession, base: str) -> DataFrame:
    """doc_id and domain of the labelled documents: toxic, rough (poor quality) or sound."""
    return spark.read.parquet(f"{base}/labels.parquet").select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough").when(F.col("quality") == 1, "sound").alias("domain"))


def document_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Domain probabilities, rate and copies of every document."""
    return mixture(documents(spark, base), labelled_domains(spark, base))
