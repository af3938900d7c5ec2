"""Draws by importance against a plain calculation; texts are made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from emporium.llm import importance_resampling


def buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[k:k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def made_up_rows():
    rng = random.Random(9)
    plain, target = "the of and to in that is was for".split(), "Prove lemma theorem, proof: axiom q.e.d. ÉTÉ 42".split()
    rows = [(k, rng.choice(["  ", " ", "\n", "--"]).join(rng.choices(target if k % 10 == 0 else plain, k=rng.randint(15, 60)))) for k in range(300)]
    return [*rows, (300, None), (301, ""), (302, "two words"), (302, "two words"), (303, "long " * 50_000), (304, "z" * 500_000), (20, rows[20][1])]


def test_scores_and_ranks_equal_a_plain_calculation(spark):
    rows, target = made_up_rows(), [("lemma and theorem: proof of the axiom",), (None,)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, rank int").repartition(5)
    found = importance_resampling.resample(docs, spark.createDataFrame(target, "text string"), percent=10).collect()
    here, there = Counter(b for _, t in rows for b in buckets(t)), Counter(b for t, in target for b in buckets(t))
    n_here, n_there = sum(here.values()) + 10_000, sum(there.values()) + 10_000
    gain = [math.floor(1000 * math.log((there[b] + 1) * n_here / ((here[b] + 1) * n_there))) for b in range(10_000)]
    want = []
    for i, text in rows:
        own = buckets(text)
        share = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        want.append((i, len(own), weight := sum(gain[b] for b in own), weight + math.floor(-1000 * math.log(-math.log(share)))))
    assert Counter(tuple(r)[:4] for r in found) == Counter(want)
    ranked = sorted((-score, i) for i, n, _, score in want if n >= 57)
    drawn = sorted((r.rank, r.doc_id) for r in found if r.rank)
    assert drawn == [(k + 1, i) for k, (_, i) in enumerate(ranked[:len(ranked) * 10 // 100])]
    assert sum(i % 10 == 0 for _, i in drawn) > 0.7 * len(drawn)  # a tenth of all rows


@pytest.mark.parametrize("n_docs,n_target", [(0, 0), (0, 3), (3, 0)])
def test_empty_tables(spark, n_docs, n_target):
    texts = spark.range(3).selectExpr("id doc_id", "'some words' text")
    found = importance_resampling.resample(texts.limit(n_docs), texts.limit(n_target)).collect()
    assert len(found) == n_docs and all(r.rank is None for r in found)
