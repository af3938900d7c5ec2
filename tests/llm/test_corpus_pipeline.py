"""The whole pipeline and the recall of its duplicate stages, on texts made up for the test."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from emporium.llm import line_dedup, near_duplicates, packing
from emporium.llm.texts import tokenizer_definition

WORDS = [a + b + c for a in ("ka", "lo", "mi", "su", "te") for b in ("ra", "ne", "vo", "di") for c in ("", "n", "s", "ther", "ing")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    texts = {k: prose(rng, 60) for k in range(40)}
    footer = "this very line stands under two of the documents"
    texts[40] = "too short"
    again = texts[0].split()
    texts[41] = "\n".join(" ".join(again[k:k + 10]) for k in range(0, 60, 10))  # other lines, but the same words
    texts[42], texts[43] = f"{prose(rng, 50)}\n{footer}", f"{prose(rng, 50)}\n{footer}"
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in texts.items()], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = defaultdict(int)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        found[r.doc_id] += r.length
    texts[43] = texts[43].removesuffix(f"\n{footer}")
    library = Tokenizer.from_str(tokenizer_definition("word_bpe_49k.json"))
    assert found == {k: len(library.encode(t, add_special_tokens=False).ids) + 1 for k, t in texts.items() if k not in (40, 41)}


def edited(rng, words, changes):
    """``words`` with some of them, far apart, replaced by new ones."""
    out = list(words)
    for at in rng.sample(range(0, len(words), 10), changes):
        out[at] = f"new{rng.random()}"
    return out


def test_texts_just_above_the_threshold_are_linked(spark):
    rng, texts = random.Random(5), []
    for _ in range(150):
        words = [f"{w}{rng.randrange(1000)}" for w in rng.choices(WORDS, k=200)]
        texts += [" ".join(words), " ".join(edited(rng, words, 4))]
    sets = near_duplicates.gram_sets(texts)
    alike = [len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for a, b in zip(sets[::2], sets[1::2], strict=True)]
    assert all(0.8 <= x < 0.86 for x in alike)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sum(r.n_links for r in near_duplicates.near_duplicates(docs).collect()) >= 0.97 * len(texts)


def test_lines_just_above_the_threshold_are_joined(spark):
    rng, lines = random.Random(6), []
    while len(lines) < 400:
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=160))
        other = line[:80] + "0" + line[81:]
        other = other[:20] + "1" + other[21:] if len(lines) % 4 else other
        a, b = (set(line_dedup.shingles([x])[0].tolist()) for x in (line, other))
        if len(a & b) >= 0.8 * len(a | b):
            lines += [line, other]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    left = sum(r.text != "" for r in line_dedup.without_repeated_lines(docs).collect())
    assert left - len(lines) / 2 <= 0.05 * len(lines) / 2


def test_evolution_saves_a_sequence_that_best_fit_needs():
    rng, sizes = random.Random(2), []
    for _ in range(40):  # forty sequences, almost full, cut into three documents each
        a, b = sorted(rng.sample(range(506, 3549), 2))
        sizes += [a, b - a, 4055 - b]
    largest_first = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    best = packing.evolve(sizes, [], packing.CAPACITY, 2)
    assert len(packing.best_fit(sizes, largest_first, [], packing.CAPACITY)) == 41 and len(best) == 40
    assert sorted(i for b in best for i in b) == list(range(120)) and all(sum(sizes[i] for i in b) <= packing.CAPACITY for b in best)
