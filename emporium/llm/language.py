"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds its
letters: each is rotated by its place and the three are multiplied.  A text is
the bundle (sum) of its trigrams, a language the bundle of its texts, and a
text gets the language whose profile makes the smallest angle with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.texts import blocks, documents
from emporium.llm.token_counts import LETTER, character_classes

DIMENSIONS, LETTERS, SEED = 512, 40, 20_011


@lru_cache(1)
def trigram_vectors() -> np.ndarray:
    """One row for each trigram over LETTERS codes, the same in every process."""
    letter = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))
    first, second = np.roll(letter, 2, 1), np.roll(letter, 1, 1)
    return (first[:, None, None] * second[None, :, None] * letter[None, None]).reshape(-1, DIMENSIONS)


@lru_cache(1)
def letter_codes() -> np.ndarray:
    """0 for what is no letter, 1 to 26 for a to z, and a shared code from 27 on for other letters."""
    points = np.arange(0x110000)
    codes = np.where(character_classes() == LETTER, 27 + points % (LETTERS - 27), 0).astype(np.int32)
    codes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return codes


def text_vector(text: str) -> np.ndarray | None:
    """The text's bundle at unit length; None if it has no letter."""
    codes = letter_codes()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)]
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
    if not codes.any():
        return None
    counts = np.bincount(codes[:-2] * LETTERS ** 2 + codes[1:-1] * LETTERS + codes[2:], minlength=LETTERS ** 3)
    seen = np.flatnonzero(counts)
    vector = counts[seen].astype(np.float32) @ trigram_vectors()[seen]
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A profile for each value of ``lang``; every task sends one partial bundle per language."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for part in blocks(frames):
            for lang, text in zip(part["lang"], part["text"], strict=True):
                if (v := text_vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + v.astype(np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "bundle": list(sums.values())})

    parts = labelled.where("lang is not null and text is not null").select("lang", "text").mapInPandas(
        run, "lang string, bundle array<double>")
    rows = parts.select("lang", F.posexplode("bundle")).groupBy("lang", "pos").agg(F.sum("col").alias("x")).collect()
    profiles: dict[str, np.ndarray] = {}
    for lang, pos, x in sorted(rows):
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[pos] = x
    return {lang: v / max(float(np.linalg.norm(v)), 1e-9) for lang, v in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` (doc_id, text, held_out) with lang_pred and score, the cosine with that profile.

    A text that is null or has no letter is ``und`` with score 0, as is
    every text if there are no profiles.  Equal scores go to the name that
    sorts first.
    """
    names, matrix = sorted(profiles), np.array([profiles[k] for k in sorted(profiles)]).reshape(-1, DIMENSIONS)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            found = []
            for text in part["text"]:
                v = text_vector(text) if names else None
                cosine = matrix @ v if v is not None else None
                found.append(("und", 0.0) if v is None
                             else (names[int(cosine.argmax())], float(np.clip(cosine.max(), 0, 1))))
            yield pd.DataFrame({"doc_id": part["doc_id"], "held_out": part["held_out"],
                                "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "held_out").mapInPandas(
        run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def language_of(docs: DataFrame) -> DataFrame:
    """Predicts every row's language after learning from the ``lang`` of three quarters of the documents.

    The quarter with crc32(doc_id) mod 4 = 2 is held out.  A row without
    doc_id is not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    rows = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify(rows, learn_profiles(rows.where(~F.col("held_out"))))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document."""
    return language_of(documents(spark, base))
