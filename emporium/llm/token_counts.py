"""Token counts of whole texts by finite-state transducers.

Two deterministic transducers run one after the other.  The first reads
characters and marks where the tokenizer's words begin.  It has eight states,
so a chunk of text is summed up by where it leads from each of them; these
maps compose, and a parallel prefix scan over the chunks gives every chunk
its entry state.  The second reads the bytes of a word, and its transitions
carry the number of tokens they emit (``bpe_transducer``).  It starts afresh
at every word, so all words of a block advance together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from emporium.llm.bpe_transducer import CountingTransducer
from emporium.llm.texts import blocks, documents, tokenizer_definition

CHUNK = 64
LETTER, NUMBER, OTHER, JOINING_SPACE, LONE_SPACE, SPACE_RUN, SHORT_SUFFIX, LONG_SUFFIX = SYMBOLS = range(8)
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_SPACES, ONE_LEFT, TWO_LEFT = STATES = range(8)


def word_transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a word begins here" for each (state, symbol); symbols from 8 on are the same at a text's start."""
    goes, begins = np.zeros((8, 16), np.uint8), np.ones((8, 16), bool)
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE_RUN: IN_SPACES, JOINING_SPACE: AFTER_SPACE,
           LONE_SPACE: FREE, SHORT_SUFFIX: ONE_LEFT, LONG_SUFFIX: TWO_LEFT}
    for symbol, target in run.items():
        goes[:, symbol] = goes[:, symbol + 8] = target
    for symbol in (LETTER, NUMBER, OTHER, SPACE_RUN):  # a run goes on; a single space joins the word after it
        begins[run[symbol], symbol] = False
        begins[AFTER_SPACE, symbol] = symbol == SPACE_RUN
    for state in (IN_OTHERS, AFTER_SPACE):  # here an apostrophe is a symbol like others
        for symbol in (SHORT_SUFFIX, LONG_SUFFIX):
            goes[state, symbol], begins[state, symbol] = IN_OTHERS, False
    for state, target in ((ONE_LEFT, FREE), (TWO_LEFT, ONE_LEFT)):
        goes[state, LETTER], begins[state, LETTER] = target, False
    return goes, begins


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Letter, number, white space (as SPACE_RUN) or other, for every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, symbol in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE_RUN)):
        for m in regex.finditer(pattern, every):
            table[ord(m[0][0]):ord(m[0][-1]) + 1] = symbol
    return table


def symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What the word transducer reads; ``first`` marks the start of each text."""
    kind = character_classes()[points]
    after = np.append(kind[1:], SPACE_RUN)
    after[np.flatnonzero(first)[1:] - 1] = SPACE_RUN
    ends_run = (kind == SPACE_RUN) & (after != SPACE_RUN)
    out = np.where(ends_run, np.where(points == 32, JOINING_SPACE, LONE_SPACE), kind).astype(np.uint8)
    marks = np.flatnonzero(points == ord("'"))
    ahead = [np.where((marks + k < len(points)), points[np.minimum(marks + k, len(points) - 1)], 0) for k in (1, 2)]
    start = np.flatnonzero(first)
    stop = np.append(start[1:], len(points))[np.searchsorted(start, marks, side="right") - 1]
    room = stop - marks
    short = np.isin(ahead[0], [ord(c) for c in "stmd"]) & (room > 1)
    pair = ahead[0].astype(np.int64) * 256 + np.minimum(ahead[1], 255)
    long = np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (room > 2)
    out[marks[short]], out[marks[long]] = SHORT_SUFFIX, LONG_SUFFIX
    return out + 8 * first.astype(np.uint8)


def word_starts(read: np.ndarray) -> np.ndarray:
    """Runs the word transducer over all chunks at once and marks where words begin."""
    goes, begins = word_transducer()
    chunks = np.zeros((-(-len(read) // CHUNK), CHUNK), np.uint8)
    chunks.reshape(-1)[:len(read)] = read
    maps = np.tile(np.arange(8, dtype=np.uint8), (len(chunks), 1))
    for column in chunks.T:
        maps = goes[maps, column[:, None]]
    reach = 1
    while reach < len(maps):  # prefix scan: after each step a map covers twice as many chunks
        maps = np.concatenate([maps[:reach], np.take_along_axis(maps[reach:], maps[:-reach], 1)])
        reach *= 2
    state = np.concatenate([[FREE], maps[:-1, FREE]]).astype(np.uint8)
    out = np.empty(chunks.shape, bool)
    for k, column in enumerate(chunks.T):
        out[:, k], state = begins[state, column], goes[state, column]
    return out.reshape(-1)[:len(read)]


class TokenCounter:
    """Counts tokens of whole texts as the tokenizer's library encodes them without added tokens."""

    def __init__(self, definition: str):
        self.bytes = CountingTransducer(definition)
        special = [x["content"] for x in json.loads(definition)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def counts(self, texts: list[str]) -> np.ndarray:
        total, parts, owner = np.zeros(len(texts), np.int64), [], []
        for k, text in enumerate(texts):
            pieces = self.special.split(text)
            total[k] = len(pieces) - 1
            pieces = [p for p in pieces if p]
            parts += pieces
            owner += [k] * len(pieces)
        if not parts:
            return total
        points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        first = np.zeros(len(points), bool)
        first[np.cumsum([0, *map(len, parts[:-1])])] = True
        starts = np.flatnonzero(word_starts(symbols(points, first)))
        width = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
        at = np.cumsum(width, dtype=np.int64) - width
        data = np.frombuffer("".join(parts).encode(), np.uint8)
        lengths = np.diff(np.append(at[starts], len(data)))
        tokens = self.bytes.count(data, at[starts], lengths)
        text_of = np.asarray(owner)[np.searchsorted(np.flatnonzero(first), starts, side="right") - 1]
        return total + np.bincount(text_of, tokens, len(texts)).astype(np.int64)


@lru_cache(1)
def counter(definition: str) -> TokenCounter:
    """The worker's own counter, kept from batch to batch."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for every row of ``docs``.

    A null text counts as empty.  Special tokens written out in a text count
    as one token, as the library reads them.  Repeated rows give repeated
    results, and other columns are not read.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(definition)
        for part in blocks(frames):
            n = count.counts(part["text"].tolist())
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_bytes": [len(t.encode()) for t in part["text"]],
                                "n_tokens": n, "over_limit": n > limit})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents under the byte-level vocabulary of 50k entries."""
    return count_tokens(documents(spark, base), tokenizer_definition("byte_bpe_50k.json"))
