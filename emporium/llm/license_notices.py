"""License notices and their slips, found from exact pieces of them.

A notice may differ by one edit for every ten characters.  Cut into one piece
more than that, at least one piece stands in it unchanged.  One automaton finds
the pieces of all notices in a pass, and bounded-error matching then checks the
text around each and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.texts import blocks, documents

CHARS_PER_EDIT = 10
#: Lower-cases A-Z and makes every other ASCII character but letters and digits a space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Names of licenses and the labels they stand for.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of license texts that often stand without the license's name.
OPENINGS = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "released into the public domain": "public-domain",
}



class NoticeSearch:
    """``notices`` maps lower-case phrases with single spaces to their labels."""

    def __init__(self, notices: dict[str, str]):
        self.phrases = list(notices)
        self.edits = [len(p) // CHARS_PER_EDIT for p in self.phrases]
        self.patterns = [regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(p, literal_spaces=True)}){{e<={k}}}(?![^ ])")
                         for p, k in zip(self.phrases, self.edits, strict=True)]

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        """Finds each piece; its value says which phrases hold it and where in them it ends."""
        uses: dict[str, list[tuple[int, int]]] = {}
        for number, (phrase, edits) in enumerate(zip(self.phrases, self.edits, strict=True)):
            cuts = [k * len(phrase) // (edits + 1) for k in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                uses.setdefault(phrase[start:end], []).append((number, end))
        out = ahocorasick.Automaton()
        for piece, where in uses.items():
            out.add_word(piece, where)
        out.make_automaton()
        return out

    def find(self, plain: str) -> list[tuple[int, int, int, int]]:
        """Start, end, edits and phrase number of all notices in lower-case words with single spaces between."""
        found = set()
        for last, uses in self.pieces.iter(plain):
            for number, end in uses:
                start, edits = last + 1 - end, self.edits[number]
                match = self.patterns[number].search(plain, max(start - edits, 0),
                                                     start + len(self.phrases[number]) + 2 * edits + 1)
                if match and plain[match.end():match.end() + 1] in ("", " "):
                    found.add((*match.span(), sum(match.fuzzy_counts), number))
        return sorted(found)


def license_notices(docs: DataFrame, notices: dict[str, str] = NAMES | OPENINGS) -> DataFrame:
    """doc_id, n_words and the license notices of every row of ``docs``.

    Each of ``notices`` has its phrase and label, the number of edits between
    phrase and text, its first word (from 0), and its start and end in the
    text in characters, the end exclusive.  They are ordered by place.  A null
    text has no words.  Repeated rows get equal results, and other columns are
    not read.
    """
    columns = ("phrase", "edits", "first_word", "start", "end")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = NoticeSearch(notices)
        for part in blocks(frames):
            n_words, cells = [], {c: [] for c in columns}
            for text in part["text"]:
                plain = b" ".join(text.encode().translate(PLAIN).split())
                n_words.append(plain.count(b" ") + 1 if plain else 0)
                found = search.find(plain.decode("latin-1"))  # a character for each byte
                places = [m.span() for m in WORD.finditer(text)] if found else []
                spaces = np.flatnonzero(np.frombuffer(plain if found else b"", np.uint8) == 32)
                firsts = np.searchsorted(spaces, [start for start, *_ in found]).tolist()
                lasts = np.searchsorted(spaces, [end for _, end, *_ in found]).tolist()
                cells["phrase"].append([search.phrases[k] for *_, k in found])
                cells["edits"].append([edits for _, _, edits, _ in found])
                cells["first_word"].append(firsts)
                cells["start"].append([places[k][0] for k in firsts])
                cells["end"].append([places[k][1] for k in lasts])
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_words": n_words, **cells})

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_words long, phrase array<string>, edits array<long>, first_word array<long>,"
             " start array<long>, end array<long>")
    label = F.create_map(*[F.lit(x) for pair in notices.items() for x in pair])
    return found.withColumn("label", F.transform("phrase", lambda p: label[p])).select(
        "doc_id", "n_words", F.arrays_zip("label", *columns).alias("notices"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licenses named in each document: places of plain names, their labels, all labels and how exact the best notice is."""
    plain = F.filter("notices", lambda x: (x.edits == 0) & x.phrase.isin(*NAMES))
    found = license_notices(documents(spark, base)).withColumn("plain", plain)

    def labels(notices: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(notices)["label"])), ",")

    likeness = F.transform("notices", lambda x: 1 - x.edits / F.length(x.phrase))
    return found.select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"),
        F.array_min(F.col("plain")["first_word"]).alias("first_word"),
        F.array_max(F.col("plain")["first_word"]).alias("last_word"),
        labels("plain").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"))
