"""Token ids of whole texts under a word-level byte-pair vocabulary."""

from __future__ import annotations

import json
import unicodedata
from itertools import islice

import numpy as np
import regex
from tokenizers import Tokenizer

from emporium.llm.bpe_transducer import byte_letters

#: Distinct strings whose ids a worker remembers before it starts afresh.
MAX_WORDS = 750_000
#: Those that it keeps from task to task.
KEPT_WORDS = 50_000


class Remembered(dict):
    """A dictionary that computes what it lacks."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.compute(key)
        return value


class WordIds:
    """Encodes each distinct string between white space once and joins the remembered ids.

    This holds for tokenizers that drop white space and split into words
    before merging, so that a word's ids don't depend on its neighbours.
    """

    def __init__(self, definition: str):
        parts, tokenizer = json.loads(definition), Tokenizer.from_str(definition)
        self.normalizer, self.model = tokenizer.normalizer, tokenizer.model
        self.word = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {x["content"]: np.array([x["id"]], "<u4").tobytes() for x in parts["added_tokens"]}
        self.cut = regex.compile(f"({'|'.join(map(regex.escape, self.special))})" if self.special else r"(?!)")
        # Python lowers these by context, or takes them for white space; the tokenizer doesn't.
        self.unusual = regex.compile("[İΣ\x1c-\x1f]")
        self.letters = dict(enumerate(byte_letters()))
        self.of_word = Remembered(self.merge)
        self.of_string = Remembered(lambda s: b"".join(map(self.of_word.__getitem__, self.word.findall(s))))

    def merge(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.model.tokenize(letters)], "<u4").tobytes()

    def forget_rare(self) -> None:
        """Keeps the strings that were met first, which are the common ones, so that an idle worker holds little memory."""
        for known in (self.of_word, self.of_string):
            common = dict(islice(known.items(), KEPT_WORDS))
            known.clear()
            known.update(common)

    def encode(self, text: str) -> np.ndarray:
        """The ids that the tokenizer's library gives for ``text`` without added tokens."""
        for known in (self.of_word, self.of_string):
            if len(known) > MAX_WORDS:
                known.clear()
        out = []
        for part in self.cut.split(text):
            if part in self.special:
                out.append(self.special[part])
            elif self.unusual.search(part):
                out += map(self.of_word.__getitem__, self.word.findall(self.normalizer.normalize_str(part)))
            else:
                out += map(self.of_string.__getitem__, unicodedata.normalize("NFC", part).lower().split())
        return np.frombuffer(b"".join(out), "<u4")
