"""A byte-pair tokenizer compiled to a counting transducer.

Byte-pair encoding looks as if it needed the whole word, but the last token
of every prefix is settled by a bounded look back: token ``t`` ends the prefix
exactly when it is a suffix of it and stays separate from the last token
before it.  A state therefore holds, for each position from which a
vocabulary entry may still grow, the place in the vocabulary's trie, the last
token before that position and how many tokens it lies behind.  Reading one
byte leads to one next state and changes the token count by a fixed amount,
which annotates the transition.  States are built when a text first needs
them, as lazy regular-expression automata do.
"""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Tokenizer

#: States kept before the table is dropped and built anew; bounds its memory (about 1 KB each).
MAX_STATES = 250_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class CountingTransducer:
    """Counts the tokens of byte strings, many at a time."""

    def __init__(self, definition: str):
        self.model = Tokenizer.from_str(definition).model
        self.letters = byte_letters()
        to_byte = {c: b for b, c in enumerate(self.letters)}
        self.text_of, self.child, self.token_at, self.grows = [], {}, [-1], [False]
        for token in json.loads(definition)["model"]["vocab"]:
            if any(c not in to_byte for c in token):
                continue
            node = 0
            for c in token:
                step = (node, to_byte[c])
                if step not in self.child:
                    self.grows[node] = True
                    self.child[step] = len(self.token_at)
                    self.token_at.append(-1)
                    self.grows.append(False)
                node = self.child[step]
            self.token_at[node] = len(self.text_of)
            self.text_of.append(token)
        self.separate: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.known = [start], {start: 0}
        self.column = np.full(256, -1, np.int16)  # a column for each byte that has occurred
        self.next = np.full((1024, 64), -1, np.int32)
        self.emits = np.zeros((1024, 64), np.int8)

    def widen(self, axis: int) -> None:
        """Makes room for as many more states (axis 0) or half as many more bytes (axis 1)."""
        shape = list(self.next.shape)
        shape[axis] = shape[axis] // (1 + axis)
        self.next = np.concatenate([self.next, np.full(shape, -1, np.int32)], axis)
        self.emits = np.concatenate([self.emits, np.zeros(shape, np.int8)], axis)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the two tokens, side by side, are encoded as themselves."""
        if (left, right) not in self.separate:
            if len(self.separate) > 4 * MAX_STATES:
                self.separate.clear()
            pair = [t.value for t in self.model.tokenize(self.text_of[left] + self.text_of[right])]
            self.separate[left, right] = pair == [self.text_of[left], self.text_of[right]]
        return self.separate[left, right]

    def build(self, state: int, byte: int, column: int) -> None:
        """Adds the transition that ``state`` takes on ``byte``."""
        open_starts, last, emitted = [], -1, 0
        for node, before, behind in self.states[state]:
            node = self.child.get((node, byte))
            if node is None:
                continue
            token = self.token_at[node]
            if last < 0 and token >= 0 and (before < 0 or self.stay_apart(before, token)):
                last, emitted = token, behind + 1
            if self.grows[node]:
                open_starts.append((node, before, behind))
        key = (*((n, b, behind - emitted) for n, b, behind in open_starts), (0, last, 0))
        if key not in self.known:
            self.known[key] = len(self.states)
            self.states.append(key)
            if len(self.states) > len(self.next):
                self.widen(0)
        self.next[state, column], self.emits[state, column] = self.known[key], emitted

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each piece ``data[start:start + length]``; all pieces advance together, a byte a step."""
        if len(self.states) > MAX_STATES:
            self.reset()
        for byte in np.flatnonzero(np.bincount(data, minlength=256)):
            if self.column[byte] < 0:
                self.column[byte] = self.column.max() + 1
                if self.column[byte] >= self.next.shape[1]:
                    self.widen(1)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        state, total = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int64)
        alive = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
        for step, n in enumerate(alive.tolist()):
            now, byte = state[:n], data[starts[:n] + step]
            column = self.column[byte]
            then = self.next[now, column]
            if (missing := then < 0).any():
                for new in set(zip(*(x[missing].tolist() for x in (now, byte, column)), strict=True)):
                    self.build(*new)
                then = self.next[now, column]
            total[:n] += self.emits[now, column]
            state[:n] = then
        out = np.empty_like(total)
        out[order] = total
        return out
