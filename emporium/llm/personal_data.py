"""Personal data by patterns and a skip-chain conditional random field.

Patterns find the plain forms.  The random field labels the remaining tokens
that hold digits or an at sign.  A token's potentials come from how often
tokens of its shape are personal data.  Neighbouring candidates share a chain
potential, and all tokens with the same digits or address share a skip
potential with one hub.  Messages pass over both kinds of links until the
beliefs settle,
so that a number that is clearly a phone number once is one wherever the
document repeats it in another form.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.texts import blocks, documents

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
SAMPLE_ROWS = 20_000  # about so many documents teach the field's potentials
CHAIN, SKIP, SURE = 0.2, 4.0, 12.0
DOUBT = 2.0  # the most that a token's shape says against personal data: patterns that miss a form are no proof
SETTLED = 1e-4  # messages that change by less are final
CHAIN_REACH = 40  # characters between candidates that still neighbour each other

Span = tuple[str, int, int]
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
WORD = re.compile(r"[^\s@]+")


def luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from each at sign so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def plain_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then by place."""
    found = list(emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256
                                                                for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]


def tokens_like_data(text: str) -> Iterator[tuple[int, int]]:
    """Words with an at sign inside, found from each sign as ``emails`` does, and long numbers between them."""
    free, at = 0, text.find("@")
    while at >= 0:
        start, after = at, WORD.match(text, at + 1)
        while start > free and text[start - 1] != "@" and not text[start - 1].isspace():
            start -= 1
        if start < at and after:
            yield from (m.span() for m in NUMBER.finditer(text, free, start))
            yield start, after.end()
            free = after.end()
        at = text.find("@", max(free, at + 1))
    yield from (m.span() for m in NUMBER.finditer(text, free))


def candidates(text: str, plain: list[Span]) -> list[Span]:
    """Tokens to label, by place: the plain spans and whatever else looks like a number or an address."""
    taken, starts = sorted(plain, key=lambda s: s[1:]), []
    starts = [s for _, s, _ in taken]
    ends = np.maximum.accumulate([e for *_, e in taken]).tolist() if taken else []
    out = list(taken)
    for start, end in tokens_like_data(text):
        before = int(np.searchsorted(starts, end)) - 1
        if before < 0 or ends[before] <= start:
            out.append(("none", start, end))
    return sorted(out, key=lambda s: s[1:])


def identity(token: str) -> str:
    """What repeated forms of one number or address have in common."""
    return token.partition("@")[0].lower() + "@" if "@" in token else digits_of(token)[-9:]


def shape(token: str) -> str:
    """Digits, the signs between them and, for card lengths, the checksum."""
    if "@" in token:
        return "address"
    digits = digits_of(token)
    return f"{min(len(digits), 20)} digits {''.join(sorted(set(token) - set(digits)))}{len(digits) > 15 and luhn(digits)}"


def label(text: str, tokens: list[Span], weights: dict[str, list[float]]) -> list[str]:
    """The likeliest label of each token after loopy message passing."""
    n = len(tokens)
    same: dict[str, list[int]] = defaultdict(list)
    for k, (_, start, end) in enumerate(tokens):
        same[identity(text[start:end])].append(k)
    repeated = [places for places in same.values() if len(places) > 1]
    own = np.zeros((n + len(repeated), len(LABELS)))
    links: list[tuple[int, int, float]] = []
    for k, (kind, start, end) in enumerate(tokens):
        token = text[start:end]
        own[k] = weights.get(shape(token), [DOUBT] + [0.0] * len(KINDS))
        if kind != "none":
            own[k, LABELS.index(kind)] += SURE
        if k and start - tokens[k - 1][2] <= CHAIN_REACH:
            links.append((k - 1, k, CHAIN))
    for hub, places in enumerate(repeated, n):
        links += [(k, hub, SKIP) for k in places]
        for k in places:
            if tokens[k][0] != "none":  # one certain mention outweighs any number of doubtful ones
                own[hub, LABELS.index(tokens[k][0])] += SURE * len(places)
    if not links:
        return [LABELS[k] for k in own.argmax(1)]
    one, two, strength = map(np.array, zip(*links, strict=True))
    source, target = np.concatenate([one, two]), np.concatenate([two, one])
    agree = np.exp(np.concatenate([strength, strength]))[:, None]
    back = np.roll(np.arange(len(source)), len(one))
    messages = np.zeros((len(source), len(LABELS)))
    for _ in range(len(own)):  # no message has farther to go
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = belief[source] - messages[back]
        sent = np.exp(sent - sent.max(1, keepdims=True))
        passed = np.log(sent.sum(1, keepdims=True) + (agree - 1) * sent)
        before, messages = messages, passed - passed.max(1, keepdims=True)
        if np.abs(messages - before).max() < SETTLED:
            break
    belief = own.copy()
    np.add.at(belief, target, messages)
    return [LABELS[k] for k in belief[:n].argmax(1)]


def learn_weights(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, list[float]]:
    """Log shares of the labels for each token shape, counted on about ``sample_rows`` documents.

    What the patterns leave unlabelled counts for no more than DOUBT.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            counts: dict[tuple[str, str], int] = defaultdict(int)
            for text in part["text"]:
                for kind, start, end in candidates(text, plain_spans(text)):
                    counts[shape(text[start:end]), kind] += 1
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["shape", "kind", "n"])

    sample = docs.select("text").sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=5)
    rows = sample.mapInPandas(run, "shape string, kind string, n long").groupBy("shape", "kind").agg(F.sum("n")).collect()
    counts: dict[str, list[float]] = {}
    for form, kind, n in rows:
        counts.setdefault(form, [0.5] * len(LABELS))[LABELS.index(kind)] += n
    shares = {form: [math.log(x / sum(c)) for x in c] for form, c in counts.items()}
    return {form: [min(none, max(kinds) + DOUBT), *kinds] for form, (none, *kinds) in shares.items()}


def joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1], x[2])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, the number of plain spans of each kind, their checksum, and all spans for every row of ``docs``.

    Spans are kind:start:end in code points, the end exclusive.  Those that
    the random field adds stand in ``spans`` beside the plain ones.  A null
    text has none.  Repeated rows get equal results, and other columns are
    not read.
    """
    weights = learn_weights(docs)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            rows = []
            for text in part["text"]:
                plain = plain_spans(text)
                tokens = candidates(text, plain)
                added = [(new, s, e) for new, (kind, s, e) in zip(label(text, tokens, weights), tokens, strict=True)
                         if kind == "none" != new] if len(tokens) > len(plain) else []
                rows.append((*(sum(k == kind for k, *_ in plain) for kind in KINDS),
                             hashlib.sha256(joined(plain).encode()).hexdigest(), joined(plain + added)))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            yield out.assign(doc_id=part["doc_id"])[["doc_id", *out.columns]]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(documents(spark, base))
