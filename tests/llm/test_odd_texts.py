"""Texts that once went wrong: very long words, odd numbers and texts that share an id.  All are made up here."""

import hashlib
import random
import re
import time

import pytest

from emporium.llm import mixing, personal_data, repeated_bytes


def plain_search(text):
    """Personal data as the patterns state it, without any care for speed."""
    def digits(x):
        return re.sub("[^0-9]", "", x)

    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m[0])) <= 15]


def test_plain_personal_data_equals_the_patterns():
    rng, parts = random.Random(3), ["1", "23", "456", "0000", "@", "a", "b.c", "x-y", " ", "(", ")", "-", ".", "+", "4111 1111 1111 1111", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 24)))
        assert personal_data.plain_spans(text) == plain_search(text), text


@pytest.mark.parametrize("text,kinds", [
    ("a" * 1_000_000, []), ("中" * 1_000_000, []), ("x" * 500_000 + "@here.org", ["email"]), ("@" * 500_000, []), ("1" * 1_000_000, []),
    ("1.2.3." + "0" * 5000 + "1", ["ip"])])
def test_long_words_take_no_longer_than_other_texts(text, kinds):
    begun = time.process_time()
    plain = personal_data.plain_spans(text)
    personal_data.candidates(text, plain)
    assert [k for k, *_ in plain] == kinds and time.process_time() - begun < 5


def test_texts_with_one_id_lose_only_their_own_repeats(spark):
    def text(k):
        return "".join(hashlib.sha256(f"{k}-{j}".encode()).hexdigest() for j in range(4))

    rows = [(None, text(5535)), (None, text(8429)), (1, text(5535))]  # the low 24 bits of the first two texts' hashes are equal
    found = repeated_bytes.without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.n_removed for r in found) == [0, 256, 256]


def test_words_between_any_white_space_count(spark):
    docs = spark.createDataFrame([(1, "one\ntwo\t three  four "), (2, None), (3, " ")], "doc_id long, text string")
    labelled = spark.createDataFrame([], "doc_id long, domain string")
    assert {r.doc_id: r.n_words for r in mixing.mixture(docs, labelled).collect()} == {1: 4, 2: 0, 3: 0}
