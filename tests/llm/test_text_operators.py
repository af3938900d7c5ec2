"""Text operators against brute force, the tokenizer library and held-out rows, on small tables made up here."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from emporium.llm import (fingerprints, language, line_dedup, mixing, near_duplicates, packing, personal_data,
                          quality, repeated_bytes, token_counts, word_ids)
from emporium.llm.components import connected
from emporium.llm.prefix_hashes import PrefixHashes
from emporium.llm.texts import tokenizer_definition

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, keys int, item int"
BYTES, WORDS = tokenizer_definition("byte_bpe_50k.json"), tokenizer_definition("word_bpe_49k.json")


def made_up_texts():
    rng = random.Random(4)
    english = "the of and to in that is was for with as his on be at by this had not are but from or have".split()
    german = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden".split()
    prose = [" ".join(rng.choice(v) + rng.choice(["", "s", "en", ","]) for _ in range(rng.randint(30, 160)))
             for v in (english, german) * 12]
    shared = " ".join(rng.choice(english) for _ in range(70))
    near = prose[0].split()
    near[-2] = "changed"
    odd = [None, "", " ", "\n\n", "a", "x" * 3000, "1.2.3.4 '", "é😀 中文\tIt's  we'll\n", "<|endoftext|> twice <|endoftext|>"]
    return [*prose, " ".join(near), prose[2], prose[2], f"{shared}\n{prose[3]}", f"{prose[4]}\n{shared}", *odd]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    found = [(i, t, ("en", "de")[i % 2] if i < 24 else None, None, None, "r", 1, 2) for i, t in enumerate(texts)]
    return [*found, found[0], (None, texts[1], *found[0][2:]), (3, "another text with a used id", *found[0][2:])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(rows):
    return [r[1] or "" for r in rows]


def test_token_counts_equal_the_library(docs, rows):
    want = Counter((r[0], len(t.encode()), len(Tokenizer.from_str(BYTES).encode(t, add_special_tokens=False).ids))
                   for r, t in zip(rows, texts_of(rows), strict=True))
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, BYTES).collect()) == want


def test_token_counts_of_random_strings():
    rng, counter = random.Random(1), token_counts.TokenCounter(BYTES)
    parts = ["a", "s", "'", "'s", "'re", " ", "  ", "\n", "1", "é", "!", "中", "😀", "　", "\x1c", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    want = [len(e.ids) for e in Tokenizer.from_str(BYTES).encode_batch(texts, add_special_tokens=False)]
    assert counter.counts(texts).tolist() == want


def test_packing_keeps_all_tokens_without_gaps(docs, rows):
    found = packing.pack_documents(docs, WORDS, capacity=256).toPandas()
    tokens = sum(len(Tokenizer.from_str(WORDS).encode(t, add_special_tokens=False).ids) + 1 for t in texts_of(rows))
    assert found["length"].sum() == tokens
    for _, part in found.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == [0, *part["length"].cumsum().tolist()[:-1]]
        assert part["length"].sum() <= 256
    assert found["sequence_id"].nunique() <= -(-tokens // 256) + 1


def test_an_idle_encoder_keeps_only_common_words(monkeypatch):
    monkeypatch.setattr(word_ids, "KEPT_WORDS", 3)
    encoder, text = word_ids.WordIds(WORDS), "the of and rare words that come last"
    before = encoder.encode(text).tolist()
    encoder.forget_rare()
    assert list(encoder.of_string) == ["the", "of", "and"]
    assert encoder.encode(text).tolist() == before


def test_crossover_keeps_every_document_once():
    rng = random.Random(2)
    sizes = [rng.randint(1, 100) for _ in range(80)]
    one, two = (packing.best_fit(sizes, rng.sample(range(80), 80), [], 100) for _ in range(2))
    child = packing.crossover(sizes, one, two, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(80))
    assert all(sum(sizes[i] for i in b) <= 100 for b in child)


def test_language_of_held_out_rows(docs):
    found = language.language_of(docs).toPandas()
    held = found[found["held_out"] & (found["doc_id"] < 24)]
    assert len(held) and (held["lang_pred"] == held["doc_id"].map(lambda i: ("en", "de")[int(i) % 2])).all()
    assert (found[found["doc_id"].isin([29, 30, 31])]["lang_pred"] == "und").all()
    assert found["score"].between(0, 1).all()


def test_edited_texts_follow_the_next_document(docs, rows):
    found = fingerprints.fingerprint_documents(docs).collect()
    assert len(found) == len(rows)
    once = [r for r in rows if r[0] is not None and sum(x[0] == r[0] for x in rows) == 1]
    text = {r[0]: r[1] or "" for r in once}
    got = {r.doc_id: r for r in found}
    for i in text:
        if i - 1 in text:
            third = len(text[i]) // 3
            edited = text[i][:len(text[i]) - third] + text[i - 1][:third]
            assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[25].fingerprint == got[26].fingerprint and got[26].near_next == 1
    assert all(0 <= x <= 1 for r in found for x in (r.near_edited, r.near_next))


def test_a_changed_word_near_each_end_leaves_texts_alike():
    rng = random.Random(8)
    words, other = ([f"{rng.getrandbits(24):x}" for _ in range(400)] for _ in range(2))
    near = [*words[:3], "changed", *words[4:-4], "changed", *words[-3:]]
    one, two, far, empty = fingerprints.fingerprints([" ".join(words), " ".join(near), " ".join(other), ""])
    assert 0.8 < fingerprints.likeness(one, two) == fingerprints.likeness(two, one) < 1
    assert fingerprints.likeness(one, far) < 0.05 and fingerprints.likeness(one, empty) == 0


def test_common_extensions_by_binary_search():
    texts = ["abcabcabx", "xxabcabcaby", ""]
    hashes = PrefixHashes(texts)
    assert [hashes.common_extension(0, 0, 1, 2), hashes.common_extension(0, 0, 0, 3), hashes.common_extension(0, 0, 2, 0)] == [8, 5, 0]


def test_quality_measures_and_cascade(docs, rows):
    def repeated(words):
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        return len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)})

    found = quality.judge(docs).collect()
    want = Counter((r[0], len(w := re.findall(r"[^\x20\x09-\x0D]+", t)), sum(map(len, w)), repeated(w))
                   for r, t in zip(rows, texts_of(rows), strict=True))
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in found) == want
    assert not any(r.kept and r.base_failed for r in found)
    assert quality.accepted(docs).count() == sum(r.kept for r in found)


def test_cascade_stops_at_the_first_rejection():
    calls = []
    rules = {"a": lambda t: calls.append("a") or True, "b": lambda t: calls.append("b") or True}
    assert quality.rejected_by(quality.Text("x"), rules, ["b", "a"]) == "b" and calls == ["b"]


def test_personal_data_patterns_and_consistent_repeats():
    text = "mail me@here.org or +1 (407) 555-7710, from 10.0.0.1; later (407) 555-7710 again"  # made up for the test
    plain = personal_data.plain_spans(text)
    assert [(k, text[s:e]) for k, s, e in plain] == [("email", "me@here.org"), ("ip", "10.0.0.1"), ("phone", "+1 (407) 555-7710")]
    tokens = personal_data.candidates(text, plain)
    labels = personal_data.label(text, tokens, {})
    assert [text[s:e] for (k, s, e), new in zip(tokens, labels, strict=True) if k == "none" and new == "phone"] == ["(407) 555-7710"]


def test_repeats_of_a_phone_number_are_found_among_many_such_tokens(spark):
    far = " and so on" * 10  # the numbers are made up for the test
    texts = [f"call +1 (407) 555-{k}{far}" + f"or (407) 555-{k}, order 20{k}0311{far}" * 30 for k in range(7000, 7010)]
    texts += [f"only (407) 555-{k} here" for k in range(8000, 8300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans.count("phone") for r in personal_data.find_personal_data(docs).collect()}
    assert found == {i: 31 if i < 10 else 0 for i in range(len(texts))}


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {}
    for t in texts_of(rows):
        w = t.lower().split()
        sets[t] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = Counter()
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * max(len(sets[a] | sets[b]), 1):
            links.update((a, b))
    found = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_links) for r in found) == Counter((r[0], links[t]) for r, t in zip(rows, texts_of(rows), strict=True))
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[24] == 0 and classes[25] == classes[26] == 2 and classes[5] == 5
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.root for r in found})
    assert {"another text with a used id", rows[3][1]} <= {r.text for r in kept.collect()}


def test_near_duplicates_without_ids(spark):
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(words), " ".join([*words, "more"]), "an unrelated text", "one more unrelated text", "an unrelated text"]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert sorted(r.n_links for r in near_duplicates.near_duplicates(docs).collect()) == [0, 0, 0, 1, 1]
    kept = sorted(r.text for r in near_duplicates.one_of_each(docs).collect())
    assert len(kept) == 3 and kept[:2] == ["an unrelated text", "one more unrelated text"]


def test_one_line_of_each_component_stays(spark):
    long = "a fairly long line that several documents carry with hardly any change at all, word for word to its end"
    docs = spark.createDataFrame([(1, f"first\n{long}"), (2, f"{long}!\n\nown"), (3, f"{long}\nfirst"), (4, None), (4, "")], "doc_id long, text string")
    found = line_dedup.without_repeated_lines(docs).collect()
    assert sorted(found, key=str) == sorted([(1, f"first\n{long}"), (2, "\nown"), (3, ""), (4, None), (4, "")], key=str)


def test_repeated_bytes_equal_brute_force(docs, rows):
    texts = [t.encode() for t in texts_of(rows)]
    often = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for r, t in zip(rows, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            gone[i:i + 200] |= often[t[i:i + 200]] > 1
        left = np.frombuffer(t, np.uint8)[~gone].tobytes()
        want[r[0], len(t), int(gone.sum()), hashlib.sha256(left).hexdigest()] += 1
    found = repeated_bytes.without_repeated_bytes(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found) == want


def test_mixture_meets_its_weights(spark):
    rng = random.Random(5)
    words = "alpha beta gamma delta epsilon zeta eta theta".split()
    rows = [(i, " ".join([*rng.choices(words, k=20), "vile" if i % 4 == 0 else "kind"])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "bad" if i % 4 == 0 else "good") for i in range(200)], "doc_id long, domain string")
    found = mixing.mixture(docs, labelled, {"good": 0.9, "bad": 0.1}).collect()
    total = sum(r.rate * r.n_words for r in found)
    assert sum(r.rate * r.n_words * r.posteriors["bad"] for r in found) / total == pytest.approx(0.1, abs=1e-3)
    assert all(r.copies == 1 for r in found if r.doc_id % 4)


def test_held_out_toxic_texts_are_found_in_each_language(spark):
    rng = random.Random(6)  # texts and insults are made up for the test
    plain = {"en": "the of and to in that is was".split(), "de": "der die und in den von zu das".split()}
    made = [("en", ("vile", "foul")[k // 8 % 2], k % 4 == 0) for k in range(600)] + [("de", "garstig", k % 4 == 0) for k in range(40)]
    rows = [(i, lang, bad, " ".join([*rng.choices(plain[lang], k=20), *[insult] * bad, str(i)])) for i, (lang, insult, bad) in enumerate(made)]
    docs = spark.createDataFrame([(i, t) for i, _, _, t in rows], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "toxic" if bad else "sound") for i, _, bad, _ in rows if i % 8 < 4], "doc_id long, domain string")
    found = {r.doc_id: r.posteriors["toxic"] for r in mixing.mixture(docs, labelled).collect()}
    for lang in plain:
        held_out = [(found[i] > 0.5, bad) for i, own, bad, _ in rows if own == lang and i % 8 >= 4]
        assert any(bad for _, bad in held_out) and all(toxic == bad for toxic, bad in held_out)


def test_a_scarce_unwanted_domain_costs_no_sound_documents(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "concat('some plain words and the number ', id) text")
    labelled = docs.where("doc_id < 1000").selectExpr("doc_id", "if(doc_id = 7, 'rough', 'sound') domain")
    assert {r.copies for r in mixing.mixture(docs, labelled).collect()} == {1}
    rates = spark.range(10_000).selectExpr("array(1D) p", "id / 10000D draw")
    assert mixing.rated(rates, [[0.997]]).agg({"copies": "sum"}).first()[0] == pytest.approx(30, abs=1)


def test_ceilings_hold_for_the_words_that_stay():
    share, ceiling = np.array([0.05, 0.94, 0.01]), np.array([True, False, True])
    assert mixing.wanted_words(np.array([1.0, 9000, 2]), share, ceiling).tolist() == [1, 9000, 2]
    kept = mixing.wanted_words(np.array([4000.0, 9000, 2]), share, ceiling)
    assert kept[1:].tolist() == [9000, 2] and kept[0] / kept.sum() == pytest.approx(0.05)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901)], "a long, b long").repartition(5)
    assert Counter(r.root for r in connected(links).collect()) == {0: 301, 900: 2}


@pytest.mark.parametrize("apply", [
    lambda d: token_counts.count_tokens(d, BYTES), lambda d: packing.pack_documents(d, WORDS), language.language_of,
    fingerprints.fingerprint_documents, quality.judge, personal_data.find_personal_data, near_duplicates.near_duplicates,
    line_dedup.without_repeated_lines, repeated_bytes.without_repeated_bytes,
    lambda d: mixing.mixture(d, d.selectExpr("doc_id", "lang domain"))])
def test_empty_tables_give_no_rows(empty, apply):
    assert apply(empty).count() == 0
