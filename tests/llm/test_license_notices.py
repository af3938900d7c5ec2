"""License notices with and without slips; texts are made up here."""

import random
import re

from emporium.llm.license_notices import CHARS_PER_EDIT, NAMES, OPENINGS, NoticeSearch, license_notices


def edits_between(one, two):
    row = list(range(len(two) + 1))
    for k, a in enumerate(one, 1):
        before, row[0] = row[0], k
        for j, b in enumerate(two, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def test_every_notice_within_its_edits_is_found():
    rng, search = random.Random(2), NoticeSearch(NAMES | OPENINGS)
    for _ in range(600):
        number = rng.randrange(len(search.phrases))
        phrase = slipped = search.phrases[number]
        for _ in range(rng.randint(0, len(phrase) // CHARS_PER_EDIT)):
            k = rng.randrange(1, len(slipped) - 1)
            slipped = slipped[:k] + rng.choice(["", "x", slipped[k] + "y"]) + slipped[k + 1:]
        found = [x for x in search.find(f"see {slipped} here") if x[3] == number]
        assert found and found[0][2] <= edits_between(phrase, slipped)


def test_names_stand_at_the_same_places_as_in_a_plain_search(spark):
    rng = random.Random(7)
    parts = ["MIT", "License", "apache", "gnu", "General", "public", "cc", "by", "mit license", "CC-BY", "GNU General Public License", "licensed", "é"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in license_notices(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].lower())
        want = sorted((k, p) for p in NAMES for k in range(len(words)) if words[k:k + p.count(" ") + 1] == p.split())
        assert r.n_words == len(words)
        assert sorted((x.first_word, x.phrase) for x in r.notices if x.edits == 0 and x.phrase in NAMES) == want


def test_spans_and_odd_documents(spark):
    texts = [None, "", "...", "«Released» under the M.I.T.\nMIT\tLicence!", "emit license", "word " * 200_000 + "apache license", "icense" * 100_000]
    rows = [(k, t, "other") for k, t in enumerate(texts)] + [(3, texts[3], None), (None, texts[3], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, notices string")
    found = license_notices(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in found) == [(0, 0), (0, 8), (1, 0), (2, 0), (3, 8), (3, 8), (4, 2), (5, 200_002), (6, 1)]
    spans = {r.doc_id: [(x.label, x.edits, (texts[r.doc_id] or "")[x.start:x.end]) for x in r.notices] for r in found if r.doc_id is not None}
    assert spans == {0: [], 1: [], 2: [], 3: [("mit", 1, "MIT\tLicence")], 4: [], 5: [("apache", 0, "apache license")], 6: []}
    assert license_notices(docs.limit(0)).count() == 0
