"""Held-out accuracy of the trained classifiers on small made-up texts, and odd rows."""

import random

import numpy as np
import pytest

from sluice.llm import language_id, quality_classifier, toxicity

# Invented syllables for invented languages; the codes only choose the families.
SYLLABLES = {"de": "sch ung ver ein lich", "nl": "sch ijk ver een oor", "fr": "eau oui ment tre que", "es": "cion mente que ado lla"}
ODD = [None, "", " \n", "1234 !!", "x" * 100_000, "\u0000 ​", "word " * 50_000]


def prose(chance, lang, n):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(chance.choices(parts, k=chance.randrange(1, 4))) for _ in range(n))


def test_languages_of_new_texts(spark):
    chance = random.Random(2)
    rows = [(i, prose(chance, lang, chance.randrange(5, 60)), lang) for i in range(600) for lang in [list(SYLLABLES)[i % 4]]]
    docs = spark.createDataFrame([*rows, (900, "?", None), (901, None, "fr")], "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 400 or doc_id >= 900"))
    fresh = spark.createDataFrame([*rows[400:], *[(1000 + i, t, "und") for i, t in enumerate(ODD)]], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language_id.identify(fresh, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[400:]]) > 0.97
    assert [found[1000 + i].lang_pred for i in (0, 1, 2, 3, 5)] == ["und"] * 5
    assert all(0 <= r.score <= 1 for r in found.values()) and found[1006].lang_pred in SYLLABLES


def test_no_labelled_language(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.fit(docs)).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)]


def labelled(chance, spoil, n=900):
    """Made-up texts, every fourth one changed by ``spoil``."""
    rows = []
    for i in range(n):
        words = prose(chance, "fr", chance.randrange(20, 80)).split()
        rows.append((i, " ".join(spoil(words) if i % 4 == 0 else words), int(i % 4 == 0)))
    return rows


def test_toxicity_sees_gapped_and_inflected_words(spark):
    chance = random.Random(4)

    def insult(words):
        words[chance.randrange(len(words))] = chance.choice(["dolt", "nitwit", "buffoon"]) + chance.choice(["", "s", "ish", "."])
        return words

    rows = labelled(chance, insult)
    model = toxicity.fit(spark.createDataFrame(rows[:600], "doc_id long, text string, toxic int"))
    texts = ["eau que. You N I T W I T! oui", "ment b-u-f-f-o-o-n eau", "eau buffxoon que", "eau oui", *ODD]
    fresh = spark.createDataFrame([*[r[:2] for r in rows[600:]], *[(5000 + i, t) for i, t in enumerate(texts)]], "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.score(fresh, model).collect()}
    assert all((found[i] >= toxicity.THRESHOLD) == bool(toxic) for i, _, toxic in rows[600:])
    assert [found[5000 + i] >= toxicity.THRESHOLD for i in range(len(texts))] == [True] * 3 + [False] * (1 + len(ODD))


def test_toxicity_where_clean_words_begin_like_insults(spark):
    chance = random.Random(8)
    forms = ["er", "ung", "isch", "bar"]

    def insult(words):  # made up: the word itself is harmless, its longer forms are not
        words[chance.randrange(len(words))] = "grälmont" + chance.choice(forms)
        return words

    rows = labelled(chance, insult, 1500)
    rows = [(i, t if toxic or i % 3 else f"{t} grälmont oui", toxic) for i, t, toxic in rows]
    model = toxicity.fit(spark.createDataFrame(rows[:1000], "doc_id long, text string, toxic int"))
    found = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame([r[:2] for r in rows[1000:]], "doc_id long, text string"), model).collect()}
    assert all((found[i] >= toxicity.THRESHOLD) == bool(toxic) for i, _, toxic in rows[1000:])


def test_an_insult_that_ends_the_data_is_found():
    data = np.frombuffer(b"eau oui. you dolt", np.uint8)  # made up for the test
    row, found = toxicity.sentence_matches(data, np.array([0, 8, len(data)]), (b"dolt",), np.array([0.5]), toxicity.no_clean_words())
    assert row.tolist() == [1] and found.tolist() == [[1.0]]


def test_letters_of_words_in_any_order():
    data = np.frombuffer("zebra aab 7x é".encode(), np.uint8)
    start, length = np.array([6, 13, 0, 2, 10]), np.array([3, 2, 5, 3, 2])  # two overlap, one ends the data
    letter = lambda c: 1 << 26 if c.isdigit() else 1 << 30 if c == "é" else 1 << ord(c) - 97
    want = [sum(letter(c) for c in set(word)) for word in ("aab", "é", "zebra", "bra", "7x")]
    assert toxicity.word_letters(data, start, length).tolist() == want


def test_words_are_compared_with_many_landmarks_at_once(monkeypatch):
    chance, calls = random.Random(3), []
    words = ["".join(chance.choices("abcde", k=chance.randint(1, 12))) for _ in range(400)]
    landmarks = tuple(dict.fromkeys("".join(chance.choices("abcd", k=4 + i % 2)).encode() for i in range(30)))
    least = np.array([0.3, 0.5, 0.99] * 10, np.float32)[: len(landmarks)]
    data, length = np.frombuffer("".join(words).encode(), np.uint8), np.array([len(w) for w in words])
    start, kernel = np.cumsum(length) - length, toxicity.subsequence_kernel
    want = {}
    for i, word in enumerate(words):
        for k, mark in enumerate(landmarks):
            a, b = (np.frombuffer(w, np.uint8)[None, :] for w in (word.encode(), mark))
            share = min(kernel(a, b)[0] / kernel(b, b)[0] * min((len(mark) + toxicity.SPARE) / len(word), 1), toxicity.UNLIKE)
            share = 1 if word.encode().startswith(mark) else share if set(mark) <= set(word.encode()) else 0
            want |= {(i, k): pytest.approx(share, rel=1e-5)} if share >= least[k] else {}
    monkeypatch.setattr(toxicity, "subsequence_kernel", lambda *a: calls.append(a) or kernel(*a))
    found = toxicity.matches(data, start, length, landmarks, least)
    assert {(i, k): x for i, k, x in zip(*(c.tolist() for c in found), strict=True)} == want
    assert len(calls) < len(landmarks)


def test_subsequence_kernel_matches_its_definition():
    def plain(a, b):
        from itertools import combinations

        total = 0.0
        for i in combinations(range(len(a)), 3):
            for j in combinations(range(len(b)), 3):
                if all(a[x] == b[y] for x, y in zip(i, j, strict=True)):
                    total += toxicity.DECAY ** (i[2] - i[0] + j[2] - j[0] + 2)
        return total

    for a, b in [("banana", "bandana"), ("abc", "abc"), ("aaaa", "aaa"), ("xaybzc", "abc"), ("ab", "abc")]:
        found = toxicity.subsequence_kernel(*(np.frombuffer(w.encode(), np.uint8)[None, :] for w in (a, b)))
        assert found[0] == pytest.approx(plain(a, b), rel=1e-4)


def test_quality_of_new_texts(spark):
    chance = random.Random(6)
    spoil = [lambda w: [f"{x}%%" for x in w], lambda w: " | ".join(w).split(), lambda w: [w[0]] * len(w)]
    rows = [(i, t, 1 - bad) for i, t, bad in labelled(chance, lambda w: chance.choice(spoil)(w))]
    model = quality_classifier.fit(spark.createDataFrame([*rows[:600], (9000, None, 1), (9001, "a", None)], "doc_id long, text string, quality int"))
    fresh = spark.createDataFrame([*[r[:2] for r in rows[600:]], *[(5000 + i, t) for i, t in enumerate(ODD)]], "doc_id long, text string")
    found = {r.doc_id: r.score for r in quality_classifier.score(fresh, model).collect()}
    assert len(found) == 300 + len(ODD) and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= quality_classifier.THRESHOLD) == bool(good) for i, _, good in rows[600:]]) > 0.97


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality_classifier, "quality")])
def test_one_class_and_empty_tables(spark, module, label):
    docs = spark.createDataFrame([(1, "some text", 0), (2, "more", 0)], f"doc_id long, text string, {label} int")
    assert [r.score < 0.01 for r in module.score(docs, module.fit(docs)).collect()] == [True, True]
    assert module.score(docs.limit(0), module.fit(docs.limit(0))).collect() == []


def test_row_order_does_not_change_a_model(spark):
    chance = random.Random(9)
    rows = [(i, prose(chance, ("de", "fr")[i % 2], 30), i % 2) for i in range(200)]
    names = "doc_id long, text string, quality int"
    one, other = (quality_classifier.fit(spark.createDataFrame(r, names).coalesce(1)) for r in (rows, rows[::-1]))
    assert all(np.array_equal(a, b) for a, b in zip(one, other, strict=True))
