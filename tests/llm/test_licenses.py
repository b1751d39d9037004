import re

from sluice.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MIT = licenses.NOTICES[0].text

# Made-up texts for the test.
TEXTS = [None, "", "...", "Under the MIT License.", "under\nthe (mit) license; under the MIT license", "mit mit license",
         "Licensed under CC BY-NC 4.0, and the Apache License, Version 2.0.", "é under the mit licenseé", "word " * 50_000 + "cc-by-nc",
         MIT, MIT.replace("free of charge", "gratis").upper(), " ".join(reversed(MIT.split())), "obtaining a copy of this software"]


def test_phrases_match_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, found string")
    index = licenses.build_index(licenses.document_frequencies(docs, licenses.indexed_words()), len(TEXTS))
    found = {r.doc_id: r for r in licenses.scan(docs, index).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted((n.label, k) for n in licenses.PHRASES for k in range(len(words)) if words[k : k + len(n.text.split())] == n.text.split())
        assert found[i].n_words == len(words)
        assert sorted((f.label, f.word) for f in found[i].found if f.phrase) == want, text
    notices = {i: {f.label for f in r.found if not f.phrase} for i, r in found.items()}
    assert {i for i, labels in notices.items() if labels} == {9, 10} and notices[9] == notices[10] == {"mit"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.scan(docs, licenses.build_index(licenses.document_frequencies(docs, ["mit"]), 0)).collect() == []
