import math
import random
import re
import statistics
from collections import Counter

import pytest

from sluice.llm import quality_rules

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = SPACE.findall(text or "")
    lines = [x for x in (text or "").split("\n") if SPACE.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    repeats = len(covered)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeats,
        "base_failed": len(words) < 20 or 100 * repeats > 30 * len(words),
    }


# Made-up texts for the test.
PROSE = " ".join(f"w{i}" for i in range(40))
ODD = [None, "", " \n\t ", "a", "a\n\na\n a", " x  y", "# | <é> ***\r\n", "a b c d e f g h " * 3,
       PROSE, f"{PROSE}\nend {PROSE}", f"{PROSE} " + " ".join(f"w{i}" for i in range(5, 15)), "x" * 200_000, "so it goes\n" * 3000,
       " ".join(f"the w{i}" for i in range(60))]


def test_counts_match_a_plain_count(spark):
    rows = [(i, t, "en", "s") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality_rules.measured(docs).select("doc_id", "m.*").collect()}
    for i, text in enumerate(ODD):
        want = counted(text)
        assert {k: found[i][k] for k in want} == want, (i, (text or "")[:30])


def test_fences_follow_the_group(spark):
    """Tables of one source are full of bars; the same bars are odd in plain prose."""
    tidy = [(i, PROSE, "en", "prose") for i in range(300)]
    bars = [(1000 + i, PROSE.replace(" ", " | "), None, "tables") for i in range(300)]
    odd = [(5000, PROSE.replace(" ", " | "), "en", "prose"), (5001, None, "en", "prose"), (5002, PROSE, None, None)]
    docs = spark.createDataFrame(tidy + bars + odd, "doc_id long, text string, lang string, source string")
    docs = docs.selectExpr("*", "1 as kept", "2 as n")
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(docs).collect()}
    assert len(kept) == 603
    assert {i for i, k in kept.items() if not k} == {5000, 5001}
    assert {r.doc_id for r in quality_rules.kept_documents(docs).collect()} == {i for i, k in kept.items() if k}


def test_fences_are_drawn_from_quartiles(spark):
    """Against exact quartiles: sketches of so few values are exact."""
    rng = random.Random(5)
    rows = []
    for lang, source, size in [("en", "a", 90), ("en", "b", 30), ("de", "a", 61), (None, None, 3)]:
        for _ in range(size):
            words = [rng.choice(["#", "of", "longer", "words"]) + str(i) for i in range(rng.randint(20, 60))]
            rows.append((len(rows), " ".join(words), lang, source))
    measures = quality_rules.measured(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))

    levels = {}
    for _, text, lang, source in rows:
        c = counted(text)
        value = math.log((c["n_symbols"] + 1) / (c["n_words"] + 1))
        for group in {(lang, source), (lang,), ()}:
            levels.setdefault(group, []).append(value)

    def quartile(group, q):
        values = sorted(levels[group])
        own = values[max(math.ceil(q * len(values)) - 1, 0)]
        if not group:
            return own
        n, k = len(values), quality_rules.BORROWED
        return (n * own + k * quartile(group[:-1] if group[0] else (), q)) / (n + k)

    found = {(r.f_lang, r.f_source): r.f.max_symbol_level for r in quality_rules.fences(measures).collect()}
    assert len(set(found.values())) == 4
    spread = {group: quartile(group, 0.75) - quartile(group, 0.25) for group in found}
    for group, fence in found.items():
        room = quality_rules.FENCED["symbol_level"][2] * max(spread[group], statistics.median(spread.values()))
        assert fence == pytest.approx(quartile(group, 0.75) + room)


def test_copies_do_not_shut_out_other_documents(spark):
    """Nine in ten documents of one source are copies with short words; the rest are as elsewhere."""
    rng = random.Random(6)
    prose = lambda: " ".join("x" * rng.randint(3, 9) + str(i) for i in range(60))
    rows = [(prose(), "en", f"s{i % 5}") for i in range(500)] + [(PROSE.replace("w", "long"), "en", "s0")] * 900
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    assert quality_rules.apply_rules(docs).where("not kept").count() == 0


def test_own_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, PROSE, "en", "s", 7, "x")], "doc_id long, text string, lang string, source string, f int, f_lang string")
    row = quality_rules.apply_rules(docs).first()
    assert (row.kept, row.f, row.f_lang) == (True, 7, "x")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality_rules.apply_rules(docs).collect() == []
