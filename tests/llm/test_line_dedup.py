import random

from sluice.llm import line_dedup


def one_edit(a, b):
    """Whether word sequences differ by at most one replaced, added or missing word."""
    if abs(len(a) - len(b)) > 1:
        return False
    k = 0
    while k < min(len(a), len(b)) and a[k] == b[k]:
        k += 1
    return a[k + 1 :] == b[k + 1 :] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:]


def plain_dedup(rows):
    """The same removal by comparing every line with every earlier one."""
    seen, out = [], {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            out[doc_id] = None
            continue
        kept = []
        for line in text.split("\n"):
            words = line.strip().split(" ") if line.strip() else []
            edits = len(words) >= line_dedup.MIN_EDIT_WORDS
            repeat = words and any(words == s or (edits and len(s) >= line_dedup.MIN_EDIT_WORDS and one_edit(words, s)) for s in seen)
            if words:
                seen.append(words)
            if not repeat:
                kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def test_matches_comparing_all_lines(spark):
    chance = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)]
    lines = ["", "  ", "short line", " short line\t", "one two three four five six seven eight"]
    for _ in range(60):
        words = chance.choices(vocabulary, k=chance.choice([3, 7, 8, 9, 15, 40]))
        lines.append(" ".join(words))
        for _ in range(chance.randrange(5)):
            words = list(words)
            at = chance.randrange(len(words))
            kind = chance.randrange(4)
            if kind == 0:
                words[at] = chance.choice(vocabulary)
            elif kind == 1:
                words.insert(chance.choice([0, at, len(words)]), chance.choice(vocabulary))
            elif kind == 2:
                del words[at]
            else:
                words[at : at + 2] = words[at : at + 2][::-1]
            lines.append(" ".join(words) + "\r")
    chance.shuffle(lines)
    rows = [(i * 2, "\n".join(chance.choices(lines, k=chance.randrange(1, 6)))) for i in range(90)]
    rows += [(1, None), (3, ""), (5, "\n\n"), (7, "same same same same same same same same same\n" * 3)]
    docs = spark.createDataFrame([(i, t, "x", 9) for i, t in rows], "doc_id long, text string, line string, gone int")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == plain_dedup(rows)


def test_very_long_lines_and_an_empty_table(spark):
    words = [f"w{i}" for i in range(50_000)]
    changed = [*words[:30_000], "new", *words[30_001:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed) + "\nend")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == {1: (" ".join(words), 0), 2: ("end", 1)}
    assert line_dedup.without_repeated_lines(docs.limit(0)).collect() == []


def test_lines_of_the_same_words_in_another_order(spark):
    """An earlier line with equal word pairs must not hide the line that really matches."""
    start = " ".join(f"w{i}" for i in range(8))
    rows = [(i, f"{start} {end}") for i, end in enumerate(["a b a c a x p q", "a c a b a y p q", "a c a b a z p q"])]
    chance = random.Random(8)
    rows += [(10 + i, f"{start} of " + " ".join(chance.choices("ab", k=9))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == plain_dedup(rows)
    assert found[1] and not found[2]
