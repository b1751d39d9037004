"""Find the stretches of a text that repeat a few words over and over, and collapse them.

A run is a stretch of words with a period: words that many places apart are identical. A suffix
automaton of the words holds every phrase; its suffix links form a tree in which the way from a
prefix to the root names all phrases that end with it. Reading the text once more, each appended
word gives this way its own position as the last occurrence. The ways are kept as the paths of a
link-cut tree, so that a whole segment of phrases with one earlier occurrence is recoloured in a
single step. A segment's longest phrase and the distance between its two occurrences tell how far
back the words repeat at this distance; where the next word breaks the period, a run is complete.

Only places where runs can be are read in this way: within a run, every three successive words
occur again one period before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.wordarrays import WHITE_SPACE, mix, slices, span_hashes, word_spans

#: A run holds its period at least this often ...
TIMES = 4
#: ... and has at least this many words.
MIN_WORDS = 6

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(longest phrase, suffix link) of every state, and the state of every prefix.

    State 0 is the empty phrase, which is no node of the tree of links.
    """
    longest, link, after = [0], [-1], [{}]
    states, last = [], 0
    for n, word in enumerate(words, 1):
        new = len(longest)
        longest.append(n)
        link.append(0)
        after.append({})
        at = last
        while at >= 0 and word not in after[at]:
            after[at][word] = new
            at = link[at]
        if at >= 0:
            target = after[at][word]
            if longest[target] != longest[at] + 1:
                copy = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[target])
                after.append(dict(after[target]))
                link[target] = copy
                while at >= 0 and after[at].get(word) == target:
                    after[at][word] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
        states.append(new)
    return longest, link, states


class LastOccurrences:
    """The tree of suffix links, cut into paths of phrases that last ended at the same word.

    Every path is a splay tree ordered by depth; its root holds the path's last occurrence, and
    its parent is the node above the path.
    """

    def __init__(self, link: list[int]) -> None:
        self.parent = [max(p, 0) for p in link]
        self.upper, self.lower = [0] * len(link), [0] * len(link)
        self.ended = [-1] * len(link)

    def _lift(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        parent, upper, lower = self.parent, self.upper, self.lower
        top = x
        while (p := parent[top]) and (upper[p] == top or lower[p] == top):
            top = p
        if top == x:
            return
        ended = self.ended[top]
        above = parent[top]
        while (p := parent[x]) != above:
            g = parent[p]
            if g != above and (upper[g] == p) == (upper[p] == x):
                self._rotate(p)
            elif g != above:
                self._rotate(x)
            self._rotate(x)
        self.ended[x] = ended

    def _rotate(self, x: int) -> None:
        parent, upper, lower = self.parent, self.upper, self.lower
        p = parent[x]
        g = parent[p]
        if upper[p] == x:
            child = upper[p] = lower[x]
            lower[x] = p
        else:
            child = lower[p] = upper[x]
            upper[x] = p
        if child:
            parent[child] = p
        parent[p], parent[x] = x, g
        if upper[g] == p:
            upper[g] = x
        elif lower[g] == p:
            lower[g] = x

    def access(self, x: int, end: int) -> list[tuple[int, int]]:
        """Let all phrases from ``x`` to the root end at ``end``.

        Returns (deepest node, last occurrence before) of every segment that was recoloured.
        """
        parent, lower, ended = self.parent, self.lower, self.ended
        segments, joined = [], 0
        while x:
            self._lift(x)
            if lower[x]:
                ended[lower[x]] = ended[x]
            segments.append((x, ended[x]))
            lower[x] = joined
            joined, x = x, parent[x]
        ended[joined] = end
        return segments


def runs_of(words: list[int], times: int = TIMES, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of all runs of a sequence, by start and period.

    ``times`` is at least 2: a run then has one smallest period, at which its phrases last occurred.
    """
    longest, link, states = suffix_automaton(words)
    tree = LastOccurrences(link)
    found = []
    for i, state in enumerate(states):
        for node, before in tree.access(state, i):
            period = i - before
            length = longest[node] + period
            if before < 0 or length < times * period or length < min_words:
                continue
            if i + 1 == len(words) or words[i + 1] != words[i + 1 - period]:
                found.append((i + 1 - length, length, period))
    return sorted((start, length, period) for start, length, period in found)


def places_to_read(hashes: np.ndarray, text: np.ndarray, times: int = TIMES, min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Disjoint stretches (first word, end) that hold every run of the texts in full.

    ``hashes`` are those of the words, ``text`` numbers the text of each. A run of period p has
    three-word phrases that occurred at most p words before, one at each of so many words in a row
    that few other passages compare.
    """
    n = len(hashes)
    if n < min_words:
        return []
    phrase = mix(hashes[:-2] + mix(hashes[1:-1] + mix(hashes[2:] + text[2:].astype(np.uint64))))
    order = np.argsort(phrase, kind="stable")
    same = phrase[order[1:]] == phrase[order[:-1]]
    back = np.full(n, n, np.int64)
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    back[:-2][text[:-2] != text[2:]] = n
    first_word = np.searchsorted(text, text)
    change = np.zeros(n + 1, np.int64)
    reach = 1
    while reach * times // 2 <= n:
        near = np.concatenate([[False], back <= reach, [False]])
        edges = np.flatnonzero(near[1:] != near[:-1])
        start, end = edges[::2], edges[1::2]
        least = reach // 2 + 1
        enough = end - start >= max((times - 1) * least - 2, min_words - reach - 2, 1)
        start, end = start[enough], end[enough]
        np.add.at(change, np.maximum(start - reach, first_word[start]), 1)
        np.add.at(change, end + 2, -1)
        reach *= 2
    depth = np.cumsum(change[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], depth > 0, [0]]).astype(np.int8)))
    # stretches that touch within one text are read as one; those of different texts are not
    cuts = np.flatnonzero(text[1:] != text[:-1]) + 1
    out = []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        inner = cuts[np.searchsorted(cuts, start, "right") : np.searchsorted(cuts, end)].tolist()
        out.extend(zip([start, *inner], [*inner, end], strict=True))
    return out


def _slice_result(data: np.ndarray, offsets: np.ndarray, times: int, min_words: int) -> tuple[np.ndarray, list[list], pa.Array]:
    """Number of words, runs and collapsed text of every text of a slice."""
    text, start, end = word_spans(data, offsets, WHITE_SPACE)
    hashes = span_hashes(data, start, end)
    n_texts = len(offsets) - 1
    words_before = np.searchsorted(text, np.arange(n_texts + 1))
    runs: list[list] = [[] for _ in range(n_texts)]
    dropped = np.zeros(len(text) + 1, np.int64)
    for first, stop in places_to_read(hashes, text, times, min_words):
        words = np.unique(hashes[first:stop], return_inverse=True)[1].tolist()
        own = int(text[first])
        for at, length, period in runs_of(words, times, min_words):
            runs[own].append({"start": first + at - int(words_before[own]), "length": length, "period": period})
            dropped[first + at + period] += 1
            dropped[first + at + length] -= 1
    stays = np.cumsum(dropped[:-1]) == 0
    text, start, end = text[stays], start[stays], end[stays]
    # every word but a text's last one takes along the separator behind it
    more = np.append(text[1:] == text[:-1], False) if len(text) else np.zeros(0, bool)
    data = np.append(data, np.uint8(32))
    data[end[more]] = 32
    edge = np.zeros(len(data) + 1, np.int8)
    edge[start] += 1
    np.subtract.at(edge, end + more, 1)
    keep = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    lengths = np.concatenate([[0], np.cumsum(keep)])[offsets]
    collapsed = pa.Array.from_buffers(pa.large_string(), n_texts, [None, pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(data[keep])])
    return np.diff(words_before), runs, collapsed.cast(pa.string())


def repeated_runs(docs: DataFrame, times: int = TIMES, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of every text of ``docs`` (doc_id, text), and the text with each run said once.

    Returns doc_id, ``n_words``, ``runs`` (start, length, smallest period; in words, by start and
    period) and ``collapsed``: the words that are not in a run, or in its first period, joined by
    one space. A null text has no words; repeated rows are kept; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_run = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))
        for batch in batches:
            for first, end, data, offsets in slices(batch["text"]):
                n_words, runs, collapsed = _slice_result(data, offsets, times, min_words)
                columns = [batch["doc_id"].slice(first, end - first), pa.array(n_words, pa.int64()), pa.array(runs, of_run), collapsed]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, RUNS)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per text of ``docs``: number of runs, the one repeated most, and digests.

    The run with the greatest length / period counts; of equal ones the first, then the one with
    the smallest period. Digests are of all runs, a line each, and of the collapsed text.
    """
    more = "r.length * best.period > best.length * r.period"
    top = f"aggregate(slice(runs, 2, greatest(size(runs) - 1, 0)), get(runs, 0), (best, r) -> if({more}, r, best))"
    lines = "concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))"
    found = repeated_runs(docs).select("*", F.expr(top).alias("top"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.expr(lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
