"""Toxicity scores from a string-subsequence kernel with Nyström landmarks.

The kernel compares words by the letter triples they share in order; gaps count, but less the
wider they are, so an insult with letters inserted or spread out still resembles itself.
Landmarks are the word beginnings and words that hardly occur outside toxic texts, so inflected
forms match as well. Where clean texts have words much like a landmark, only closer matches count.
A sentence is described by its best match to each landmark, mapped to the kernel's feature space
(Nyström), and a linear support vector machine separates sentences of toxic texts from others. A
text scores as its worst sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm import svm
from sluice.llm.sampling import id_remainder, sample_by_class
from sluice.llm.storage import checkpointed
from sluice.llm.wordarrays import LOWER, NOT_ALPHANUMERIC, WHITE_SPACE, slices, span_hashes, word_spans

TRIPLE = 3
DECAY = 0.7
LANDMARKS = 96
#: Word beginnings of these lengths, and whole words, can become landmarks.
STEMS = tuple(range(4, 13))
#: A landmark is this many times as frequent in toxic texts as in others. The beginning of an insult
#: that clean words share is not; then its longer forms are taken.
LEAST_TIMES = 30
#: It also needs this log-likelihood ratio, above what chance gives to one of a million stems, and
#: this part of the highest one, so that words of a few copied texts stay out.
LEAST_RATIO, LEAST_RATIO_PART = 15.0, 0.03
#: Share of clean texts that may match a landmark.
CLEAN_MATCHES = 0.001
#: Longer words are compared in windows of this many bytes, half overlapping.
WINDOW = 40
#: Letters that a word may have beyond a landmark's before its match counts less.
SPARE = 3
#: Highest match of a word that does not begin with the landmark.
UNLIKE = 0.95
#: A word that holds less than this part of a landmark's triples does not resemble it.
LEAST_MATCH = 0.5
#: Labelled texts of each class that the model is fitted on.
SAMPLE_PER_CLASS = 4000
THRESHOLD = 0.7

_ENDS_SENTENCE = np.isin(np.arange(256), [10, 33, 46, 63])
_LETTER_BITS = np.where(np.arange(256) >= 128, 1 << 30, 0).astype(np.int64)
_LETTER_BITS[97:123] = 1 << np.arange(26)
_LETTER_BITS[48:58] = 1 << 26


class Model(NamedTuple):
    landmarks: tuple[bytes, ...]
    #: Least match that counts for each landmark.
    least: np.ndarray
    #: Weight of each landmark match, and the intercept.
    weights: np.ndarray
    slope: float
    offset: float


def subsequence_kernel(words: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Kernel of each row of ``words`` with the same row of ``other`` (or with its only row).

    Both hold bytes padded with 0 and 255. Every triple of letters that occurs in order in both
    adds DECAY to the power of the lengths that it spans in each.
    """
    n, m = words.shape[1], other.shape[1]
    spread = np.triu(DECAY ** np.maximum(np.arange(m)[None, :] - np.arange(m)[:, None], 0)).astype(np.float32)
    shorter = [np.ones((len(words), m), np.float32)] + [np.zeros((len(words), m), np.float32) for _ in range(TRIPLE - 1)]
    total = np.zeros(len(words), np.float32)
    for i in range(n):
        same = (words[:, i : i + 1] == other) * np.float32(DECAY**2)
        total += (same[:, 1:] * shorter[TRIPLE - 1][:, :-1]).sum(axis=1)
        for q in range(TRIPLE - 1, 0, -1):
            met = same.copy()
            if q > 1:
                met[:, 1:] *= shorter[q - 1][:, :-1]
                met[:, 0] = 0
            shorter[q] = DECAY * shorter[q] + met @ spread
    return total


def _padded(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    at = np.arange(int(length.max(initial=1)))
    rows = data[np.minimum(start[:, None] + at, len(data) - 1)]
    rows[at >= length[:, None]] = 0
    return rows


def word_letters(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The set of letters of each word, as bits."""
    order = np.argsort(start, kind="stable")  # reduceat also adds up what lies between a word and the next one
    ends = np.column_stack([start, start + length])[order].ravel()
    letters = np.empty(len(start), np.int64)
    # one more element, so that the last word can end where the data does
    letters[order] = np.bitwise_or.reduceat(np.append(_LETTER_BITS[data], 0), ends)[::2]
    return letters


def _likely_pairs(letters: np.ndarray, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, landmarks) where the word has all letters of the landmark, some thousand pairs at a time."""
    for first in range(0, len(letters), 8192):
        word, landmark = np.nonzero(letters[first : first + 8192, None] & needed == needed)
        for i in range(0, len(word), 4096):
            yield first + word[i : i + 4096], landmark[i : i + 4096]


def matches(data: np.ndarray, start: np.ndarray, length: np.ndarray, landmarks: tuple[bytes, ...], least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, landmark, match) for words of ``data`` that resemble a landmark.

    A match is 1 for a word that begins with the landmark. For others it is the kernel as a share
    of the landmark's own, less where other letters stand in between or the word is much longer.
    """
    none = np.zeros(0, np.int64)
    words, marks, values = [none], [none], [np.zeros(0, np.float32)]
    if not len(start):
        return none, none, values[0]
    order = np.argsort(length, kind="stable")
    letters = word_letters(data, start, length)[order]
    start, length = start[order], length[order]
    for size in sorted({len(landmark) for landmark in landmarks}):
        alike = np.array([k for k, landmark in enumerate(landmarks) if len(landmark) == size])
        targets = np.array([list(landmarks[k]) for k in alike], np.uint8)
        own = subsequence_kernel(targets, targets)
        needed = np.bitwise_or.reduce(_LETTER_BITS[targets], axis=1)
        for part, t in _likely_pairs(letters, needed):
            letters_of = _padded(data, start[part], length[part])
            begins = length[part] >= size
            if begins.any():
                begins[begins] = (letters_of[begins, :size] == targets[t[begins]]).all(axis=1)
            share = begins.astype(np.float32)
            other = np.flatnonzero(~begins & (least[alike[t]] <= UNLIKE))  # else no resemblance can count
            kernel = subsequence_kernel(letters_of[other], targets[t[other]]) / own[t[other]]
            share[other] = np.minimum(kernel * np.minimum((size + SPARE) / length[part[other]], 1), UNLIKE)
            near = share >= least[alike[t]]
            words.append(order[part[near]])
            marks.append(alike[t[near]])
            values.append(share[near])
    return np.concatenate(words), np.concatenate(marks), np.concatenate(values)


class Sentences(NamedTuple):
    """Words of a slice of texts: bytes without punctuation, word spans, row and sentence of each word."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    row: np.ndarray
    sentence: np.ndarray


def sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    """Lower-cased words without punctuation inside; single letters in a row form one word."""
    data = LOWER[data]
    space = WHITE_SPACE[data]
    ends = _ENDS_SENTENCE[data]
    ends[:-1] &= space[1:] | (data[:-1] == 10)
    number = np.cumsum(ends)
    keep = ~NOT_ALPHANUMERIC[data] | space
    for joined in (False, True):
        if joined:
            alone = (end - start == 1) & ~_ENDS_SENTENCE[kept[start]]
            pairs = np.flatnonzero(alone[:-1] & alone[1:] & (row[:-1] == row[1:]))
            if not len(pairs):
                break
            gap = np.zeros(len(kept) + 1, np.int64)
            gap[end[pairs]] += 1
            gap[start[pairs + 1]] -= 1
            positions = positions[np.cumsum(gap)[:-1] == 0]
        else:
            positions = np.flatnonzero(keep)
        kept = data[positions]
        bounds = np.searchsorted(positions, offsets)
        row, start, end = word_spans(kept, bounds, WHITE_SPACE)
    return Sentences(kept, start, end - start, row, number[positions[start]] if len(start) else np.zeros(0, np.int64))


def _windows(text: Sentences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, start, length) of every word, long ones cut into overlapping windows."""
    count = np.maximum(-(-(text.length - WINDOW // 2) // (WINDOW // 2)), 1)
    word = np.repeat(np.arange(len(count)), count)
    step = (np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)) * (WINDOW // 2)
    return word, text.start[word] + step, np.minimum(text.length[word] - step, WINDOW)


def no_clean_words() -> np.ndarray:
    """An empty table of hashes of words that resemble no landmark, for :func:`sentence_matches`."""
    return np.zeros(1 << 20, np.uint64)


def sentence_matches(data: np.ndarray, offsets: np.ndarray, landmarks: tuple[bytes, ...], least: np.ndarray, clean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, matches) of each sentence that resembles a landmark; matches has a column for each.

    ``clean`` remembers words without a match over the slices of a task, so each is compared once
    or a few times.
    """
    text = sentences(data, offsets)
    word, start, length = _windows(text)
    hashes, first, place = np.unique(span_hashes(text.data, start, start + length), return_index=True, return_inverse=True)
    slot = hashes & np.uint64(len(clean) - 1)
    new = np.flatnonzero(clean[slot] != hashes)
    found, mark, value = matches(text.data, start[first[new]], length[first[new]], landmarks, least)
    without = np.delete(new, np.unique(found))
    clean[slot[without]] = hashes[without]
    found = new[found]
    if not len(found):
        return np.zeros(0, np.int64), np.zeros((0, len(landmarks)), np.float32)
    table = np.zeros((len(first) + 1, len(landmarks)), np.float32)
    table[found, mark] = value
    hit = np.zeros(len(first), bool)
    hit[found] = True
    used = np.flatnonzero(hit[place])
    sentence, where = np.unique(text.sentence[word[used]] + text.row[word[used]], return_inverse=True)
    best = np.zeros((len(sentence), len(landmarks)), np.float32)
    np.maximum.at(best, where, table[place[used]])
    row = np.zeros(len(sentence), np.int64)
    row[where] = text.row[word[used]]
    return row, best


def _typical_stems(sample: DataFrame, limit: int) -> tuple[bytes, ...]:
    """The stems whose presence tells toxic from other texts best, by log-likelihood ratio."""

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy(zero_copy_only=False)
            for first, _, data, offsets in slices(batch["text"]):
                text = sentences(data, offsets)
                raw = text.data.tobytes()
                spans = {(r, raw[s : s + n]) for r, s, n in zip(text.row.tolist(), text.start.tolist(), text.length.tolist(), strict=True) if STEMS[0] <= n <= WINDOW // 2}
                found = {(r, w[:n]) for r, w in spans for n in (*STEMS, len(w))}
                rows = np.array([r for r, _ in found], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([w for _, w in found], pa.binary()), pa.array(labels[first + rows].astype(np.int64))], ["stem", "toxic"])

    counts = sample.mapInArrow(stems, "stem binary, toxic long").groupBy("stem").agg(F.sum("toxic").alias("a"), F.count("*").alias("n"))
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n1, n0 = size.get(1, 0), size.get(0, 0)
    a, b = F.col("a"), F.col("n") - F.col("a")
    share = F.col("n") / F.lit(max(n1 + n0, 1))
    part = lambda x, total: x * F.log(F.greatest(x, F.lit(1e-9)) / (share * total))
    ranked = counts.where((a >= 5) & (a * n0 > LEAST_TIMES * b * n1)).select("stem", (part(a, n1) + part(b, n0)).alias("ratio"))
    top = ranked.where(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc("ratio"), F.desc(F.length("stem")), "stem").limit(50 * limit).collect()
    chosen: list[bytes] = []
    for row in (r for r in top if r.ratio >= LEAST_RATIO_PART * top[0].ratio):
        stem = bytes(row.stem)
        if len(chosen) < limit and not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return tuple(chosen)


def _witnesses(sample: DataFrame, landmarks: tuple[bytes, ...], least: np.ndarray):
    """For each text of a bounded sample, the sentence that resembles the landmarks most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean = no_clean_words()
        for batch in batches:
            best = np.zeros((batch.num_rows, len(landmarks)), np.float32)
            for first, _, data, offsets in slices(batch["text"]):
                row, found = sentence_matches(data, offsets, landmarks, least, clean)
                order = np.argsort(found.sum(axis=1), kind="stable")
                best[first + row[order]] = found[order]
            yield pa.RecordBatch.from_arrays([pa.array(best.tolist(), pa.list_(pa.float32())), batch["toxic"]], ["matches", "toxic"])

    return sample.mapInArrow(run, "matches array<float>, toxic int").toPandas()


def fit(labelled: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit on ``labelled`` (doc_id, text, toxic), of which about ``per_class`` rows a class are used.

    Exact copies count once. Rows without text or label are left out. Without toxic texts, or
    without stems that are typical of them, every text scores the share of toxic rows.
    """
    rows = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).where("text is not null")
    sample = sample_by_class(rows, "doc_id", "toxic", per_class).dropDuplicates(["text", "toxic"]).select("text", "toxic")
    sample = checkpointed(sample)
    landmarks = _typical_stems(sample, LANDMARKS)

    found = _witnesses(sample, landmarks, np.full(len(landmarks), LEAST_MATCH)) if landmarks else []
    if not len(found) or found.toxic.nunique() < 2:
        share = rows.agg(F.avg("toxic")).first()[0] or 0.0
        return Model((), np.zeros(0), np.zeros(1), 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    clean = np.array(found.matches[found.toxic == 0].tolist())
    usual = np.quantile(clean, 1 - CLEAN_MATCHES, axis=0, method="higher")
    least = np.clip(usual + 1e-3, LEAST_MATCH, 1).astype(np.float32)
    found = _witnesses(sample, landmarks, least)
    # rows arrive in any order, on which the descent depends; equal samples give equal models
    found = found.assign(matches=found.matches.map(tuple)).sort_values(["matches", "toxic"])
    length = np.array([len(w) for w in landmarks])
    padded = np.zeros((len(landmarks), length.max()), np.uint8)
    for k, w in enumerate(landmarks):
        padded[k, : len(w)] = np.frombuffer(w, np.uint8)
    # the landmarks as words, matched with each other as the words of a text are
    mutual = np.array([subsequence_kernel(padded, np.frombuffer(w, np.uint8)[None, :]) for w in landmarks], float)
    mutual = np.minimum(mutual / mutual.diagonal()[:, None] * np.minimum((length[:, None] + SPARE) / length, 1), UNLIKE)
    np.fill_diagonal(mutual, 1)
    mutual[mutual < np.minimum(least, 1)[:, None]] = 0
    values, vectors = np.linalg.eigh((mutual + mutual.T) / 2)
    to_space = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    x, toxic = np.array(found.matches.tolist()), found.toxic.to_numpy() == 1
    # every match is learned from by itself, so that an insult also counts where it stands alone
    text, mark = np.nonzero(x)
    text = np.append(text, np.flatnonzero(~x.any(axis=1)))
    single = np.zeros((len(text), len(landmarks)))
    single[np.arange(len(mark)), mark] = x[text[: len(mark)], mark]
    weights = svm.fit_hinge(svm.dense_rows(single @ to_space), np.where(toxic[text], 1, -1), len(landmarks))
    weights = np.append(to_space @ weights[:-1], weights[-1])
    return Model(landmarks, least, weights, *svm.fit_probability(single @ weights[:-1] + weights[-1], toxic[text]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the probability that ``text`` is toxic.

    A text without any resemblance to an insult, a null or an empty one included, gets the
    score of a sentence without matches. An own column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean = no_clean_words()
        for batch in batches:
            margins = np.full(batch.num_rows, model.weights[-1])
            for first, _, data, offsets in slices(batch["text"]) if model.landmarks else ():
                row, found = sentence_matches(data, offsets, model.landmarks, model.least, clean)
                np.maximum.at(margins, first + row, found @ model.weights[:-1] + model.weights[-1])
            result = svm.probability(margins, model.slope, model.offset)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(result)], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema)


def held_out(key: str = "doc_id"):
    """Rows whose labels no model learns from."""
    return id_remainder(F.col(key), 3) == 1


def trained_model(spark: SparkSession, folder: str) -> Model:
    """A model of the labelled documents of a data folder, but for the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    sample = sample_by_class(labels.where(~held_out()), "doc_id", "toxic", SAMPLE_PER_CLASS)
    return fit(docs.join(F.broadcast(sample), "doc_id"))  # a bounded number of ids


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score(docs, trained_model(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
