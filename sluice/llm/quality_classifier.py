"""Text quality scores from a linear model over naive Bayes features.

A text is described by which n-grams it holds, not how often. Every n-gram is scaled by the log
ratio of its frequencies in good and bad texts (naive Bayes), and a hinge-loss model is fitted
on the scaled indicators by dual coordinate descent.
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
from sluice.llm.wordarrays import WHITE_SPACE, mix, slices, span_hashes, word_spans

WIDTH = 1 << 15
#: Labelled texts of each class that the model is fitted on.
SAMPLE_PER_CLASS = 2500
THRESHOLD = 0.3


class Model(NamedTuple):
    #: Weight of each n-gram, its log-count ratio included.
    weights: np.ndarray
    #: Squared log-count ratios, for the length of a text's vector.
    squares: np.ndarray
    intercept: float
    slope: float
    offset: float


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, n-gram) pairs of a slice, each once, in order of rows.

    N-grams are sequences of three bytes, letter case included, and one to three words. A word
    that repeats the word before it stands as "again", so that repetition itself is an n-gram.
    """
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    wide = data.astype(np.uint64)
    inside = row[:-2] == row[2:] if len(row) > 2 else np.zeros(0, bool)
    letters = mix(wide[:-2] << np.uint64(16) | wide[1:-1] << np.uint64(8) | wide[2:])[inside] if len(inside) else np.zeros(0, np.uint64)
    word_row, start, end = word_spans(data, offsets, WHITE_SPACE)
    word = span_hashes(data, start, end)
    again = np.zeros(len(word), bool)
    again[1:] = (word[1:] == word[:-1]) & (word_row[1:] == word_row[:-1])
    word[again] = 1
    rows, found = [row[:-2][inside] if len(inside) else row[:0], word_row], [letters, mix(word + np.uint64(3))]
    joined = word
    for n in (1, 2):
        if len(word) <= n:
            break
        joined = mix(joined[:-1] * np.uint64(31) + word[n:] + np.uint64(n))
        same = word_row[:-n] == word_row[n:]
        rows.append(word_row[:-n][same])
        found.append(joined[same])
    pairs = np.unique(np.concatenate(rows).astype(np.int64) * WIDTH + (np.concatenate(found) % np.uint64(WIDTH)).astype(np.int64))
    return pairs // WIDTH, pairs % WIDTH


def fit(labelled: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit on ``labelled`` (doc_id, text, quality), of which about ``per_class`` rows a class are used.

    Rows without text or label are left out, and exact copies count once. If only one class is
    left, every text gets the share of good rows as its score.
    """
    rows = labelled.select("doc_id", "text", F.col("quality").cast("int").alias("quality")).where("text is not null")
    sample = sample_by_class(rows, "doc_id", "quality", per_class).dropDuplicates(["text", "quality"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch["text"]):
                row, gram = ngrams(data, offsets)
                bounds = np.searchsorted(row, np.arange(end - first + 1)).astype(np.int32)
                grams = pa.ListArray.from_arrays(pa.array(bounds), pa.array(gram.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([grams, batch["quality"].slice(first, end - first)], ["grams", "quality"])

    found = sample.select("text", "quality").mapInArrow(run, "grams array<int>, quality int").toPandas()
    good = found.quality.to_numpy() == 1
    if good.all() or not good.any():
        share = rows.agg(F.avg("quality")).first()[0] or 0.0
        none = np.zeros(WIDTH, np.float32)
        return Model(none, none, 0.0, 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    grams = [np.asarray(g, np.int64) for g in found.grams]
    # rows arrive in any order, on which the descent depends; equal samples give equal models
    order = sorted(range(len(grams)), key=lambda i: (grams[i].tobytes(), good[i]))
    grams, good = [grams[i] for i in order], good[order]
    ratio = np.zeros(WIDTH)
    for sign, side in ((1, good), (-1, ~good)):
        counts = 1.0 + sum(np.bincount(grams[i], minlength=WIDTH) for i in np.flatnonzero(side))
        ratio += sign * np.log(counts / counts.sum())
    x = [(g, ratio[g] / max(np.linalg.norm(ratio[g]), 1e-9)) for g in grams]
    weights = svm.fit_hinge(x, np.where(good, 1, -1), WIDTH, cost=4.0)
    margins = np.array([weights[g] @ v for g, v in x]) + weights[-1]
    return Model((weights[:-1] * ratio).astype(np.float32), (ratio**2).astype(np.float32), float(weights[-1]), *svm.fit_probability(margins, good))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the probability that ``text`` is good, read from the whole text.

    Null and empty texts hold no n-gram and get the score of the intercept. An own column named
    ``score`` is replaced.
    """
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.zeros(batch.num_rows)
            for first, end, data, offsets in slices(batch["text"]):
                row, gram = ngrams(data, offsets)
                total, square = (np.bincount(row, v[gram], end - first) for v in (model.weights, model.squares))
                margins[first:end] = total / np.maximum(np.sqrt(square), 1e-9)
            result = svm.probability(margins + model.intercept, model.slope, model.offset)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(result)], schema.names)

    return docs.mapInArrow(run, schema)


def held_out():
    """Rows whose labels no model learns from."""
    return id_remainder(F.col("doc_id"), 5) == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = score(docs, fit(docs.join(labels.where(~held_out()), "doc_id")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
