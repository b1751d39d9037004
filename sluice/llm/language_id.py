"""Language identification in two steps: first the language family, then the language.

Texts are described by the frequencies of their hashed letter sequences (one to three bytes).
One linear support vector machine per family finds the family; within it, one machine for each
pair of languages votes for one of the two, as closely related languages differ in other
sequences than families do.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm import svm
from sluice.llm.sampling import id_remainder, sample_by_class
from sluice.llm.wordarrays import LOWER, NOT_ALPHANUMERIC, slices

#: Families of common ISO 639-1 codes; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "malayic": "id jv ms tl",
}

WIDTH = 4096
#: Labelled texts of each language that the machines are fitted on.
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"


class Model(NamedTuple):
    languages: tuple[str, ...]
    families: tuple[str, ...]
    family_weights: np.ndarray
    #: (first language, second language), and the weights that are positive for the first.
    pairs: tuple[tuple[str, str], ...]
    pair_weights: np.ndarray


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


#: Digits, punctuation and white space all count as one gap between words.
_LETTERS = np.where(NOT_ALPHANUMERIC | np.isin(np.arange(256), np.arange(48, 58)), 32, LOWER).astype(np.uint32)


def sequence_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed sequences of one to three bytes, one row per text."""
    letters = _LETTERS[data]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    counts = np.zeros((len(offsets) - 1) * WIDTH, np.int64)
    code = np.zeros(len(letters), np.uint32)
    for n in range(1, 4):
        code = code[: len(letters) - n + 1] * np.uint32(256) + letters[n - 1 :]
        if not len(code):
            break
        inside = row[: len(code)] == row[n - 1 :]
        bucket = ((code + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount((row[: len(code)] * WIDTH + bucket)[inside], minlength=len(counts))
    return counts.reshape(-1, WIDTH)


def profiles(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, unit vectors of damped frequencies) for runs of whole texts."""
    for first, _, data, offsets in slices(column):
        for start in range(0, len(offsets) - 1, 512):
            ends = offsets[start : start + 513]
            counts = np.sqrt(sequence_counts(data[ends[0] : ends[-1]], ends - ends[0])).astype(np.float32)
            yield first + start, counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Fit on ``labelled`` (doc_id, text, lang), of which about ``per_language`` rows each are used.

    Rows without text or language are left out.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null")
    sample = sample_by_class(rows, "doc_id", "lang", per_language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in profiles(batch["text"]):
                packed = [row.astype(np.float16).tobytes() for row in found]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch["lang"].slice(first, len(found))], ["profile", "lang"])

    # rows arrive in any order, on which the descent depends; equal samples give equal models
    rows = sorted(sample.mapInArrow(run, "profile binary, lang string").collect(), key=lambda r: (r.lang, bytes(r.profile)))
    languages = sorted({r.lang for r in rows})
    x = np.array([np.frombuffer(r.profile, np.float16) for r in rows], np.float32).reshape(-1, WIDTH)
    lang = np.array([r.lang for r in rows])
    kin = np.array([family(v) for v in lang])
    families = sorted(set(kin))

    def separate(inside: np.ndarray, outside: np.ndarray) -> np.ndarray:
        chosen = np.concatenate([np.flatnonzero(inside), np.flatnonzero(outside)])
        labels = np.where(inside[chosen], 1, -1)
        return svm.fit_hinge(svm.dense_rows(x[chosen]), labels, WIDTH, cost=10.0, epochs=8).astype(np.float32)

    none = np.zeros((0, WIDTH + 1), np.float32)
    several = families if len(families) > 1 else []
    pairs = [p for p in combinations(languages, 2) if family(p[0]) == family(p[1])]
    return Model(
        tuple(languages),
        tuple(families),
        np.array([separate(kin == f, kin != f) for f in several] or none),
        tuple(pairs),
        np.array([separate(lang == a, lang == b) for a, b in pairs] or none),
    )


def predict(model: Model, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(language, score) per profile; the score is the share that family and votes leave to it."""
    sure = lambda margins: 1 / (1 + np.exp(-4 * margins))
    likely = np.ones((len(x), len(model.languages)))
    if len(model.family_weights):
        kin = sure(x @ model.family_weights[:, :-1].T + model.family_weights[:, -1])
        best = kin.argmax(axis=1)
        share = kin.max(axis=1) / kin.sum(axis=1)
        of = np.array([model.families.index(family(v)) for v in model.languages])
        likely = np.where(of == best[:, None], share[:, None], 0)
    if model.pairs:
        votes = sure(x @ model.pair_weights[:, :-1].T + model.pair_weights[:, -1])
        lost = np.ones_like(likely)
        for k, (a, b) in enumerate(model.pairs):
            i, j = model.languages.index(a), model.languages.index(b)
            lost[:, i] = np.minimum(lost[:, i], votes[:, k])
            lost[:, j] = np.minimum(lost[:, j], 1 - votes[:, k])
        likely = likely * lost
    best = likely.argmax(axis=1)
    return np.array(model.languages, object)[best], likely[np.arange(len(x)), best]


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), judged by the whole ``text``.

    Texts that are null or have no letter, and all texts if the model knows no language, get
    ``und`` with score 0. Own columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    marked = docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.full(batch.num_rows, UNDETERMINED, object)
            scores = np.zeros(batch.num_rows)
            for first, found in profiles(batch["text"]) if model.languages else ():
                names[first : first + len(found)], scores[first : first + len(found)] = predict(model, found)
            blank = ~batch["_letters"].to_numpy(zero_copy_only=False)
            names[blank], scores[blank] = UNDETERMINED, 0
            own = batch.drop_columns(["_letters"])
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(names, pa.string()), pa.array(scores)], schema.names)

    return marked.mapInArrow(run, schema)


def held_out():
    """Documents that no model learns from."""
    return id_remainder(F.col("doc_id"), 4) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
