"""Find licence notices by their rarest words and the places of these words.

Notices of known licences form an index: word, notice, place in the notice. Document frequencies
of the indexed words over the whole corpus tell which are rare. In every file, the rare words
are looked up; each occurrence says where the notice would have to start, and places that agree
add up. A notice is reported when its rarest words agree on a start and its mandatory phrase
stands there word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.wordarrays import LOWER, NOT_ALPHANUMERIC, slices, span_hashes, text_hash, word_spans


class Notice(NamedTuple):
    label: str
    text: str
    #: Words of ``text`` that must stand together for the notice to count; all if empty.
    phrase: str = ""


#: Short phrases that name a licence; every place where one stands is counted.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

#: Passages of well-known licence texts and file headers, with the phrase that sets each apart.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", "obtaining a copy of this software and associated documentation files"),
    Notice("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", "www apache org licenses license 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "terms of the gnu general public license"),
    Notice("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", "terms of the gnu lesser general public license"),
    Notice("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation", "terms of the gnu affero general public license"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee is hereby granted"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike international license", "creative commons attribution sharealike"),
    Notice("cc-by", "licensed under the creative commons attribution 4 0 international license", "creative commons attribution 4"),
)

#: Rarest words of a notice that are looked up, and the part of their weight that must agree.
LOOKED_UP = 8
AGREEMENT = 0.6
#: Words added or missing before a looked-up word do not spoil the agreement up to this number.
SHIFT = 2


class Index(NamedTuple):
    notices: tuple[Notice, ...]
    #: Per looked-up word: its hash, and (notice, place, weight) for each place it has.
    words: dict[int, list[tuple[int, int, float]]]
    totals: tuple[float, ...]
    #: Hashes of each notice's mandatory phrase, and its place in the notice.
    phrases: tuple[tuple[tuple[int, ...], int], ...]


def indexed_words(notices: tuple[Notice, ...] = PHRASES + NOTICES) -> list[str]:
    return sorted({w for n in notices for w in n.text.split()})


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of all words: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    data = LOWER[data]
    row, start, end = word_spans(data, offsets, NOT_ALPHANUMERIC)
    return row, span_hashes(data, start, end)


class _Lookup:
    """Finds members of a small set of hashes in long arrays: a coarse table first, then the set."""

    def __init__(self, hashes) -> None:
        self.all = np.array(sorted(hashes), np.uint64)
        self.coarse = np.zeros(1 << 16, bool)
        self.coarse[self.all & np.uint64(0xFFFF)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        likely = np.flatnonzero(self.coarse[hashes & np.uint64(0xFFFF)])
        return likely[np.isin(hashes[likely], self.all)]


def document_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many texts each of ``words`` occurs, over all rows."""
    names = {text_hash(w): w for w in words}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, counts = _Lookup(names), defaultdict(int)
        for batch in batches:
            for _, _, data, offsets in slices(batch["text"]):
                row, found = hashed_words(data, offsets)
                at = lookup(found)
                once = np.unique(np.column_stack([row[at].astype(np.uint64), found[at]]), axis=0)[:, 1]
                for h, n in zip(*np.unique(once, return_counts=True), strict=True):
                    counts[names[int(h)]] += int(n)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    found = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in found.collect()}  # one row per indexed word at most


def build_index(frequencies: dict[str, int], n_docs: int, notices: tuple[Notice, ...] = PHRASES + NOTICES) -> Index:
    """Index of the rarest words of every notice; rarity is the inverse document frequency."""
    weight = lambda w: float(np.log((n_docs + 1) / (frequencies.get(w, 0) + 1))) + 1e-3
    words, totals, phrases = defaultdict(list), [], []
    for k, notice in enumerate(notices):
        text = notice.text.split()
        rarest = sorted(set(text), key=lambda w: (-weight(w), w))[:LOOKED_UP]
        # one place per word: another one would let a single occurrence speak for two starts
        for w in rarest:
            words[text_hash(w)].append((k, text.index(w), weight(w)))
        totals.append(sum(map(weight, rarest)))
        phrase = (notice.phrase or notice.text).split()
        at = next(i for i in range(len(text)) if text[i : i + len(phrase)] == phrase)
        phrases.append((tuple(map(text_hash, phrase)), at))
    return Index(notices, dict(words), tuple(totals), tuple(phrases))


def find_notices(words: np.ndarray, places: np.ndarray, index: Index) -> list[tuple[int, int, float]]:
    """(notice, place of its phrase, share of weight that agrees) in one text.

    ``words`` are the hashes of the whole text, ``places`` those that are in the index.
    """
    starts: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    for place in places.tolist():
        for k, at, weight in index.words[int(words[place])]:
            starts[k][place - at] += weight
    found = []
    for k, votes in starts.items():
        phrase, at = index.phrases[k]
        exact = len(phrase) == len(index.notices[k].text.split())
        seen = set()
        for start in sorted(votes):
            agreed = min(sum(votes.get(start + d, 0.0) for d in ([0] if exact else range(-SHIFT, SHIFT + 1))) / index.totals[k], 1.0)
            if agreed < (1 - 1e-9 if exact else AGREEMENT):
                continue
            for first in (start + at + d for d in ([0] if exact else range(-SHIFT, SHIFT + 1))):
                if first >= 0 and first not in seen and tuple(words[first : first + len(phrase)].tolist()) == phrase:
                    seen.add(first)
                    found.append((k, first, agreed))
    return found


FOUND = "n_words long, found array<struct<label: string, phrase: boolean, word: long, agreed: double>>"


def scan(docs: DataFrame, index: Index) -> DataFrame:
    """``docs`` with ``n_words`` and ``found``: each notice's label, whether it is one of the
    short phrases, the word where its mandatory phrase starts, and how much of it agrees.

    Null and empty texts have no words and no notices. Own columns of these names are replaced.
    """
    docs = docs.drop("n_words", "found")
    schema = T.StructType([*docs.schema.fields, *T._parse_datatype_string(FOUND).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(index.words)
        for batch in batches:
            sizes = np.zeros(batch.num_rows, np.int64)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for first, end, data, offsets in slices(batch["text"]):
                row, words = hashed_words(data, offsets)
                bounds = np.searchsorted(row, np.arange(end - first + 1))
                sizes[first:end] = np.diff(bounds)
                places = lookup(words)
                for r in np.unique(row[places]).tolist():
                    low, high = bounds[r], bounds[r + 1]
                    own = places[np.searchsorted(places, low) : np.searchsorted(places, high)] - low
                    found[first + r] = [
                        {"label": index.notices[k].label, "phrase": not index.notices[k].phrase, "word": place, "agreed": agreed}
                        for k, place, agreed in find_notices(words[low:high], own, index)
                    ]
            kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("word", pa.int64()), ("agreed", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes), pa.array(found, kind)], schema.names)

    return docs.mapInArrow(run, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    index = build_index(document_frequencies(docs, indexed_words()), docs.count())
    phrases = F.filter("found", lambda f: f["phrase"])
    places = F.transform(phrases, lambda f: f["word"])
    labels = lambda found: F.array_join(F.sort_array(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")
    return scan(docs, index).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["agreed"])), F.lit(0.0)).alias("score"),
    )
