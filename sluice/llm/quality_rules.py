"""Rule-based document filter whose thresholds follow each language and source.

Every document is measured by plain text counts. Mergeable quantile sketches (KLL) of the
measures are built per language and source, merged upwards per language and for the whole
table, and turned into upper fences. A document is kept when it passes the fixed base rules
and lies within the fences of its group. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.membership import maybe_in, surely_not_in
from sluice.llm.storage import checkpointed

#: Words are runs of characters other than these.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[^#*$%&|<>]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 8  # a power of two
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Quartiles of a language count as much in those of its sources as this many documents do, and
#: quartiles of the whole table as much in those of a language.
BORROWED = 50

#: Measures with an adaptive fence: the count, what it is set against, and how many interquartile
#: ranges a document may lie above the upper quartile of its group. Measures are logarithms of
#: (count + 1) / (whole + 1): they spread within a group even where most counts are 0.
FENCED = {
    "symbol_level": ("n_symbols", "n_words", 1.5),
    "dup_line_level": ("n_dup_lines", "n_lines", 1.3),
    "word_length_level": ("word_chars", "n_words", 5.0),
}


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of ``WINDOW`` words that occur twice or more in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    width = 1
    while width < WINDOW:
        hashes = bound(hashes, _doubled(width))
        width *= 2
    whole = bound(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0))))
    return bound(whole, lambda h: F.when(F.size(h) > F.size(F.array_distinct(h)), _covered(h, WINDOW)).otherwise(0)).cast("long")


def _doubled(width: int) -> Callable[[Column], Column]:
    """Hashes of windows twice as wide, each made of the hashes of its two halves."""
    return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + width)))


def _covered(hashes: Column, window: int) -> Column:
    """Words covered by the windows whose hash occurs more than once."""
    in_hash_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = bound(
        in_hash_order,
        lambda placed: F.sort_array(
            F.transform(
                F.filter(placed, lambda p, i: F.get(placed, i - 1)["h"].eqNullSafe(p["h"]) | F.get(placed, i + 1)["h"].eqNullSafe(p["h"])),
                lambda p: p["i"],
            )
        ),
    )
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-window).alias("at")),
        lambda a, i: F.struct((a["n"] + F.least(i - a["at"], F.lit(window))).alias("n"), i.alias("at")),
        lambda a: a["n"],
    )


def text_counts(text: Column) -> Column:
    """The counts of one whole text as a struct; a null text counts as empty."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")
    return bound(
        F.struct(words.alias("words"), lines.alias("lines")),
        lambda t: F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(t["words"], "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
            repeated_words(t["words"]).alias("n_repeat_words"),
            F.size(t["lines"]).alias("n_lines"),
        ),
    )


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``m``: the counts of each whole text, the fenced measures made of
    them, and whether it fails the base rules."""
    level = lambda c, part, whole: F.log((c[part] + 1) / (c[whole] + 1))
    return docs.withColumn(
        "m",
        bound(
            text_counts(F.coalesce(F.col(text), F.lit(""))),
            lambda c: F.struct(
                *[c[x].alias(x) for x in COUNTS],
                *[level(c, part, whole).alias(x) for x, (part, whole, _) in FENCED.items()],
                ((c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])).alias("base_failed"),
            ),
        ),
    )


def fences(measures: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Upper fences per (lang, source), from sketches over every row with the column ``m``.

    Documents that fail the base rules do not shape the thresholds. The quartiles of a group are
    drawn towards those of its language, and these towards the whole table's, the more so the
    fewer documents there are: see ``BORROWED``. Without a language, a group is drawn towards the
    table. No group counts as more uniform than the median group: masses of copies in one source
    would else shut out its other documents.
    """
    passed = measures.where(~F.col("m.base_failed"))
    per_group = passed.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col("m")[x]).alias(x) for x in FENCED]
    )
    merged = [F.kll_merge_agg_double(x).alias(x) for x in FENCED]
    per_lang = per_group.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = per_lang.agg(F.sum("n").alias("n"), *merged)
    joined = (
        per_group.alias("g")
        .join(per_lang.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
        .crossJoin(F.broadcast(overall).alias("o"))  # one row
    )

    def quartile(name: str, q: float) -> Column:
        own = lambda level: F.kll_sketch_get_quantile_double(F.col(f"{level}.{name}"), F.lit(q))
        drawn = lambda level, outer: (F.col(f"{level}.n") * own(level) + BORROWED * outer) / (F.col(f"{level}.n") + BORROWED)
        return drawn("g", F.when(F.col("g.lang").isNull(), own("o")).otherwise(drawn("l", own("o"))))

    ranges = [F.struct(quartile(x, 0.75).alias("upper"), (quartile(x, 0.75) - quartile(x, 0.25)).alias("range")).alias(x) for x in FENCED]
    groups = joined.select(F.col("g.lang").alias("f_lang"), F.col("g.source").alias("f_source"), *ranges)
    usual = groups.agg(*[F.median(F.col(x)["range"]).alias(f"usual_{x}") for x in FENCED])
    limit = lambda x, widths: F.col(x)["upper"] + widths * F.greatest(F.col(x)["range"], F.col(f"usual_{x}"))
    limits = F.struct(*[limit(x, widths).alias(f"max_{x}") for x, (_, _, widths) in FENCED.items()])
    return groups.crossJoin(F.broadcast(usual)).select("f_lang", "f_source", limits.alias("f"))  # one row


def judged(measures: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``measures`` with the column ``kept``: base rules passed and every measure within its fence.

    A text without a single symbol or repeated line is never above the fence for them.
    """
    inside = F.lit(True)
    for name, (count, _, _) in FENCED.items():
        inside &= (F.col("m")[count] == 0) | F.coalesce(F.col("m")[name] <= F.col("_f")[f"max_{name}"], F.lit(True))
    limits = limits.select(F.col("f_lang").alias("_lang"), F.col("f_source").alias("_source"), F.col("f").alias("_f"))
    own = measures.select(F.struct(*measures.columns).alias("_row"), (~F.col("m.base_failed")).alias("_passed"), "m", F.col(lang).alias("_of_lang"), F.col(source).alias("_of_source"))
    found = own.join(limits, F.col("_of_lang").eqNullSafe(F.col("_lang")) & F.col("_of_source").eqNullSafe(F.col("_source")), "left")
    return found.select("_row.*", (F.col("_passed") & inside).alias("kept"))


def apply_rules(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with ``m`` (measures) and ``kept``; needs text, lang and source.

    Null languages and sources form groups of their own. Texts that are null, empty or shorter
    than 20 words fail the base rules; repeated rows are judged alike, and an empty table gives
    an empty result. Own columns named ``m`` or ``kept`` are replaced. Texts are measured twice,
    once for the fences and once for the verdict, so that none of them is shuffled.
    """
    docs = docs.drop("m", "kept")
    return judged(measured(docs), fences(measured(docs.select("text", "lang", "source"))))


def verdicts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, m, kept) of all ``docs``, each text measured once."""
    measures = checkpointed(measured(docs).select("doc_id", "lang", "source", "m"))
    return judged(measures, fences(measures))


def kept_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the rules reject; needs doc_id, text, lang and source.

    Of rows that repeat a doc_id, all go if one is rejected. Rows without doc_id stay.
    """
    rejected = checkpointed(verdicts(docs).where("not kept").select("doc_id"))
    doubtful = maybe_in(docs, rejected, "doc_id").join(rejected, "doc_id", "left_anti").select(*docs.columns)
    return surely_not_in(docs, rejected, "doc_id").unionByName(doubtful)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return verdicts(docs).select("doc_id", *[F.col("m")[c].alias(c) for c in COUNTS], F.col("m.base_failed").alias("base_failed"), "kept")
