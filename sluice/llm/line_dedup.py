"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word.

Two lines match when they are equal after one word of either is replaced, added or left out at
the same place. Matching lines share a variant: the line with a gap there. So every line emits
its variants as hashed keys, equal keys are joined, the word edit is verified on the texts, and
a line goes when an earlier line of its group passes. All steps are DataFrame expressions.

Two exact reductions keep the number of variants near the number of suspicious lines:
equal lines are merged first, and as a single edit leaves the first or the last half of a line
untouched, only lines that share such a half with another line emit variants, and only for
gaps in the other half. Until then lines are known by their hashes, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.membership import maybe_in, surely_not_in
from sluice.llm.storage import checkpointed

#: Shorter lines are removed only when they are equal to an earlier one: a single word is too
#: large a part of them to be called an edit.
MIN_EDIT_WORDS = 8

WHITE_SPACE = " \t\n\x0b\x0c\r"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) of every line that is not blank, without white space at its ends."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where("line != ''")


def line_hashes(lines: DataFrame) -> DataFrame:
    """Per line: its place in reading order (``at``), 128 bits for its text (x, y) and its halves.

    A half is the first h words, or the last ones where ``words`` is -h; ``hash`` stands for the
    words and their number. A matching line may be one word longer or shorter, so a line of n
    words takes the halves that lines of n and n - 1 words have.
    """
    n = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    sized = lines.withColumn("_n", n.cast("int"))
    small, large = F.expr("int((_n - 1) / 2)"), F.expr("int(_n / 2)")
    half = lambda h: F.struct(h.alias("words"), F.xxhash64(h, _part("line", h)).alias("hash"))
    ends = F.array(half(small), half(-small))
    ends = F.when(small == large, ends).otherwise(F.concat(ends, F.array(half(large), half(-large))))
    return sized.select(
        "doc_id", "line_no", place().alias("at"), F.xxhash64("line").alias("x"), F.xxhash64(F.lit("line"), "line").alias("y"),
        F.when(F.col("_n") >= MIN_EDIT_WORDS, ends).alias("halves"),
    )


def place() -> Column:
    """A number that orders lines by doc_id and line number, in a form that hash aggregation can update."""
    return (F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("line_no")).cast("decimal(38,0)")


def _part(line: str, words: Column) -> Column:
    """The first ``words`` words of a line, or the last ones where the number is negative."""
    return F.call_function("substring_index", F.col(line), F.lit(" "), words)


def gap_variants(words: Column) -> Column:
    """Keys of a word sequence with a gap at each place, with and without the word that stood there.

    The key of a sequence adds up the hashes of its neighbouring word pairs. A gap changes only
    the pairs around it, so each variant costs the same however long the sequence is.
    """
    pair = lambda a, b: F.shiftright(F.xxhash64(a, b), 24)
    start, end = F.lit("\n"), F.lit("\n\n")  # no word of a line holds a line break

    def variants(w: Column) -> Column:
        n = F.size(w)
        at = lambda i: F.coalesce(F.get(w, i), F.when(i < 0, start).otherwise(end))
        total = F.aggregate(F.sequence(F.lit(0), n), F.lit(0).cast("long"), lambda s, i: s + pair(at(i - 1), at(i)))

        def around(t: Column) -> Column:
            key = lambda rest, a, b: F.xxhash64(rest, a, b)
            inserted = F.transform(F.sequence(F.lit(0), n), lambda i: F.struct(key(t - pair(at(i - 1), at(i)), at(i - 1), at(i)).alias("variant"), i.alias("gap"), F.lit(0).alias("gone")))
            removed = F.transform(F.filter(F.sequence(F.lit(0), n), lambda i: i < n), lambda i: F.struct(key(t - pair(at(i - 1), at(i)) - pair(at(i), at(i + 1)), at(i - 1), at(i + 1)).alias("variant"), i.alias("gap"), F.lit(1).alias("gone")))
            return F.concat(inserted, removed)

        return bound(total, around)

    return bound(words, variants)


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` also occurs with another line (x)."""
    shared = rows.groupBy(key).agg(F.min("x").alias("low"), F.max("x").alias("high")).where("low != high").select(key)
    shared = checkpointed(shared)
    return maybe_in(rows, shared, key).join(shared, key, "left_semi")


def edited_lines(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """(x, y) of distinct lines that match an earlier distinct line but for one word."""
    keyed = hashes.select("x", "y", F.explode("halves").alias("h")).select("x", "y", "h.words", "h.hash")
    suspects = checkpointed(_shared(keyed, "hash").distinct())

    firsts = maybe_in(hashes.select("x", "y", "at"), suspects, "x", "y").groupBy("x", "y").agg(F.min("at").alias("at"))
    firsts = checkpointed(firsts.join(suspects, ["x", "y"], "left_semi"))
    lines = maybe_in(text_lines(docs).select(place().alias("at"), "line"), firsts, "at").join(firsts, "at")
    text = checkpointed(lines.select("at", "x", "y", F.split("line", " ").alias("line")).dropDuplicates(["x", "y"]))

    half, n = F.abs("words"), F.size("line")
    other = F.when(F.col("words") > 0, F.slice("line", half + 1, n - half)).otherwise(F.slice("line", F.lit(1), n - half))
    variants = suspects.join(text, ["x", "y"]).select("x", "at", "words", "hash", F.explode(gap_variants(other)).alias("v"))
    gap = F.col("v.gap") + F.greatest("words", F.lit(0))
    variants = variants.select("x", "at", F.xxhash64("hash", "v.variant").alias("variant"), gap.alias("gap"), F.col("v.gone").alias("gone"))
    groups = checkpointed(_shared(variants, "variant"))

    # Sums of word pairs are equal for some other orders of the same words, so that a group could hold
    # lines that do not match its first one but each other. A hash of the words in order divides it.
    before, after = F.slice("line", F.lit(1), F.col("gap")), F.slice("line", F.col("gap") + F.col("gone") + 1, F.size("line"))
    groups = checkpointed(groups.join(text.select("at", "line"), "at").select("at", "gap", "gone", F.xxhash64("gap", before, after).alias("variant")))
    first = groups.groupBy("variant").agg(F.min("at").alias("first"))
    lead = groups.select("variant", F.col("at").alias("first"), F.col("gone").alias("first_gone")).join(first, ["variant", "first"]).dropDuplicates(["variant"])
    pairs = groups.join(lead, "variant").where("at > first").select("at", "gap", "gone", "first", "first_gone").distinct()
    both = pairs.join(text, "at").join(text.select(F.col("at").alias("first"), F.col("line").alias("first_line")), "first")
    rest = lambda line, gone: F.struct(F.slice(line, F.lit(1), F.col("gap")), F.slice(line, F.col("gap") + F.col(gone) + 1, F.size(line)))
    return both.where(rest("line", "gone") == rest("first_line", "first_gone")).select("x", "y").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, gone): the numbers of each document's lines that repeat an earlier line.

    Earlier means a smaller doc_id, or the same document and a smaller line number. The earlier
    line counts even if it repeats another one itself. Rows without doc_id have no place in this
    order and keep their lines.
    """
    hashes = checkpointed(line_hashes(text_lines(docs.where("doc_id is not null"))))
    edited = edited_lines(docs, hashes).select("x", "y", F.lit(None).cast("decimal(38,0)").alias("first"))
    several = hashes.groupBy("x", "y").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first != last")
    repeats = checkpointed(several.select("x", "y", "first").unionByName(edited))
    places = maybe_in(hashes.select("doc_id", "line_no", "at", "x", "y"), repeats, "x", "y")
    found = places.join(repeats, ["x", "y"]).where("first is null or at > first")
    return found.groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text`` and their number in ``n_removed``.

    Documents stay even if no line is left. Null texts stay null, blank lines stay, and of rows
    that repeat a doc_id all lose the same lines. Lines are read whole, whatever their length.
    An own column named ``n_removed`` is replaced.
    """
    docs = docs.drop("n_removed")
    gone = checkpointed(repeated_lines(docs.select("doc_id", "text")))
    untouched = surely_not_in(docs, gone, "doc_id")

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(bound(F.split("text", "\n"), kept))
    columns = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns]
    changed = maybe_in(docs, gone, "doc_id").join(gone.select(F.col("doc_id").alias("_of"), F.col("gone").alias("_gone")), F.col("doc_id") == F.col("_of"), "left")
    changed = changed.select(*columns, F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))
    return untouched.withColumn("n_removed", F.lit(0)).unionByName(changed)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a data folder without the lines that repeat an earlier line."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return without_repeated_lines(docs.select("doc_id", "text"))
