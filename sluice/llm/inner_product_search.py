"""Exact top-k search by inner product, over vectors sorted by length.

Vectors are rotated so that the first coordinates hold most of their energy (the singular
vectors of the whole table), and sorted by descending length into blocks. For a query, the
length of a block's longest vector bounds every score in it; for the vectors of a block, the
sum over the first coordinates and the Cauchy-Schwarz bound on the rest do. What cannot reach
the k-th best score known so far is skipped; what is left is scored exactly, in integers. Queries are
grouped by the length that a vector needs to count for them, so that whole blocks are skipped
before any vector is sent to a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import checkpointed

TOP = 20
#: Vectors in a block, and queries that are compared with it at once.
BLOCK = 8192
QUERIES = 1024
#: Queries whose scores with a block are held in memory at once.
AT_ONCE = 16
#: Share of the coordinates that the partial sums use.
HEAD = 0.25

RESULT = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, v): each component times ``scale``, rounded down; ``length2`` is the squared length.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = vectors.where(F.coalesce(finite, F.lit(False))).select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("v"))
    return whole.withColumn("length2", F.aggregate("v", F.lit(0).cast("long"), lambda s, c: s + c * c))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.int64)


def rotation(vectors: DataFrame) -> np.ndarray:
    """Singular vectors of the whole table, strongest first, from sums of outer products."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["v"]).astype(float)
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            at = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "x"])

    rows = vectors.select("v").mapInArrow(run, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).collect()
    width = round(len(rows) ** 0.5)
    total = np.zeros(width * width)
    for r in rows:
        total[r["at"]] = r.x
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, block: np.ndarray, ids: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of up to ``k`` best vectors of a block for each query.

    ``floor`` is a score that each query reaches ``k`` times elsewhere; lower ones are left out.
    The block's rows are ordered by descending length.
    """
    x, y = block.astype(float), queries.astype(float)
    lengths, own = (np.sqrt(np.einsum("ij,ij->i", rows, rows)) for rows in (x, y))
    least = floor - 1e-6 * (1 + own * lengths[0])  # for rounding in the rotated sums
    alive = np.flatnonzero(own * lengths[0] >= least)
    if not len(alive):
        return (np.zeros(0, np.int64),) * 3
    end = np.full(len(y), len(x))
    some = alive[own[alive] > 0]
    end[some] = np.searchsorted(-lengths, -least[some] / own[some], "right")
    alive = alive[np.argsort(end[alive], kind="stable")]
    turn = turn[:, : max(1, int(HEAD * x.shape[1]))]
    first, own_first = x @ turn, y @ turn
    rest, own_rest = (np.sqrt(np.maximum(size**2 - (part**2).sum(axis=1), 0)) for size, part in ((lengths, first), (own, own_first)))
    if own.max() * lengths[0] < 2**52:  # then floats hold every sum exactly, and multiply far faster
        block, queries = x, y
    del x, y
    found = []
    for i in range(0, len(alive), AT_ONCE):
        q = alive[i : i + AT_ONCE]
        n = end[q[-1]]
        near = own_first[q] @ first[:n].T + own_rest[q, None] * rest[:n] >= least[q, None]
        near &= ids[:n] != query_ids[q, None]
        rows = np.flatnonzero(near.any(axis=0))
        if len(rows) > n / 2:  # then it is not worth copying them
            rows = np.arange(n)
        scores = queries[q] @ (block[:n] if len(rows) == n else block[rows]).T
        near = near[:, rows] & (scores >= least[q, None])
        many = np.flatnonzero(near.sum(axis=1) > k)
        if len(many):
            kth = np.partition(np.where(near[many], scores[many], scores.min()), -k, axis=1)[:, -k]
            near[many] &= scores[many] >= kth[:, None]
        asked, at = np.nonzero(near)
        score, vector = scores[asked, at].astype(np.int64), ids[rows[at]]
        order = np.lexsort((vector, -score, asked))
        asked = asked[order]
        best = np.arange(len(order)) - np.searchsorted(asked, asked) < k
        found.append((query_ids[q[asked[best]]], vector[order[best]], score[order[best]]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def by_reach(queries: DataFrame, groups: int) -> DataFrame:
    """``queries`` with ``reach``, the length below which no vector counts for them, and regrouped by it.

    Queries that reach equally far are dealt over all groups that their number fills.
    """
    own = F.sqrt("length2")
    reach = F.when((own > 0) & (F.col("floor") > 0), F.col("floor") / own * (1 - 1e-9)).otherwise(0.0)
    queries = checkpointed(queries.withColumn("reach", reach))
    shares = [i / groups for i in range(1, groups)]
    cuts = queries.select(F.percentile_approx("reach", F.lit(shares), 10_000)).first()[0] if shares else None
    if not cuts:
        return queries
    below, equal = (F.size(F.filter(F.lit(cuts), test)) for test in (lambda c: c < F.col("reach"), lambda c: c == F.col("reach")))
    return checkpointed(queries.withColumn("group", (below + F.pmod(F.xxhash64("vec_id"), equal + 1)).cast("int")))


def pairs_to_compare(queries: DataFrame, longest: list[float]) -> DataFrame:
    """(group, block) for each block after the first whose longest vector is within a group's reach.

    ``longest`` holds the blocks' greatest lengths in descending order.
    """
    reach = queries.groupBy("group").agg(F.min("reach").alias("reach"))
    last = F.size(F.filter(F.lit(longest), lambda length: length >= F.col("reach"))) - 1
    return reach.select("group", last.alias("last")).where("last > 0").select("group", F.explode(F.sequence(F.lit(1), "last")).alias("block"))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other ``vectors`` of each of ``queries``.

    Both hold vec_id, v (whole numbers) and length2, as :func:`integer_vectors` gives them; all
    have the same number of components. Equal scores go to the smaller vec_id. If there are
    fewer than ``k`` other vectors, all are returned.
    """
    vectors, queries = checkpointed(vectors), checkpointed(queries)
    n, n_queries = vectors.count(), queries.count()
    blocks, groups = max(1, -(-n // BLOCK)), max(1, -(-n_queries // QUERIES))
    turn = rotation(vectors)

    # blocks of about equal size by descending length; a fraction from the id parts equal lengths
    order = F.col("length2") + F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / (1 << 20)
    shares = [1 - i / blocks for i in range(1, blocks)]
    cuts = vectors.select(F.percentile_approx(order, F.lit(shares), 10_000)).first()[0] if shares and n else []
    block = F.size(F.filter(F.lit(cuts), lambda c: c >= order)) if cuts else F.lit(0)
    sized = checkpointed(vectors.withColumn("block", block))
    grouped = checkpointed(queries.withColumn("group", F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(groups)).cast("int")))

    def compare(pairs: DataFrame, asked: DataFrame) -> DataFrame:
        """The groups of queries with the blocks that ``pairs`` names for them, each pair as one task's work."""
        left, right = sized.join(pairs, "block"), asked.join(pairs, "group")
        right = right.toDF(*right.columns)  # queries are often rows of the same table
        return left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(run, RESULT)

    def run(block: pa.Table, asked: pa.Table) -> pa.Table:
        none = [np.zeros(0, np.int64)] * 3
        if block.num_rows and asked.num_rows:
            block = block.sort_by([("length2", "descending"), ("vec_id", "ascending")])
            x, ids = _matrix(block["v"].combine_chunks()), block["vec_id"].to_numpy()
            found = best_in_block(_matrix(asked["v"].combine_chunks()), asked["vec_id"].to_numpy(), asked["floor"].to_numpy(), x, ids, turn, k)
        else:
            found = none
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    first = checkpointed(compare(grouped.select("group").distinct().withColumn("block", F.lit(0)), grouped.withColumn("floor", F.lit(float("-inf")))))
    ranked = first.groupBy("query_id").agg(F.sort_array(F.collect_list("score"), False).alias("s"))  # k scores at most
    floor = ranked.select(F.col("query_id").alias("vec_id"), F.when(F.size("s") >= k, F.get("s", F.lit(k - 1))).cast("double").alias("floor"))
    asked = grouped.join(floor, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    found = first
    if blocks > 1:
        lengths = {r["block"]: r["length"] for r in sized.groupBy("block").agg(F.sqrt(F.max("length2")).alias("length")).collect()}
        longest = list(accumulate(range(blocks), lambda before, b: lengths.get(b, before), initial=float("inf")))[1:]
        asked = by_reach(asked, groups)
        found = first.unionByName(compare(checkpointed(pairs_to_compare(asked, longest)), asked))
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), F.col("vec_id").alias("vec_id")))), 1, k).alias("best"))
    rows = best.select("query_id", F.posexplode("best").alias("at", "b"))
    return rows.select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"), (-F.col("b.less")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding of a data folder, the 20 others with the highest inner product."""
    vectors = integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
