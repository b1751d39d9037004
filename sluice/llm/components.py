"""Connected components of a large graph, by alternating star contractions.

Each round links the larger neighbours of a node to its smallest neighbour, then the smaller
ones. Only minima per node are gathered, never a node's neighbours, so a node with very many
links costs no more than as many links elsewhere. Rounds end when no link changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that has a smaller one in reach.

    ``component`` is the smallest node reachable. Nodes that are missing from the result are
    the smallest of their component. Null ends, loops and repeated links are ignored.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    stars, before = checkpointed(stars), None
    while (now := _state(stars)) != before:
        before = now
        stars = checkpointed(_small_star(_large_star(stars)))
    return stars.select("node", F.col("to").alias("component"))


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Every neighbour larger than a node moves to the smallest among the node and its neighbours."""
    least = stars.groupBy("node").agg(F.min("to").alias("least"))
    centre = stars.join(least.select(F.col("node").alias("to"), "least"), "to", "left")
    return centre.select("node", F.coalesce("least", "to").alias("to")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """A node and its smaller neighbours all move to the smallest of these."""
    least = stars.groupBy("node").agg(F.min("to").alias("least"))
    moved = stars.join(least, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
    return moved.where("node != to").distinct()
