"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoframe.llm.scratch import Scratch


def connect(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Returns ``node`` and ``component``, its smallest reachable node, for all nodes of ``edges`` (``a``, ``b``).

    Every round maps each node to its smallest neighbour and keeps the edges between
    the results, until none is left.  Rounds are written, so none is repeated.
    """
    edges = scratch.write(edges.where("a != b").distinct(), f"{name}-edges-0")
    labels, step = None, 0
    while labels is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = scratch.write(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), f"{name}-nearest-{step}")
        if labels is None:
            labels = nearest
        else:
            onwards = nearest.select(F.col("node").alias("component"), F.col("component").alias("next"))
            labels = scratch.write(labels.join(onwards, "component", "left").select("node", F.coalesce("next", "component").alias("component")), f"{name}-labels-{step}")
            scratch.drop(f"{name}-labels-{step - 1}", f"{name}-nearest-{step - 1}")
        a, b = (nearest.select(F.col("node").alias(x), F.col("component").alias(f"to_{x}")) for x in "ab")
        moved = edges.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        step += 1
        edges = scratch.write(moved.where("a != b").distinct(), f"{name}-edges-{step}")
        scratch.drop(f"{name}-edges-{step - 1}")
    return labels
