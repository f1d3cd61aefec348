"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges (``a``, ``b``) to the least node it can reach.

    Returns ``node`` and ``root``. Each round hangs the larger neighbours of every
    node, then the smaller ones, below the least neighbour, until only stars are
    left. A node's neighbours are reduced to their least before any shuffle, and
    the links of a busy node stay spread over many tasks. The links are written to the
    shared folder after each round.
    """
    checkpoint_root(edges.sparkSession)
    links = _ordered(edges).checkpoint()
    state = _fingerprint(links)
    while True:
        links = _hang(_hang(links, larger=True), larger=False).checkpoint()
        before, state = state, _fingerprint(links)
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                links.select("low", "low").distinct()
            )


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its least neighbour."""
    both = links.union(links.select("low", "high")).toDF("node", "near") if larger else links.toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("least"))
    moved = both.where("near > node") if larger else both
    moved = moved.join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    return _ordered(moved if larger else moved.union(least.select("node", "least")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
