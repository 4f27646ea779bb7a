"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirloom.llm.corpus import stored


def _state(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    mixed = F.xxhash64("node", "root").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node that is not a root.

    ``edges`` has two long columns ``node`` and ``root`` and may hold loops and
    repeats. Each round links the larger neighbours of every node to its
    smallest neighbour, then the smaller ones too (alternating large-star and
    small-star), until every component is one star; rounds grow with the
    logarithm of a component's size. A hub is only ever joined and aggregated,
    so its neighbours are never gathered in one task.
    """
    larger, smaller = F.greatest("node", "root"), F.least("node", "root")
    edges = stored(edges.where("node != root").select(larger.alias("node"), smaller.alias("root")).distinct(), "components")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        large = (
            both.join(least, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .where("node != root")
            .distinct()
        )
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (
            large.join(low, "node")
            .select(F.explode(F.array(F.struct("root", "low"), F.struct(F.col("node").alias("root"), "low"))).alias("e"))
            .select(F.col("e.root").alias("node"), F.col("e.low").alias("root"))
            .where("node != root")
            .distinct()
        )
        edges = stored(small, "components")
    return edges
