"""Where chains of parents lead, and which of them never end.

A chain is not walked step by step: every round doubles how far each row sees, by
asking the row it has reached how far that one got. A chain of a thousand parents
takes about ten rounds, each of them one join, whatever the number of chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirloom.session import run_dir


def _stored(df: DataFrame) -> DataFrame:
    path = run_dir(df.sparkSession, "parent_chains")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _first_steps(df: DataFrame, key: str, parent: str) -> DataFrame:
    """Each id with the parent it reaches in one step; a chain that ends here has no ``reached``."""
    nodes = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.min(parent).alias("parent"))
    known = nodes.select(F.col("id").alias("known"))
    linked = nodes.where("parent is not null").join(known, F.col("parent") == F.col("known"), "left")
    ends = nodes.where("parent is null").withColumn("known", F.lit(None).cast("string"))
    ended = F.col("known").isNull()
    return linked.union(ends).select(
        "id",
        F.col("known").alias("reached"),
        F.when(ended, 0).otherwise(1).cast("long").alias("depth"),
        F.when(ended, F.col("id")).alias("top"),
        F.when(ended, F.when(F.col("parent").isNull(), "complete").otherwise("unknown_parent")).alias("ends"),
        F.least("id", "known").alias("least"),
    )


def _doubled(steps: DataFrame) -> DataFrame:
    """Every row that has not reached an end sees twice as far."""
    there = steps.select(*[F.col(c).alias(f"_{c}") for c in steps.columns])
    further = steps.where("reached is not null").join(there, F.col("reached") == F.col("_id"))
    return steps.where("reached is null").union(
        further.select(
            "id", "_reached", F.col("depth") + F.col("_depth"), "_top", "_ends", F.least("least", "_least")
        )
    )


def _unfinished(steps: DataFrame) -> tuple:
    """Changes with every round, until only chains are left that run in a loop and have been all around it.

    Chains of every length up to the longest occur, so a round that ends none of them
    leaves none that ends later; the same holds for rows that lie before a loop.
    """
    going = steps.where("reached is not null")
    return tuple(
        going.agg(F.count("*"), F.count_distinct("reached"), F.sum(F.xxhash64("least").cast("decimal(20,0)"))).first()
    )


def trace_parents(df: DataFrame, key: str, parent: str) -> DataFrame:
    """``id``, ``ends``, ``depth`` and ``top`` for every distinct non-NULL ``key``.

    ``ends`` tells what becomes of the chain: ``complete`` if its last member names
    no parent, ``unknown_parent`` if it names one that does not exist, ``loop`` if the
    row is its own ancestor, ``into_loop`` if one of its ancestors is. ``depth`` counts
    the ancestors up to ``top``, the last one; of a loop, ``top`` is the smallest
    id on it and ``depth`` is NULL. Where rows of one id name different parents, the
    smallest counts.
    """
    steps, before = _stored(_first_steps(df, key, parent)), None
    while (now := _unfinished(steps)) != before and now[0]:
        before, steps = now, _stored(_doubled(steps))
    going = steps.where("reached is not null")
    on_loop = going.select(F.col("reached").alias("_loop_id")).distinct()
    names = steps.select(F.col("id").alias("_id"), F.col("least").alias("_least"))
    looping = (
        going.join(names, F.col("reached") == F.col("_id"))
        .join(on_loop, F.col("id") == F.col("_loop_id"), "left")
        .select(
            "id",
            F.when(F.col("_loop_id").isNull(), "into_loop").otherwise("loop").alias("ends"),
            F.lit(None).cast("long").alias("depth"),
            F.col("_least").alias("top"),
        )
    )
    return steps.where("reached is null").select("id", "ends", "depth", "top").union(looping)
