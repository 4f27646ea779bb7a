"""Chains of parents within a table: samples taken from samples, studies within studies.

The source checks only ask whether a parent exists. A chain can pass them and
still lead in a circle, which no lineage report or recursive query survives.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.operators.lineage import trace_parents
from fhirloom.plans.source_checks import declared_foreign_keys, load, union_all
from fhirloom.session import together


def parent_chains(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column, id, ends, depth, top)`` of every row id of each table that refers to itself."""
    spark = next(iter(tables.values())).sparkSession

    def trace(name: str, key: str, parent: str) -> DataFrame:
        return trace_parents(tables[name], key, parent).select(
            F.lit(name).alias("table_name"), F.lit(parent).alias("column"), "id", "ends", "depth", "top"
        )

    own = [(n, fk.parent_column, fk.column) for n, _, fk in declared_foreign_keys(tables) if fk.parent_table == n]
    return union_all(together(spark, *[partial(trace, *names) for names in own]))


def trace_parent_chains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How deep every sample and study lies in its lineage, and which chains loop or break off."""
    return parent_chains(load(spark, source_dir))
