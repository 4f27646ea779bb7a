"""CURIE prefixes, identifier systems and study identifier lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fhirloom.functions.arrays import sort_structs_nulls_last
from fhirloom.functions.curie import curie_prefix, registry_key

IDENTIFIER = T.StructType(
    [T.StructField("system", T.StringType(), True), T.StructField("value", T.StringType(), True)]
)


def link_rows(study_external_id: DataFrame, subject_external_id: DataFrame) -> DataFrame:
    """External ids of studies and subjects as ``(class, owner_id, external_id)``."""
    return study_external_id.select(
        F.lit("study").alias("class"),
        F.col("Study_study_id").alias("owner_id"),
        "external_id",
    ).unionByName(
        subject_external_id.select(
            F.lit("subject").alias("class"),
            F.col("Subject_subject_id").alias("owner_id"),
            "external_id",
        )
    )


def curie_prefixes(study_external_id: DataFrame, subject_external_id: DataFrame) -> DataFrame:
    """Every external id with its normalized CURIE prefix."""
    links = link_rows(study_external_id, subject_external_id)
    return links.withColumn("prefix", curie_prefix(F.col("external_id")))


def resolve_systems(ids: DataFrame, registry: DataFrame, value_col: str) -> DataFrame:
    """Add ``system_prefix``: the system of each id's CURIE prefix.

    A left join on the normalized prefix: an id without a match keeps one
    row with a NULL system, and registry prefixes that normalize alike each
    give a row, as the registry declares them.
    """
    reg = registry.select(
        registry_key(F.col("curie_prefix")).alias("_key"),
        F.col("fhir_system").alias("system_prefix"),
    ).where(F.col("_key").isNotNull())
    keyed = ids.withColumn("_prefix", curie_prefix(F.col(value_col)))
    return keyed.join(reg, keyed["_prefix"] == reg["_key"], "left").drop("_prefix", "_key")


def collect_identifiers(rows: DataFrame, key: str = "study_id") -> DataFrame:
    """One identifier list per key, repeats kept, by system (NULL last), then value.

    The list of one key is one value and cannot be split; the
    oversized-group report finds keys whose list grows too large.
    """
    grouped = rows.groupBy(key).agg(
        F.collect_list(F.struct(F.col("system"), F.col("value"))).alias("identifiers")
    )
    return grouped.select(
        key, sort_structs_nulls_last(F.col("identifiers"), ["system", "value"]).alias("identifiers")
    )
