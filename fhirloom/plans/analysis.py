"""Reports that explain what the documents will contain, before they are built.

Each report pre-aggregates before it joins, so a hot key costs one partial
count per task rather than a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.config import config_for
from fhirloom.functions.curie import curie_prefix, registry_key
from fhirloom.plans.consent import PURPOSE_COLUMNS
from fhirloom.plans.research_study import study_identifier_rows
from fhirloom.plans.staging import stage_study_external_ids
from fhirloom.sources.tables import read_source

OVERSIZED_LIMIT = 1000


def study_policy_sharing(study: DataFrame, access_policy: DataFrame) -> DataFrame:
    """Policies held by more than one distinct study, and whether they exist."""
    shared = (
        study.where(F.col("access_policy_id").isNotNull())
        .groupBy("access_policy_id")
        .agg(F.count_distinct("study_id").alias("studies"))
        .where(F.col("studies") > 1)
    )
    known = access_policy.select(F.col("access_policy_id").alias("_known")).distinct()
    joined = shared.join(known, shared["access_policy_id"] == known["_known"], "left")
    return joined.select(
        "access_policy_id", "studies", F.col("_known").isNotNull().alias("policy_exists")
    )


def unmapped_policy_codes(access_policy: DataFrame, harmony: DataFrame) -> DataFrame:
    """Policy codes with no code-map row, per column, with how many rows hold them."""
    codes = access_policy.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                    for c in PURPOSE_COLUMNS
                ]
            )
        )
    ).where(F.col("value").isNotNull())
    counted = codes.groupBy("column", "value").agg(F.count(F.lit(1)).alias("policy_rows"))
    mapped = harmony.select(F.col("local_code").alias("_code")).where(F.col("_code").isNotNull())
    return counted.join(mapped, counted["value"] == mapped["_code"], "left_anti")


def identifier_counts(identifier_rows: DataFrame) -> DataFrame:
    """Identifier-list length per study, counted without building the lists."""
    return identifier_rows.groupBy("study_id").agg(F.count(F.lit(1)).alias("identifiers"))


def oversized_identifier_groups(identifier_rows: DataFrame, limit: int = OVERSIZED_LIMIT) -> DataFrame:
    return identifier_counts(identifier_rows).where(F.col("identifiers") > limit)


def identifier_system_fanout(study_external_id: DataFrame, prefix_fhir_systems: DataFrame) -> DataFrame:
    """Registry keys claimed by several rows, and the identifier rows they add."""
    claimed = (
        prefix_fhir_systems.select(registry_key(F.col("curie_prefix")).alias("prefix"))
        .groupBy("prefix")
        .agg(F.count(F.lit(1)).alias("registry_rows"))
        .where(F.col("registry_rows") > 1)
    )
    ids = (
        study_external_id.select(curie_prefix(F.col("external_id")).alias("_p"))
        .where(F.col("_p").isNotNull())
        .groupBy("_p")
        .agg(F.count(F.lit(1)).alias("_ids"))
    )
    joined = claimed.join(ids, claimed["prefix"] == ids["_p"], "left")
    id_rows = F.coalesce(F.col("_ids"), F.lit(0)).cast("bigint")
    return joined.select(
        "prefix",
        F.col("registry_rows").cast("bigint").alias("registry_rows"),
        id_rows.alias("id_rows"),
        (id_rows * (F.col("registry_rows") - 1)).cast("bigint").alias("extra_rows"),
    )


def fold_study_links(study: DataFrame, study_program: DataFrame, study_external_id: DataFrame) -> DataFrame:
    """Programs and external ids of each study as sorted, distinct arrays."""
    ids = study.select("study_id").where(F.col("study_id").isNotNull()).distinct()
    programs = study_program.groupBy(F.col("Study_study_id").alias("study_id")).agg(
        F.array_sort(F.collect_set("program")).alias("programs")
    )
    externals = study_external_id.groupBy(F.col("Study_study_id").alias("study_id")).agg(
        F.array_sort(F.collect_set("external_id")).alias("external_ids")
    )
    empty = F.array().cast("array<string>")
    folded = ids.join(programs, "study_id", "left").join(externals, "study_id", "left")
    return folded.select(
        "study_id",
        F.coalesce("programs", empty).alias("programs"),
        F.coalesce("external_ids", empty).alias("external_ids"),
    )


def study_policy_sharing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return study_policy_sharing(
        read_source(spark, source_dir, "study"), read_source(spark, source_dir, "access_policy")
    )


def unmapped_policy_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmapped_policy_codes(
        read_source(spark, source_dir, "access_policy"), read_source(spark, source_dir, "harmony")
    )


def oversized_identifier_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    cfg = config_for(spark)
    staged = stage_study_external_ids(
        read_source(spark, source_dir, "study_external_id"),
        read_source(spark, source_dir, "prefix_fhir_systems"),
        cfg,
    )
    rows = study_identifier_rows(read_source(spark, source_dir, "study"), staged, cfg)
    return oversized_identifier_groups(rows)


def identifier_system_fanout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return identifier_system_fanout(
        read_source(spark, source_dir, "study_external_id"),
        read_source(spark, source_dir, "prefix_fhir_systems"),
    )


def fold_study_links_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fold_study_links(
        read_source(spark, source_dir, "study"),
        read_source(spark, source_dir, "study_program"),
        read_source(spark, source_dir, "study_external_id"),
    )
