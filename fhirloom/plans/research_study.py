"""ResearchStudy documents: one per study row, with a sorted identifier list.

A study's identifiers pool, over every row with its id, its global id and
study code, and add each of its external ids with the system the prefix
registry gives it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.config import BuildConfig, config_for
from fhirloom.functions.arrays import empty_array
from fhirloom.operators.identifiers import IDENTIFIER, collect_identifiers
from fhirloom.plans.staging import global_id_system, stage_study_external_ids, study_code_system
from fhirloom.sources.tables import read_source


def study_identifier_rows(
    study: DataFrame, staged_external_ids: DataFrame, cfg: BuildConfig
) -> DataFrame:
    """``(study_id, system, value)`` for every candidate identifier.

    External ids of unknown studies are kept here; the document join drops
    them.
    """
    global_ids = study.select(
        "study_id",
        global_id_system(cfg, F.col("study_id")).alias("system"),
        F.col("study_id").alias("value"),
    )
    codes = study.where(F.col("study_code").isNotNull()).select(
        "study_id",
        study_code_system(cfg, F.col("study_code")).alias("system"),
        F.col("study_code").alias("value"),
    )
    external = staged_external_ids.where(F.col("external_id").isNotNull()).select(
        "study_id", F.col("system_prefix").alias("system"), F.col("external_id").alias("value")
    )
    return global_ids.unionByName(codes).unionByName(external)


def research_study_document(cfg: BuildConfig, extra: list[Column] | None = None) -> Column:
    fields = [
        F.lit("ResearchStudy").alias("resourceType"),
        F.col("id").alias("id"),
        F.struct(F.array(F.lit(cfg.study_profile)).alias("profile")).alias("meta"),
        F.col("identifier").alias("identifier"),
        F.lit("completed").alias("status"),
    ]
    return F.struct(*(fields + (extra or [])))


def study_identifiers(
    study: DataFrame, study_external_id: DataFrame, prefix_fhir_systems: DataFrame, cfg: BuildConfig
) -> DataFrame:
    staged = stage_study_external_ids(study_external_id, prefix_fhir_systems, cfg)
    return collect_identifiers(study_identifier_rows(study, staged, cfg))


def research_study_rows(
    study: DataFrame, study_external_id: DataFrame, prefix_fhir_systems: DataFrame, cfg: BuildConfig
) -> DataFrame:
    """Study rows joined to their pooled identifier lists.

    The identifier lists come out of the aggregation already partitioned by
    study id, so only the thin study side is shuffled for the join.
    """
    idents = study_identifiers(study, study_external_id, prefix_fhir_systems, cfg)
    base = study.select(F.col("study_id").alias("id"), "access_policy_id")
    joined = base.join(idents, base["id"] == idents["study_id"], "left")
    return joined.select(
        "id",
        "access_policy_id",
        F.coalesce(F.col("identifiers"), empty_array(IDENTIFIER)).alias("identifier"),
    )


def build_research_study(
    study: DataFrame,
    study_external_id: DataFrame,
    prefix_fhir_systems: DataFrame,
    cfg: BuildConfig,
    as_struct: bool = False,
) -> DataFrame:
    """``(id, resource_type, access_policy_id, resource)``, one per study row."""
    rows = research_study_rows(study, study_external_id, prefix_fhir_systems, cfg)
    doc = research_study_document(cfg)
    return rows.select(
        "id",
        F.lit("ResearchStudy").alias("resource_type"),
        "access_policy_id",
        (doc if as_struct else F.to_json(doc)).alias("resource"),
    )


def _inputs(spark: SparkSession, source_dir: str):
    return (
        read_source(spark, source_dir, "study"),
        read_source(spark, source_dir, "study_external_id"),
        read_source(spark, source_dir, "prefix_fhir_systems"),
    )


def study_identifier_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    study, ext, reg = _inputs(spark, source_dir)
    cfg = config_for(spark)
    return study_identifier_rows(study, stage_study_external_ids(ext, reg, cfg), cfg)


def study_identifiers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return study_identifiers(*_inputs(spark, source_dir), config_for(spark))


def build_research_study_resources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_research_study(*_inputs(spark, source_dir), config_for(spark))
