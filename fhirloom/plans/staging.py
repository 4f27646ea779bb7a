"""Staging: flat, typed rows per resource candidate, before any nesting.

Staging copies text unchanged (no trimming or case folding) and adds the
source tag and the build time, so the staged row can be checked and
compared with a fixture's expected row field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fhirloom.config import BuildConfig, config_for
from fhirloom.functions.numbers import shortest_text
from fhirloom.operators.identifiers import resolve_systems
from fhirloom.operators.quality import ModelCheck, model_check_report
from fhirloom.sources.tables import read_source

CONSENT_STAGING_COLUMNS = [
    "id",
    "access_policy_id",
    "data_use_accession",
    "data_use_permission",
    "data_use_modifier",
    "disease_limitation",
    "access_description",
    "website",
    "_source_system",
    "meta_last_updated",
]

STUDY_STAGING_COLUMNS = [
    "id",
    "study_id",
    "study_id_system",
    "study_short_name_system",
    "study_code_system",
    "short_name",
    "study_code",
    "access_policy_id",
    "title",
    "part_of",
    "acknowledgments",
    "website",
    "description",
    "citation_statement",
    "status",
    "do_id",
    "_source_system",
    "meta_last_updated",
]


def audit_columns(cfg: BuildConfig) -> list:
    return [
        F.lit(cfg.source_tag).alias("_source_system"),
        F.lit(cfg.as_of_utc).cast("timestamp").alias("meta_last_updated"),
    ]


def stage_consent(access_policy: DataFrame, cfg: BuildConfig, keep: tuple[str, ...] = ()) -> DataFrame:
    """One staging row per policy row, repeats kept; ``keep`` columns ride along at the end."""
    def s(c: str):
        return F.col(c).cast("string")

    return access_policy.select(
        s("access_policy_id").alias("id"),
        s("access_policy_id").alias("access_policy_id"),
        s("data_use_accession").alias("data_use_accession"),
        s("data_use_permission").alias("data_use_permission"),
        s("data_use_modifier").alias("data_use_modifier"),
        s("disease_limitation").alias("disease_limitation"),
        s("access_description").alias("access_description"),
        s("website").alias("website"),
        *audit_columns(cfg),
        *keep,
    )


def study_code_system(cfg: BuildConfig, code):
    return F.concat(F.lit(cfg.system_prefix + "/"), code, F.lit("/researchstudy"))


def global_id_system(cfg: BuildConfig, study_id):
    return F.concat(F.lit(cfg.global_id_prefix + "/"), study_id)


def stage_research_study(study: DataFrame, cfg: BuildConfig, keep: tuple[str, ...] = ()) -> DataFrame:
    """One staging row per study row with its three derived system URIs.

    ``concat`` is NULL when any part is NULL, so a missing short name or
    code gives a missing system; prefixes are joined as given.
    """
    c = F.col
    return study.select(
        c("study_id").alias("id"),
        c("study_id").alias("study_id"),
        global_id_system(cfg, c("study_id")).alias("study_id_system"),
        F.concat(F.lit(cfg.system_prefix + "/"), c("study_short_name")).alias(
            "study_short_name_system"
        ),
        study_code_system(cfg, c("study_code")).alias("study_code_system"),
        c("study_short_name").alias("short_name"),
        c("study_code").alias("study_code"),
        c("access_policy_id").alias("access_policy_id"),
        c("study_title").alias("title"),
        c("parent_study").alias("part_of"),
        c("acknowledgments").alias("acknowledgments"),
        c("website").alias("website"),
        c("study_description").alias("description"),
        c("citation_statement").alias("citation_statement"),
        F.lit("completed").alias("status"),
        c("do_id").alias("do_id"),
        *audit_columns(cfg),
        *keep,
    )


def stage_study_external_ids(
    study_external_id: DataFrame, prefix_fhir_systems: DataFrame, cfg: BuildConfig
) -> DataFrame:
    """Each study external id with the system its prefix resolves to."""
    resolved = resolve_systems(study_external_id, prefix_fhir_systems, "external_id")
    return resolved.select(
        F.col("Study_study_id").alias("study_id"),
        "external_id",
        *audit_columns(cfg),
        "system_prefix",
    )


def stage_all_as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text under its own name and in its own place.

    Doubles print as the shortest text that reads back as the same double.
    """
    def text(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        return shortest_text(value) if field.dataType == T.DoubleType() else value.cast("string")

    return df.select(*[text(f).alias(f.name) for f in df.schema.fields])


def stage_consent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_consent(read_source(spark, source_dir, "access_policy"), config_for(spark))


def stage_research_study_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_research_study(read_source(spark, source_dir, "study"), config_for(spark))


def stage_study_external_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_study_external_ids(
        read_source(spark, source_dir, "study_external_id"),
        read_source(spark, source_dir, "prefix_fhir_systems"),
        config_for(spark),
    )


def stage_biosample_as_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_all_as_text(read_source(spark, source_dir, "biosample"))



def staging_model_checks(access_policy: DataFrame, study: DataFrame, cfg: BuildConfig) -> DataFrame:
    """The declared checks of both staging models, including one policy per study."""
    def nn(c: str) -> ModelCheck:
        return ModelCheck((c,), "not_null")

    def uq(c: str) -> ModelCheck:
        return ModelCheck((c,), "unique")

    consent_checks = [
        nn("id"), uq("id"), nn("access_policy_id"), uq("access_policy_id"),
        nn("data_use_permission"), nn("meta_last_updated"), nn("_source_system"),
        ModelCheck(("_source_system",), "accepted_values", (cfg.source_tag,)),
    ]
    study_checks = [
        nn("id"), uq("id"), nn("study_code"), nn("title"), nn("description"), nn("status"),
        nn("access_policy_id"), uq("access_policy_id"),
    ]
    return model_check_report(
        [
            ("stg_consent", stage_consent(access_policy, cfg), consent_checks),
            ("stg_research_study", stage_research_study(study, cfg), study_checks),
        ]
    )


def check_staging_models_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging_model_checks(
        read_source(spark, source_dir, "access_policy"),
        read_source(spark, source_dir, "study"),
        config_for(spark),
    )
