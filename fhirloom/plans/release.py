"""Policy-scoped extraction: what may be released under a set of access policies.

The release set is a DataFrame of policy ids (repeats change nothing). The
jobs take a list of policies; without one they release the policies of every
study in one program, a typical release unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.config import config_for
from fhirloom.plans.resources import build_resources, read_resource_inputs
from fhirloom.sources.tables import read_source

RELEASE_PROGRAM = "kf"


def policy_list(spark: SparkSession, policies: list[str]) -> DataFrame:
    """A literal list of policy ids as a one-column DataFrame."""
    return spark.createDataFrame([(p,) for p in policies], "access_policy_id string")


def program_policies(study: DataFrame, study_program: DataFrame, program: str) -> DataFrame:
    """Policy ids of the studies listed under ``program`` (exact match)."""
    members = study_program.where(F.col("program") == program).select(
        F.col("Study_study_id").alias("study_id")
    )
    return study.join(members, "study_id", "left_semi").select("access_policy_id")


def rows_under_policies(df: DataFrame, policies: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``access_policy_id`` is in ``policies``; NULL never matches.

    A semi join: each row appears at most once however often its policy is
    listed.
    """
    keys = policies.select(F.col("access_policy_id").alias("_policy")).where(F.col("_policy").isNotNull())
    return df.join(keys, df["access_policy_id"] == keys["_policy"], "left_semi")


def resources_for_policies(resources: DataFrame, policies: DataFrame) -> DataFrame:
    return rows_under_policies(resources, policies)


def extract_policy_scope(subject: DataFrame, biosample: DataFrame, policies: DataFrame) -> DataFrame:
    """Subjects and samples released under ``policies``."""
    subjects = rows_under_policies(subject, policies).select(
        F.lit("subject").alias("table_name"),
        F.col("subject_id").alias("row_id"),
        "access_policy_id",
        "study_id",
    )
    samples = rows_under_policies(biosample, policies).select(
        F.lit("biosample").alias("table_name"),
        F.col("sample_id").alias("row_id"),
        "access_policy_id",
        "study_id",
    )
    return subjects.unionByName(samples)


def study_with_consent(study: DataFrame, access_policy: DataFrame) -> DataFrame:
    """Each study row paired with the Consent of every policy row with its policy id.

    A left join: a study without such a policy keeps one row with a NULL
    consent. Adaptive execution splits a policy shared by very many studies.
    """
    consents = access_policy.select(F.col("access_policy_id").alias("consent_id"))
    joined = study.join(consents, study["access_policy_id"] == consents["consent_id"], "left")
    return joined.select("study_id", "access_policy_id", "consent_id")


def _release_set(spark: SparkSession, source_dir: str, policies: list[str] | None) -> DataFrame:
    if policies is not None:
        return policy_list(spark, policies)
    return program_policies(
        read_source(spark, source_dir, "study"),
        read_source(spark, source_dir, "study_program"),
        RELEASE_PROGRAM,
    )


def resources_for_policies_job(
    spark: SparkSession, source_dir: str, policies: list[str] | None = None
) -> DataFrame:
    resources = build_resources(read_resource_inputs(spark, source_dir), config_for(spark))
    return resources_for_policies(resources, _release_set(spark, source_dir, policies))


def extract_policy_scope_job(
    spark: SparkSession, source_dir: str, policies: list[str] | None = None
) -> DataFrame:
    return extract_policy_scope(
        read_source(spark, source_dir, "subject"),
        read_source(spark, source_dir, "biosample"),
        _release_set(spark, source_dir, policies),
    )


def study_with_consent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return study_with_consent(
        read_source(spark, source_dir, "study"), read_source(spark, source_dir, "access_policy")
    )


def policy_release_summary(
    access_policy: DataFrame, study: DataFrame, subject: DataFrame, biosample: DataFrame
) -> DataFrame:
    """Per policy id: whether it exists, and how much a release under it would carry.

    One row per non-NULL policy id found in any of the four tables: distinct
    studies, subject rows and sample rows held under it. Each table is
    counted by policy first (map-side partial counts, so the open policy
    shared by a tenth of all rows costs nothing extra), and only the small
    per-policy counts are joined.
    """
    def per_policy(df: DataFrame, name: str, value) -> DataFrame:
        return (
            df.where(F.col("access_policy_id").isNotNull())
            .groupBy("access_policy_id")
            .agg(value.alias(name))
        )

    known = per_policy(access_policy, "_rows", F.count(F.lit(1)))
    studies = per_policy(study, "studies", F.count_distinct("study_id"))
    subjects = per_policy(subject, "subjects", F.count(F.lit(1)))
    samples = per_policy(biosample, "samples", F.count(F.lit(1)))
    joined = (
        known.join(studies, "access_policy_id", "full_outer")
        .join(subjects, "access_policy_id", "full_outer")
        .join(samples, "access_policy_id", "full_outer")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "access_policy_id",
        F.col("_rows").isNotNull().alias("policy_exists"),
        F.coalesce(F.col("studies").cast("bigint"), zero).alias("studies"),
        F.coalesce(F.col("subjects").cast("bigint"), zero).alias("subjects"),
        F.coalesce(F.col("samples").cast("bigint"), zero).alias("samples"),
    )


def policy_release_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return policy_release_summary(
        read_source(spark, source_dir, "access_policy"),
        read_source(spark, source_dir, "study"),
        read_source(spark, source_dir, "subject"),
        read_source(spark, source_dir, "biosample"),
    )
