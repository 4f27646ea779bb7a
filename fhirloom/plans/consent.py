"""Consent documents: one per data-use policy row.

A policy's purpose lists the standard codings of its permission, modifier
and disease-limitation codes, in that column order; its extensions carry the
description and website of every row that shares its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.config import CATEGORY_SYSTEM, SCOPE_SYSTEM, BuildConfig, config_for
from fhirloom.functions.arrays import sort_structs_nulls_last
from fhirloom.operators.nesting import pool_arrays_by_key
from fhirloom.operators.terminology import attach_codings, codings_by_local_code
from fhirloom.plans.staging import stage_consent
from fhirloom.sources.tables import read_source

PURPOSE_COLUMNS = ["data_use_permission", "data_use_modifier", "disease_limitation"]


def null_text() -> Column:
    return F.lit(None).cast("string")


def constant_coding(system: str, code: str, display: str) -> Column:
    return F.struct(
        F.lit(system).alias("system"), F.lit(code).alias("code"), F.lit(display).alias("display")
    )


def extension(url: str, markdown: Column, web: Column) -> Column:
    return F.struct(F.lit(url).alias("url"), markdown.alias("valueMarkdown"), web.alias("valueUrl"))


def in_row_extensions(cfg: BuildConfig) -> Column:
    """The description and website extensions of one row, present values only."""
    both = F.array(
        extension(cfg.description_url, F.col("access_description"), null_text()),
        extension(cfg.website_url, null_text(), F.col("website")),
    )
    return F.filter(both, lambda e: F.coalesce(e["valueMarkdown"], e["valueUrl"]).isNotNull())


def consent_extensions(access_policy: DataFrame, cfg: BuildConfig) -> DataFrame:
    """Each policy's present description and website as extension rows."""
    rows = access_policy.select(
        F.col("access_policy_id").alias("resource_id"),
        F.inline(in_row_extensions(cfg)),
    )
    return rows.select(
        "resource_id",
        "url",
        F.col("valueMarkdown").alias("value_markdown"),
        F.col("valueUrl").alias("value_url"),
    )


def consent_purposes(access_policy: DataFrame, harmony: DataFrame, cfg: BuildConfig) -> DataFrame:
    """``(access_policy_id, purpose)`` per policy row, repeats kept."""
    codings = codings_by_local_code(harmony)
    with_purpose = attach_codings(access_policy, codings, PURPOSE_COLUMNS, "purpose")
    return with_purpose.select("access_policy_id", "purpose")


def consent_document(cfg: BuildConfig, extra: list[Column] | None = None) -> Column:
    fields = [
        F.lit("Consent").alias("resourceType"),
        F.col("id").alias("id"),
        F.struct(
            F.lit(cfg.last_updated).alias("lastUpdated"),
            F.array(F.lit(cfg.consent_profile)).alias("profile"),
        ).alias("meta"),
        F.lit("active").alias("status"),
        F.struct(
            F.array(constant_coding(SCOPE_SYSTEM, "research", "Research")).alias("coding")
        ).alias("scope"),
        F.array(
            F.struct(
                F.array(
                    constant_coding(CATEGORY_SYSTEM, "research", "Research Information Access")
                ).alias("coding")
            )
        ).alias("category"),
        F.struct(F.lit("permit").alias("type"), F.col("purpose").alias("purpose")).alias(
            "provision"
        ),
        F.col("extension").alias("extension"),
    ]
    return F.struct(*(fields + (extra or [])))


def consent_rows(
    access_policy: DataFrame,
    harmony: DataFrame,
    cfg: BuildConfig,
    purpose_columns: list[str] = PURPOSE_COLUMNS,
    unique_ids: bool = False,
) -> DataFrame:
    """Staged policies with pooled, sorted extensions and coded purposes."""
    staged = stage_consent(access_policy, cfg).withColumn("extension", in_row_extensions(cfg))
    pooled = pool_arrays_by_key(staged, "id", "extension", unique_ids)
    pooled = pooled.withColumn(
        "extension",
        sort_structs_nulls_last(F.col("extension"), ["url", "valueMarkdown", "valueUrl"]),
    )
    codings = codings_by_local_code(harmony)
    return attach_codings(pooled, codings, purpose_columns, "purpose")


def build_consent(
    access_policy: DataFrame,
    harmony: DataFrame,
    cfg: BuildConfig,
    as_struct: bool = False,
    unique_ids: bool = False,
) -> DataFrame:
    """``(id, resource_type, access_policy_id, resource)``, one per policy row.

    ``unique_ids`` states that no two rows share a policy id, which saves pooling.
    """
    rows = consent_rows(access_policy, harmony, cfg, unique_ids=unique_ids)
    doc = consent_document(cfg)
    return rows.select(
        F.col("id"),
        F.lit("Consent").alias("resource_type"),
        F.col("access_policy_id"),
        (doc if as_struct else F.to_json(doc)).alias("resource"),
    )


def consent_purpose_codings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return consent_purposes(
        read_source(spark, source_dir, "access_policy"),
        read_source(spark, source_dir, "harmony"),
        config_for(spark),
    )


def consent_extensions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return consent_extensions(read_source(spark, source_dir, "access_policy"), config_for(spark))


def build_consent_resources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_consent(
        read_source(spark, source_dir, "access_policy"),
        read_source(spark, source_dir, "harmony"),
        config_for(spark),
    )
