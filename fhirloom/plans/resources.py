"""The resource table: every Consent and ResearchStudy document in one table.

``build_fhir_resources`` is the main batch job. It builds both document
types from the source tables, replaces the stored table in full (a new
version partitioned by ``resource_type``), and runs the resource-table
checks on what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.config import BuildConfig, config_for
from fhirloom.functions.arrays import drop_empty_arrays
from fhirloom.operators.quality import Model, ModelCheck, observed, written_check_report
from fhirloom.operators.validation import validate_resources
from fhirloom.plans.consent import build_consent
from fhirloom.plans.research_study import build_research_study
from fhirloom.session import run_dir
from fhirloom.sources.store import read_current, write_version
from fhirloom.sources.tables import read_source, read_sources

RESOURCE_COLUMNS = ["id", "resource_type", "access_policy_id", "resource"]
RESOURCE_TYPES = ("Consent", "ResearchStudy")
RESOURCE_INPUTS = ("access_policy", "harmony", "study", "study_external_id", "prefix_fhir_systems")


def read_resource_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, *RESOURCE_INPUTS)


def serialize(df: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Turn the typed ``resource`` struct into JSON text, NULL fields omitted."""
    doc = F.col("resource")
    if drop_empty:
        doc = drop_empty_arrays(doc, df.schema["resource"].dataType)
    return df.withColumn("resource", F.to_json(doc, {"ignoreNullFields": "true"}))


def build_resources(
    tables: dict[str, DataFrame], cfg: BuildConfig, drop_empty: bool = False
) -> DataFrame:
    """All documents of both types; repeated input rows give repeated rows."""
    consent = serialize(build_consent(tables["access_policy"], tables["harmony"], cfg, True), drop_empty)
    study = serialize(
        build_research_study(
            tables["study"], tables["study_external_id"], tables["prefix_fhir_systems"], cfg, True
        ),
        drop_empty,
    )
    return consent.unionByName(study)


def write_resources(df: DataFrame, root: str) -> str:
    """Store a new version partitioned by type, sorted by policy within files.

    The sort begins with the partition column, or the write would sort anew and
    lose it. Sorting by ``access_policy_id`` inside each file gives Parquet row
    groups tight min/max statistics, so policy-scoped extraction skips most
    of them.
    """
    return write_version(df, root, partition_by=["resource_type"], sort_within=["resource_type", "access_policy_id"])


def read_resources(spark: SparkSession, root: str) -> DataFrame:
    return read_current(spark, root, RESOURCE_COLUMNS)


def resource_models() -> list[Model]:
    """The declared output checks of the Consent, ResearchStudy and combined tables."""
    def per_type(name: str, value: str) -> Model:
        checks = [
            ModelCheck(("id",), "not_null"),
            ModelCheck(("id",), "unique"),
            ModelCheck(("resource_type",), "not_null"),
            ModelCheck(("resource_type",), "accepted_values", (value,)),
            ModelCheck(("access_policy_id",), "not_null"),
            ModelCheck(("access_policy_id",), "unique"),
            ModelCheck(("resource",), "not_null"),
        ]
        return Model(name, F.col("resource_type") == value, checks)

    combined = [
        ModelCheck(("id",), "not_null"),
        ModelCheck(("id",), "unique"),
        ModelCheck(("resource_type",), "not_null"),
        ModelCheck(("resource_type",), "accepted_values", RESOURCE_TYPES),
        ModelCheck(("access_policy_id",), "not_null"),
        ModelCheck(("resource",), "not_null"),
        ModelCheck(("id", "resource_type"), "unique_combination"),
    ]
    return [
        per_type("consent", "Consent"),
        per_type("researchstudy", "ResearchStudy"),
        Model("resource", F.lit(True), combined),
    ]


def build_and_store(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, cfg: BuildConfig,
    drop_empty: bool = False,
) -> DataFrame:
    """Build, replace the stored table with a new version, check what was written.

    Returns the stored table. The check report is stored beside it; failing
    checks are reported, not fatal, since real inputs often repeat keys. Missing
    values are counted during the write, so no document is read again.
    """
    models = resource_models()
    built, seen = observed(build_resources(tables, cfg, drop_empty), models)
    path = write_resources(built, root)
    stored = spark.read.parquet(path).select(*RESOURCE_COLUMNS)
    write_version(written_check_report(stored, models, seen.get).coalesce(1), f"{root}/_checks")
    return stored


def build_fhir_resources_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace the resource table at ``root``; without it, store a new table of this run alone."""
    tables = read_resource_inputs(spark, source_dir)
    return build_and_store(spark, tables, root or run_dir(spark, "fhir_resource"), config_for(spark))


def build_resources_drop_empty_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = read_resource_inputs(spark, source_dir)
    return build_resources(tables, config_for(spark), drop_empty=True)


def list_resources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of all documents; a document has the keys of its source row, so none is built."""
    def keys(table: str, id_column: str, resource_type: str) -> DataFrame:
        return read_source(spark, source_dir, table).select(
            F.col(id_column).alias("id"), F.lit(resource_type).alias("resource_type"), "access_policy_id"
        )

    return keys("access_policy", "access_policy_id", "Consent").union(keys("study", "study_id", "ResearchStudy"))


def check_resource_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The check report that a build of the resource table stores beside it."""
    root = run_dir(spark, "fhir_resource")
    build_fhir_resources_job(spark, source_dir, root)
    return read_current(spark, f"{root}/_checks")


def validate_fhir_resources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = read_resource_inputs(spark, source_dir)
    return validate_resources(build_resources(tables, config_for(spark)))
