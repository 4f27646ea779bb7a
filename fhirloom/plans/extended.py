"""Richer documents: fields the source model carries that the default build leaves out.

* Consent: the policy accession as an ``identifier`` (system from the prefix
  registry) and the disease limitation as an extension, coded when the code
  map knows it, as text otherwise.
* ResearchStudy: title, description, ``partOf``, short-name and DOI
  identifiers, and acknowledgement, website, citation, design and
  associated-party (program) extensions.
* Consent purposes from a link table that holds several data-use modifiers
  per policy instead of one scalar modifier.

These are opt-in; the default resource table is unchanged by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fhirloom.config import BuildConfig, config_for
from fhirloom.functions.arrays import drop_empty_arrays, empty_array, sort_structs_nulls_last
from fhirloom.functions.curie import curie_prefix, registry_key
from fhirloom.operators.identifiers import IDENTIFIER
from fhirloom.operators.terminology import CODING, attach_codings, codings_by_local_code
from fhirloom.plans.consent import consent_document, consent_rows
from fhirloom.plans.research_study import research_study_document, study_identifiers
from fhirloom.sources.tables import read_if_supplied, read_source

DOI_SYSTEM = "https://doi.org"
CONCEPT = T.StructType([T.StructField("coding", T.ArrayType(CODING))])
EXTENSION = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("valueMarkdown", T.StringType()),
        T.StructField("valueUrl", T.StringType()),
        T.StructField("valueString", T.StringType()),
        T.StructField("valueCodeableConcept", CONCEPT),
    ]
)


def _text(value: Column | None) -> Column:
    return value if value is not None else F.lit(None).cast("string")


def extension(url, markdown=None, web=None, text=None, concept=None) -> Column:
    """One extension; only the value field that applies is set."""
    url_col = url if isinstance(url, Column) else F.lit(url)
    return F.struct(
        url_col.alias("url"),
        _text(markdown).alias("valueMarkdown"),
        _text(web).alias("valueUrl"),
        _text(text).alias("valueString"),
        (concept if concept is not None else F.lit(None).cast(CONCEPT)).alias("valueCodeableConcept"),
    )


def as_fhir_json(df: DataFrame, doc: Column) -> Column:
    """The document as JSON with empty arrays left out, as FHIR requires."""
    typed = df.select(doc.alias("d")).schema["d"].dataType
    return F.to_json(drop_empty_arrays(doc, typed))


def optional(condition: Column, element: Column) -> Column:
    """A one-element array when ``condition`` holds, else an empty one."""
    return F.filter(F.array(element), lambda e: condition)


def registry_systems(prefix_fhir_systems: DataFrame) -> DataFrame:
    """``(_key, _systems)``: every system of a normalized prefix, one row per prefix."""
    return (
        prefix_fhir_systems.select(
            registry_key(F.col("curie_prefix")).alias("_key"), F.col("fhir_system").alias("system")
        )
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.collect_list(F.struct("system")).alias("_systems"))
    )


def resolved_identifiers(value: Column, systems: Column) -> Column:
    """``{system, value}`` per registered system of the value's prefix, or one without system."""
    fallback = F.array(F.struct(F.lit(None).cast("string").alias("system")))
    known = F.transform(
        F.coalesce(systems, fallback), lambda s: F.struct(s["system"].alias("system"), value.alias("value"))
    )
    return F.when(value.isNotNull(), known).otherwise(empty_array(IDENTIFIER))


def build_consent_extended(
    access_policy: DataFrame, harmony: DataFrame, prefix_fhir_systems: DataFrame, cfg: BuildConfig
) -> DataFrame:
    rows = consent_rows(access_policy, harmony, cfg)
    rows = attach_codings(
        rows, codings_by_local_code(harmony), ["disease_limitation"], "_disease"
    )
    systems = registry_systems(prefix_fhir_systems)
    rows = rows.withColumn("_prefix", curie_prefix(F.col("data_use_accession")))
    rows = rows.join(systems, rows["_prefix"] == systems["_key"], "left")
    base = F.transform(
        F.col("extension"), lambda e: extension(e["url"], e["valueMarkdown"], e["valueUrl"])
    )
    coded = extension(cfg.disease_limitation_url, concept=F.struct(F.col("_disease").alias("coding")))
    text = extension(cfg.disease_limitation_url, text=F.col("disease_limitation"))
    disease = optional(
        F.col("disease_limitation").isNotNull(), F.when(F.size("_disease") > 0, coded).otherwise(text)
    )
    rows = rows.withColumn(
        "extension",
        sort_structs_nulls_last(F.concat(base, disease), ["url", "valueMarkdown", "valueUrl", "valueString"]),
    ).withColumn("identifier", resolved_identifiers(F.col("data_use_accession"), F.col("_systems")))
    doc = consent_document(cfg, [F.col("identifier").alias("identifier")])
    return rows.select(
        "id", F.lit("Consent").alias("resource_type"), "access_policy_id", as_fhir_json(rows, doc).alias("resource")
    )


def values_by_study(link: DataFrame, out: str) -> DataFrame:
    """Distinct values of a (study id, value) link table, sorted, as array ``out`` of study ``<out>_of``."""
    study, value = link.columns
    return link.groupBy(F.col(study).alias(f"{out}_of")).agg(F.array_sort(F.collect_set(value)).alias(out))


def build_research_study_extended(
    study: DataFrame,
    study_external_id: DataFrame,
    study_program: DataFrame,
    prefix_fhir_systems: DataFrame,
    cfg: BuildConfig,
    study_design: DataFrame | None = None,
) -> DataFrame:
    """ResearchStudy with descriptive fields, more identifiers and extensions.

    The pooled identifier list and each study's programs and designs are all
    keyed by study id, so they join the study rows on one partitioning.
    ``study_design`` (``StudyMetadata_study_id``, ``study_design``) is optional.
    """
    base = study.select(
        F.col("study_id").alias("id"), "access_policy_id",
        "study_title", "study_description", "parent_study", "study_short_name", "study_code",
        "do_id", "acknowledgments", "website", "citation_statement",
    )
    idents = study_identifiers(study, study_external_id, prefix_fhir_systems, cfg).select(
        F.col("study_id").alias("_iid"), F.col("identifiers").alias("identifier")
    )
    programs = values_by_study(study_program, "_programs")
    joined = base.join(idents, base["id"] == idents["_iid"], "left").join(
        programs, base["id"] == programs["_programs_of"], "left"
    )
    if study_design is None:
        joined = joined.withColumn("_designs", empty_array(T.StringType()))
    else:
        designs = values_by_study(study_design, "_designs")
        joined = joined.join(designs, joined["id"] == designs["_designs_of"], "left")
    short_name = optional(
        F.col("study_short_name").isNotNull(),
        F.struct(
            F.concat(F.lit(cfg.system_prefix + "/"), F.col("study_short_name")).alias("system"),
            F.col("study_short_name").alias("value"),
        ),
    )
    doi = optional(
        F.col("do_id").isNotNull(),
        F.struct(F.lit(DOI_SYSTEM).alias("system"), F.col("do_id").alias("value")),
    )
    identifier = sort_structs_nulls_last(
        F.concat(F.coalesce("identifier", empty_array(IDENTIFIER)), short_name, doi), ["system", "value"]
    )
    party = F.transform(
        F.coalesce("_programs", empty_array(T.StringType())), lambda p: extension(cfg.associated_party_url, text=p)
    )
    design = F.transform(F.coalesce("_designs", empty_array(T.StringType())), lambda d: extension(cfg.study_design_url, text=d))
    extensions = F.concat(
        optional(F.col("acknowledgments").isNotNull(), extension(cfg.acknowledgement_url, markdown=F.col("acknowledgments"))),
        optional(F.col("website").isNotNull(), extension(cfg.website_url, web=F.col("website"))),
        optional(F.col("citation_statement").isNotNull(), extension(cfg.citation_url, markdown=F.col("citation_statement"))),
        party,
        design,
    )
    part_of = optional(
        F.col("parent_study").isNotNull(),
        F.struct(F.concat(F.lit("ResearchStudy/"), F.col("parent_study")).alias("reference")),
    )
    shaped = joined.select(
        "id",
        "access_policy_id",
        identifier.alias("identifier"),
        F.col("study_title").alias("title"),
        F.col("study_description").alias("description"),
        part_of.alias("partOf"),
        sort_structs_nulls_last(extensions, ["url", "valueMarkdown", "valueUrl", "valueString"]).alias("extension"),
    )
    doc = research_study_document(
        cfg,
        [F.col("title").alias("title"), F.col("description").alias("description"),
         F.col("partOf").alias("partOf"), F.col("extension").alias("extension")],
    )
    return shaped.select(
        "id", F.lit("ResearchStudy").alias("resource_type"), "access_policy_id",
        as_fhir_json(shaped, doc).alias("resource"),
    )


def link_codings(link: DataFrame, harmony: DataFrame) -> DataFrame:
    """``(access_policy_id, _modifier_codings)``: codings of every linked modifier.

    Modifiers are taken in code order, each one's codings in coding order;
    unmapped modifiers add nothing.
    """
    codings = codings_by_local_code(harmony)
    mapped = link.join(codings, link["data_use_modifier"] == codings["local_code"], "inner")
    items = mapped.select(
        "access_policy_id",
        F.inline(
            F.transform(
                F.col("codings"),
                lambda c, i: F.struct(
                    F.col("data_use_modifier").alias("modifier"), i.alias("i"), c.alias("coding")
                ),
            )
        ),
    )
    grouped = items.groupBy("access_policy_id").agg(
        F.sort_array(F.collect_list(F.struct("modifier", "i", "coding"))).alias("_m")
    )
    return grouped.select("access_policy_id", F.transform("_m", lambda m: m["coding"]).alias("_modifier_codings"))


def build_consent_with_modifier_links(
    access_policy: DataFrame, modifier_links: DataFrame, harmony: DataFrame, cfg: BuildConfig
) -> DataFrame:
    """Consent documents whose purposes take every modifier of the link table.

    ``modifier_links`` holds ``(access_policy_id, data_use_modifier)``; the
    scalar modifier column of the policy is not used.
    """
    rows = consent_rows(access_policy, harmony, cfg, purpose_columns=["data_use_permission"])
    rows = attach_codings(
        rows, codings_by_local_code(harmony), ["disease_limitation"], "_dis"
    )
    linked = link_codings(modifier_links, harmony)
    rows = rows.join(linked, "access_policy_id", "left").withColumn(
        "purpose",
        F.concat("purpose", F.coalesce("_modifier_codings", empty_array(CODING)), "_dis"),
    )
    doc = consent_document(cfg)
    return rows.select(
        "id", F.lit("Consent").alias("resource_type"), "access_policy_id", as_fhir_json(rows, doc).alias("resource")
    )


def build_consent_extended_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_consent_extended(
        read_source(spark, source_dir, "access_policy"),
        read_source(spark, source_dir, "harmony"),
        read_source(spark, source_dir, "prefix_fhir_systems"),
        config_for(spark),
    )


def build_research_study_extended_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_research_study_extended(
        read_source(spark, source_dir, "study"),
        read_source(spark, source_dir, "study_external_id"),
        read_source(spark, source_dir, "study_program"),
        read_source(spark, source_dir, "prefix_fhir_systems"),
        config_for(spark),
        read_if_supplied(spark, source_dir, "study_metadata_study_design"),
    )
