"""Declared schemas, keys and checks of the access-model source tables.

The catalog is data, not code: every job that reads, conforms or checks a
source table looks its declaration up here, so one edit changes all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in names])


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """One source table: its schema, key and declared checks."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    accepted: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)
    curie: tuple[str, ...] = ()
    uri: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def is_link(self) -> bool:
        return len(self.key) == 2


# Vocabularies declared on the source columns.
PROGRAMS = ("include", "kf", "other")
SUBJECT_TYPES = ("participant", "non_participant", "cell_line", "animal_model", "group", "other")
AVAILABILITY = ("available", "unavailable")
HASH_TYPES = ("md5", "etag", "sha1")
RACES = (
    "american_indian_or_alaska_native",
    "asian",
    "black_or_african_american",
    "more_than_one_race",
    "native_hawaiian_or_other_pacific_islander",
    "other",
    "white",
    "prefer_not_to_answer",
    "unknown",
    "east_asian",
    "latin_american",
    "middle_eastern_or_north_african",
    "south_asian",
)
LIFESPAN_STAGES = ("fetal", "neonatal", "pediatric", "adult")
STUDY_DESIGNS = (
    "case_control",
    "case_set",
    "control_set",
    "clinical_trial",
    "cross_sectional",
    "family_twins_trios",
    "interventional",
    "longitudinal",
    "trial_readiness_study",
    "tumor_vs_matched_normal",
)
CLINICAL_DATA_SOURCES = (
    "medical_record",
    "investigator_assessment",
    "participant_or_caregiver_report",
    "other",
    "unknown",
)
DATA_CATEGORIES = (
    "unharmonized_demographic_clinical_data",
    "harmonized_demographic_clinical_data",
    "genomics",
    "transcriptomics",
    "epigenomics",
    "proteomics",
    "metabolomics",
    "cognitive_behavioral",
    "immune_profiling",
    "imaging",
    "microbiome",
    "fitness",
    "physical_activity",
    "other",
    "sleep_study",
)
RESEARCH_DOMAINS = (
    "behavior_and_behavior_mechanisms",
    "congenital_heart_defects",
    "immune_system_diseases",
    "hematologic_diseases",
    "neurodevelopment",
    "sleep_wake_disorders",
    "all_co_occurring_conditions",
    "physical_fitness",
    "other",
)
SEXES = ("female", "male", "other", "unknown")
ETHNICITIES = ("hispanic_or_latino", "not_hispanic_or_latino", "prefer_not_to_answer", "unknown")
VITAL_STATUSES = ("dead", "alive")
FAMILY_TYPES = ("control_only", "duo", "proband_only", "trio", "trio_plus")
CONSANGUINITY = ("not_suspected", "suspected", "known_present", "unknown")
ASSERTION_PROVENANCE = (
    "medical_record",
    "investigator_assessment",
    "participant_or_caregiver_report",
    "other",
)
DOWN_SYNDROME_STATUSES = ("d21", "t21")


@dataclass(frozen=True)
class Col:
    """One declared column: its type and the checks declared on it."""

    name: str
    dtype: T.DataType = S
    required: bool = False
    max_length: int | None = None
    accepted: tuple[str, ...] = ()
    curie: bool = False
    uri: bool = False
    references: str | None = None


def c(name: str, *, dtype: T.DataType = S, req: bool = False, length: int | None = None,
      values: tuple[str, ...] = (), curie: bool = False, uri: bool = False,
      ref: str | None = None) -> Col:
    return Col(name, dtype, req, length, values, curie, uri, ref)


INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()


def table(name: str, key: tuple[str, ...], *cols: Col) -> TableSpec:
    """A table declaration from its columns; ``references`` read ``table.column``."""
    return TableSpec(
        name=name,
        schema=T.StructType([T.StructField(x.name, x.dtype, True) for x in cols]),
        key=key,
        not_null=tuple(x.name for x in cols if x.required),
        accepted={x.name: x.accepted for x in cols if x.accepted},
        max_length={x.name: x.max_length for x in cols if x.max_length},
        curie=tuple(x.name for x in cols if x.curie),
        uri=tuple(x.name for x in cols if x.uri),
        foreign_keys=tuple(
            ForeignKey(x.name, *x.references.split(".")) for x in cols if x.references
        ),
    )


def link(name: str, owner: Col, value: Col) -> TableSpec:
    """A multivalued field: the (owner, value) pair is the key."""
    return table(name, (owner.name, value.name), owner, value)


def scoped(*cols: Col) -> tuple[Col, ...]:
    """Columns followed by the policy and study every scoped entity carries."""
    return cols + (
        c("access_policy_id", ref="access_policy.access_policy_id"),
        c("study_id", ref="study.study_id"),
    )


# The supplied sample table is called biosample; declarations that point at
# samples name it so.
ACCESS_POLICY = table(
    "access_policy",
    ("access_policy_id",),
    c("access_policy_id", req=True),
    c("access_description"),
    c("data_use_accession", curie=True),
    c("data_use_permission", req=True),
    c("data_use_modifier"),
    c("website", uri=True),
    c("disease_limitation"),
)
STUDY = table(
    "study",
    ("study_id",),
    c("study_id", req=True),
    c("study_title", req=True),
    c("study_code", req=True),
    c("study_short_name"),
    c("citation_statement"),
    c("website", uri=True),
    c("parent_study", ref="study.study_id"),
    c("study_description", req=True),
    c("access_policy_id", ref="access_policy.access_policy_id"),
    c("acknowledgments"),
    c("do_id", ref="doi.do_id"),
)
STUDY_EXTERNAL_ID = link(
    "study_external_id", c("Study_study_id", req=True, ref="study.study_id"), c("external_id", req=True, curie=True)
)
STUDY_PROGRAM = link(
    "study_program",
    c("Study_study_id", req=True, ref="study.study_id"),
    c("program", req=True, length=7, values=PROGRAMS),
)
SUBJECT = table(
    "subject",
    ("subject_id",),
    c("subject_id", req=True),
    c("subject_type", req=True, length=15, values=SUBJECT_TYPES),
    c("organism_type", curie=True),
    *scoped(),
)
SUBJECT_EXTERNAL_ID = link(
    "subject_external_id",
    c("Subject_subject_id", req=True, ref="subject.subject_id"),
    c("external_id", req=True, curie=True),
)
BIOSAMPLE = table(
    "biosample",
    ("sample_id",),
    c("sample_id", req=True),
    c("biospecimen_collection_id", ref="biospecimen_collection.biospecimen_collection_id"),
    c("parent_sample_id", ref="biosample.sample_id"),
    c("sample_type", req=True, curie=True),
    c("availablity_status", length=11, values=AVAILABILITY),
    c("quantity_number", dtype=DOUBLE),
    c("quantity_unit", ref="concept.concept_curie"),
    *scoped(),
)


def _external_ids(name: str, owner: str, parent: str, dtype: T.DataType = S) -> TableSpec:
    return link(name, c(owner, dtype=dtype, req=True, ref=parent), c("external_id", req=True, curie=True))


OTHER_TABLES = (
    table("record", ("id",), c("id", dtype=INT, req=True), c("access_policy_id"), c("study_id")),
    table("concept", ("concept_curie",), c("concept_curie", req=True, curie=True), c("display")),
    table(
        "file_hash",
        ("id",),
        c("id", dtype=INT, req=True),
        c("hash_type", length=4, values=HASH_TYPES),
        c("hash_value"),
    ),
    table(
        "dataset",
        ("dataset_id",),
        c("dataset_id", req=True),
        c("name"),
        c("description"),
        c("do_id", ref="doi.do_id"),
        c("data_collection_start"),
        c("data_collection_end"),
    ),
    link(
        "include_participant_race",
        c("IncludeParticipant_subject_id", req=True, ref="include_participant.subject_id"),
        c("race", req=True, length=41, values=RACES),
    ),
    _external_ids(
        "include_participant_external_id", "IncludeParticipant_subject_id", "include_participant.subject_id"
    ),
    link("record_external_id", c("Record_id", dtype=INT, req=True), c("external_id", req=True, curie=True)),
    link("study_funding_source", c("Study_study_id", req=True, ref="study.study_id"), c("funding_source", req=True)),
    link(
        "study_principal_investigator",
        c("Study_study_id", req=True, ref="study.study_id"),
        c("principal_investigator_id", dtype=INT, req=True, ref="investigator.id"),
    ),
    link(
        "study_contact",
        c("Study_study_id", req=True, ref="study.study_id"),
        c("contact_id", dtype=INT, req=True, ref="investigator.id"),
    ),
    link(
        "study_publication",
        c("Study_study_id", req=True, ref="study.study_id"),
        c("publication_id", dtype=INT, req=True, ref="publication.id"),
    ),
    link(
        "study_metadata_participant_lifespan_stage",
        c("StudyMetadata_study_id", req=True, ref="study_metadata.study_id"),
        c("participant_lifespan_stage", req=True, length=9, values=LIFESPAN_STAGES),
    ),
    link(
        "study_metadata_study_design",
        c("StudyMetadata_study_id", req=True, ref="study_metadata.study_id"),
        c("study_design", req=True, length=23, values=STUDY_DESIGNS),
    ),
    link(
        "study_metadata_clinical_data_source_type",
        c("StudyMetadata_study_id", req=True, ref="study_metadata.study_id"),
        c("clinical_data_source_type", req=True, length=31, values=CLINICAL_DATA_SOURCES),
    ),
    link(
        "study_metadata_data_category",
        c("StudyMetadata_study_id", req=True, ref="study_metadata.study_id"),
        c("data_category", req=True, length=38, values=DATA_CATEGORIES),
    ),
    link(
        "study_metadata_research_domain",
        c("StudyMetadata_study_id", req=True, ref="study_metadata.study_id"),
        c("research_domain", req=True, length=32, values=RESEARCH_DOMAINS),
    ),
    _external_ids("study_metadata_external_id", "StudyMetadata_study_id", "study_metadata.study_id"),
    link(
        "virtual_biorepository_contact",
        c("VirtualBiorepository_vbr_id", req=True, ref="virtual_biorepository.vbr_id"),
        c("contact_id", dtype=INT, req=True, ref="investigator.id"),
    ),
    _external_ids(
        "virtual_biorepository_external_id", "VirtualBiorepository_vbr_id", "virtual_biorepository.vbr_id"
    ),
    _external_ids("doi_external_id", "DOI_do_id", "doi.do_id"),
    _external_ids("investigator_external_id", "Investigator_id", "investigator.id", INT),
    _external_ids("publication_external_id", "Publication_id", "publication.id", INT),
    link(
        "demographics_race",
        c("Demographics_subject_id", req=True, ref="demographics.subject_id"),
        c("race", req=True, length=41, values=RACES),
    ),
    _external_ids("demographics_external_id", "Demographics_subject_id", "demographics.subject_id"),
    _external_ids("family_external_id", "Family_family_id", "family.family_id"),
    _external_ids(
        "family_relationship_external_id",
        "FamilyRelationship_family_relationship_id",
        "family_relationship.family_relationship_id",
    ),
    _external_ids("family_member_external_id", "FamilyMember_id", "family_member.id", INT),
    link(
        "subject_assertion_concept",
        c("SubjectAssertion_assertion_id", req=True, ref="subject_assertion.assertion_id"),
        c("concept_concept_curie", req=True, ref="concept.concept_curie"),
    ),
    link(
        "subject_assertion_value_concept",
        c("SubjectAssertion_assertion_id", req=True, ref="subject_assertion.assertion_id"),
        c("value_concept_concept_curie", req=True, ref="concept.concept_curie"),
    ),
    _external_ids(
        "subject_assertion_external_id", "SubjectAssertion_assertion_id", "subject_assertion.assertion_id"
    ),
    link(
        "sample_processing",
        c("Sample_sample_id", req=True, ref="biosample.sample_id"),
        c("processing", req=True, curie=True),
    ),
    link(
        "sample_storage_method",
        c("Sample_sample_id", req=True, ref="biosample.sample_id"),
        c("storage_method", req=True, curie=True),
    ),
    _external_ids("sample_external_id", "Sample_sample_id", "biosample.sample_id"),
    _external_ids(
        "biospecimen_collection_external_id",
        "BiospecimenCollection_biospecimen_collection_id",
        "biospecimen_collection.biospecimen_collection_id",
    ),
    _external_ids("aliquot_external_id", "Aliquot_aliquot_id", "aliquot.aliquot_id"),
    _external_ids("encounter_external_id", "Encounter_encounter_id", "encounter.encounter_id"),
    link(
        "encounter_definition_activity_definition_id",
        c(
            "EncounterDefinition_encounter_definition_id",
            req=True,
            ref="encounter_definition.encounter_definition_id",
        ),
        c(
            "activity_definition_id_activity_definition_id",
            req=True,
            ref="activity_definition.activity_definition_id",
        ),
    ),
    _external_ids(
        "encounter_definition_external_id",
        "EncounterDefinition_encounter_definition_id",
        "encounter_definition.encounter_definition_id",
    ),
    _external_ids(
        "activity_definition_external_id",
        "ActivityDefinition_activity_definition_id",
        "activity_definition.activity_definition_id",
    ),
    link(
        "file_subject_id",
        c("File_file_id", req=True, ref="file.file_id"),
        c("subject_id_subject_id", req=True, ref="subject.subject_id"),
    ),
    link(
        "file_sample_id",
        c("File_file_id", req=True, ref="file.file_id"),
        c("sample_id_sample_id", req=True, ref="biosample.sample_id"),
    ),
    _external_ids("file_external_id", "File_file_id", "file.file_id"),
    link(
        "dataset_file_id",
        c("Dataset_dataset_id", req=True, ref="dataset.dataset_id"),
        c("file_id_file_id", req=True, ref="file.file_id"),
    ),
    link(
        "dataset_publication",
        c("Dataset_dataset_id", req=True, ref="dataset.dataset_id"),
        c("publication_id", dtype=INT, req=True, ref="publication.id"),
    ),
    table(
        "study_metadata",
        ("study_id",),
        c("study_id", req=True, ref="study.study_id"),
        c("selection_criteria"),
        c("vbr_id", ref="virtual_biorepository.vbr_id"),
        c("expected_number_of_participants", dtype=INT, req=True),
        c("actual_number_of_participants", dtype=INT, req=True),
        c("access_policy_id", ref="access_policy.access_policy_id"),
    ),
    table(
        "virtual_biorepository",
        ("vbr_id",),
        c("vbr_id", req=True),
        c("name"),
        c("institution"),
        c("website", uri=True),
        c("vbr_readme"),
        *scoped(),
    ),
    table("doi", ("do_id",), c("do_id", req=True), c("bibliographic_reference"), *scoped()),
    table(
        "investigator",
        ("id",),
        c("id", dtype=INT, req=True),
        c("name"),
        c("institution"),
        c("investigator_title"),
        c("email"),
        *scoped(),
    ),
    table(
        "publication",
        ("id",),
        c("id", dtype=INT, req=True),
        c("bibliographic_reference"),
        c("website", uri=True),
        *scoped(),
    ),
    table(
        "demographics",
        ("subject_id",),
        c("subject_id", req=True, ref="subject.subject_id"),
        c("sex", req=True, length=7, values=SEXES),
        c("ethnicity", req=True, length=22, values=ETHNICITIES),
        c("age_at_last_vital_status", dtype=INT),
        c("vital_status", length=5, values=VITAL_STATUSES),
        c("age_at_first_engagement", dtype=INT),
        *scoped(),
    ),
    table(
        "family",
        ("family_id",),
        c("family_id", req=True),
        c("family_type", length=12, values=FAMILY_TYPES),
        c("family_description"),
        c("consanguinity", length=13, values=CONSANGUINITY),
        c("family_study_focus", curie=True),
        *scoped(),
    ),
    table(
        "family_relationship",
        ("family_relationship_id",),
        c("family_relationship_id", req=True),
        c("family_member_id", req=True, ref="subject.subject_id"),
        c("relationship_type", req=True, curie=True),
        c("subject_id", req=True, ref="subject.subject_id"),
        *scoped(),
    ),
    table(
        "family_member",
        ("id",),
        c("id", dtype=INT, req=True),
        c("family_id", req=True, ref="family.family_id"),
        c("subject_id", req=True, ref="subject.subject_id"),
        c("family_role", curie=True),
        *scoped(),
    ),
    table(
        "subject_assertion",
        ("assertion_id",),
        c("assertion_id", req=True),
        c("subject_id", ref="subject.subject_id"),
        c("encounter_id", ref="encounter.encounter_id"),
        c("assertion_provenance", length=31, values=ASSERTION_PROVENANCE),
        c("age_at_assertion", dtype=INT),
        c("age_at_event", dtype=INT),
        c("age_at_resolution", dtype=INT),
        c("concept_source"),
        c("value_number", dtype=DOUBLE),
        c("value_source"),
        c("value_unit", ref="concept.concept_curie"),
        c("value_unit_source"),
        *scoped(),
    ),
    table(
        "biospecimen_collection",
        ("biospecimen_collection_id",),
        c("biospecimen_collection_id", req=True),
        c("age_at_collection", dtype=DOUBLE),
        c("method"),
        c("site"),
        c("spatial_qualifier"),
        c("laterality"),
        c("encounter_id", ref="encounter.encounter_id"),
        *scoped(),
    ),
    table(
        "aliquot",
        ("aliquot_id",),
        c("aliquot_id", req=True),
        c("sample_id", ref="biosample.sample_id"),
        c("availablity_status", length=11, values=AVAILABILITY),
        c("quantity_number", dtype=DOUBLE),
        c("quantity_unit", ref="concept.concept_curie"),
        c("concentration_number", dtype=DOUBLE),
        c("concentration_unit", ref="concept.concept_curie"),
        *scoped(),
    ),
    table(
        "encounter",
        ("encounter_id",),
        c("encounter_id", req=True),
        c("subject_id", ref="subject.subject_id"),
        c("encounter_definition_id", ref="encounter_definition.encounter_definition_id"),
        c("age_at_event", dtype=INT),
        *scoped(),
    ),
    table(
        "encounter_definition",
        ("encounter_definition_id",),
        c("encounter_definition_id", req=True),
        c("name"),
        c("description"),
        *scoped(),
    ),
    table(
        "activity_definition",
        ("activity_definition_id",),
        c("activity_definition_id", req=True),
        c("name"),
        c("description"),
        *scoped(),
    ),
    table(
        "file",
        ("file_id",),
        c("file_id", req=True),
        c("filename"),
        c("format"),
        c("data_category", length=38, values=DATA_CATEGORIES),
        c("data_type"),
        # Sizes count bytes, which overflow 32 bits.
        c("size", dtype=LONG),
        c("staging_url", curie=True),
        c("release_url", curie=True),
        c("drs_uri", curie=True),
        c("access_policy_id", ref="access_policy.access_policy_id"),
        c("study_id", ref="study.study_id"),
        c("hash_id", dtype=INT, ref="file_hash.id"),
    ),
    table(
        "include_participant",
        ("subject_id",),
        c("down_syndrome_status", req=True, length=3, values=DOWN_SYNDROME_STATUSES),
        c("subject_id", req=True, ref="subject.subject_id"),
        c("sex", req=True, length=7, values=SEXES),
        c("ethnicity", req=True, length=22, values=ETHNICITIES),
        c("age_at_last_vital_status", dtype=INT),
        c("vital_status", length=5, values=VITAL_STATUSES),
        c("age_at_first_engagement", dtype=INT),
        *scoped(),
    ),
)

# Every declared source table; the seven supplied ones first, in check order.
SOURCE_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        ACCESS_POLICY,
        STUDY,
        STUDY_EXTERNAL_ID,
        STUDY_PROGRAM,
        SUBJECT,
        SUBJECT_EXTERNAL_ID,
        BIOSAMPLE,
        *OTHER_TABLES,
    )
}

# Lookups and feeds that are read but not checked as sources.
PREFIX_FHIR_SYSTEMS = _strings("curie_prefix", "fhir_system")
HARMONY = _strings(
    "local_code",
    "text",
    "table_name",
    "parent_varname",
    "local_code_system",
    "code",
    "display",
    "code_system",
    "comment",
)
CURIE_REGISTRY = T.StructType(
    [
        T.StructField("position", T.IntegerType(), True),
        T.StructField("class", S, True),
        T.StructField("curie_prefix", S, True),
        T.StructField("program", S, True),
        T.StructField("value_pattern", S, True),
        T.StructField("fhir_system", S, True),
        T.StructField("description", S, True),
    ]
)
POLICY_CHANGE = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + list(ACCESS_POLICY.schema.fields)
)
_FIELDS = T.ArrayType(
    T.StructType([T.StructField("name", S, True), T.StructField("value", S, True)])
)
RECORDS = T.ArrayType(
    T.StructType([T.StructField("source_table", S, True), T.StructField("fields", _FIELDS, True)])
)
FIXTURE_DOCUMENT = T.StructType(
    [
        T.StructField("name", S, True),
        T.StructField("description", S, True),
        T.StructField("model", S, True),
        T.StructField("source_table", S, True),
        T.StructField("access_content", RECORDS, True),
        T.StructField("resource_content", RECORDS, True),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    **{name: spec.schema for name, spec in SOURCE_TABLES.items()},
    "prefix_fhir_systems": PREFIX_FHIR_SYSTEMS,
    "harmony": HARMONY,
    "curie_registry": CURIE_REGISTRY,
    "policy_change": POLICY_CHANGE,
    "fixture_document": FIXTURE_DOCUMENT,
}
