"""Jobs on a few made-up rows, with results worked out by hand: repeats, NULLs, letter case and outer spaces."""

import json

import pytest

from fhirloom.catalog import (
    ACCESS_POLICY,
    BIOSAMPLE,
    CURIE_REGISTRY,
    HARMONY,
    PREFIX_FHIR_SYSTEMS,
    SOURCE_TABLES,
    STUDY,
    STUDY_EXTERNAL_ID,
    STUDY_PROGRAM,
    SUBJECT,
)
from fhirloom.config import BuildConfig
from fhirloom.operators import terminology
from fhirloom.plans import analysis, consent, registry, release, resources, staging
from fhirloom.plans.extended import build_research_study_extended
from fhirloom.plans.research_study import study_identifiers
from fhirloom.sources.store import read_current

CFG = BuildConfig()


@pytest.fixture(scope="module")
def table(spark):
    """Builds a table from rows that name only the columns that matter."""

    def build(schema, *rows):
        return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)

    return build


def rows_of(df, *columns):
    rows = df.select(*columns).collect() if columns else df.collect()
    return sorted(map(tuple, rows), key=repr)


def expected(*rows):
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def code_map(table):
    first = {"local_code": "A:1", "code": "01", "display": "x", "code_system": "urn:b", "table_name": "t"}
    return table(
        HARMONY,
        first,
        first,
        {"local_code": "A:1", "code": "02", "code_system": "urn:a"},
        {"local_code": "A:1", "code": "02", "display": "y", "code_system": "urn:a"},
        {"local_code": "a:1", "code": "03", "display": "z"},
    )


@pytest.fixture(scope="module")
def policies(table):
    return table(
        ACCESS_POLICY.schema,
        {"access_policy_id": "p1", "access_description": "", "data_use_permission": "A:1", "website": " w "},
        {"access_policy_id": "p1", "data_use_permission": "A:1 ", "disease_limitation": "free"},
        {"access_policy_id": "p2", "data_use_permission": "A:1 ", "data_use_modifier": "a:1"},
    )


@pytest.fixture(scope="module")
def external_ids(table):
    pairs = [("s1", "AB:1"), ("s1", " ab :2"), ("s1", "ab"), ("s2", "cd:1"), ("s2", "cd:1"), ("s9", "zz:1")]
    return table(STUDY_EXTERNAL_ID.schema, *[{"Study_study_id": s, "external_id": e} for s, e in pairs])


@pytest.fixture(scope="module")
def prefixes(table):
    pairs = [("Ab ", "urn:1"), ("ab", "urn:2"), ("cd", None), ("ef", "urn:4"), ("EF", "urn:5")]
    return table(PREFIX_FHIR_SYSTEMS, *[{"curie_prefix": p, "fhir_system": s} for p, s in pairs])


def test_code_map(code_map):
    assert rows_of(terminology.concept_mappings(code_map)) == expected(
        ("A:1", "urn:b", "01", "x"), ("A:1", "urn:b", "01", "x"), ("A:1", "urn:a", "02", None),
        ("A:1", "urn:a", "02", "y"), ("a:1", None, "03", "z"),
    )
    grouped = {r.local_code: list(map(tuple, r.codings)) for r in terminology.codings_by_local_code(code_map).collect()}
    assert grouped == {
        "A:1": [("urn:a", "02", "y"), ("urn:a", "02", None), ("urn:b", "01", "x"), ("urn:b", "01", "x")],
        "a:1": [(None, "03", "z")],
    }


def test_policy_rows(policies, code_map):
    staged = staging.stage_consent(policies, CFG)
    assert rows_of(staged, *staged.columns[:-1]) == expected(
        ("p1", "p1", None, "A:1", None, None, "", " w ", CFG.source_tag),
        ("p1", "p1", None, "A:1 ", None, "free", None, None, CFG.source_tag),
        ("p2", "p2", None, "A:1 ", "a:1", None, None, None, CFG.source_tag),
    )
    assert rows_of(consent.consent_extensions(policies, CFG)) == expected(
        ("p1", CFG.description_url, "", None), ("p1", CFG.website_url, None, " w ")
    )
    assert rows_of(analysis.unmapped_policy_codes(policies, code_map)) == expected(
        ("data_use_permission", "A:1 ", 2), ("disease_limitation", "free", 1)
    )
    purposes = consent.consent_purposes(policies, code_map, CFG).collect()
    assert sorted((r.access_policy_id, [c.code for c in r.purpose]) for r in purposes) == [
        ("p1", []), ("p1", ["02", "02", "01", "01"]), ("p2", ["03"])
    ]


def test_studies_and_their_policies(table, policies):
    held = [("s1", "p1"), ("s1", "p1"), ("s2", "p1"), ("s3", "p9"), ("s4", "p9"), ("s5", None), ("s6", None), ("s7", "p2")]
    studies = table(STUDY.schema, *[{"study_id": s, "access_policy_id": p} for s, p in held])
    assert rows_of(analysis.study_policy_sharing(studies, policies)) == expected(("p1", 2, True), ("p9", 2, False))
    assert rows_of(release.study_with_consent(studies, policies)) == expected(
        *[("s1", "p1", "p1")] * 4, *[("s2", "p1", "p1")] * 2, ("s3", "p9", None), ("s4", "p9", None),
        ("s5", None, None), ("s6", None, None), ("s7", "p2", "p2"),
    )


def test_release_scope(spark, table):
    subject = {"subject_id": "a", "access_policy_id": "p1", "study_id": "s1"}
    subjects = table(SUBJECT.schema, subject, subject, {"subject_id": "b"}, {"subject_id": "c", "access_policy_id": "P1"})
    samples = table(BIOSAMPLE.schema, {"sample_id": "x", "access_policy_id": "p1"}, {"sample_id": "y", "access_policy_id": "p2"})
    released = release.extract_policy_scope(subjects, samples, release.policy_list(spark, ["p1", "p1", "p3"]))
    assert rows_of(released) == expected(
        ("subject", "a", "p1", "s1"), ("subject", "a", "p1", "s1"), ("biosample", "x", "p1", None)
    )


def test_external_ids_and_prefixes(table, external_ids, prefixes):
    staged = staging.stage_study_external_ids(external_ids, prefixes, CFG)
    assert rows_of(staged, "study_id", "external_id", "system_prefix") == expected(
        ("s1", "AB:1", "urn:1"), ("s1", "AB:1", "urn:2"), ("s1", " ab :2", "urn:1"), ("s1", " ab :2", "urn:2"),
        ("s1", "ab", None), ("s2", "cd:1", None), ("s2", "cd:1", None), ("s9", "zz:1", None),
    )
    assert rows_of(analysis.identifier_system_fanout(external_ids, prefixes)) == expected(("ab", 2, 2, 2), ("ef", 2, 0, 0))
    studies = table(STUDY.schema, {"study_id": "s2", "study_code": "C"}, {"study_id": "s3"}, {"study_id": "s3"})
    found = {r.study_id: list(map(tuple, r.identifiers)) for r in study_identifiers(studies, external_ids, prefixes, CFG).collect()}
    assert found["s2"] == [
        (f"{CFG.global_id_prefix}/s2", "s2"), (f"{CFG.system_prefix}/C/researchstudy", "C"), (None, "cd:1"), (None, "cd:1")
    ]
    assert found["s3"] == [(f"{CFG.global_id_prefix}/s3", "s3")] * 2
    assert found["s9"] == [(None, "zz:1")]


def test_folded_links(table, external_ids):
    programs = [("s1", "kf"), ("s1", "KF"), ("s1", "kf"), ("s9", "kf")]
    links = table(STUDY_PROGRAM.schema, *[{"Study_study_id": s, "program": p} for s, p in programs])
    studies = table(STUDY.schema, {"study_id": "s1"}, {"study_id": "s1"}, {"study_id": "s2"}, {"study_id": "s3"})
    assert rows_of(analysis.fold_study_links(studies, links, external_ids)) == expected(
        ("s1", ["KF", "kf"], [" ab :2", "AB:1", "ab"]), ("s2", [], ["cd:1"]), ("s3", [], [])
    )


def test_class_scoped_registry(spark, table):
    entries = [(1, "study", " AB", "urn:1"), (2, "study", "ab", "urn:2"), (3, "subject", "ab", "urn:3"), (4, "Study", "cd", "urn:4")]
    scoped = table(
        CURIE_REGISTRY, *[{"position": n, "class": c, "curie_prefix": p, "fhir_system": s, "program": "kf"} for n, c, p, s in entries]
    )
    links = spark.createDataFrame(
        [("study", "s1", "ab:1"), ("study", "s1", "ab:1"), ("study", "s1", "cd:1"), ("subject", "t1", "AB:1"), ("subject", "t1", "none")],
        "class string, owner_id string, external_id string",
    )
    assert rows_of(registry.resolve_all_external_ids(links, scoped)) == expected(
        *[("study", "s1", "ab:1", "ab", "urn:1", 1)] * 2, *[("study", "s1", "ab:1", "ab", "urn:2", 2)] * 2,
        ("study", "s1", "cd:1", "cd", None, None), ("subject", "t1", "AB:1", "ab", "urn:3", 3),
        ("subject", "t1", "none", None, None, None),
    )
    assert rows_of(registry.registry_prefix_coverage(links, scoped)) == expected(
        ("study", "ab", 2, 2, 2), ("study", "cd", 1, 0, 0), ("subject", "ab", 1, 1, 1), ("subject", None, 1, 0, 0)
    )


def test_study_designs_become_extensions(spark, table, external_ids, prefixes):
    studies = table(STUDY.schema, {"study_id": "s1"}, {"study_id": "s2"})
    programs = table(STUDY_PROGRAM.schema, {"Study_study_id": "s2", "program": "kf"})
    kinds = [("s1", "case_set"), ("s1", "case_control"), ("s1", "case_set"), ("s9", "case_set")]
    designs = spark.createDataFrame(kinds, SOURCE_TABLES["study_metadata_study_design"].schema)
    built = build_research_study_extended(studies, external_ids, programs, prefixes, CFG, designs).collect()
    found = {r.id: [(e["url"], e["valueString"]) for e in json.loads(r.resource)["extension"]] for r in built}
    assert found == {
        "s1": [(CFG.study_design_url, "case_control"), (CFG.study_design_url, "case_set")],
        "s2": [(CFG.associated_party_url, "kf")],
    }


def test_staged_studies(table):
    studies = table(STUDY.schema, {"study_id": "s1", "study_code": " C1", "study_short_name": "Ab"}, {"study_id": "s2"})
    systems = staging.stage_research_study(studies, CFG.with_(system_prefix="urn:p", global_id_prefix="urn:g"))
    assert rows_of(systems, "id", "study_id_system", "study_code_system", "study_short_name_system", "status") == expected(
        ("s1", "urn:g/s1", "urn:p/ C1/researchstudy", "urn:p/Ab", "completed"),
        ("s2", "urn:g/s2", None, None, "completed"),
    )


def test_any_type_as_text(spark):
    rows = spark.sql("""
        select 1 as `a.b`, 2e23 as x, true as y, date '2026-02-03' as z, ' é ' as t, cast(null as double) as n
        union all select -7, 0.1, false, null, '', -2.5
    """)
    staged = staging.stage_all_as_text(rows)
    assert staged.columns == rows.columns and {kind for _, kind in staged.dtypes} == {"string"}
    found = staged.collect()
    assert [float(r.x) for r in found] == [2e23, 0.1] and float(found[1].n) == -2.5 and found[0].n is None
    assert [(r["a.b"], r.y, r.z, r.t) for r in found] == [("1", "true", "2026-02-03", " é "), ("-7", "false", None, "")]


def test_release_sizes(table):
    known = table(ACCESS_POLICY.schema, {"access_policy_id": "p1"}, {"access_policy_id": "p1"}, {"access_policy_id": "p2"})
    study = {"study_id": "s1", "access_policy_id": "p1"}
    studies = table(STUDY.schema, study, study, {"study_id": "s2", "access_policy_id": "p1"}, {"study_id": "s3"})
    subjects = table(SUBJECT.schema, {"subject_id": "a", "access_policy_id": "p3"}, {"subject_id": "b"})
    samples = table(BIOSAMPLE.schema, *[{"sample_id": "x", "access_policy_id": "p1"}] * 2)
    assert rows_of(release.policy_release_summary(known, studies, subjects, samples)) == expected(
        ("p1", True, 2, 0, 2), ("p2", True, 0, 0, 0), ("p3", False, 0, 1, 0)
    )


def test_registry_problems(table):
    def entry(position, prefix, program=None, pattern=None, system="urn:x"):
        return {
            "position": position, "class": "study", "curie_prefix": prefix,
            "program": program, "value_pattern": pattern, "fhir_system": system,
        }

    entries = table(
        CURIE_REGISTRY,
        entry(1, "PX"), entry(2, " px ", "kf"), entry(3, "Px", "KF"), entry(4, "px", "kf"),
        entry(5, "one", system="example.org"), entry(6, " ", "kf", "^a", "URN:"),
        entry(7, "two", pattern="^b", system="HTTPS://x"), entry(8, "two"), entry(9, "two"),
    )
    assert rows_of(registry.check_curie_registry(entries)) == expected(
        (1, "catch_all_not_last"), (2, "duplicate_entry"), (3, "unknown_program"), (4, "duplicate_entry"),
        (5, "non_absolute_uri"), (6, "empty_prefix"), (6, "non_absolute_uri"),
        (8, "duplicate_entry"), (8, "extra_catch_all"), (9, "duplicate_entry"), (9, "extra_catch_all"),
    )


def failures(report):
    rows = report.collect()
    assert all(r.passed == (r.failures == 0) for r in rows)
    return {(r.model, r.column, r.check): r.failures for r in rows if r.failures}


@pytest.fixture(scope="module")
def repeated(table):
    """Policies and studies with repeated and missing values: p1 three times, a study without any, two that share one."""
    p1 = {"access_policy_id": "p1", "data_use_permission": "A:1"}
    study = {"study_id": "s1", "study_code": "c", "study_title": "t", "study_description": "d", "access_policy_id": "p1"}
    return (
        table(ACCESS_POLICY.schema, p1, p1, {"access_policy_id": "p1"}, {"access_policy_id": "p2"}),
        table(STUDY.schema, study, {**study, "study_id": "s2"}, {"study_id": "s3", "study_code": "c"}),
    )


def test_staging_model_failures(repeated):
    assert failures(staging.staging_model_checks(*repeated, CFG)) == {
        ("stg_consent", "id", "unique"): 1,
        ("stg_consent", "access_policy_id", "unique"): 1,
        ("stg_consent", "data_use_permission", "not_null"): 2,
        ("stg_research_study", "title", "not_null"): 1,
        ("stg_research_study", "description", "not_null"): 1,
        ("stg_research_study", "access_policy_id", "not_null"): 1,
        ("stg_research_study", "access_policy_id", "unique"): 1,
    }


def test_resource_table_failures(spark, table, repeated, code_map, external_ids, prefixes, tmp_path):
    names = ("access_policy", "study", "harmony", "study_external_id", "prefix_fhir_systems")
    tables = dict(zip(names, (*repeated, code_map, external_ids, prefixes)))
    stored = resources.build_and_store(spark, tables, str(tmp_path / "resources"), CFG)
    assert stored.count() == 7
    assert failures(read_current(spark, str(tmp_path / "resources/_checks"))) == {
        ("consent", "id", "unique"): 1,
        ("consent", "access_policy_id", "unique"): 1,
        ("researchstudy", "access_policy_id", "not_null"): 1,
        ("researchstudy", "access_policy_id", "unique"): 1,
        ("resource", "id", "unique"): 1,
        ("resource", "id,resource_type", "unique_combination"): 1,
        ("resource", "access_policy_id", "not_null"): 1,
    }
