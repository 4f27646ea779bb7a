import json

from fhirloom.operators.validation import REQUIRED, STATUSES, validate_resources
from fhirloom.plans import resources as rs
from fhirloom.plans import staging
from fhirloom.reference_sql import render
from tests.sqlcheck import assert_same, duck


def brute_force(rows):
    out = []
    for id_, rtype, doc_text in rows:
        doc = json.loads(doc_text)
        for k in REQUIRED.get(rtype, ()):
            if doc.get(k) is None:
                out.append((id_, rtype, k, "missing"))
        if doc.get("id") is not None and doc.get("id") != id_:
            out.append((id_, rtype, "id", "id_mismatch"))
        if doc.get("resourceType") is not None and doc.get("resourceType") != rtype:
            out.append((id_, rtype, "resourceType", "type_mismatch"))
        if rtype in STATUSES and doc.get("status") is not None and doc["status"] not in STATUSES[rtype]:
            out.append((id_, rtype, "status", "bad_status"))

        def walk(v, path):
            if isinstance(v, dict):
                for k, x in v.items():
                    walk(x, k if path is None else f"{path}.{k}")
            elif isinstance(v, list):
                if not v:
                    out.append((id_, rtype, path, "empty"))
                for i, x in enumerate(v):
                    walk(x, f"{path}[{i}]")
            elif v == "":
                out.append((id_, rtype, path, "empty"))

        walk(doc, None)
    return sorted(out)


def test_validation_matches_brute_force(spark, odd_dir):
    built = rs.build_resources(rs.read_resource_inputs(spark, odd_dir), rs.BuildConfig())
    rows = [(r.id, r.resource_type, r.resource) for r in built.collect()]
    got = sorted(map(tuple, validate_resources(built).collect()))
    assert got == brute_force(rows)
    assert any(p[3] == "empty" for p in got)


def test_validation_finds_planted_problems(spark):
    # Made-up documents with one defect each.
    docs = [
        ("a", "Consent", json.dumps({"resourceType": "Consent", "id": "b", "status": "active", "scope": {}, "provision": {"purpose": []}})),
        ("c", "Consent", json.dumps({"resourceType": "ResearchStudy", "id": "c", "status": "done", "scope": {"coding": [{"code": ""}]}})),
        ("d", "ResearchStudy", json.dumps({"id": "d", "status": "completed", "identifier": [{"value": "x"}, {"value": ""}]})),
    ]
    df = spark.createDataFrame(docs, "id string, resource_type string, resource string")
    got = sorted(map(tuple, validate_resources(df).collect()))
    assert got == brute_force(docs)
    assert ("a", "Consent", "id", "id_mismatch") in got
    assert ("c", "Consent", "provision", "missing") in got
    assert ("c", "Consent", "status", "bad_status") in got
    assert ("c", "Consent", "scope.coding[0].code", "empty") in got
    assert ("d", "ResearchStudy", "identifier[1].value", "empty") in got
    assert ("d", "ResearchStudy", "resourceType", "missing") in got


def test_empty_values_are_found_under_any_key(spark, odd_dir):
    from fhirloom.plans.extended import build_consent_extended_job, build_research_study_extended_job

    # Made-up documents: keys that no resource type has, text that is no JSON, and nesting beyond the depth that is walked.
    deep = "[" * 20 + '""' + "]" * 20
    docs = [("a", "X", '{"zz":{"y.y":[{"x":[ ]},"",{}]},"q":"\\""}'), ("b", "X", '[[],"",null]'), ("c", "X", '""')]
    frame = spark.createDataFrame(docs + [("d", "X", deep), ("e", "Consent", "{broken"), ("f", "X", None)], "id string, resource_type string, resource string")
    found = sorted(map(tuple, validate_resources(frame).collect()))
    assert [r for r in found if r[0] < "d"] == [
        ("a", "X", "zz.y.y[0].x", "empty"), ("a", "X", "zz.y.y[1]", "empty"),
        ("b", "X", "[0]", "empty"), ("b", "X", "[1]", "empty"), ("c", "X", "", "empty"),
    ]
    assert [r for r in found if r[0] == "d"] == [("d", "X", "[0]" * 16, "too_deep")]
    assert {r[2:] for r in found if r[0] == "e"} == {(k, "missing") for k in REQUIRED["Consent"]}
    for job in (build_consent_extended_job, build_research_study_extended_job):
        built = job(spark, odd_dir)
        rows = [(r.id, r.resource_type, r.resource) for r in built.select("id", "resource_type", "resource").collect()]
        assert sorted(map(tuple, validate_resources(built).collect()), key=str) == sorted(brute_force(rows), key=str)


def test_staging_checks_match_reference_sql(spark, odd_dir):
    assert_same(staging.check_staging_models_job(spark, odd_dir), duck(odd_dir), render("staging_model_checks"))
