"""Small made-up inputs with results worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from fhirloom.catalog import ACCESS_POLICY, CURIE_REGISTRY, HARMONY, PREFIX_FHIR_SYSTEMS, STUDY, STUDY_EXTERNAL_ID
from fhirloom.config import BuildConfig
from fhirloom.plans import registry
from fhirloom.plans.resources import build_resources


def test_repeated_policy_and_study_ids(spark):
    """A repeated policy pools its texts, an unmapped code adds no purpose, and a study's ids are pooled and sorted."""
    harmony = [(code, None, None, None, None, code[-1], f"term {code[-1]}", "urn:t", None) for code in ("T:1", "T:2")]
    policies = [
        ("co-p", "first text", None, "T:2", "t:1", None, "free text"),
        ("co-p", None, None, None, "T:1", "https://p.example", None),
        ("co-q", None, None, "T:9", None, None, None),
    ]
    studies = [("sd-x",) + (None,) * 7 + ("co-p", None, None)]
    links = [("sd-x", "zz:9"), ("sd-x", " ZZ:10"), ("sd-x", "nocolon"), ("sd-other", "zz:1")]
    tables = {
        "harmony": spark.createDataFrame(harmony, HARMONY),
        "access_policy": spark.createDataFrame(policies, ACCESS_POLICY.schema),
        "study": spark.createDataFrame(studies, STUDY.schema),
        "study_external_id": spark.createDataFrame(links, STUDY_EXTERNAL_ID.schema),
        "prefix_fhir_systems": spark.createDataFrame([("Zz ", "urn:zz")], PREFIX_FHIR_SYSTEMS),
    }
    rows = build_resources(tables, BuildConfig()).collect()
    assert sorted((r.id, r.resource_type) for r in rows) == [
        ("co-p", "Consent"), ("co-p", "Consent"), ("co-q", "Consent"), ("sd-x", "ResearchStudy")
    ]
    documents = [(r.id, json.loads(r.resource)) for r in rows]
    pooled = [d for i, d in documents if i == "co-p"]
    for document in pooled:
        values = {e.get("valueMarkdown", e.get("valueUrl")) for e in document["extension"]}
        assert values == {"first text", "https://p.example"}
    purposes = sorted([c["code"] for c in d["provision"]["purpose"]] for d in pooled)
    assert purposes == [["1"], ["2"]]
    (bare,) = (d for i, d in documents if i == "co-q")
    assert bare["provision"]["purpose"] == [] and bare["extension"] == []
    (study,) = (d for i, d in documents if i == "sd-x")
    assert sorted(e["value"].strip() for e in study["identifier"]) == ["ZZ:10", "nocolon", "sd-x", "zz:9"]


def test_registry_choice_by_program_then_pattern_then_position(spark):
    entries = [
        (1, "study", "ab", None, None, "urn:any", None),
        (2, "study", "ab", None, r"^x[$]\d$", "urn:dollar", None),
        (3, "study", "ab", "kf", None, "urn:kf", None),
        (4, "study", "ab", "kf", r"^k", "urn:kf-k", None),
        (5, "study", "cd", None, None, "urn:one", None),
        (6, "study", "cd", None, None, "urn:two", None),
    ]
    table = spark.createDataFrame(entries, CURIE_REGISTRY)
    links = spark.createDataFrame(
        [("study", "s1", "ab:q"), ("study", "s1", "ab:x$1"), ("study", "s2", "AB:k1"), ("study", "s2", "ab:x$1"),
         ("study", "s1", "cd:1"), ("study", "s1", "ef:1"), ("study", "s1", None)],
        "class string, owner_id string, external_id string",
    )
    programs = spark.createDataFrame([("study", "s2", ["kf"])], "class string, owner_id string, programs array<string>")
    found = registry.resolve_scoped_external_ids(links, table, programs).collect()
    assert {(r.owner_id, r.external_id): (r.position, r.fhir_system, r.ambiguous) for r in found} == {
        ("s1", "ab:q"): (1, "urn:any", False),
        ("s1", "ab:x$1"): (2, "urn:dollar", False),
        ("s2", "AB:k1"): (4, "urn:kf-k", False),
        ("s2", "ab:x$1"): (3, "urn:kf", False),
        ("s1", "cd:1"): (5, "urn:one", True),
        ("s1", "ef:1"): (None, None, False),
        ("s1", None): (None, None, False),
    }


@pytest.mark.parametrize(
    "pattern, strict",
    [("^a$", r"^a\z"), ("[$]", "[$]"), (r"\$", r"\$"), (r"\\$", r"\\\z"), ("(x$|y$)", r"(x\z|y\z)"),
     ("[]$]$", r"[]$]\z"), ("[^]$]$", r"[^]$]\z"), ("", "")],
)
def test_only_anchors_are_rewritten(spark, pattern, strict):
    assert spark.range(1).select(registry.strict_end(F.lit(pattern)).alias("p")).first().p == strict
