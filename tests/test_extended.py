import json

from fhirloom.config import BuildConfig
from fhirloom.plans import extended
from fhirloom.plans.consent import build_consent_resources_job
from fhirloom.plans.research_study import build_research_study_resources_job
from fhirloom.sources.tables import read_source


def _no_empty_arrays(v):
    if isinstance(v, dict):
        return all(_no_empty_arrays(x) for x in v.values())
    if isinstance(v, list):
        return bool(v) and all(_no_empty_arrays(x) for x in v)
    return True


def test_extended_consent_adds_identifier_and_disease(spark, odd_dir):
    cfg = BuildConfig()
    base = {}
    for r in build_consent_resources_job(spark, odd_dir).collect():
        base.setdefault(r.id, []).append(json.loads(r.resource))
    rows = read_source(spark, odd_dir, "access_policy").collect()
    counts = {}
    for p in rows:
        counts[p.access_policy_id] = counts.get(p.access_policy_id, 0) + 1
    policies = {p.access_policy_id: p for p in rows if counts[p.access_policy_id] == 1}
    ext_rows = extended.build_consent_extended_job(spark, odd_dir).collect()
    assert len(ext_rows) == sum(len(v) for v in base.values())
    for r in ext_rows:
        doc = json.loads(r.resource)
        assert _no_empty_arrays(doc)
        if r.id not in policies:
            continue
        p = policies[r.id]
        if p.data_use_accession is None:
            assert "identifier" not in doc
        else:
            assert all(i["value"] == p.data_use_accession for i in doc["identifier"])
        disease = [e for e in doc.get("extension", []) if e["url"] == cfg.disease_limitation_url]
        assert len(disease) == (0 if p.disease_limitation is None else 1)
        trimmed = {k: v for k, v in doc.items() if k != "identifier"}
        trimmed["extension"] = [e for e in doc.get("extension", []) if e["url"] != cfg.disease_limitation_url]
        trimmed["provision"].setdefault("purpose", [])
        assert any(trimmed == b for b in base[r.id])


def test_extended_study_keeps_base_identifiers(spark, odd_dir):
    base = {}
    for r in build_research_study_resources_job(spark, odd_dir).collect():
        base.setdefault(r.id, []).append(json.loads(r.resource))
    studies = read_source(spark, odd_dir, "study").collect()
    rows = extended.build_research_study_extended_job(spark, odd_dir).collect()
    assert len(rows) == len(studies)
    for r in rows:
        doc = json.loads(r.resource)
        assert _no_empty_arrays(doc)
        idents = doc.get("identifier", [])
        for b in base[r.id]:
            for i in b["identifier"]:
                assert i in idents
        if "partOf" in doc:
            assert doc["partOf"][0]["reference"].startswith("ResearchStudy/")
