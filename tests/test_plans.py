"""Plan properties: pruning, no Python evaluation, no cartesian products, skew safety."""

import contextlib
import io
import json
import re

import pytest

from fhirloom.config import BuildConfig
from fhirloom.plans import consent, registry, research_study
from fhirloom.sources.tables import read_source


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        consent.build_consent_resources_job,
        research_study.build_research_study_resources_job,
        registry.resolve_scoped_external_ids_job,
    ],
)
def test_no_python_or_cartesian(spark, sf_small, job):
    plan = formatted(job(spark, sf_small))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan)
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan)


def test_extension_rows_read_only_needed_columns(spark, sf_small):
    plan = formatted(consent.consent_extensions_job(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<access_policy_id:string,access_description:string,website:string>"]


def test_lookups_are_broadcast_not_shuffled(spark, sf_small):
    plan = formatted(consent.build_consent_resources_job(spark, sf_small))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 4


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_same_result_after_repartitioning(spark, odd_dir):
    cfg = BuildConfig()
    policies = read_source(spark, odd_dir, "access_policy")
    harmony = read_source(spark, odd_dir, "harmony")
    a = consent.build_consent(policies, harmony, cfg)
    b = consent.build_consent(policies.repartition(7, "website"), harmony.repartition(3), cfg)
    assert _rows(a) == _rows(b)


def test_hot_policy_id_keeps_every_row_and_pools_extensions(spark):
    from fhirloom.catalog import ACCESS_POLICY, HARMONY

    # Made-up policies: one id holds a third of the rows, with differing texts.
    hot = [("co-hot", f"d{i:03d}", None, "P:1", None, f"https://x.test/{i}", None) for i in range(40)]
    cold = [(f"co-{i}", f"c{i}", None, "P:1", None, None, None) for i in range(80)]
    policies = spark.createDataFrame(hot + cold, ACCESS_POLICY.schema)
    harmony = spark.createDataFrame([("P:1", None, None, None, None, "1", "one", "sys", None)], HARMONY)
    cfg = BuildConfig()
    rows = consent.build_consent(policies, harmony, cfg).collect()
    assert len(rows) == 120
    hot_docs = [json.loads(r.resource) for r in rows if r.id == "co-hot"]
    assert len(hot_docs) == 40
    for doc in hot_docs:
        assert len(doc["extension"]) == 80
        urls = [(e["url"], e.get("valueMarkdown", e.get("valueUrl"))) for e in doc["extension"]]
        assert urls == sorted(urls)
    cold_docs = [json.loads(r.resource) for r in rows if r.id != "co-hot"]
    assert all(len(d["extension"]) == 1 for d in cold_docs)
    assert all(d["provision"]["purpose"] == [{"system": "sys", "code": "1", "display": "one"}] for d in cold_docs)


def test_hot_foreign_key_is_counted_not_shuffled(spark):
    from fhirloom.catalog import STUDY, SUBJECT
    from fhirloom.operators.quality import dangling_values, parent_keys

    # Made-up subjects: a third point to one missing study.
    subjects = [(f"pt-{i}", "participant", None, None, "sd-missing" if i % 3 == 0 else "sd-1") for i in range(300)]
    subject = spark.createDataFrame(subjects, SUBJECT.schema)
    study = spark.createDataFrame([("sd-1",) + (None,) * 10], STUDY.schema)
    found = dangling_values(subject, "study_id", parent_keys(study, "study_id")).collect()
    assert [(r.value, r.n) for r in found] == [("sd-missing", 100)]


def test_null_policy_ids_pool_nothing(spark):
    from fhirloom.catalog import ACCESS_POLICY, HARMONY

    # Made-up policies: two rows without an id, one with.
    rows = [
        (None, "first", None, "P:1", None, None, None),
        (None, "second", None, "P:1", None, None, None),
        ("co-1", "third", None, "P:1", None, None, None),
    ]
    policies = spark.createDataFrame(rows, ACCESS_POLICY.schema)
    harmony = spark.createDataFrame([], HARMONY)
    docs = [json.loads(r.resource) for r in consent.build_consent(policies, harmony, BuildConfig()).collect()]
    assert len(docs) == 3
    by_id = {}
    for d in docs:
        by_id.setdefault(d.get("id"), []).append(d)
    assert all(d["extension"] == [] for d in by_id[None])
    assert [e["valueMarkdown"] for e in by_id["co-1"][0]["extension"]] == ["third"]


def test_pattern_end_anchor_means_end_of_text(spark):
    from pyspark.sql import functions as F

    from fhirloom.plans.registry import strict_end

    # Made-up values: a trailing newline, an escaped dollar and no anchor.
    df = spark.createDataFrame(
        [("x1\n", r"^x\d+$", False), ("x1", r"^x\d+$", True), ("a$b", r"a\$b", True), ("x12\n", r"^x\d+", True)],
        "v string, p string, want boolean",
    )
    got = df.select(F.regexp_like("v", strict_end(F.col("p"))).alias("m"), "want").collect()
    assert all(r.m == r.want for r in got)


def test_only_repeated_policies_are_pooled(spark, sf_mid):
    from fhirloom.operators.nesting import pool_arrays_by_key

    policies = read_source(spark, sf_mid, "access_policy").selectExpr("access_policy_id", "array(access_description) AS texts")
    # Too large for a broadcast, as the policies of a large table are; the few repeated ids are not.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        plan = pool_arrays_by_key(policies, "access_policy_id", "texts")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    alone = plan.split("Union", 1)[1].split("LeftAnti", 1)[1].split("Join", 1)[0]
    assert "BroadcastExchange" in alone and "Exchange hashpartitioning" not in alone
