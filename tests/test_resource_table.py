import json

from fhirloom.plans import resources as rs
from fhirloom.reference_sql import render
from tests.sqlcheck import assert_same, duck


def _drop_empty(value):
    if isinstance(value, dict):
        return {k: _drop_empty(v) for k, v in value.items() if v != []}
    if isinstance(value, list):
        return [_drop_empty(v) for v in value]
    return value


def test_stored_table_matches_reference_sql(spark, odd_dir):
    stored = rs.build_fhir_resources_job(spark, odd_dir)
    assert stored.columns == rs.RESOURCE_COLUMNS
    assert_same(stored, duck(odd_dir), render("fhir_resources"))


def test_list_resources(spark, odd_dir):
    assert_same(rs.list_resources_job(spark, odd_dir), duck(odd_dir), render("resource_keys"))


def test_resource_checks(spark, odd_dir):
    assert_same(
        rs.check_resource_table_job(spark, odd_dir), duck(odd_dir), render("resource_table_checks")
    )


def test_drop_empty_matches_brute_force(spark, odd_dir):
    full = rs.build_resources(rs.read_resource_inputs(spark, odd_dir), rs.BuildConfig())
    dropped = rs.build_resources_drop_empty_job(spark, odd_dir)
    want = sorted(
        (r.id, r.resource_type, r.access_policy_id, json.dumps(_drop_empty(json.loads(r.resource)), sort_keys=True))
        for r in full.collect()
    )
    got = sorted(
        (r.id, r.resource_type, r.access_policy_id, json.dumps(json.loads(r.resource), sort_keys=True))
        for r in dropped.collect()
    )
    assert want == got
    assert any('"extension":[]' in r.resource for r in full.collect())
    assert not any("[]" in r.resource for r in dropped.collect())


def test_rebuild_is_full_replacement(spark, sf_small):
    from fhirloom.config import BuildConfig
    from fhirloom.session import run_dir

    root = run_dir(spark, "rebuild-test")
    tables = rs.read_resource_inputs(spark, sf_small)
    first = rs.build_and_store(spark, tables, root, BuildConfig())
    n = first.count()
    second = rs.build_and_store(spark, tables, root, BuildConfig())
    assert second.count() == n
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, first.collect()))


def test_documents_hold_no_json_null(spark, odd_dir):
    def has_null(v):
        if isinstance(v, dict):
            return any(x is None or has_null(x) for x in v.values())
        if isinstance(v, list):
            return any(x is None or has_null(x) for x in v)
        return False

    built = rs.build_resources(rs.read_resource_inputs(spark, odd_dir), rs.BuildConfig())
    docs = [json.loads(r.resource) for r in built.collect()]
    assert docs and not any(has_null(d) for d in docs)


def test_validation_matches_reference_sql(spark, odd_dir):
    assert_same(rs.validate_fhir_resources_job(spark, odd_dir), duck(odd_dir), render("resource_problems"))


def test_second_run_replaces_the_table(spark, sf_small, odd_dir):
    from fhirloom.plans.resources import build_fhir_resources_job, read_resources
    from fhirloom.session import run_dir

    root = run_dir(spark, "replace-test")
    build_fhir_resources_job(spark, sf_small, root)
    second = build_fhir_resources_job(spark, odd_dir, root)
    assert sorted(map(str, read_resources(spark, root).collect())) == sorted(map(str, second.collect()))


def test_checks_read_no_document_again(spark, odd_dir, tmp_path):
    import contextlib
    import io
    import re

    from fhirloom.operators.quality import observed, written_check_report

    built, seen = observed(rs.build_resources(rs.read_resource_inputs(spark, odd_dir), rs.BuildConfig()), rs.resource_models())
    stored = spark.read.parquet(rs.write_resources(built, str(tmp_path)))
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        written_check_report(stored, rs.resource_models(), seen.get).explain("formatted")
    read = re.findall(r"ReadSchema: (struct<[^\n]*>)", printed.getvalue())
    assert read == ["struct<id:string,access_policy_id:string>"]


def test_values_outside_a_vocabulary_are_counted_once_each(spark, tmp_path):
    from pyspark.sql import functions as F

    from fhirloom.operators.quality import Model, ModelCheck, observed, written_check_report

    checks = [ModelCheck(("v",), "accepted_values", ("a",)), ModelCheck(("v",), "not_null"), ModelCheck(("v",), "unique")]
    models = [Model("all", F.lit(True), checks), Model("late", F.col("n") > 3, checks)]
    # Made-up rows: two unknown values, one of them twice, and a missing one.
    for rows in ([], [(0, "a"), (1, "x"), (2, "x"), (3, "y"), (4, None), (5, "a")]):
        df, seen = observed(spark.createDataFrame(rows, "n int, v string"), models)
        path = f"{tmp_path}/{len(rows)}"
        df.write.parquet(path)
        report = written_check_report(spark.read.schema("n int, v string").parquet(path), models, seen.get)
        found = {(r.model, r.check): r.failures for r in report.collect()}
        assert found == {
            ("all", "accepted_values"): 2 if rows else 0, ("all", "not_null"): 1 if rows else 0, ("all", "unique"): 2 if rows else 0,
            ("late", "accepted_values"): 0, ("late", "not_null"): 1 if rows else 0, ("late", "unique"): 0,
        }
