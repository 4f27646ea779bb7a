from fhirloom.__main__ import JOBS, main


def test_cli_writes_result(spark, sf_small):
    from fhirloom.session import run_dir

    out = f"{run_dir(spark, 'cli-test')}/result"
    assert main(["study_policy_sharing", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["access_policy_id", "studies", "policy_exists"]
    assert "build_fhir_resources" in JOBS


def test_cli_passes_policies(spark, sf_small):
    from fhirloom.session import run_dir

    policy = spark.read.parquet(f"{sf_small}/biosample.parquet").where("access_policy_id IS NOT NULL").first().access_policy_id
    out = f"{run_dir(spark, 'cli-test')}/scope"
    assert main(["extract_policy_scope", sf_small, "--out", out, "--policies", policy, policy]) == 0
    assert {r.access_policy_id for r in spark.read.parquet(out).collect()} == {policy}
