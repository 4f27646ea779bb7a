import pytest

from fhirloom.plans import analysis, registry, release
from fhirloom.reference_sql import render
from tests.sqlcheck import assert_same, duck

CASES = [
    (release.resources_for_policies_job, "program_release_resources", {}),
    (release.extract_policy_scope_job, "program_release_scope", {}),
    (release.study_with_consent_job, "studies_with_consents", {}),
    (analysis.study_policy_sharing_job, "shared_study_policies", {}),
    (analysis.unmapped_policy_codes_job, "unmapped_policy_code_counts", {}),
    (analysis.oversized_identifier_groups_job, "oversized_identifier_lists", {}),
    (analysis.identifier_system_fanout_job, "registry_key_fanout", {}),
    (analysis.fold_study_links_job, "folded_study_links", {}),
    (registry.resolve_all_external_ids_job, "registry_resolution", {}),
    (registry.registry_prefix_coverage_job, "registry_coverage", {}),
    (registry.check_curie_registry_job, "registry_problems", {}),
    (registry.resolve_scoped_external_ids_job, "scoped_registry_resolution", {}),
]


@pytest.mark.parametrize("job,sql,params", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql, params):
    assert_same(job(spark, odd_dir), duck(odd_dir), render(sql, **params))


def test_oversized_groups_counts_without_truncation(spark, odd_dir):
    from fhirloom.config import BuildConfig
    from fhirloom.plans.research_study import study_identifier_rows
    from fhirloom.plans.staging import stage_study_external_ids
    from fhirloom.sources.tables import read_source

    cfg = BuildConfig()
    staged = stage_study_external_ids(
        read_source(spark, odd_dir, "study_external_id"), read_source(spark, odd_dir, "prefix_fhir_systems"), cfg
    )
    rows = study_identifier_rows(read_source(spark, odd_dir, "study"), staged, cfg)
    got = {r.study_id: r.identifiers for r in analysis.oversized_identifier_groups(rows, limit=3).collect()}
    assert got and all(n > 3 for n in got.values())
    assert sum(got.values()) <= rows.count()


def test_policy_release_summary(spark, odd_dir):
    assert_same(release.policy_release_summary_job(spark, odd_dir), duck(odd_dir), render("policy_release_sizes"))


def test_explicit_policy_lists(spark, odd_dir):
    from fhirloom.config import BuildConfig
    from fhirloom.plans.resources import build_resources, read_resource_inputs

    built = build_resources(read_resource_inputs(spark, odd_dir), BuildConfig())
    some = [r.access_policy_id for r in built.where("access_policy_id IS NOT NULL").limit(3).collect()]
    once = release.resources_for_policies(built, release.policy_list(spark, some))
    twice = release.resources_for_policies(built, release.policy_list(spark, some + some))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    want = sorted(map(tuple, built.where(built.access_policy_id.isin(*some)).collect()))
    assert sorted(map(tuple, once.collect())) == want
    assert release.resources_for_policies(built, release.policy_list(spark, [])).count() == 0
