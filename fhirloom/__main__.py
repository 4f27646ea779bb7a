"""Run one job from the command line and write its result.

    spark-submit --py-files fhirloom.zip -m fhirloom build_fhir_resources /data/access_model \\
        --out /shared/results/resources --format parquet

Without ``--out`` the job runs and its row count is printed. The result is
written by the executors; nothing but the count comes back to the driver.
Jobs that keep tables or stream progress do so under ``--root``: naming the same
folder again replaces its tables, or goes on where the stream stopped.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fhirloom.plans import (
    analysis,
    changes,
    consent,
    exports,
    extended,
    fixtures,
    lineage,
    lookups,
    registry,
    release,
    research_study,
    resources,
    source_checks,
    staging,
)
from fhirloom.streaming import fixture_documents, policy_changes

JOBS = {
    "build_fhir_resources": resources.build_fhir_resources_job,
    "build_consent_resources": consent.build_consent_resources_job,
    "build_research_study_resources": research_study.build_research_study_resources_job,
    "build_resources_drop_empty": resources.build_resources_drop_empty_job,
    "build_consent_extended": extended.build_consent_extended_job,
    "build_research_study_extended": extended.build_research_study_extended_job,
    "list_resources": resources.list_resources_job,
    "validate_fhir_resources": resources.validate_fhir_resources_job,
    "check_resource_table": resources.check_resource_table_job,
    "check_staging_models": staging.check_staging_models_job,
    "run_source_check_suite": source_checks.run_source_check_suite_job,
    "trace_parent_chains": lineage.trace_parent_chains_job,
    "check_relationships": source_checks.check_relationships_job,
    "conform_source_rows": source_checks.conform_source_rows_job,
    "duplicate_row_groups": source_checks.duplicate_row_groups_job,
    "stage_consent": staging.stage_consent_job,
    "stage_research_study": staging.stage_research_study_job,
    "stage_study_external_ids": staging.stage_study_external_ids_job,
    "codings_by_local_code": lookups.codings_by_local_code_job,
    "resolve_all_external_ids": registry.resolve_all_external_ids_job,
    "resolve_scoped_external_ids": registry.resolve_scoped_external_ids_job,
    "check_curie_registry": registry.check_curie_registry_job,
    "registry_prefix_coverage": registry.registry_prefix_coverage_job,
    "unmapped_policy_codes": analysis.unmapped_policy_codes_job,
    "study_policy_sharing": analysis.study_policy_sharing_job,
    "oversized_identifier_groups": analysis.oversized_identifier_groups_job,
    "fold_study_links": analysis.fold_study_links_job,
    "policy_release_summary": release.policy_release_summary_job,
    "latest_policy_changes": changes.latest_policy_changes_job,
    "validate_policy_changes": changes.validate_policy_changes_job,
    "upsert_resources_incremental": changes.upsert_resources_incremental_job,
    "diff_resource_builds": changes.diff_resource_builds_job,
    "export_resource_table_json": exports.export_resource_table_json_job,
    "export_resource_payloads_ndjson": exports.export_resource_payloads_ndjson_job,
    "check_not_null": source_checks.check_not_null_job,
    "check_unique_keys": source_checks.check_unique_keys_job,
    "check_link_pairs_unique": source_checks.check_link_pairs_unique_job,
    "check_accepted_values": source_checks.check_accepted_values_job,
    "check_curie_format": source_checks.check_curie_format_job,
    "check_uri_format": source_checks.check_uri_format_job,
    "check_field_lengths": source_checks.check_field_lengths_job,
    "consent_purpose_codings": consent.consent_purpose_codings_job,
    "consent_extensions": consent.consent_extensions_job,
    "study_identifier_rows": research_study.study_identifier_rows_job,
    "study_identifiers": research_study.study_identifiers_job,
    "concept_mappings": lookups.concept_mappings_job,
    "curie_prefixes": lookups.curie_prefixes_job,
    "resources_for_policies": release.resources_for_policies_job,
    "extract_policy_scope": release.extract_policy_scope_job,
    "study_with_consent": release.study_with_consent_job,
    "identifier_system_fanout": analysis.identifier_system_fanout_job,
    "write_tables_csv": exports.write_tables_csv_job,
    "flatten_fixture_sections": fixtures.flatten_fixture_sections_job,
    "route_fixture_records": fixtures.route_fixture_records_job,
    "stage_biosample_as_text": staging.stage_biosample_as_text_job,
    "load_fixture_documents": fixtures.load_fixture_documents_job,
    "check_fixture_expectations": fixtures.check_fixture_expectations_job,
    "fixture_build_and_export": fixtures.fixture_build_and_export_job,
    "stream_policy_changes_to_consent": policy_changes.stream_policy_changes_to_consent_job,
    "stream_load_fixture_documents": fixture_documents.stream_load_fixture_documents_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fhirloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder holding <table>.parquet for each source table")
    parser.add_argument("--out", help="new folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--root", help="folder of the job's stored tables and progress")
    parser.add_argument("--policies", nargs="*", help="access policy ids to release")
    args = parser.parse_args(argv)
    options = {k: v for k in ("root", "policies") if (v := getattr(args, k)) is not None}
    for name in options.keys() - inspect.signature(JOBS[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no --{name}")
    spark = SparkSession.builder.appName(f"fhirloom-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source_dir, **options)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.save(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
