"""Export jobs: the resource table as JSON Lines and as NDJSON payloads, tables as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fhirloom.catalog import ACCESS_POLICY
from fhirloom.config import config_for
from fhirloom.plans.resources import build_and_store, read_resource_inputs
from fhirloom.session import run_dir
from fhirloom.sources.csv import read_csv, write_csv
from fhirloom.sources.export import (
    DEFAULT_RECORDS_PER_FILE,
    DEFAULT_TABLE_NAME,
    export_payloads,
    export_table_json,
    read_json_lines,
    read_payloads,
)
from fhirloom.sources.tables import read_source


def stored_resources(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    return build_and_store(spark, read_resource_inputs(spark, source_dir), root, config_for(spark))


def export_resource_table_json_job(
    spark: SparkSession, source_dir: str, table_name: str = DEFAULT_TABLE_NAME
) -> DataFrame:
    """Build and store the resource table, export it as JSON Lines, return the lines."""
    root = run_dir(spark, "export")
    stored = stored_resources(spark, source_dir, f"{root}/table")
    path = export_table_json(stored, f"{root}/json", table_name)
    return read_json_lines(spark, path, table_name)


def export_resource_payloads_ndjson_job(
    spark: SparkSession, source_dir: str, records_per_file: int = DEFAULT_RECORDS_PER_FILE
) -> DataFrame:
    """Build and store the resource table, write NDJSON per type, return the lines."""
    root = run_dir(spark, "export")
    stored = stored_resources(spark, source_dir, f"{root}/table")
    path = export_payloads(stored, f"{root}/ndjson", records_per_file)
    return read_payloads(spark, path)


def write_tables_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write access_policy as a headed CSV and return it read back as text."""
    path = write_csv(read_source(spark, source_dir, "access_policy"), f"{run_dir(spark, 'csv')}/access_policy")
    return read_csv(spark, path, ACCESS_POLICY.schema)
