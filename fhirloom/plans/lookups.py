"""Jobs over the lookups: the code map and the CURIE prefixes of external ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fhirloom.operators.identifiers import curie_prefixes
from fhirloom.operators.terminology import codings_by_local_code, concept_mappings
from fhirloom.sources.tables import read_source


def concept_mappings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return concept_mappings(read_source(spark, source_dir, "harmony"))


def codings_by_local_code_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return codings_by_local_code(read_source(spark, source_dir, "harmony"))


def curie_prefixes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return curie_prefixes(
        read_source(spark, source_dir, "study_external_id"),
        read_source(spark, source_dir, "subject_external_id"),
    )
