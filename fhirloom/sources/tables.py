"""Scans of source tables and lookups with their declared schemas.

A declared schema binds columns by name and keeps codes as text, so a code
such as ``0000101`` never turns into a number.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.catalog import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Full scan of one named table under ``source_dir`` (``<name>.parquet``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_if_supplied(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """The table, or None if it does not exist; one that cannot be read is an error."""
    try:
        return read_source(spark, source_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_catalog_table(spark: SparkSession, table_name: str, name: str) -> DataFrame:
    """A source kept as a catalog table (``spark.table``), shaped to its declaration.

    Columns are bound by name and cast to their declared types with
    ``try_cast``; a declared column the table lacks reads as NULL.
    """
    df = spark.table(table_name)
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in SCHEMAS[name].fields:
        if f.name.lower() in present:
            cols.append(F.col(f"`{present[f.name.lower()]}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_sources(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_source(spark, source_dir, n) for n in names}


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a derived relation for SQL users without storing it (a temporary view)."""
    df.createOrReplaceTempView(name)
    return df
