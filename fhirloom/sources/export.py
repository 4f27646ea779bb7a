"""Exports of the resource table, written by the executors, never collected.

* JSON Lines per table: one object per row with the document nested, not
  quoted, and NULL columns kept as JSON null.
* NDJSON payloads: each document alone on its line, one folder per
  resource type, ready for a FHIR server's bulk import.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TABLE_NAME = "fhir_resource"
DEFAULT_RECORDS_PER_FILE = 1_000_000


def json_line(columns: list[str], document: str) -> Column:
    """One JSON object: ``columns`` as strings or null, then the document spliced in.

    ``to_json`` keeps the null columns; its closing brace is replaced by
    the document, which is already JSON text and must not be quoted again.
    """
    head = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    body = F.coalesce(F.col(document), F.lit("null"))
    return F.concat(
        head.substr(F.lit(1), F.length(head) - 1), F.lit(f',"{document}":'), body, F.lit("}")
    )


def export_table_json(df: DataFrame, out_dir: str, table_name: str = DEFAULT_TABLE_NAME) -> str:
    """Write ``df`` as one JSON Lines folder named after the table; return its path."""
    path = f"{out_dir.rstrip('/')}/{table_name}"
    keys = [c for c in df.columns if c != "resource"]
    df.select(json_line(keys, "resource").alias("value")).write.mode("errorifexists").text(path)
    return path


def read_json_lines(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.text(path).select(
        F.lit(table_name).alias("table_name"), F.col("value").alias("line")
    )


def export_payloads(
    df: DataFrame,
    out_dir: str,
    records_per_file: int = DEFAULT_RECORDS_PER_FILE,
    compression: str | None = None,
    type_column: str = "resource_type",
    document_column: str = "resource",
) -> str:
    """Write each document alone per line, in one folder per resource type.

    ``compression`` (such as ``gzip``) compresses each file; the cap only
    decides how lines are split into files.
    """
    path = f"{out_dir.rstrip('/')}/payloads"
    writer = (
        df.select(F.col(type_column).alias("resource_type"), F.col(document_column).alias("value"))
        .write.mode("errorifexists")
        .partitionBy("resource_type")
        .option("maxRecordsPerFile", records_per_file)
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    return path


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("basePath", path)
        .text(f"{path}/resource_type=*")
        .select(F.col("resource_type").cast("string"), F.col("value").alias("line"))
    )
