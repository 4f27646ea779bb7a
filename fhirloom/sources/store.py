"""Stored tables that are replaced by writing a new version, then committing it.

A table lives in a folder: each write goes to a new folder under ``data``,
and only after it has fully succeeded is it appended to the table's
``_commits`` log under the next version number. Readers take the highest
committed version, so a failed write leaves the current table intact, and
nothing is ever deleted in place. A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS_SCHEMA = "version long, committed_at timestamp, path string"
BATCHES_SCHEMA = "batch_id long, committed_at timestamp, attempt string"


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A log's entries; none before the first entry is written."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _append_log(spark: SparkSession, log: str, **entry) -> None:
    """Append one line; logs are only ever appended to."""
    now = F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("committed_at")
    line = spark.range(1).select(*[F.lit(v).alias(k) for k, v in entry.items()], now)
    line.write.mode("append").json(log)


def write_version(
    df: DataFrame,
    root: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it."""
    path = f"{root.rstrip('/')}/data/{uuid.uuid4().hex}"
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    last = _last_commit(df.sparkSession, root)
    version = last["version"] + 1 if last else 1
    _append_log(df.sparkSession, f"{root.rstrip('/')}/_commits", version=version, path=path)
    return path


def _last_commit(spark: SparkSession, root: str):
    log = _read_log(spark, f"{root.rstrip('/')}/_commits", COMMITS_SCHEMA)
    return log.orderBy(F.desc("version"), F.desc("committed_at")).first()


def read_current(
    spark: SparkSession, root: str, columns: list[str] | None = None, fmt: str = "parquet"
) -> DataFrame | None:
    """The current version of the table, columns in ``columns`` order; None for a new table."""
    last = _last_commit(spark, root)
    if last is None:
        return None
    df = spark.read.format(fmt).load(last["path"])
    return df.select(*columns) if columns else df


def append_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Append one micro-batch to an append-only table, exactly once per batch id.

    The batch is written to a folder of its own and then recorded in the
    table's batch log. A replayed batch that is already recorded is skipped
    (False); one that failed before being recorded is written again to a new
    folder, and the unrecorded partial folder is never read.
    """
    spark, log = df.sparkSession, f"{root.rstrip('/')}/_batches"
    if not _read_log(spark, log, BATCHES_SCHEMA).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    attempt = f"a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/data/batch_id={batch_id}/attempt={attempt}")
    _append_log(spark, log, batch_id=batch_id, attempt=attempt)
    return True


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All recorded batches of an append-only table, with their ``batch_id``.

    Only the table's folder is named to Spark; the log picks the recorded
    attempts by a join, so neither passes through the driver.
    """
    log = _read_log(spark, f"{root.rstrip('/')}/_batches", BATCHES_SCHEMA)
    if log.isEmpty():
        return spark.createDataFrame([], f"{schema}, batch_id long")
    rows = spark.read.schema(f"{schema}, batch_id long, attempt string").parquet(f"{root.rstrip('/')}/data")
    return rows.join(log.select("attempt"), "attempt", "left_semi").drop("attempt")
