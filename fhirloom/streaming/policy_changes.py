"""Consent documents kept current from the policy change feed, read as a stream.

The newest state of each policy is a streaming aggregation: Spark's state
store keeps, per policy, the row with the greatest ``(changed_at,
change_id)``, and in update mode each micro-batch emits only the policies
whose newest state changed. There is no watermark, because a change that
arrives days late must still win when it is newest; the state is one row
per policy. Each micro-batch rebuilds the Consent documents of those
policies and appends them, once per batch, to the table's changes; nothing
already stored is rewritten. Readers merge the newest document of each
changed policy over the first build, and ``publish_consent`` stores that
merge as the table's new version. Progress and state live in the query's
checkpoint, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fhirloom.catalog import POLICY_CHANGE
from fhirloom.config import BuildConfig, config_for
from fhirloom.plans.changes import LATEST_COLUMNS, as_policies, change_reasons, upsert_resources
from fhirloom.plans.consent import build_consent
from fhirloom.plans.resources import RESOURCE_COLUMNS
from fhirloom.session import run_dir
from fhirloom.sources.store import append_batch, read_batches, read_current, write_version
from fhirloom.sources.streams import stream_source
from fhirloom.sources.tables import read_source, table_path


def newest_states(changes: DataFrame) -> DataFrame:
    """Streaming form of the newest row per policy (state kept by Spark)."""
    newest = changes.groupBy("access_policy_id").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in LATEST_COLUMNS[1:]]),
            F.struct("changed_at", "change_id"),
        ).alias("r")
    )
    return newest.select("access_policy_id", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS[1:]])


def start_consent_stream(
    spark: SparkSession,
    changes_path: str,
    access_policy: DataFrame,
    harmony: DataFrame,
    root: str,
    cfg: BuildConfig,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; ``current_consent`` reads the documents it keeps under ``root``.

    They are first built from ``access_policy``, unless that was done by an
    earlier run on ``root``.
    """
    if read_current(spark, f"{root}/first_build") is None:
        write_version(build_consent(access_policy, harmony, cfg), f"{root}/first_build")

    def append(batch: DataFrame, batch_id: int) -> None:
        # The batch's new states are written once, so the document build
        # reads them back instead of re-running the stateful step.
        updated = spark.read.parquet(write_version(batch, f"{root}/updates/batch-{batch_id}"))
        append_batch(build_consent(as_policies(updated), harmony, cfg, unique_ids=True), f"{root}/changed", batch_id)

    stream = newest_states(stream_source(spark, changes_path, POLICY_CHANGE, files_per_trigger))
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_consent(spark: SparkSession, root: str) -> DataFrame:
    """The first build with every changed policy's newest document merged over it."""
    schema = ", ".join(f"{c} string" for c in RESOURCE_COLUMNS)
    newest = (
        read_batches(spark, f"{root}/changed", schema)
        .groupBy("id")
        .agg(F.max_by(F.struct(*RESOURCE_COLUMNS), "batch_id").alias("r"))
        .select("r.*")
    )
    return upsert_resources(read_current(spark, f"{root}/first_build", RESOURCE_COLUMNS), newest)


def publish_consent(spark: SparkSession, root: str) -> DataFrame:
    """Store the current documents as the new version of ``<root>/consent`` and return it."""
    write_version(current_consent(spark, root), f"{root}/consent")
    return read_current(spark, f"{root}/consent", RESOURCE_COLUMNS)


def stream_policy_changes_to_consent_job(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Take in the changes that arrived since the last run on ``root``, then publish.

    Without ``root`` the job starts afresh in a new folder.
    """
    root = root or run_dir(spark, "consent_stream")
    query = start_consent_stream(
        spark,
        table_path(source_dir, "policy_change"),
        read_source(spark, source_dir, "access_policy"),
        read_source(spark, source_dir, "harmony"),
        root,
        config_for(spark),
    )
    query.awaitTermination()
    return publish_consent(spark, root)


def start_change_quarantine_stream(
    spark: SparkSession,
    changes_path: str,
    root: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Quarantine failing feed rows as they arrive, into ``<root>/quarantine``.

    The rules are per row, so the stream needs no state; the Parquet file
    sink with a checkpoint writes each micro-batch exactly once, and the
    quarantine holds the same rows a batch run over the whole feed finds.
    """
    failing = change_reasons(stream_source(spark, changes_path, POLICY_CHANGE, files_per_trigger))
    writer = (
        failing.writeStream.format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/quarantine_checkpoint")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
