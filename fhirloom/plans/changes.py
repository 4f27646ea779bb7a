"""The policy change feed: newest state per policy, feed checks, incremental refresh.

Each feed row is the full new state of one policy as of ``changed_at``.
Rows may arrive late or twice; the newest state wins by ``changed_at``,
then by ``change_id``, whatever the arrival order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.catalog import ACCESS_POLICY
from fhirloom.config import BuildConfig, config_for
from fhirloom.functions.curie import fails_uri_or_curie
from fhirloom.plans.consent import build_consent
from fhirloom.plans.resources import (
    RESOURCE_COLUMNS,
    build_and_store,
    read_resource_inputs,
    read_resources,
    write_resources,
)
from fhirloom.session import run_dir
from fhirloom.sources.store import read_current, write_version
from fhirloom.sources.tables import read_source

POLICY_VALUES = [c for c in ACCESS_POLICY.columns if c != "access_policy_id"]
LATEST_COLUMNS = ["access_policy_id", "change_id", "changed_at", *POLICY_VALUES]
KEY = ["id", "resource_type"]


def latest_policy_changes(changes: DataFrame) -> DataFrame:
    """The newest row of each policy: greatest ``changed_at``, then ``change_id``.

    One aggregation with ``max_by``: each task keeps only its newest row
    per policy before the shuffle, so a busy policy costs nothing extra and
    redelivered copies collapse for free.
    """
    newest = changes.groupBy("access_policy_id").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in LATEST_COLUMNS[1:]]),
            F.struct("changed_at", "change_id"),
        ).alias("r")
    )
    return newest.select("access_policy_id", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS[1:]])


def change_reasons(changes: DataFrame) -> DataFrame:
    """``(change_id, access_policy_id, reasons)`` for changes failing an in-row rule."""
    rules = [
        F.when(F.col("access_policy_id").isNull(), F.lit("null:access_policy_id")),
        F.when(F.col("data_use_permission").isNull(), F.lit("null:data_use_permission")),
        F.when(fails_uri_or_curie(F.col("data_use_accession")), F.lit("curie:data_use_accession")),
        F.when(fails_uri_or_curie(F.col("website")), F.lit("uri:website")),
    ]
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*rules))))
    judged = changes.select("change_id", "access_policy_id", reasons.alias("reasons"))
    return judged.where(F.size("reasons") > 0)


def as_policies(latest: DataFrame) -> DataFrame:
    """Newest states shaped as ``access_policy`` rows."""
    return latest.select(*ACCESS_POLICY.columns)


def upsert_resources(current: DataFrame, changed: DataFrame) -> DataFrame:
    """Current rows whose key no changed row has, plus every changed row.

    Rows of changed keys are removed with an anti join on the changed keys.
    """
    keys = changed.select(*[F.col(k).alias(f"_{k}") for k in KEY]).distinct()
    cond = reduce(lambda a, b: a & b, [current[k] == keys[f"_{k}"] for k in KEY])
    kept = current.join(keys, cond, "left_anti")
    return kept.select(*RESOURCE_COLUMNS).unionByName(changed.select(*RESOURCE_COLUMNS))


def changed_consents(changes: DataFrame, harmony: DataFrame, cfg: BuildConfig) -> DataFrame:
    """Consent documents of every policy in the feed, in its newest state.

    The newest states are written once, since the refresh reads the documents
    twice: for their keys and for themselves.
    """
    latest = as_policies(latest_policy_changes(changes))
    path = write_version(latest, run_dir(changes.sparkSession, "latest_policies"))
    stored = changes.sparkSession.read.schema(latest.schema).parquet(path)
    return build_consent(stored, harmony, cfg, unique_ids=True)


def refresh_stored(
    spark: SparkSession, root: str, changes: DataFrame, harmony: DataFrame, cfg: BuildConfig
) -> DataFrame:
    """Write the refreshed table as a new version, then make it current.

    The old version stays intact if any step fails: readers only move to
    the new folder once it is committed.
    """
    current = read_resources(spark, root)
    refreshed = upsert_resources(current, changed_consents(changes, harmony, cfg))
    write_resources(refreshed, root)
    return read_resources(spark, root)


def normalized(resources: DataFrame) -> DataFrame:
    """Resources with the build time removed from the text, hashed for comparison."""
    text = F.regexp_replace(F.col("resource"), r'"lastUpdated":"[^"]*",?', "")
    return resources.select(*KEY, F.sha2(F.coalesce(text, F.lit("\u0000null")), 256).alias("_h"))


def diff_resource_builds(old: DataFrame, new: DataFrame) -> DataFrame:
    """``added``, ``removed`` or ``changed`` per ``(id, resource_type)``.

    Each side is reduced to a count per key and document hash, and the two
    are compared with a full outer join, so no key's documents are ever
    collected into one list.
    """
    a = normalized(old).groupBy(*KEY, "_h").agg(F.count(F.lit(1)).alias("_old"))
    b = normalized(new).groupBy(*KEY, "_h").agg(F.count(F.lit(1)).alias("_new"))
    b = b.select(*[F.col(k).alias(f"_b_{k}") for k in KEY], F.col("_h").alias("_b_h"), "_new")
    cond = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in KEY] + [F.col("_h") == F.col("_b_h")]
    both = a.join(b, reduce(lambda x, y: x & y, cond), "full_outer")
    keyed = both.select(
        *[F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) for k in KEY], "_old", "_new"
    )
    per_key = keyed.groupBy(*KEY).agg(
        F.max(F.col("_old").isNotNull()).alias("in_old"),
        F.max(F.col("_new").isNotNull()).alias("in_new"),
        F.max(F.coalesce(F.col("_old"), F.lit(0)) != F.coalesce(F.col("_new"), F.lit(0))).alias(
            "differs"
        ),
    )
    change = (
        F.when(~F.col("in_old"), F.lit("added"))
        .when(~F.col("in_new"), F.lit("removed"))
        .when(F.col("differs"), F.lit("changed"))
    )
    return per_key.select(*KEY, change.alias("change")).where(F.col("change").isNotNull())


def latest_policy_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_policy_changes(read_source(spark, source_dir, "policy_change"))


def validate_policy_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine failing changes in a new run folder and return them."""
    failing = change_reasons(read_source(spark, source_dir, "policy_change"))
    path = write_version(failing, run_dir(spark, "policy_change_quarantine"))
    return spark.read.parquet(path).select("change_id", "access_policy_id", "reasons")


def upsert_resources_incremental_job(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the resource table at ``root`` from the change feed; build it first if it is new."""
    cfg = config_for(spark)
    tables = read_resource_inputs(spark, source_dir)
    root = root or run_dir(spark, "fhir_resource")
    if read_current(spark, root) is None:
        build_and_store(spark, tables, root, cfg)
    changes = read_source(spark, source_dir, "policy_change")
    return refresh_stored(spark, root, changes, tables["harmony"], cfg)


def diff_resource_builds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diff the full build against its incremental refresh, both as stored versions."""
    cfg = config_for(spark)
    tables = read_resource_inputs(spark, source_dir)
    root = run_dir(spark, "fhir_resource")
    old = build_and_store(spark, tables, root, cfg)
    changes = read_source(spark, source_dir, "policy_change")
    new = refresh_stored(spark, root, changes, tables["harmony"], cfg)
    return diff_resource_builds(old, new)
