import pytest

from fhirloom.plans import changes

CASES = [
    (changes.latest_policy_changes_job, "newest_policy_states"),
    (changes.validate_policy_changes_job, "policy_change_rejects"),
    (changes.upsert_resources_incremental_job, "incremental_resources"),
    (changes.diff_resource_builds_job, "resource_build_changes"),
]


def test_latest_ignores_arrival_order_and_redelivery(spark):
    from datetime import datetime

    from fhirloom.catalog import POLICY_CHANGE

    def t(d):
        return datetime(2026, 1, d)

    rows = [
        # a late row that is newest wins; a redelivered copy counts once
        (1, t(5), t(9), "co-a", "late newest", None, "DUC:1", None, None, None),
        (2, t(3), t(4), "co-a", "older", None, "DUC:1", None, None, None),
        (2, t(3), t(4), "co-a", "older", None, "DUC:1", None, None, None),
        (3, t(2), t(2), "co-b", "tie low id", None, "DUC:1", None, None, None),
        (4, t(2), t(3), "co-b", "tie high id", None, "DUC:1", None, None, None),
    ]
    df = spark.createDataFrame(rows, POLICY_CHANGE)
    got = {r.access_policy_id: r.access_description for r in changes.latest_policy_changes(df).collect()}
    assert got == {"co-a": "late newest", "co-b": "tie high id"}


def test_upsert_is_idempotent(spark, sf_small):
    from fhirloom.config import BuildConfig
    from fhirloom.plans.resources import build_and_store, read_resource_inputs
    from fhirloom.session import run_dir
    from fhirloom.sources.tables import read_source

    cfg = BuildConfig()
    tables = read_resource_inputs(spark, sf_small)
    root = run_dir(spark, "upsert-test")
    build_and_store(spark, tables, root, cfg)
    feed = read_source(spark, sf_small, "policy_change")
    once = changes.refresh_stored(spark, root, feed, tables["harmony"], cfg)
    once_rows = sorted(map(tuple, once.collect()))
    twice = changes.refresh_stored(spark, root, feed, tables["harmony"], cfg)
    assert sorted(map(tuple, twice.collect())) == once_rows


def test_diff_reports_each_kind(spark):
    schema = "id string, resource_type string, access_policy_id string, resource string"

    def doc(v, ts="2026-01-01T00:00:00Z"):
        return '{"resourceType":"Consent","id":"x","meta":{"lastUpdated":"%s","profile":[""]},"v":"%s"}' % (ts, v)

    # Made-up builds: a kept key rebuilt later, a changed key, a key whose repeats
    # differ, a removed key and an added key.
    old = spark.createDataFrame(
        [
            ("a", "Consent", "a", doc("1")),
            ("b", "Consent", "b", doc("1")),
            ("c", "Consent", "c", doc("1")),
            ("c", "Consent", "c", doc("1")),
            ("d", "Consent", "d", doc("1")),
        ],
        schema,
    )
    new = spark.createDataFrame(
        [
            ("a", "Consent", "a", doc("1", "2027-01-01T00:00:00Z")),
            ("b", "Consent", "b", doc("2")),
            ("c", "Consent", "c", doc("1")),
            ("e", "Consent", "e", doc("1")),
        ],
        schema,
    )
    got = {(r.id, r.change) for r in changes.diff_resource_builds(old, new).collect()}
    assert got == {("b", "changed"), ("c", "changed"), ("d", "removed"), ("e", "added")}
