from fhirloom.session import run_dir
from fhirloom.sources.store import append_batch, read_batches, read_current, write_version


def test_replayed_batch_is_written_once(spark):
    root = run_dir(spark, "batches-test")
    df = spark.range(5).selectExpr("cast(id as string) as v")
    assert append_batch(df, root, 0)
    assert not append_batch(df, root, 0)
    # A folder written without being recorded (a failed attempt) is never read.
    df.write.parquet(f"{root}/data/batch_id=1/attempt=partial")
    assert append_batch(spark.range(2).selectExpr("cast(id as string) as v"), root, 1)
    assert read_batches(spark, root, "v string").count() == 7


def test_current_version_moves_only_on_commit(spark):
    root = run_dir(spark, "versions-test")
    assert read_current(spark, root) is None
    write_version(spark.range(3), root)
    # An uncommitted folder beside the versions does not become current.
    spark.range(10).write.parquet(f"{root}/data/unfinished")
    assert read_current(spark, root).count() == 3
    write_version(spark.range(4), root)
    assert read_current(spark, root).count() == 4


def test_version_numbers_outlive_a_clock_set_back(spark, monkeypatch):
    from datetime import datetime, timezone

    from fhirloom.sources import store

    class EarlierClock:
        @staticmethod
        def now(zone):
            return datetime(2001, 1, 1, tzinfo=timezone.utc)

    root = run_dir(spark, "clock-test")
    write_version(spark.range(3), root)
    monkeypatch.setattr(store, "datetime", EarlierClock)
    write_version(spark.range(5), root)
    assert read_current(spark, root).count() == 5
