import os

from fhirloom.config import BuildConfig
from fhirloom.session import run_dir
from fhirloom.sources.tables import read_source
from fhirloom.streaming import policy_changes as pcs


def _split_by_arrival(spark, source, name, order, parts, out):
    """Write a table as several files in arrival order, one per future micro-batch."""
    from pyspark.sql import functions as F
    from pyspark.sql import Window

    df = read_source(spark, source, name)
    ranked = df.withColumn("_n", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        p = f"{out}/part{i}"
        ranked.where(F.col("_n") == i).drop("_n").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage_files(paths, landing):
    """Make split files visible in the landing folder, in order."""
    import glob
    import shutil

    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths):
        for j, f in enumerate(sorted(glob.glob(f"{p}/*.parquet"))):
            shutil.copy(f, f"{landing}/f{i:03d}-{j}.parquet")


def test_change_quarantine_stream_equals_batch(spark, odd_dir):
    from fhirloom.plans.changes import change_reasons
    from fhirloom.sources.tables import table_path

    root = run_dir(spark, "quarantine-stream")
    pcs.start_change_quarantine_stream(spark, table_path(odd_dir, "policy_change"), root).awaitTermination()
    streamed = spark.read.parquet(f"{root}/quarantine")
    batch = change_reasons(read_source(spark, odd_dir, "policy_change"))
    def key(r):
        return (r.change_id, r.access_policy_id or "", tuple(r.reasons))

    assert sorted(map(key, streamed.collect())) == sorted(map(key, batch.collect()))
    assert batch.count() > 0


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}
