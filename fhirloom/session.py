"""Where jobs keep what they write between steps.

Jobs never use a machine-local folder: stored tables, quarantines and
checkpoints go under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a session in one process (a test, a laptop) gets
a folder of its own without that setting; on a cluster its absence is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

#: Steps whose jobs are submitted at the same time.
STEPS_AT_ONCE = 8
Result = TypeVar("Result")


def _configured(spark: SparkSession) -> str | None:
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a folder of its own only when unset."""
    configured = _configured(spark)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if configured:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if sc is None or not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="fhirloom-")
    if sc is not None:
        sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/fhirloom/{job}/{uuid.uuid4().hex}"


def together(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run steps that do not depend on each other, and return their results in order.

    Their Spark jobs share the cluster, so that small tables do not wait for large
    ones. If a step fails, its error is raised once the others have ended.
    """
    with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]
