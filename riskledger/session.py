"""Session settings and shared storage locations.

Jobs read timestamps as UTC wall-clock times, so :func:`ensure_utc` pins the
session time zone. Intermediate tables that must survive executor loss go
under the cluster's shared ``spark.checkpoint.dir``; a private folder is only
made when running on a local master with no checkpoint dir configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Private folders made for local sessions without a checkpoint dir.
_LOCAL_ROOTS: dict[int, str] = {}


def build_session(master: str | None = None, app: str = "riskledger",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: AQE with skew-join
    and partition coalescing, UTC, Arrow batches for the few pandas steps."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Read and render timestamps as UTC wall-clock times."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the master is local (tests, a laptop), a fresh
    private folder is made and registered; on a cluster an unset value is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = _LOCAL_ROOTS.get(id(sc)) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a shared folder of the cluster")
        root = tempfile.mkdtemp(prefix="riskledger-")
        _LOCAL_ROOTS[id(sc)] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the checkpoint root; ``fresh`` appends a unique suffix
    so a run never reuses another run's files."""
    path = os.path.join(checkpoint_root(spark), "riskledger", *parts)
    if fresh:
        path = f"{path}-{uuid.uuid4().hex[:12]}"
    return path
