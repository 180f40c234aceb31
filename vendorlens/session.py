"""Session settings and materialisation helpers.

Jobs reuse an intermediate result several times (the per-vendor pairs feed
the fit, the scoring and the threshold), so they materialise it once. A
checkpoint in the cluster's shared checkpoint folder cuts the lineage, so a
lost executor does not force a recomputation from the raw scan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time; UTC keeps dates and timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Let Spark delete the checkpoint files it wrote once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "vendorlens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str | None:
    """The shared folder for checkpoints and scratch tables.

    It is the session's ``spark.checkpoint.dir``. Only in local mode, where
    there is no cluster, is a private temporary folder created when the
    setting is absent.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vendorlens-ckpt-"))
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Uses a reliable checkpoint in the shared checkpoint folder. On a cluster
    that setting is required: rows kept by executors alone would be computed
    again, judge calls included, when one is lost.
    """
    if shared_root(df.sparkSession) is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    # Writing a checkpoint runs the plan a second time unless it is cached,
    # so the rows are cached for the duration of the write.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def scratch_database(spark: SparkSession, prefix: str = "vendorlens") -> str:
    """Create a fresh database under the shared folder and return its name.

    Jobs that demonstrate catalog steps (create, alter, overwrite) work in a
    database of their own, so runs never see each other's tables.
    """
    root = shared_root(spark)
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    if root is None:
        spark.sql(f"CREATE DATABASE {name}")
    else:
        location = f"{root.rstrip('/')}/databases/{name}"
        spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared folder, for stream checkpoints and sinks."""
    root = shared_root(spark)
    if root is None:
        raise RuntimeError("spark.checkpoint.dir must be set to run streaming jobs on a cluster")
    return "/".join([root.rstrip("/"), "scratch", uuid.uuid4().hex[:12], *parts])
