"""Session settings and the shared scratch location.

Jobs that must write intermediate results (lineage cuts, staged table
versions) write under the folder the cluster names in
``spark.checkpoint.dir``, or below /tmp on the default filesystem.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that suit the tracker's plans: adaptive execution for runtime
# coalescing and skew splitting, UTC session clock, no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName("pricelake")
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def import_on_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder that this process has it from.

    A cluster whose workers don't have that folder needs the package
    installed or sent with the job (``--py-files``).
    """
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if top not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, top])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session. Where it is unset, a new folder below /tmp on the
    session's default filesystem becomes the checkpoint directory; that
    filesystem is shared on a cluster, and local in local mode.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        hadoop = sc._jvm.org.apache.hadoop.fs
        fs = hadoop.FileSystem.get(sc._jsc.hadoopConfiguration())
        if fs.getScheme() == "file" and not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = fs.makeQualified(hadoop.Path(f"/tmp/checkpoints/pricelake-{uuid.uuid4().hex[:12]}")).toString()
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root (not yet created)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/pricelake-{name}-{uuid.uuid4().hex[:12]}"
