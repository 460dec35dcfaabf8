"""Session settings and the shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and shuffle
# sizes at run time (broadcasting only sides measured to be small, splitting skewed
# join partitions), times are handled in UTC, and streaming state lives in RocksDB
# (off the JVM heap, spilling to local disk, checkpointed incrementally).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "streamtally", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``).

    Checkpoints, stream state and job outputs that must survive executor loss go
    here, never to a machine-local temporary folder.  Only a local-mode session
    (one machine, nothing to share) without a configured folder gets a fresh
    temporary one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamtally-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's output or state inside the shared folder."""
    return "/".join([shared_dir(spark), "streamtally", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder inside the shared folder (for a fresh stream state)."""
    return job_dir(spark, *parts, uuid.uuid4().hex)
