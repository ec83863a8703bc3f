"""Session settings and shared folders.

Jobs never pick a machine-local folder on their own: anything they persist (result
tables, stream checkpoints, lineage cuts) goes under the shared folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "rivulet", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, RocksDB state."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        # Streamed sessions are merged within each task before their rows are shuffled.
        .config("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``; fails if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for results and checkpoints")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/rivulet/{name}/{uuid.uuid4().hex}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Per-key stateful processors need the RocksDB state store; set it unless already set."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def default_segments(spark: SparkSession) -> int:
    """Default number of order-range segments for skew-proof scans: the shuffle width."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def ensure_shared_root(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the checkpoint folder only when the session names none
    (as in local tests); otherwise keep the cluster's setting."""
    try:
        return shared_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return shared_root(spark)
