"""Session settings for the jobs and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job session starts with unless the caller already set them.
# Adaptive execution re-plans joins and coalesces small shuffle partitions at
# run time and splits skewed join partitions. Live jobs keep their state in
# RocksDB (off the JVM heap, spilling to local disk) and checkpoint only the
# changes of each micro-batch, so state of millions of keys fits executors.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str, master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session for a job, with ``DEFAULT_CONF`` under any caller settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Where it is unset, a session on one machine gets a temporary folder. On a
    cluster no executor but one would see that folder, so it is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
        root = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh checkpoint location for one run of stream ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``frame`` written once as a table in the shared folder and read back.

    Later steps read the table, so a lost executor never repeats the work
    before it. The tables live as long as other checkpoints do. Tables of ids
    that are written again and again do better with ``snappy``, which needs
    less memory outside the heap.
    """
    path = new_checkpoint(frame.sparkSession, name)
    frame.write.option("compression", compression).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stable_checkpoint(spark: SparkSession, name: str, *places: str | None) -> str:
    """The checkpoint location of stream ``name`` from and to the same ``places``, run after run."""
    digest = hashlib.sha256("\n".join(place or "" for place in places).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{name}-{digest}"
