"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on. Timestamps in the inputs are UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming deduplication keeps one key per count line: keep it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "areatally") -> SparkSession:
    """A local session with the settings the jobs expect (tests, notebooks)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions",
                             str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that materialise intermediate tables or write outputs without an
    explicit location use this folder, because on a cluster it is the one
    place every executor and the Spark driver can reach. It must be set by whoever
    creates the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example an object-store prefix) before running this job")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/areatally/{name}-{uuid.uuid4().hex[:12]}"
