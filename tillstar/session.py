"""Session settings and shared storage.

``build_session`` gives a session tuned for the jobs in this package:
adaptive execution (runtime join choice, partition coalescing, skew-join
splitting) on, ANSI semantics on, the web UI off, streaming state in RocksDB. ``storage_root`` names the
shared folder where jobs write layer tables and cut lineage: the cluster's
``spark.checkpoint.dir``. A local session without one gets a fresh
temporary folder; a cluster session without one is an error, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming dedup keeps every receipt id it has seen: keep that state in
    # RocksDB on local disk (checkpointed to shared storage), not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tillstar", extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tillstar-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def cut_lineage(df):
    """Materialise ``df`` once in the shared checkpoint folder (reliable
    checkpoint) so later reads do not recompute its lineage."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
