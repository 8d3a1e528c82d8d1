"""Spark session setup with configuration tuned for the jobs. They also run on any other session."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join keys even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Concurrent steps share the cores instead of queueing behind each other's stages.
    "spark.scheduler.mode": "FAIR",
    # No session adds its own artifacts, so generated code can skip remote class loading.
    "spark.sql.artifact.isolation.enabled": "false",
    # Each training fold reuses more generated classes than Spark's default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # By default, glibc releases the memory of NumPy's temporary arrays to the OS, causing page faults on every reuse.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(64 << 20),
}
# Applied only in local mode on Linux. On a cluster, these settings are left to the administrator.
LOCAL_SPARK_CONF = {
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.python.unix.domain.socket.enabled": "true",
}


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit determines it."""
    local_conf = (
        LOCAL_SPARK_CONF
        if sys.platform == "linux" and master and master.startswith("local")
        else {}
    )
    builder = SparkSession.builder.appName("matchframe").config(
        map={**SPARK_CONF, **local_conf, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
