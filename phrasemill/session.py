"""SparkSession builder and the default configuration the jobs are tuned for."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text processing is CPU-intensive, so avoid coalescing small shuffles into fewer partitions than cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A single job has more stages than fit in the default codegen cache, and streams rerun them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode runs in a single JVM, where throughput matters more than short GC pauses.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.buffer.pageSize": "4m",
}

# Use RocksDB because the deduplication state holds every message ID and outgrows the heap on a production feed.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` local threads, or on the master set by ``spark-submit``.

    The library works with any session; these settings do not affect results.
    """
    if local_cores:
        parallelism_settings = {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
        deployment_settings = LOCAL_SETTINGS | parallelism_settings
    else:
        deployment_settings = CLUSTER_SETTINGS
    merged_settings = {**SETTINGS, **deployment_settings, **(settings or {})}
    return (
        SparkSession.builder.appName("phrasemill")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session, which has one disk, may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{Path(tempfile.gettempdir()).resolve()}"


def task_count(spark: SparkSession, total_size: int | None, size_per_task: int) -> int:
    """Return the number of tasks needed to process ``total_size`` at ``size_per_task`` each, at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_size or 0) / size_per_task),
    )
