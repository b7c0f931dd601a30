"""Spark settings for running the jobs on a large cluster.

The jobs themselves never hard-code parallelism. These settings size the
shuffle from the cluster and the input, keep adaptive execution on (it
coalesces small shuffle partitions, splits skewed ones, and turns joins with
a small side into broadcasts only after measuring that side), and pin the
session time zone to UTC, the zone every day boundary in the data uses.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per input split.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(total_cores: int, input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` task slots reading about ``input_bytes``.

    The initial shuffle partition count is enough for ``partition_bytes`` per
    partition of the input (at least three waves of tasks); adaptive execution
    then coalesces what turns out small. Broadcast joins are left to adaptive
    execution, which sees the real size of each side at run time.
    """
    by_size = math.ceil(input_bytes / partition_bytes)
    partitions = max(3 * total_cores, by_size)
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Set runtime SQL settings on an existing session (the state store provider must be set at start)."""
    for key, value in conf.items():
        if key != "spark.sql.streaming.stateStore.providerClass":
            spark.conf.set(key, value)
    return spark
