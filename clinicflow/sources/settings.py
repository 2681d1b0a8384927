"""Session settings for running the jobs on a large cluster.

The jobs never change session settings themselves; the session is the
caller's. These are the values they were designed for: adaptive execution on
(partition coalescing, skew-join splitting, runtime broadcast choice), input
splits and shuffle partitions sized so one task handles about 256 MB, output
files capped in rows, and a modest broadcast threshold, so only small per-key
aggregates and the staff table are ever broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024

CLUSTER_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.files.maxRecordsPerFile": "20000000",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 200) -> int:
    """Initial shuffle partitions so each holds about ``target_bytes`` of the largest input.

    Adaptive execution then coalesces the partitions of smaller stages, so
    sizing for the largest shuffle (the appointment fact) is safe for all.
    100 TB of input gives about 400,000 partitions.
    """
    return max(minimum, math.ceil(input_bytes / target_bytes))


def cluster_session(
    app_name: str = "clinicflow", input_bytes: int | None = None, extra: dict[str, str] | None = None
) -> SparkSession:
    """A session with :data:`CLUSTER_SETTINGS`, shuffle partitions sized for ``input_bytes``, and ``extra``."""
    settings = dict(CLUSTER_SETTINGS)
    if input_bytes is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    settings.update(extra or {})
    builder = SparkSession.builder.appName(app_name)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
