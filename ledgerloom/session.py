"""Session settings the jobs are designed around.

The jobs leave the physical strategy to Spark; these settings make the
adaptive planner's choices fit large inputs:

* adaptive execution with skew-join splitting and partition coalescing, so
  a file or beneficiary holding a large share of rows is split at run time
  and small shuffles do not spawn thousands of empty tasks;
* 256 MB scan splits and shuffle targets, so a task's input fits executor
  memory with room for the wide ``cells`` arrays;
* at most 256 workbooks (and 64 MB) per Arrow batch handed to the decoder,
  so one Python worker never holds more than a bounded slice of raw bytes;
* UTC session time, so timestamp arithmetic does not depend on the host;
* Spark removes the checkpoint files of staged tables once nothing refers
  to them, so repeated runs do not fill the shared checkpoint storage.

Size ``spark.sql.shuffle.partitions`` as (largest shuffle in bytes) / 256 MB;
adaptive coalescing trims it down for smaller runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app: str = "ledgerloom", master: str | None = None, shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """A session with ``CLUSTER_CONF`` applied; ``extra`` settings win."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
