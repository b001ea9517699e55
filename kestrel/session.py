"""Session settings and the shared working folder.

Every job in the library is a lazy DataFrame plan; this module only holds the
settings that let Catalyst and adaptive execution size shuffles, split skewed
partitions and pick join strategies at run time, plus the one place where a
job finds the shared folder it may write intermediate tables and streaming
progress to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every session running these jobs should carry. Adaptive execution
#: coalesces small shuffle partitions, splits skewed ones (hot users, hot
#: items, hot keys) and turns sort-merge joins into broadcast joins when a
#: side is measured to be small at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # HTML pages run to tens of kilobytes each; smaller Arrow batches keep a
    # parsing task's Python memory bounded.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "kestrel",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or join) a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (roughly shuffled bytes / 128 MB, e.g.
    tens of thousands for tens of terabytes) and let adaptive execution
    coalesce the small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints, streaming progress and intermediate tables go
    there, never to a machine-local temporary folder, so that a lost executor
    or a restarted driver can still read them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, a cluster file system) before running this job")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, one per run."""
    return f"{shared_dir(spark)}/kestrel-{label}-{uuid.uuid4().hex[:12]}"
