"""Spark session settings and the shared folder for written tables.

Jobs that write tables (conformed extracts, merged tables, stream state,
scheduled reports) put them below the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors and survives
the loss of any one of them, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "quoteline.output.dir"

# Settings the jobs are tuned for. AQE re-plans joins from runtime sizes
# (broadcasting a side only when it is measured small), coalesces small
# shuffle partitions and splits skewed ones. Stream state lives in RocksDB,
# so de-duplication state for every key is kept on local disk, not the heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "quoteline",
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf.update({"spark.sql.shuffle.partitions": str(shuffle_partitions), "spark.ui.enabled": "false"})
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises if none is set."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; jobs that write tables need a shared folder")
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root or fallback)
    return checkpoint_root(spark)


def output_root(spark: SparkSession) -> str:
    """Where jobs keep their results: the folder that ``quoteline.output.dir`` names, else the checkpoint folder."""
    return spark.conf.get(OUTPUT_CONF, None) or checkpoint_root(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "quoteline", *parts)


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    return work_path(spark, *parts, uuid.uuid4().hex)
