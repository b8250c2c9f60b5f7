"""Session settings suited to the audit jobs, and the shared checkpoint folder."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings that matter for these jobs at scale: adaptive execution re-plans
# joins and coalesces small shuffle partitions at run time, and splits skewed
# join partitions (one registry target can hold a tenth of all links).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "128MB",
}


def build_session(app_name: str = "linkaudit", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress store it there, so that
    every executor sees it and it survives lost executors.  A session on one
    machine may leave the setting out; a folder in its warehouse location is
    then used and recorded in the setting.  On a cluster the setting is
    required, since the default location is a local path there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = spark.sparkContext.master
        if not re.match(r"local(\[[^]]*\])?$", master):
            raise ValueError(f"spark.checkpoint.dir must name a folder that all executors of {master} share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")
