"""Spark session settings the library is tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that matter for this workload on any cluster size.
RECOMMENDED_CONF = {
    # Re-plan at every shuffle: coalesce small partitions, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dates are calendar dates and load times carry no zone; pin the session zone.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "lendspark",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` so that one partition of the largest shuffle fits
    comfortably in executor memory (AQE coalesces the excess).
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


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming a local one only for a local session.

    A cluster names a shared, reliable folder in ``spark.checkpoint.dir``; that
    setting always wins.  Only a ``local`` session without one (a laptop or a
    test) gets a fresh folder on this machine, so ``DataFrame.checkpoint`` has
    somewhere to write.  A cluster session without the setting is refused:
    executors could not read back a folder that lives on one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="lendspark-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
