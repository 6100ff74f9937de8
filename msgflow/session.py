"""Spark session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for time parsing, adaptive execution so
# that joins can switch to broadcast at run time and skewed partitions are
# split, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "msgflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings above plus ``conf``.

    On a cluster leave ``master`` unset so that spark-submit decides, and size
    ``shuffle_partitions`` so that one shuffle partition stays near 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Streams keep their offsets there and
    jobs write re-readable intermediate results there, so that a lost executor
    never loses state that lived on one machine.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/msgflow-runs/{name}-{uuid.uuid4().hex}"
