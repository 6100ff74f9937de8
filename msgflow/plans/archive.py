"""Keeping the records of all topics for good."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from msgflow.session import new_run_dir
from msgflow.sources.tables import Catalog
from msgflow.sources.topics import stream_topic
from msgflow.streaming.archive import RecordArchive
from msgflow.streaming.jobs import batch_job
from msgflow.streaming.runner import StreamJob

TOPICS = ("declaration_msgs", "trial_declaration_msgs", "receipt_msgs", "tracking_msgs", "metric_msgs", "change_msgs")


def archive_job(
    spark: SparkSession,
    folder: str,
    run_dir: str | None = None,
    catalog: Catalog | None = None,
    max_per_trigger: int | None = None,
    archive: RecordArchive | None = None,
) -> StreamJob:
    """Add the records of all topics to one archive, by default below ``run_dir``, as they arrive."""
    cat = catalog or Catalog(spark, folder)
    root = run_dir or new_run_dir(spark, "archive")
    archive = archive or RecordArchive(f"{root}/archive")
    streams = [stream_topic(spark, cat.topic(name), "earliest", max_per_trigger) for name in TOPICS]
    return batch_job(reduce(DataFrame.unionByName, streams), archive.add, root, lambda: archive.read(spark))


def archive_topics_stream(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """The archive after all records that have arrived by now: each record once, its bytes unchanged."""
    return archive_job(spark, folder, run_dir, catalog).run()


# Jobs that take a session and a table folder.
JOBS = ("archive_topics_stream",)

# Streaming jobs that can be kept running, by the name of the job that runs them once.
STREAMS = {"archive_topics_stream": archive_job}
