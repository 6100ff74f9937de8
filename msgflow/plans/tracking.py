"""App tracking jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow.functions.time import epoch_seconds
from msgflow.operators.flatten import MESSAGE, OK, STATUS, TEXT, flatten, is_one_object, parse_messages, quarantine, unnest
from msgflow.operators.layout import Layout, Leaf
from msgflow.operators.layouts import NULL_TEXT, TRACKING_EVENTS
from msgflow.session import new_run_dir
from msgflow.sources.tables import Catalog
from msgflow.sources.topics import RECORD_COLUMNS, scan_topic, stream_topic
from msgflow.streaming.jobs import batch_job, flatten_job
from msgflow.streaming.runner import BatchOutputs, StreamJob

TRACKING_TOPIC = "tracking_msgs"


def _catalog(spark: SparkSession, folder: str, catalog: Catalog | None) -> Catalog:
    return catalog or Catalog(spark, folder)


def flatten_tracking_events(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """One row per body event with the header fields, all as text."""
    records = scan_topic(spark, _catalog(spark, folder, catalog).topic(TRACKING_TOPIC))
    return flatten(records, TRACKING_EVENTS)


def quarantine_bad_tracking_events(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Tracking records set aside because they cannot be flattened."""
    records = scan_topic(spark, _catalog(spark, folder, catalog).topic(TRACKING_TOPIC))
    return quarantine(records, TRACKING_EVENTS).select(*RECORD_COLUMNS)


# Who did something when, all that sessions need; accepts the same messages as TRACKING_EVENTS.
TRACKED_TIMES = Layout(
    leaves=(Leaf("sysTime", "header.sysTime", NULL_TEXT), Leaf("userId", "body[].userId", NULL_TEXT)),
    required=("header",),
)
DAY = 86_400


def user_sessions(events: DataFrame, gap: int) -> DataFrame:
    """Sessions of ``events`` (``userId``, ``second``), which end where ``gap`` seconds pass without one.

    Events are first counted per user and second, then joined to sessions within
    slices of a day or more. Only sessions that come within ``gap`` of a slice's border can go
    on in the next one, so a user's whole history is never sorted in one task, but
    for these few.
    """
    width = max(DAY, 4 * gap)
    moments = events.groupBy("userId", F.floor(F.col("second") / width).alias("slice"), "second").agg(F.count("*").alias("events"))
    moments = moments.withColumns({"first": F.col("second"), "last": F.col("second")})

    def joined(parts: DataFrame, *keys: str) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy("first")
        fresh = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= gap, F.lit(True))
        numbered = parts.withColumn("fresh", fresh).withColumn("session", F.count_if("fresh").over(in_order))
        figures = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events")]
        return numbered.groupBy(*keys, "session").agg(*figures).drop("session")

    sliced = joined(moments, "userId", "slice")
    begins = F.col("slice") * width
    open_ended = (F.col("first") - begins < gap) | (begins + width - F.col("last") <= gap)
    return joined(sliced.withColumn("slice", F.when(~open_ended, F.col("slice"))), "userId", "slice").drop("slice")


def tracking_sessions(
    spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30), catalog: Catalog | None = None
) -> DataFrame:
    """Visits of the apps' users: events of a user with less than ``gap`` between each and the next.

    Messages delivered or read again count once. Events without a user or a real time are left out.
    """
    records = scan_topic(spark, _catalog(spark, folder, catalog).topic(TRACKING_TOPIC))
    parsed = parse_messages(records, TRACKED_TIMES).where(F.col(STATUS) == OK)
    once = parsed.select(F.sha2(F.col(TEXT).cast("binary"), 256).alias("digest"), MESSAGE).distinct()
    events = unnest(once, TRACKED_TIMES).where(F.col("userId") != NULL_TEXT)
    written = F.when(F.col("sysTime").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), F.col("sysTime"))
    timed = events.select("userId", epoch_seconds(written, "yyyy-MM-dd HH:mm:ss").alias("second")).where(F.col("second").isNotNull())
    sessions = user_sessions(timed, int(gap.total_seconds()))
    return sessions.select("userId", F.timestamp_seconds("first").alias("session_start"), F.timestamp_seconds("last").alias("session_end"), "events")


def _stream(spark: SparkSession, folder: str, catalog: Catalog | None) -> DataFrame:
    return stream_topic(spark, _catalog(spark, folder, catalog).topic(TRACKING_TOPIC), starting="earliest")


def tracking_job(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> StreamJob:
    """Flatten tracking messages as they arrive; malformed records go to a
    quarantine output."""
    return flatten_job(_stream(spark, folder, catalog), TRACKING_EVENTS, run_dir or new_run_dir(spark, "tracking_stream"))


def flatten_tracking_stream(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """The event rows of the tracking messages that have arrived by now."""
    return tracking_job(spark, folder, run_dir, catalog).run()


def infer_and_tabulate(batch: DataFrame, column: str = "value") -> DataFrame:
    """Tabulate the JSON objects of this batch, with a column for each key they have.

    Columns drift with the batches: keys never seen before become new columns.
    All are text (objects and arrays as JSON text), so a key whose type changes
    between batches stays one column. Keys that differ only in case share a
    column; other values than objects are left out. Only the distinct keys
    reach the driver.
    """
    text = F.col(column).cast("string")
    fields = F.from_json(text, "map<string, string>", {"allowSingleQuotes": "false"})
    objects = batch.where(is_one_object(text)).select(fields.alias("fields"))
    named: dict[str, list[str]] = {}
    for (key,) in objects.select(F.explode(F.map_keys("fields")).alias("key")).distinct().orderBy("key").collect():
        named.setdefault(key.lower(), []).append(key)
    if not named:
        return batch.sparkSession.createDataFrame([], "value string")
    return objects.select(*[F.coalesce(*[F.col("fields")[k] for k in keys]).alias(keys[0]) for keys in named.values()])


def tracking_tables_job(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> StreamJob:
    """Infer a schema from each micro-batch of tracking messages and write the
    batch as a table with those columns (one folder per batch, so drifting
    schemas never conflict). The result has the columns of all batches."""
    root = run_dir or new_run_dir(spark, "tabulate_tracking_stream")
    outputs = BatchOutputs(f"{root}/out")

    def process(batch: DataFrame, batch_id: int) -> None:
        outputs.write("tables", infer_and_tabulate(batch), batch_id)
        outputs.commit(batch_id)

    result = lambda: outputs.read(spark, "tables", merge_schema=True, empty_schema="batch_id int")
    return batch_job(_stream(spark, folder, catalog), process, root, result)


def tabulate_tracking_stream(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """The tables of all micro-batches of the tracking messages that have arrived by now."""
    return tracking_tables_job(spark, folder, run_dir, catalog).run()


# Jobs that take a session and a table folder.
JOBS = (
    "flatten_tracking_events",
    "quarantine_bad_tracking_events",
    "tracking_sessions",
    "flatten_tracking_stream",
    "tabulate_tracking_stream",
)

# Streaming jobs that can be kept running, by the name of the job that runs them once.
STREAMS = {
    "flatten_tracking_stream": tracking_job,
    "tabulate_tracking_stream": tracking_tables_job,
}
