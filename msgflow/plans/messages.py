"""Flat metric messages and table-change envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgflow.operators.flatten import OK, STATUS, is_one_object, parse_messages, unnest
from msgflow.operators.layout import Layout, Leaf
from msgflow.functions.time import epoch_seconds
from msgflow.session import new_run_dir
from msgflow.sources.tables import Catalog
from msgflow.sources.topics import scan_topic, stream_topic
from msgflow.streaming.jobs import batch_job
from msgflow.streaming.runner import BatchOutputs, StreamJob, read_outputs, start_stream

METRIC_TOPIC = "metric_msgs"
CHANGE_TOPIC = "change_msgs"

# Metric messages: six flat text fields.
METRICS = Layout(
    leaves=tuple(Leaf(k, k) for k in ("time", "namespace", "id", "region", "value", "valueType")),
    strict=False,
)
# Table-change envelopes; DATA is read as text because it may hold its
# object as a JSON string.
CHANGE_ENVELOPE = Layout(
    leaves=tuple(Leaf(k, k) for k in ("APP_NAME", "TABLE_NAME", "SUBSCRIBE_TYPE", "DATA")),
    strict=False,
)
CHANGED_ROW = T.StructType([T.StructField("VSL_IMO_NO", T.StringType()), T.StructField("VSL_NAME", T.StringType())])


def _catalog(spark: SparkSession, folder: str, catalog: Catalog | None) -> Catalog:
    return catalog or Catalog(spark, folder)


def parse_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Flat JSON messages to a table with the layout's text columns; records
    that are not JSON objects give no row."""
    parsed = parse_messages(records, layout)
    return unnest(parsed.where(F.col(STATUS) == OK), layout)


def parse_metrics(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Flat metric messages as six text columns; non-object payloads give no row."""
    records = scan_topic(spark, _catalog(spark, folder, catalog).topic(METRIC_TOPIC))
    return parse_records(records, METRICS)


def metrics_job(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> StreamJob:
    """Parse metric messages as they arrive; one streaming query into a file
    sink that commits each micro-batch exactly once."""
    root = run_dir or new_run_dir(spark, "parse_metrics_stream")
    rows = parse_records(stream_topic(spark, _catalog(spark, folder, catalog).topic(METRIC_TOPIC), starting="earliest"), METRICS)
    launch = lambda trigger: start_stream(rows, f"{root}/rows", f"{root}/checkpoint", trigger)
    return StreamJob(launch, lambda: read_outputs(spark, f"{root}/rows", METRICS.columns))


def parse_metrics_stream(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """The rows of the metric messages that have arrived by now."""
    return metrics_job(spark, folder, run_dir, catalog).run()


def metric_readings(rows: DataFrame) -> DataFrame:
    """Rows of metric messages that are readings: the ``hour`` they were taken in and their ``number``.

    Left out are rows without a real time or without a finite decimal number, which may
    have an exponent and spaces around it.
    """
    taken = F.when(F.col("time").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), F.col("time"))
    hour = F.timestamp_seconds(F.floor(epoch_seconds(taken, "yyyy-MM-dd HH:mm:ss") / 3600) * 3600)
    decimal = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$"
    number = F.when(F.col("value").rlike(decimal), F.trim("value").try_cast("double"))
    readings = rows.select(hour.alias("hour"), "namespace", "id", "valueType", number.alias("number"))
    return readings.where(F.col("hour").isNotNull() & (F.abs("number") < float("inf")))


METRIC_KEYS = ["hour", "namespace", "id", "valueType"]


def hourly_statistics(partial: DataFrame) -> DataFrame:
    """Combine the figures that micro-batches hold of the same hours into one row for each hour and metric."""
    merged = partial.groupBy(*METRIC_KEYS).agg(
        F.sum("readings").alias("readings"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum("total") / F.sum("readings")).alias("avg_value"),
    )
    return merged.select(*METRIC_KEYS, "readings", "min_value", "max_value", "avg_value")


def metric_hours_job(
    spark: SparkSession,
    folder: str,
    run_dir: str | None = None,
    catalog: Catalog | None = None,
    max_per_trigger: int | None = None,
) -> StreamJob:
    """Keep hourly statistics of every metric up to date while readings arrive.

    A reading may come days late and still counts in its own hour, so no hour is
    ever closed. State inside the query would then grow without end. Instead each
    micro-batch adds its own counts, sums and extremes per hour to the stored
    ones, and the result combines them; a batch touches only what it brings.
    """
    root = run_dir or new_run_dir(spark, "metric_hours_stream")
    outputs = BatchOutputs(f"{root}/out")

    def process(batch: DataFrame, batch_id: int) -> None:
        readings = metric_readings(parse_records(batch, METRICS)).groupBy(*METRIC_KEYS)
        number = F.col("number")
        figures = [F.count("*").alias("readings"), F.min(number).alias("min_value"), F.max(number).alias("max_value"), F.sum(number).alias("total")]
        outputs.write("hours", readings.agg(*figures), batch_id)
        outputs.commit(batch_id)

    def result() -> DataFrame:
        schema = "hour timestamp, namespace string, id string, valueType string, readings bigint, min_value double, max_value double, total double"
        return hourly_statistics(outputs.read(spark, "hours", empty_schema=schema))

    topic = _catalog(spark, folder, catalog).topic(METRIC_TOPIC)
    return batch_job(stream_topic(spark, topic, "earliest", max_per_trigger), process, root, result)


def metric_hours_stream(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """Hourly statistics of every metric, from the readings that have arrived by now."""
    return metric_hours_job(spark, folder, run_dir, catalog).run()


def unwrap_changes(records: DataFrame) -> DataFrame:
    """Envelope fields and the changed row's vessel fields; ``DATA`` may be an
    object or a JSON string holding one."""
    parsed = parse_messages(records, CHANGE_ENVELOPE)
    envelope = parsed.where(F.col(STATUS) == OK).select(
        "topic",
        F.col("_msg.APP_NAME").alias("APP_NAME"),
        F.col("_msg.TABLE_NAME").alias("TABLE_NAME"),
        F.col("_msg.SUBSCRIBE_TYPE").alias("SUBSCRIBE_TYPE"),
        F.col("_msg.DATA").alias("DATA"),
    )
    data = F.col("DATA")
    row = F.when(data.rlike(r"^\s*\{") & is_one_object(data), F.from_json(data, CHANGED_ROW))
    return envelope.select(
        "topic",
        "APP_NAME",
        "TABLE_NAME",
        "SUBSCRIBE_TYPE",
        F.inline(F.array(F.struct(row["VSL_IMO_NO"].alias("VSL_IMO_NO"), row["VSL_NAME"].alias("VSL_NAME")))),
    )


def unwrap_change_events(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Table-change envelopes with the vessel fields of the changed row."""
    records = scan_topic(spark, _catalog(spark, folder, catalog).topic(CHANGE_TOPIC))
    return unwrap_changes(records)


# Jobs that take a session and a table folder.
JOBS = (
    "parse_metrics",
    "parse_metrics_stream",
    "metric_hours_stream",
    "unwrap_change_events",
)

# Streaming jobs that can be kept running, by the name of the job that runs them once.
STREAMS = {
    "parse_metrics_stream": metrics_job,
    "metric_hours_stream": metric_hours_job,
}
