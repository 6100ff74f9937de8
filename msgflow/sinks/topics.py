"""Topic sinks for batches and streams.

A sink is a :class:`~msgflow.sources.topics.Topic`: Kafka in production, or
record files with ``key`` and ``value`` columns. Kafka delivery is at least
once; the file sink of a stream is exactly once through its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgflow.functions.json import row_json
from msgflow.sources.topics import Topic
from msgflow.streaming.runner import trigger_options


def kafka_write_options(sink: Topic) -> dict[str, str]:
    """Options of the Kafka sink for ``sink``: its connection, its topic."""
    opts = {k: v for k, v in sink.options.items() if k != "subscribe"}
    if sink.name:
        opts["topic"] = sink.name
    return opts


def write_messages(messages: DataFrame, sink: Topic) -> None:
    """Write a DataFrame of ``value`` (and optional ``key``) columns as messages."""
    if sink.is_kafka:
        messages.write.format("kafka").options(**kafka_write_options(sink)).save()
    else:
        messages.write.format(sink.format).mode("append").save(sink.path)


def messages_of_rows(df: DataFrame, key: str | Column | None = None) -> DataFrame:
    """One message per row: the row as JSON (NULL members kept), optional key."""
    key_col = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    return df.select(key_col.cast("string").alias("key"), row_json(df).alias("value"))


def publish_rows(df: DataFrame, sink: Topic) -> None:
    """Send each row as one unkeyed JSON message."""
    write_messages(messages_of_rows(df), sink)


def publish_keyed(df: DataFrame, sink: Topic, key: str) -> None:
    """Send each row as one JSON message keyed by column ``key``."""
    write_messages(messages_of_rows(df, key), sink)


def publish_lines(lines: DataFrame, sink: Topic, column: str = "value") -> None:
    """Send each text line unchanged as one unkeyed message."""
    write_messages(lines.select(F.col(column).alias("value")), sink)


def publish_stream(
    df: DataFrame,
    sink: Topic,
    checkpoint: str,
    trigger: str | None = "5 seconds",
    key: str | None = None,
) -> StreamingQuery:
    """Start a stream that sends every row as a JSON message.

    The checkpoint keeps the source offsets and the sink's commit log, so a
    restart resumes where the last finished micro-batch ended. Without a
    ``trigger`` it sends what has arrived by now and ends.
    """
    messages = messages_of_rows(df, key)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger))
    if sink.is_kafka:
        return writer.format("kafka").options(**kafka_write_options(sink)).start()
    return writer.format(sink.format).option("path", sink.path).start()
