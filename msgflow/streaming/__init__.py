"""Running jobs on topic streams in micro-batches."""

from msgflow.streaming.runner import (
    BatchOutputs,
    StreamJob,
    batch_sql,
    finish,
    read_outputs,
    start_batches,
    start_stream,
    stream_batch_sql,
    stream_transform,
)

__all__ = ["BatchOutputs", "StreamJob", "batch_sql", "finish", "read_outputs", "start_batches", "start_stream", "stream_batch_sql", "stream_transform"]
