"""Streaming jobs put together from a topic, the work on its micro-batches and their outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.operators.flatten import OK, STATUS, parse_messages, rejected, slim, unnest
from msgflow.operators.layout import Layout
from msgflow.sources.topics import RECORD_COLUMNS
from msgflow.streaming.runner import BatchOutputs, StreamJob, start_batches


def batch_job(
    stream: DataFrame, process: Callable[[DataFrame, int], None], root: str, result: Callable[[], DataFrame]
) -> StreamJob:
    """A job that calls ``process`` for every micro-batch; its checkpoint lies under ``root``."""
    return StreamJob(lambda trigger: start_batches(stream, process, f"{root}/checkpoint", trigger), result)


def flatten_job(stream: DataFrame, layout: Layout, root: str) -> StreamJob:
    """Flatten messages as they arrive. Rows go to the output ``rows``, records
    that cannot be flattened to ``quarantine``."""
    outputs = BatchOutputs(f"{root}/out")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = slim(parse_messages(batch, layout)).persist()
        try:
            outputs.write("rows", unnest(parsed.where(F.col(STATUS) == OK), layout), batch_id)
            outputs.write("quarantine", rejected(parsed).select(*RECORD_COLUMNS), batch_id)
            outputs.commit(batch_id)
        finally:
            parsed.unpersist()

    return batch_job(stream, process, root, lambda: outputs.read(stream.sparkSession, "rows", layout.columns))
