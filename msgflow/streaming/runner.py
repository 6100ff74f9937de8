"""Micro-batch execution with checkpoints.

A :class:`StreamJob` runs in two ways: :meth:`StreamJob.start` keeps it running
until it is stopped, with a micro-batch every few seconds, and
:meth:`StreamJob.run` processes what has arrived by now and ends. Both go on from
the same checkpoint, so a job can be run by a timer today and kept running
tomorrow.

Two ways to build a stream:

- :func:`start_stream` for stateless plans that Spark can run as one
  streaming query (parse, filter, explode, stream-static joins); the file
  sink commits each micro-batch exactly once through the checkpoint.
- :func:`start_batches` for work that must be redone per micro-batch, such as
  reading the reference tables afresh or grouping within one batch. The
  batch function writes through :class:`BatchOutputs`, which puts each
  attempt at a batch in its own folder and reads back exactly one committed
  attempt per batch, so a restart after a failure neither loses nor repeats
  rows.

Offsets live in the checkpoint folder; on a restart the query resumes after
the last committed micro-batch, and a first run starts where the source says.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = "5 seconds"
BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
WRITER_LENGTH = 12


def trigger_options(trigger: str | None) -> dict[str, str | bool]:
    """Options of ``DataStreamWriter.trigger``: an interval, or None to stop after the data available now."""
    return {"processingTime": trigger} if trigger else {"availableNow": True}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to start.

    ``launch`` starts its query with a trigger; ``result`` reads all that its
    finished micro-batches have written, also while it runs.
    """

    launch: Callable[[str | None], StreamingQuery]
    result: Callable[[], DataFrame]

    def start(self, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
        """Keep the job running until the returned query is stopped."""
        return self.launch(trigger)

    def run(self) -> DataFrame:
        """Process the data available now, then return the result."""
        finish(self.launch(None))
        return self.result()


def start_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    format: str = "parquet",
) -> StreamingQuery:
    """Append the stream's rows to files at ``path``."""
    return (
        df.writeStream.format(format)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .outputMode("append")
        .start()
    )


def stream_transform(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Apply stateless steps (parsing, filters, explodes, stream-static
    lookups) to a stream and append the result to files at ``path``."""
    return start_stream(stream.transform(transform), path, checkpoint, trigger)


def start_batches(
    df: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Call ``process(batch, batch_id)`` for every micro-batch.

    The records are first dealt evenly into partitions of the advised size, so
    that a larger batch makes more tasks and not larger ones, however few
    files, row groups or topic partitions it is read from.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        # Batches have a session of their own. Without this setting, a stored batch is always cut into as many
        # partitions as a shuffle has.
        batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        process(batch.hint("rebalance"), batch_id)

    return (
        df.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def finish(query: StreamingQuery) -> None:
    """Wait for a query that ends by itself, as one started without a trigger does."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


class BatchOutputs:
    """Per-batch outputs under one folder that a replay can never duplicate.

    Every attempt at a micro-batch writes its outputs to new folders,
    ``<root>/<name>/batch_id=<id>/attempt=<a...>``, and :meth:`commit`
    records the attempt in ``<root>/_commits`` once all of them are written.
    :meth:`read` returns, for every committed batch, the rows of one
    committed attempt. An attempt cut short by a failure is never committed
    and never read, and nothing is ever deleted or overwritten. Several jobs
    may write to one root if each passes a ``writer`` that stays the same over
    its restarts.
    """

    def __init__(self, root: str, format: str = "parquet", writer: str | None = None) -> None:
        self.root = root.rstrip("/")
        # Batch ids start at 0 in every checkpoint, so jobs that share a root are told apart by name.
        self.writer = hashlib.sha1((writer or self.root).encode()).hexdigest()[:WRITER_LENGTH]
        self.format = format
        self._attempts: dict[int, str] = {}
        self._spark: SparkSession | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _attempt(self, batch_id: int) -> str:
        if batch_id not in self._attempts:
            self._attempts[batch_id] = self.writer + "-" + uuid.uuid4().hex
        return self._attempts[batch_id]

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write this attempt's rows of output ``name`` for ``batch_id``.

        Rows are gathered into files of the advised partition size first, so a
        small micro-batch leaves one file and not one per core.
        """
        target = f"{self.path(name)}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={self._attempt(batch_id)}"
        self._spark = df.sparkSession
        df.hint("rebalance").write.format(self.format).mode("errorifexists").save(target)

    def commit(self, batch_id: int) -> None:
        """Mark this attempt at ``batch_id`` complete; call after all writes."""
        spark = self._spark or SparkSession.getActiveSession()
        row = spark.createDataFrame([(batch_id, self._attempt(batch_id))], f"{BATCH_COLUMN} long, {ATTEMPT_COLUMN} string")
        row.write.mode("append").parquet(self.commits_path)

    def read(
        self,
        spark: SparkSession,
        name: str,
        columns: list[str] | None = None,
        empty_schema: str | None = None,
        merge_schema: bool = False,
    ) -> DataFrame:
        """The union over committed batches of one committed attempt each.

        ``columns`` defaults to the output's own columns plus ``batch_id``;
        an output no batch has committed yet reads as empty, with
        ``empty_schema`` (DDL) or text columns.
        """
        reader = spark.read.format(self.format)
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        try:
            data = reader.load(self.path(name))
            commits = spark.read.parquet(self.commits_path)
        except Exception as error:
            if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
                return spark.createDataFrame([], empty_schema or _empty_schema(columns or []))
            raise
        chosen = commits.groupBy(BATCH_COLUMN, F.substring(ATTEMPT_COLUMN, 1, WRITER_LENGTH)).agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
        cond = (data[BATCH_COLUMN] == chosen[BATCH_COLUMN]) & (data[ATTEMPT_COLUMN] == chosen[ATTEMPT_COLUMN])
        kept = data.join(chosen, cond, "left_semi")
        return kept.select(*(columns or [c for c in data.columns if c != ATTEMPT_COLUMN]))


def batch_sql(
    view: str,
    statement: str,
    outputs: BatchOutputs,
    name: str,
    tables: Mapping[str, Callable[[SparkSession], DataFrame]] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A batch function that runs SQL over each micro-batch alone.

    The batch is visible to ``statement`` as the view ``view`` of the batch's
    own session; nothing carries over from earlier batches. ``tables`` are
    further views, read afresh in that session for every micro-batch. Pass the result
    to :func:`start_batches`.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView(view)
        for table, read in (tables or {}).items():
            read(batch.sparkSession).createOrReplaceTempView(table)
        outputs.write(name, batch.sparkSession.sql(statement), batch_id)
        outputs.commit(batch_id)

    return process


def stream_batch_sql(
    stream: DataFrame,
    view: str,
    statement: str,
    outputs: BatchOutputs,
    name: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    tables: Mapping[str, Callable[[SparkSession], DataFrame]] | None = None,
) -> StreamingQuery:
    """Run ``statement`` over each micro-batch, visible as ``view``, and
    write each result to its own batch folder of output ``name``."""
    return start_batches(stream, batch_sql(view, statement, outputs, name, tables), checkpoint, trigger)


def read_outputs(
    spark: SparkSession,
    path: str,
    columns: list[str],
    format: str = "parquet",
    empty_schema: str | None = None,
) -> DataFrame:
    """The union of all micro-batch outputs written at ``path``.

    For :func:`start_stream` folders, whose file sink commits through its
    own log; :class:`BatchOutputs` folders are read with its ``read``. An output that no batch wrote
    yet reads as empty, with ``empty_schema`` (DDL) or text columns.
    """
    try:
        df = spark.read.format(format).load(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], empty_schema or _empty_schema(columns))
        raise
    return df.select(*columns)


def _empty_schema(columns: list[str]) -> str:
    return ", ".join(f"`{c}` string" for c in columns)
