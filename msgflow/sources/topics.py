"""Topic records as DataFrames, for batches and streams.

A topic is either a Kafka topic (format ``kafka``) or a set of record files
that hold the columns the Kafka source delivers. The same job code runs over
both; only the :class:`Topic` changes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The record columns of Spark's Kafka source.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# What is kept of a record that is set aside, the payload as text.
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]

# The columns of Spark's source of whole files.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Opening a document takes about as long as parsing so much of one.
OPENING_COST = "32k"

Offsets = Mapping[int, int] | str | None


@dataclass(frozen=True)
class Topic:
    """Location of a topic.

    ``format`` is ``kafka`` (``options`` carry ``kafka.bootstrap.servers`` and
    ``subscribe``) or a file format such as ``parquet`` (``path`` names the
    record files; a glob is allowed). :meth:`documents` and :meth:`lines` read
    messages from text files.
    """

    format: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def kafka(cls, servers: str, topic: str, **options: str) -> Topic:
        return cls("kafka", None, {"kafka.bootstrap.servers": servers, "subscribe": topic, **options})

    @classmethod
    def files(cls, path: str, format: str = "parquet") -> Topic:
        return cls(format, path, {})

    @classmethod
    def documents(cls, path: str, compressed: bool = True) -> Topic:
        """A message per file, such as a JSON document that spans many lines.

        Files whose names end in ``.gz`` and the like are unpacked. If there are none,
        ``compressed=False`` reads very many small files several times faster.
        """
        return cls("text", path, {"wholetext": "true"}) if compressed else cls("binaryFile", path)

    @classmethod
    def lines(cls, path: str) -> Topic:
        """A message per line of text files, such as JSON lines."""
        return cls("text", path, {})

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"

    @property
    def name(self) -> str | None:
        return self.options.get("subscribe")

    @property
    def is_text(self) -> bool:
        return self.format in ("text", "binaryFile")

    @property
    def is_documents(self) -> bool:
        return self.format == "binaryFile" or self.is_text and "wholetext" in self.options

    def stream_path(self) -> str:
        """Path for the file stream source, which needs a folder or a glob."""
        path = self.path or ""
        if any(ch in path for ch in "*?[") or not path.endswith(
            (".parquet", ".json", ".orc", ".csv", ".txt")
        ):
            return path
        # One file: turn it into a glob that matches exactly that file.
        return f"{path[:-1]}[{path[-1]}]"


def kafka_batch_options(
    topic: Topic, starting: Offsets = None, ending: Offsets = None, min_partitions: int = 1
) -> dict[str, str] | None:
    """Options of a bounded Kafka read, or None when the range is empty.

    With per-partition bounds, only partitions named by every given bound
    and with start < end are assigned; the rest yield nothing.
    """
    opts = {**topic.options, "minPartitions": str(min_partitions)}
    lower = starting if isinstance(starting, Mapping) else None
    upper = ending if isinstance(ending, Mapping) else None
    if lower is None and upper is None:
        opts["startingOffsets"] = starting or "earliest"
        opts["endingOffsets"] = ending or "latest"
        return opts
    parts = set((lower or upper).keys()) & set((upper or lower).keys())
    if lower is not None and upper is not None:
        parts = {p for p in parts if int(lower[p]) < int(upper[p])}
    if not parts:
        return None
    opts.pop("subscribe", None)
    opts["assign"] = json.dumps({topic.name: sorted(int(p) for p in parts)})
    opts["startingOffsets"] = (
        json.dumps({topic.name: {str(p): int(lower[p]) for p in sorted(parts)}}) if lower else (starting or "earliest")
    )
    opts["endingOffsets"] = (
        json.dumps({topic.name: {str(p): int(upper[p]) for p in sorted(parts)}}) if upper else (ending or "latest")
    )
    return opts


def kafka_stream_options(topic: Topic, starting: str = "latest", max_per_trigger: int | None = None) -> dict[str, str]:
    """Options of a Kafka subscription; ``starting`` applies to a first run."""
    opts = {**topic.options, "startingOffsets": starting}
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    return opts


def scan_topic(
    spark: SparkSession,
    topic: Topic,
    starting: Offsets = None,
    ending: Offsets = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Bounded read of a topic.

    ``starting`` and ``ending`` map partition numbers to offsets; the start is
    inclusive, the end exclusive, as in the Kafka source. When either is a
    mapping, partitions it does not name are left out. ``None`` reads from the
    earliest or to the latest offset.

    Parsing messages is the costly step, so the read is spread over at least
    ``min_partitions`` tasks (default: the cluster's parallelism): the Kafka
    source splits offset ranges, and record files that yield fewer input
    splits are redistributed round-robin. Large inputs already have many
    more splits than that and are left as read.
    """
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if topic.is_kafka:
        opts = kafka_batch_options(topic, starting, ending, wanted)
        if opts is None:
            return spark.createDataFrame([], RECORD_SCHEMA)
        return spark.read.format("kafka").options(**opts).load()
    if topic.is_documents:
        records = _scan_documents(spark, topic)
    else:
        records = spark.read.format(topic.format).options(**topic.options).load(topic.path)
        if topic.is_text:
            records = text_records(records)
    cond = _offset_range(starting, ending)
    records = records if cond is None else records.where(cond)
    return spread(records, wanted)


def _scan_documents(spark: SparkSession, topic: Topic) -> DataFrame:
    """Records of documents, with many small files in each task.

    Spark fills its tasks as if opening a file took as long as reading 4 MB, so very
    many small files make nearly as many tasks. The session in which files are opened
    sets that cost. It is a session of its own here, and the caller's settings stay as they are.
    """
    opener = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            opener.conf.set(key, value)
    opener.conf.set("spark.sql.files.openCostInBytes", OPENING_COST)
    view = f"documents_{uuid.uuid4().hex}"
    text_records(opener.read.format(topic.format).options(**topic.options).load(topic.path)).createGlobalTempView(view)
    try:
        return spark.table(f"global_temp.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def text_records(texts: DataFrame) -> DataFrame:
    """Texts read from files as topic records.

    The file's path stands for the topic and its time of change for the broker's. So
    every job that reads a topic also reads files, and what it sets aside tells the file
    and the byte from which the task read it.
    """
    return texts.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("content" if "content" in texts.columns else "value").cast("binary").alias("value"),
        F.col("_metadata.file_path").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("_metadata.file_modification_time").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """``df`` redistributed round-robin when it has fewer than
    ``min_partitions`` partitions; otherwise unchanged (no shuffle)."""
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)


def _offset_range(starting: Offsets, ending: Offsets) -> Column | None:
    lower = starting if isinstance(starting, Mapping) else None
    upper = ending if isinstance(ending, Mapping) else None
    if lower is None and upper is None:
        return None
    parts = set(lower or {}) | set(upper or {})
    if lower is not None:
        parts &= set(lower)
    if upper is not None:
        parts &= set(upper)
    cond = F.lit(False)
    for p in sorted(parts):
        term = F.col("partition") == F.lit(p)
        if lower is not None:
            term = term & (F.col("offset") >= F.lit(int(lower[p])))
        if upper is not None:
            term = term & (F.col("offset") < F.lit(int(upper[p])))
        cond = cond | term
    return cond


def stream_topic(
    spark: SparkSession,
    topic: Topic,
    starting: str = "latest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as a streaming DataFrame.

    ``starting`` applies to a first run only; a restart resumes from the
    offsets in the query's checkpoint. Record files are replayed from the
    first file, since file streams always start at the beginning.
    """
    if topic.is_kafka:
        return spark.readStream.format("kafka").options(**kafka_stream_options(topic, starting, max_per_trigger)).load()
    reader = spark.readStream.format(topic.format).options(**topic.options)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    if topic.format == "binaryFile":
        reader = reader.schema(FILE_SCHEMA)
    if topic.is_text:
        return text_records(reader.load(topic.stream_path()))
    return reader.schema(RECORD_SCHEMA).load(topic.stream_path())


def topic_table(spark: SparkSession, name: str, topic: Topic) -> DataFrame:
    """Expose a topic's records as the SQL table ``name`` for this session."""
    records = scan_topic(spark, topic)
    records.createOrReplaceTempView(name)
    return spark.table(name)


def decode_records(records: DataFrame) -> DataFrame:
    """Position, broker time and the payload decoded as UTF-8 text."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("value").cast("string").alias("value"),
    )
