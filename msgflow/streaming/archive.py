"""An archive of topic records that a stream adds to and that keeps its files few.

Every micro-batch is written as one part. Once :data:`FAN` parts of a tier have
come together they are merged to one part of the next tier, so a record is
rewritten a few times only and the number of parts grows with the logarithm of
the number of batches. Which parts make up the archive stands in small version
tables; readers take the newest one, so a batch and a merge appear at once or
not at all. Parts that were merged stay for a while for those who still read
them. Only what the same run has written is ever removed.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.operators.relational import own_shuffle

RECORD = ["topic", "partition", "offset"]
COLUMNS = ["day", "topic", "partition", "offset", "timestamp", "key", "value"]
SCHEMA = "partition int, offset long, timestamp timestamp, key binary, value binary, part string, topic string, day date"
VERSION = "version long, batch_id long, parts array<struct<name: string, tier: int>>"
FAN = 8
VERSIONS_KEPT = 20


@dataclass(frozen=True)
class Version:
    """What the archive holds after a micro-batch: names and tiers of its parts."""

    version: int
    batch_id: int
    parts: tuple[tuple[str, int], ...]


class RecordArchive:
    """The archive below ``root``, written by one stream at a time.

    ``keep_seconds`` is how long a merged part stays readable.
    """

    def __init__(self, root: str, fan: int = FAN, keep_seconds: float = 3600) -> None:
        self.root, self.fan, self.keep_seconds = root.rstrip("/"), fan, keep_seconds
        self._current: Version | None = None
        self._written: set[str] = set()
        self._retired: list[tuple[float, str]] = []
        self._versions: list[str] = []

    def newest(self, spark: SparkSession) -> Version:
        """The newest complete version; an archive without one is empty."""
        try:
            found = spark.read.schema(VERSION).parquet(f"{self.root}/versions/*").orderBy(F.desc("version")).head()
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            found = None
        return Version(found.version, found.batch_id, tuple((p.name, p.tier) for p in found.parts)) if found else Version(-1, -1, ())

    def _read(self, spark: SparkSession, names: list[str]) -> DataFrame:
        if not names:
            return spark.createDataFrame([], SCHEMA).select(*COLUMNS)
        folders = [f"{self.root}/parts/part={name}" for name in names]
        return spark.read.schema(SCHEMA).option("basePath", f"{self.root}/parts").parquet(*folders).select(*COLUMNS)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every archived record once."""
        return self._read(spark, [name for name, _ in self.newest(spark).parts])

    def _write(self, records: DataFrame) -> str:
        """Store records as a new part, in files of the advised size sorted by offset."""
        name = uuid.uuid4().hex
        ordered = records.hint("rebalance", "topic", "day").sortWithinPartitions("topic", "day", "partition", "offset")
        folder = f"{self.root}/parts/part={name}"
        ordered.write.partitionBy("topic", "day").parquet(folder)
        self._written.add(folder)
        return name

    def _unseen(self, records: DataFrame, names: list[str]) -> DataFrame:
        """Records that the archive lacks.

        Offsets of a live topic only grow, and archived files are sorted by them. The range of each
        topic's offsets therefore lets Spark skip all files but those that may hold a copy.
        """
        ranges = records.groupBy("topic").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
        near = F.lit(False)
        for r in ranges:
            near = near | ((F.col("topic") == r.topic) & F.col("offset").between(r.low, r.high))
        held = self._read(records.sparkSession, names).where(near).select(*[F.col(c).alias(f"_{c}") for c in RECORD])
        same = own_shuffle("archive", [F.col(c) for c in RECORD], [F.col(f"_{c}") for c in RECORD])
        for c in RECORD:
            same = same & (F.col(c) == F.col(f"_{c}"))
        return records.join(held, same, "left_anti")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Archive the records of a micro-batch that are new; a batch that was finished before changes nothing."""
        spark = batch.sparkSession
        now = self._current or self.newest(spark)
        if batch_id <= now.batch_id:
            return
        records = batch.withColumn("day", F.to_date("timestamp")).select(*COLUMNS).dropDuplicates(RECORD).persist()
        try:
            new = self._unseen(records, [name for name, _ in now.parts])
            parts = [*now.parts, (self._write(new), 0)] if not records.isEmpty() else [*now.parts]
        finally:
            records.unpersist()
        tier = 0
        while len(full := [name for name, t in parts if t == tier]) >= self.fan:
            parts = [p for p in parts if p[1] != tier] + [(self._write(self._read(spark, full)), tier + 1)]
            self._retired += [(time.time(), f"{self.root}/parts/part={name}") for name in full]
            tier += 1
        self._commit(spark, Version(now.version + 1, batch_id, tuple(parts)))

    def _commit(self, spark: SparkSession, version: Version) -> None:
        folder = f"{self.root}/versions/{version.version}-{uuid.uuid4().hex}"
        spark.createDataFrame([(version.version, version.batch_id, list(version.parts))], VERSION).coalesce(1).write.parquet(folder)
        self._current = version
        self._written.add(folder)
        self._versions.append(folder)
        due = [path for at, path in self._retired if at + self.keep_seconds <= time.time()] + self._versions[:-VERSIONS_KEPT]
        self._retired = [r for r in self._retired if r[1] not in due]
        self._versions = self._versions[-VERSIONS_KEPT:]
        for path in due:
            self._remove(spark, path)

    def _remove(self, spark: SparkSession, folder: str) -> None:
        """Remove a part or version that this run has written; leave those of earlier runs."""
        if folder in self._written:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(folder)
