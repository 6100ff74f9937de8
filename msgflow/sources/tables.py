"""Reference tables from an operational database or from files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.sources.topics import Topic


@dataclass(frozen=True)
class TableSource:
    """A table: ``format`` ``jdbc`` with connection options, or files at ``path``."""

    format: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read a database table (Oracle, MySQL, ...) through JDBC.

    A single JDBC connection reads the whole table in one task; for large
    tables pass a numeric ``partition_column`` with its bounds so that
    ``num_partitions`` tasks read ranges in parallel. Filters written after
    this call are pushed into the database query.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", str(fetchsize))
        .options(**(options or {}))
    )
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def read_table(spark: SparkSession, source: TableSource) -> DataFrame:
    """Read a table afresh; a new call sees rows added since the last one."""
    if source.format == "jdbc":
        return spark.read.format("jdbc").options(**source.options).load()
    return spark.read.format(source.format).options(**source.options).load(source.path)


CLUSTER = "_cluster"


def _cluster(columns: Sequence[str], clusters: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in columns]), F.lit(clusters)).cast("int")


def write_clustered(table: DataFrame, keys: Sequence[str], path: str, clusters: int = 256) -> None:
    """Store a copy of ``table`` with rows of equal ``keys`` in the same one of ``clusters`` folders.

    Within a file rows are in order of the keys. A key with very many rows is spread over several files.
    """
    placed = table.withColumn(CLUSTER, _cluster(keys, clusters)).hint("rebalance", CLUSTER)
    placed.sortWithinPartitions(CLUSTER, *keys).write.partitionBy(CLUSTER).parquet(path)


@dataclass(frozen=True)
class ClusteredTable:
    """A table stored by :func:`write_clustered`, once for each set of keys it is looked up by.

    Small sets of rows, such as micro-batches, then read only the folders that
    their keys fall into, however large the table is.
    """

    spark: SparkSession
    copies: Mapping[tuple[str, ...], str]
    clusters: int = 256

    def matching(self, keys: Sequence[str], rows: DataFrame, row_keys: Sequence[str]) -> DataFrame:
        """The part of the table that can hold the keys of ``rows``; the rest is not read."""
        # At most one number per cluster comes to the driver.
        found = rows.select(_cluster(row_keys, self.clusters).alias(CLUSTER)).distinct().collect()
        table = self.spark.read.parquet(self.copies[tuple(keys)])
        return table.where(F.col(CLUSTER).isin([row[0] for row in found])).drop(CLUSTER)


class Catalog:
    """Names of tables and topics mapped to their sources.

    By default a name resolves to ``<folder>/<name>.parquet``; ``tables`` and
    ``topics`` override single names, e.g. a JDBC table for ``packing_certs``
    or a Kafka topic for ``declaration_msgs``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, TableSource] | None = None,
        topics: Mapping[str, Topic] | None = None,
        clustered: Mapping[str, ClusteredTable] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self.tables = dict(tables or {})
        self.topics = dict(topics or {})
        self.clustered = dict(clustered or {})

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"no source for {name!r}")
        return f"{self.folder}/{name}.parquet"

    def source(self, name: str) -> TableSource:
        return self.tables.get(name) or TableSource("parquet", self._path(name))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source(name))

    def lookup_table(self, name: str) -> DataFrame | ClusteredTable:
        """The table for looking up a few keys: its clustered copy if there is one."""
        return self.clustered.get(name) or self.table(name)

    def topic(self, name: str) -> Topic:
        return self.topics.get(name) or Topic.files(self._path(name))
