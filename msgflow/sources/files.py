"""JSON and text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """One row per JSON line. An explicit schema avoids a full inference pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_json_documents(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """One row per JSON file, also when a document spans many lines."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the text files at ``path``."""
    return spark.read.text(path)


def scan_delimited(lines: DataFrame, names: Sequence[str], sep: str = ",", column: str = "value") -> DataFrame:
    """Split text lines into named string fields.

    No quoting, no trimming and no type conversion: field ``i`` is the text
    between separators ``i`` and ``i + 1``; fields past ``names`` are ignored
    and missing ones are NULL.
    """
    parts = F.split(F.col(column), _literal_regex(sep), len(names) + 1)
    return lines.select(*[F.get(parts, i).alias(name) for i, name in enumerate(names)])


def _literal_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
