"""SQL steps over named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    steps: Sequence[tuple[str, str]],
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run SQL statements in order; each result is registered under its name
    for the statements after it, like a chain of common table expressions.

    ``tables`` registers inputs first. The views are temporary views of this
    session; Catalyst inlines them into one plan, so unused steps cost nothing.
    """
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    result: DataFrame | None = None
    for name, statement in steps:
        result = spark.sql(statement)
        result.createOrReplaceTempView(name)
    if result is None:
        raise ValueError("no SQL steps given")
    return result
