"""Staged tables and joins that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.session import new_run_dir


#: Tables of ids or a few numbers are broadcast up to so many rows (16 MB for ids); larger ones are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def broadcast_ids(ids: DataFrame) -> DataFrame:
    """``ids``, a stored table of numbers, marked for broadcast if it is small enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs the tasks it ran since, not the
    steps before, and later reads see the same rows.
    """
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def keeping_columns(step: Callable[[DataFrame], DataFrame], documents: DataFrame, *needed: str) -> DataFrame:
    """What ``step`` leaves of ``documents``, with all their columns as they were.

    The step sees the ``needed`` columns only; the others travel in one struct, so none of
    them can clash with a column that the step adds.
    """
    named = lambda name: F.col("`" + name.replace("`", "``") + "`")
    others = [c for c in documents.columns if c not in needed]
    rest = F.struct(*map(named, others)) if others else F.lit(None)
    rows = step(documents.select(*needed, rest.alias("_rest")))
    return rows.select(*[named(c) if c in needed else F.col("_rest").getField(c).alias(c) for c in documents.columns])


def join_grouped(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row per ``key``.

    The part of a hash beside the key gives both sides a shuffle of their own right
    below the join, so adaptive execution can split a key with many rows even
    where ``groups`` comes from an aggregation on that key.
    """
    spread = F.pmod(F.hash(key), F.lit(2))
    groups = groups.withColumn("_spread", spread)
    return rows.withColumn("_spread", spread).join(groups, [key, "_spread"], how).drop("_spread")
