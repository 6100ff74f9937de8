"""Mixing the sources of a corpus to target weights.

Every source gets a word budget by weight. Whole epochs of the source come
first; the rest of the budget is drawn by Efraimidis-Spirakis sampling: each
document gets an exponential key whose rate is its quality weight, and the
documents with the smallest keys are taken until their sizes fill the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow.llm.tables import broadcast_ids, keeping_columns, staged

SOURCE_WEIGHTS = (5, 2, 1)  # of the sources in code point order, repeating; NULL last
MIX_PERCENT = 150  # size of the mix in percent of all sizes
MOST_EPOCHS = 2
#: Keys of a source are summed in so many ranges, then within a range, so no task orders a whole source.
KEY_RANGES = 4096
LEAST_WEIGHT = 0.1
ADDED = ("size", "source_size", "target", "taken")

WORD = r"[^\x20\x09-\x0D]+"


def letter_share(text: Column) -> Column:
    """Share of a text's characters that are not digits, marks or symbols: a cheap quality weight."""
    odd = F.length(text) - F.length(F.regexp_replace(text, r"[^\p{L}\s.,]+", ""))
    return F.coalesce(1 - F.try_divide(odd, F.length(text)), F.lit(0.0))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Word budget of every source, from rows ``source``, ``source_size``.

    Sources share the mix by weight; where that is more than two epochs of a
    source, it stops there and the others share the excess. One row per source
    is all this orders.
    """
    ranks = sizes.withColumn("at", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    ranks = ranks.withColumn("weight", F.get(weights, F.pmod("at", F.lit(len(SOURCE_WEIGHTS)))))
    ranks = ranks.withColumn("cap", F.col("source_size") * float(MOST_EPOCHS)).withColumn("full_at", F.col("cap") / F.col("weight"))
    order = Window.orderBy("full_at", "at")
    everything = Window.partitionBy(F.lit(0))
    mix = F.sum("source_size").over(everything) * (MIX_PERCENT / 100)
    capped = F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = ranks.withColumn("level", (mix - F.coalesce(capped, F.lit(0.0))) / sharing)
    # In this order the sources up to some point are full; the first that is not sets the level of the rest.
    level = level.withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "at", "level"))).over(everything)["level"])
    return level.select("source", "source_size", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))


def mix_sources(documents: DataFrame, weight: Column | None = None, seed: int = 0, columns: list[str] | None = None) -> DataFrame:
    """``documents`` with what the mix takes of each.

    Adds ``size`` (words of the text, NULL: 0), ``source_size``, ``target`` (the
    source's budget) and ``taken`` (words taken, repeats counted; 0: not in the
    mix). The document at the end of a budget is taken in part, so each source
    meets its target. ``weight`` prefers documents in the fractional epoch (by
    default by ``letter_share``). The same rows always give the same mix; rows
    that repeat a ``doc_id`` are drawn together. Of the input, ``columns`` are
    returned (by default all); those named like an added one are replaced.
    """
    text = F.col("text").cast("string")
    rate = F.greatest(F.coalesce(weight if weight is not None else letter_share(text), F.lit(0.0)), F.lit(LEAST_WEIGHT))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    row = F.struct(*[c for c in columns or documents.columns if c not in ADDED])
    measures = documents.select(row.alias("row"), "source", size.alias("size"), (-F.log(uniform) / rate).alias("_key"))
    sized = staged(measures, "mix-sizes")  # so texts are read for their words once

    keys = sized.groupBy("source", "_key").agg(F.sum("size").alias("size"))
    sources = keys.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources).withColumn("epochs", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
    targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    keys = keys.withColumn("range", F.floor((1 - F.exp(-F.col("_key"))) * KEY_RANGES))
    ranges = keys.groupBy("source", "range").agg(F.sum("size").alias("in_range"))
    ranges = ranges.withColumn("upto", F.sum("in_range").over(Window.partitionBy("source").orderBy("range")))
    budget = targets.select(F.col("source").alias("_source"), "rest")
    last = ranges.join(budget, F.col("source").eqNullSafe(F.col("_source"))).where("rest > upto - in_range and rest <= upto")
    last = last.select("_source", F.col("range").alias("_range"), (F.col("rest") - F.col("upto") + F.col("in_range")).alias("left"))
    edge = keys.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
    edge = edge.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("_key")))
    edge = edge.where("left > upto - size and left <= upto")
    edge = edge.select("_source", F.col("_key").alias("_cut"), ((F.col("left") - F.col("upto") + F.col("size")) / F.col("size")).alias("_part"))

    plan = targets.join(edge, F.col("source").eqNullSafe(F.col("_source")), "left")
    plan = plan.select(F.col("source").alias("_source"), "source_size", "target", "epochs", "_cut", "_part")
    plan = broadcast_ids(staged(plan, "mix-plan"))  # a row per source, so a large source need not meet in one task
    share = F.when(F.col("_key") < F.col("_cut"), 1.0).when(F.col("_key") == F.col("_cut"), F.col("_part")).otherwise(0.0)
    mixed = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
    taken = (F.col("epochs") * F.col("size") + F.round(share * F.col("size"))).cast("long")
    return mixed.withColumn("taken", taken).select("row.*", *ADDED)


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` as the mix repeats them.

    Whole texts only: the document at the end of a budget is in if at least half
    of it is taken. Texts without words are left out.
    """
    copies = F.round(F.try_divide("taken", "size")).cast("int")
    repeated = lambda rows: mix_sources(rows).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce(copies, F.lit(0)))))
    return keeping_columns(repeated, documents, "doc_id", "text", "source")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document of the ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), columns=["doc_id"])
