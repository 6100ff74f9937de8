"""From raw documents to token sequences in training order.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables; it returns the documents it keeps. The last stage returns
the token sequences. Stages hand over stored tables, so a failed run costs one
stage and every stage reads the same rows however often a task is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgflow.llm.decontamination import without_benchmark_items
from msgflow.llm.mixing import mixed_documents
from msgflow.llm.near_duplicates import without_near_duplicates
from msgflow.llm.quality_rules import accepted_documents
from msgflow.llm.tables import staged
from msgflow.llm.training_order import training_sequences


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return accepted_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as the source mix takes them, repeats included."""
    return mixed_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences in training order, written to shards and read back."""
    return training_sequences(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if at < len(STAGES) - 1:
            docs = staged(docs, "corpus")
    return docs
