"""Documents that contain benchmark items, by size-partitioned MinHash containment.

A short item inside a long document has next to no Jaccard similarity with it,
so the search compares one-sidedly: each item is represented by its smallest
shingle hashes only, and a document is a candidate when it holds one of them.
Items are partitioned by the size of their shingle sets, and each partition
takes as many hashes as its largest set needs for no document with enough of
an item to miss them all. Candidates are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.tables import keeping_columns, staged
from msgflow.llm.words import SHINGLE_WORDS, shingle_rows, word_hashes

CONTAINMENT_PERCENT = 75
#: Items are compared in blocks of about so many shingles, which bounds what is broadcast to 32 MB.
BLOCK_SHINGLES = 4_000_000

PAIRS = "doc_id long, item_id long, n_item long, n_found long"


def _item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, first = word_hashes(batch.column("text"))
        width = np.minimum(np.diff(first), SHINGLE_WORDS)
        sets = [s.view(np.int64) for s in shingle_rows(hashes, first)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), pa.array(width), pa.array(sets, pa.list_(pa.int64()))], ["item_id", "width", "shingles"]
        )


def _sketches(items: list[tuple[int, int, np.ndarray]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By shingle width: the smallest hashes of the items, sorted, and the item each belongs to."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for at, (_, width, shingles) in enumerate(items):
        largest = 2 ** int(len(shingles)).bit_length() - 1  # of the item's size partition
        needed = largest - -(-CONTAINMENT_PERCENT * largest // 100) + 1
        own = shingles[:needed]
        found.setdefault(width, []).append((own, np.full(len(own), at)))
    out = {}
    for width, parts in found.items():
        hashes, owners = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        out[width] = hashes[order], owners[order]
    return out


def _member(sorted_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.searchsorted(sorted_set, values)
    return sorted_set[np.minimum(at, len(sorted_set) - 1)] == values


def _search(block) -> object:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [(i, w, np.frombuffer(s, dtype=np.uint64)) for i, w, s in block.value]
        sketches = _sketches(items)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = []
            for low in range(0, len(batch), 1000):
                hashes, first = word_hashes(batch.column("text").slice(low, 1000))
                for width, (minima, owners) in sketches.items():
                    long_enough = np.diff(first) >= width
                    for at, shingles in enumerate(shingle_rows(hashes, first, width)):
                        if not long_enough[at]:
                            continue
                        candidates = np.unique(owners[_member(shingles, minima)])
                        for item_id, _, whole in (items[c] for c in candidates):
                            both = int(_member(shingles, whole).sum())
                            if 100 * both >= CONTAINMENT_PERCENT * len(whole):
                                rows.append((ids[low + at], item_id, len(whole), both))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)], ["doc_id", "item_id", "n_item", "n_found"])

    return search


def contained_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    A document contains an item when it has at least 75% of the item's distinct
    five-word shingles; of an item with fewer words it must have the whole
    sequence. Returns ``doc_id``, ``item_id``, ``n_item`` (shingles of the item)
    and ``n_found`` (those in the document), once per pair. NULL and blank texts
    match nothing on either side. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    items = staged(items.mapInArrow(_item_sets, "item_id long, width long, shingles array<long>").where("width > 0"), "benchmark-items")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shingles = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = shingles // BLOCK_SHINGLES + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.hash("item_id", "shingles"), F.lit(blocks)) == block).collect()
        sets = [(i, w, np.array(s, dtype=np.int64).tobytes()) for i, w, s in part]
        pairs = texts.mapInArrow(_search(documents.sparkSession.sparkContext.broadcast(sets)), PAIRS)
        found = pairs if found is None else found.union(pairs)
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_found", "n_item")).alias("best")).select("doc_id", "item_id", "best.n_item", "best.n_found")


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark item.

    Rows without ``doc_id`` are judged each by its own text.
    """
    return keeping_columns(lambda rows: _clean(rows, benchmark), documents, "doc_id", "text")


def _clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    known, unnamed = documents.where("doc_id is not null"), documents.where("doc_id is null")
    hits = contained_items(known, benchmark).select(F.col("doc_id").alias("_hit")).distinct()
    clean = known.join(hits, F.col("doc_id") == F.col("_hit"), "left_anti")
    if unnamed.isEmpty():
        return clean
    texts = unnamed.select(F.col("text").alias("_text")).where("_text is not null").distinct()
    texts = staged(texts.select(F.monotonically_increasing_id().alias("doc_id"), F.col("_text").alias("text")), "texts-without-id")
    found = texts.join(contained_items(texts, benchmark).select("doc_id").distinct(), "doc_id", "left_semi").select(F.col("text").alias("_text"))
    return clean.unionByName(unnamed.join(found, F.col("text") == F.col("_text"), "left_anti"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of the ``documents`` and ``benchmark`` tables where the document contains the item."""
    return contained_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
