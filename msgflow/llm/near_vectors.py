"""Near-duplicate vectors by sorted projection passes.

Each pass draws its own random hyperplanes. The sides on which a vector lies,
written one after the other, are its key; vectors are ordered by it, and each
is compared with the rows of a window before it. Close vectors share long key
prefixes and meet in some pass with near certainty. How long a prefix must be
depends on how crowded a direction is, so every comparison also notes the
chance that a link was missed, and vectors for which it stays too high go
through further passes. Links found in any pass are united to components. Since every link lies inside one component, links
are then counted there, block against block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.graph import components
from msgflow.llm.tables import join_grouped, staged

COSINE = 0.95
WINDOW = 1024
MISSED = 1e-4  # share of pairs at the threshold that may meet in no pass
BLOCK = 1024


def passes_needed(vectors: int, window: int = WINDOW) -> int:
    """Passes after which a pair at the threshold has met with probability 1 - MISSED.

    A hyperplane parts such a pair with probability angle / pi; a window holds
    the vectors that share about log2(vectors / window) leading signs.
    """
    shared = max(math.log2(max(vectors, 2) / window), 0) + 1
    met = (1 - math.acos(COSINE) / math.pi) ** shared
    return math.ceil(math.log(MISSED) / math.log(1 - met)) if met < 1 - MISSED else 1


def _chance_missed(keys: np.ndarray, farthest: int) -> np.ndarray:
    """Logarithm of the chance that a link at the threshold lies beyond the key ``farthest``.

    What shares more leading signs with a vector than the end of its window does lies inside it.
    """
    apart = np.bitwise_xor(keys, farthest)
    shared = 63 - np.where(apart > 0, np.floor(np.log2(np.maximum(apart, 1))) + 1, 0)
    return np.log1p(-((1 - math.acos(COSINE) / math.pi) ** (shared + 1)))


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    largest = np.abs(rows).max(axis=1, keepdims=True)
    rows = rows / largest
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _keys(first: int, passes: int) -> object:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"))
            for turn in range(first, first + passes):
                planes = np.random.default_rng(turn).standard_normal((rows.shape[1], 63))
                key = (rows @ planes > 0) @ (1 << np.arange(62, -1, -1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), turn, dtype=np.int32)), pa.array(key), *batch.columns], ["turn", "key", *batch.schema.names])

    return keys


def _output(a: object, b: object, missed: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(missed, pa.float64())], ["a", "b", "missed"])


def _sweep(window: int) -> object:
    """Links that hold together what is close within each window of the sorted rows.

    For every vector there is also a row without ``b``, with the chance that this pass missed a link
    of it (``missed``, a logarithm), judged by the rows before it or, where a pass begins, by those after.
    Where a partition begins within a pass, the rows before are unknown and the pass counts for nothing.
    """

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, ids, rows, keys = None, np.zeros(0, dtype=np.int64), None, np.zeros(0, dtype=np.int64)
        begins = TaskContext.get().partitionId() == 0  # whether the next new pass is seen from its first row on
        for whole in batches:
            for low in range(0, len(whole), window):
                part = whole.slice(low, window)
                turns = part.column("turn").to_numpy()
                for now in np.unique(turns):
                    mine = np.flatnonzero(turns == now)
                    new_ids, new_keys = (part.column(c).to_numpy()[mine] for c in ("vec_id", "key"))
                    new = _matrix(part.column("vector").take(pa.array(mine)))
                    if now != turn:
                        begins = begins or turn is not None
                        turn, ids, rows, keys = now, new_ids[:0], new[:0], new_keys[:0]
                    every, held, keys = np.concatenate([ids, new_ids]), np.concatenate([rows, new]), np.concatenate([keys, new_keys])
                    missed = _chance_missed(new_keys, keys[0] if len(ids) else keys[-1]) if len(ids) or begins else np.zeros(len(new))
                    yield _output(new_ids, [None] * len(new), missed)
                    close = held @ new.T >= COSINE
                    close[len(ids) + np.arange(len(new)), np.arange(len(new))] = False
                    # Of the links in a window only those that join what is not joined yet are passed on.
                    links, seen = [], np.arange(len(every))
                    for at in np.flatnonzero(close.any(axis=0)):
                        near = np.flatnonzero(close[:, at])
                        near = near[np.unique(seen[near], return_index=True)[1]]
                        own = seen[len(ids) + at]
                        for other in near[seen[near] != own]:
                            links.append((every[len(ids) + at], every[other]))
                            seen[seen == seen[other]] = own
                    if links:
                        yield _output(*zip(*links), [None] * len(links))
                    ids, rows, keys = every[-window:], held[-window:], keys[-window:]

    return sweep


def _count(table: pa.Table) -> pa.Table:
    """Links between two blocks of a component, or inside one."""
    table = table.combine_chunks()
    left, right = (table.filter(pa.array(np.asarray(table.column("side")) == side)).combine_chunks() for side in (0, 1))
    same = not len(right)
    right = left if same else right
    close = _matrix(left.column("vector").combine_chunks()) @ _matrix(right.column("vector").combine_chunks()).T >= COSINE
    if same:
        np.fill_diagonal(close, False)
    copies = [np.asarray(t.column("copies"), dtype=np.int64) for t in (left, right)]
    ids, links = [np.asarray(left.column("vec_id"))], [close @ copies[1]]
    if not same:
        ids.append(np.asarray(right.column("vec_id")))
        links.append(close.T @ copies[0])
    return pa.table({"vec_id": pa.array(np.concatenate(ids), pa.int64()), "links": pa.array(np.concatenate(links), pa.int64())})


def _links_found(vectors: DataFrame, window: int) -> DataFrame:
    """Links that join what is close among distinct vectors of one length.

    Passes are repeated for the vectors whose chance of a missed link is above MISSED, until there
    are none or until a round joins nothing new, as among vectors that are all close to each other.
    Each round has as many passes as all before it, so that a round without news says much.
    """
    rest, first, results, joined = vectors, 0, [], None
    while True:
        passes = max(passes_needed(rest.count(), window), first)
        keyed = rest.mapInArrow(_keys(first, passes), "turn int, key long, vec_id long, vector array<double>")
        ordered = staged(keyed, "projections").repartitionByRange("turn", "key", "vec_id").sortWithinPartitions("turn", "key", "vec_id")
        results.append(staged(ordered.mapInArrow(_sweep(window), "a long, b long, missed double"), "sweeps"))
        found = reduce(DataFrame.union, results)
        links = found.where("b is not null").select("a", "b")
        chances = found.where("b is null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("missed").alias("missed"))
        crowded = staged(chances.where(F.col("missed") > math.log(MISSED) + 1e-9).select("vec_id"), "crowded-vectors")
        if crowded.isEmpty():
            return links
        before, joined = joined, components(links).count()  # each link between two components adds one
        if joined == before:
            return links
        rest, first = vectors.join(crowded, "vec_id", "left_semi"), first + passes


def near_vectors(embeddings: DataFrame, window: int = WINDOW) -> DataFrame:
    """Links and component of every vector.

    Reads ``vec_id`` and ``embedding``, other columns are ignored. Two vectors
    are linked when their cosine is at least 0.95. Returns ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable) and ``kept`` (whether that is the vector itself).
    Vectors that are NULL, empty or zero or hold NULL or non-finite components
    link with nothing, nor do vectors of different lengths. Equal vectors are
    compared once and counted by their number. ``window`` is how many vectors
    each is compared with in a pass; with fewer, there are more passes.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(fine & F.col("vec_id").isNotNull(), F.transform("vector", lambda x: x + F.lit(0.0))))
    groups = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    unique = staged(groups.select("vec_id", "copies", "vector"), "distinct-vectors")

    links = embeddings.sparkSession.createDataFrame([], "a long, b long")
    for (width,) in unique.select(F.size("vector")).distinct().collect():
        links = links.union(_links_found(unique.where(F.size("vector") == width).select("vec_id", "vector"), window))
    found = components(links)
    found = staged(found.union(found.select("component", "component").distinct()), "vector-components")

    members = unique.join(found.withColumnRenamed("id", "vec_id"), "vec_id")
    blocks = found.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = join_grouped(members, blocks, "component").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = members.withColumn("other", other).withColumn("side", (F.col("block") > F.col("other")).cast("int"))
    pairs = members.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "side", "vec_id", "copies", "vector")
    counted = pairs.groupBy("component", "low", "high").applyInArrow(_count, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))

    classes = unique.select("vector", "vec_id", "copies").join(counted, "vec_id", "left").join(found.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    classes = classes.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    joined = join_grouped(rows, classes, "vector", "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
