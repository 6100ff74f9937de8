"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Vectors are turned to whole numbers and cut into equal parts. Every position
has its own codebook, which a few rounds of assigning parts and averaging them
adapt to the data. All arithmetic is exact, so results do not depend on how
rows are dealt to tasks.

The search for the nearest entry spares most distances: those of each part to a
few fixed pivots are computed once and stored with the vectors. In each round
only the pivots' distances to the entries are new. By the triangle inequality
the difference of the two is a lower bound of the distance between part and
entry, which orders the entries and rules out most of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.tables import join_grouped, staged
from msgflow.llm.words import gather

PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 2
SCALE = 256
LARGEST = 1 << 24  # scaled components beyond it count as this, so that sums of squares stay exact
ROWS = 4096
SLACK = 1e-6  # relative; far above the rounding of a root, so no entry is ruled out wrongly


def squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact squared distances between the last axes of whole numbers."""
    return ((left - right) ** 2).sum(axis=-1)


def whole_numbers(rows: list[np.ndarray], width: int) -> np.ndarray:
    """The scaled and floored components of vectors, filled up with zeros to ``width``."""
    out = np.zeros((len(rows), width), dtype=np.int64)
    for at, row in enumerate(rows):
        out[at, : len(row)] = np.clip(np.floor(np.asarray(row, dtype=np.float64) * SCALE), -LARGEST, LARGEST)
    return out


def choose_pivots(codebook: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Entries far from each other: the first one, then always the one farthest from those chosen."""
    chosen = [0]
    while len(chosen) < pivots:
        chosen.append(int(np.min([squares(codebook, codebook[p]) for p in chosen], axis=0).argmax()))
    return codebook[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, codebook: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry, the lower number where two are as near.

    ``to_pivots`` has each part's distances to the pivots.
    """
    between = np.sqrt(squares(codebook[:, None], pivots[None]))
    order = np.argsort(between[:, 0], kind="stable")
    line, own = between[order, 0], to_pivots[:, 0]
    right = np.clip(np.searchsorted(line, own), 1, len(line) - 1) if len(line) > 1 else np.zeros(len(own), dtype=np.int64)
    guess = np.where(np.abs(line[right] - own) < np.abs(line[right - 1] - own), right, right - 1) if len(line) > 1 else right
    reach = np.sqrt(squares(parts, codebook[order[guess]])) * (1 + SLACK) + SLACK * (1 + to_pivots.max(axis=1, initial=0))
    low, high = np.searchsorted(line, own - reach), np.searchsorted(line, own + reach, side="right")
    rows, entries = np.repeat(np.arange(len(parts)), high - low), gather(order, low, high - low)
    possible = (np.abs(to_pivots[rows, 1:] - between[entries, 1:]) <= reach[rows, None]).all(axis=1)
    rows, entries = rows[possible], entries[possible]
    distances = squares(parts[rows], codebook[entries])
    begins = np.searchsorted(rows, np.arange(len(parts)))
    least = np.minimum.reduceat(distances, begins) if len(parts) else distances
    return np.minimum.reduceat(np.where(distances == least[rows], entries, len(codebook)), begins) if len(parts) else entries, least


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """For some rows at a time: the rows, their parts, and entry and squared distance of each part."""
    positions, _, width = codebooks.shape
    for whole in batches:
        for low in range(0, len(whole), ROWS):
            batch = whole.slice(low, ROWS)
            parts = np.frombuffer(b"".join(batch["numbers"].to_pylist()), dtype=np.int32).astype(np.int64).reshape(len(batch), positions, width)
            far = np.frombuffer(b"".join(batch["to_pivots"].to_pylist()), dtype=np.float64).reshape(len(batch), positions, -1)
            found = [nearest_entries(parts[:, p], far[:, p], codebooks[p], pivots[p]) for p in range(positions)]
            yield batch, parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors, and the codebooks by part, entry and component.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns ``vec_id``, ``label``, the
    number of each part's entry in ``code`` (a byte each) and the squared distance to all of them in
    ``error``. Vectors that are NULL or hold a NULL or non-finite component are
    left out. The codebooks start with the vectors of the lowest ids; with fewer vectors
    than entries they are as short. Rows that share an id are kept apart. Lengths that
    differ, or that the parts do not divide, are filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.coalesce(finite, F.lit(False))).select(F.col("vec_id").cast("long"), "embedding", "label")
    length = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-length // parts))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    codebooks = whole_numbers([row.embedding for row in first], parts * width).reshape(len(first), parts, width).swapaxes(0, 1)
    if not first:
        return kept.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), codebooks
    pivots = np.stack([choose_pivots(book) for book in codebooks])

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), ROWS):
                batch = whole.slice(low, ROWS)
                numbers = whole_numbers(batch["embedding"].to_numpy(zero_copy_only=False), parts * width)
                far = np.sqrt(squares(numbers.reshape(len(batch), parts, 1, width), pivots[None]))
                columns = [pa.array([row.tobytes() for row in values], pa.binary()) for values in (numbers.astype(np.int32), far)]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], *columns], ["vec_id", "label", "numbers", "to_pivots"])

    label = kept.select("label").schema.simpleString()[len("struct<") : -1]
    prepared = staged(kept.mapInArrow(prepare, f"vec_id long, {label}, numbers binary, to_pivots binary"), "vector-parts")

    for _ in range(rounds):
        held = codebooks

        def add_up(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = held) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*codebooks.shape[:2], width + 1), dtype=np.int64)  # the last one counts parts
            for _, numbers, chosen, _ in _assigned(batches, codebooks, pivots):
                np.add.at(sums, (np.arange(parts), chosen), np.concatenate([numbers, np.ones_like(numbers[..., :1])], axis=-1))
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["place", "total"])

        sums = np.zeros((*codebooks.shape[:2], width + 1), dtype=np.int64)
        # One number for each component of each entry, however many vectors there are.
        for place, total in prepared.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
            sums.ravel()[place] = total
        counts = sums[..., -1:]
        codebooks = np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, chosen, distances in _assigned(batches, codebooks, pivots):
            codes = pa.array([row.tobytes() for row in chosen.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], codes, pa.array(distances.sum(axis=1))], ["vec_id", "label", "code", "error"])

    return staged(prepared.mapInArrow(encode, f"vec_id long, {label}, code binary, error long"), "vector-codes"), codebooks


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the errors of all rows of the same label added up; rows without one count together."""
    keyed = codes.withColumn("_label", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")))
    totals = keyed.groupBy("_label").agg(F.sum("error").alias("label_error"))
    return join_grouped(keyed, totals, "_label").drop("_label")


def encoded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the ``embeddings`` table with their errors and a digest of the codebooks."""
    codes, codebooks = vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_label_errors(codes).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
