"""Near-duplicate documents by one-permutation MinHash with star candidates.

One hash function deals a document's shingles into bins and keeps the smallest
hash of each; an empty bin borrows from the bins that its own fixed random
order names first, so every document has a full signature after one pass.
Bands of bins give buckets. Each member of a bucket is first compared with a few
hubs, the members that share most buckets with others. Pairs are confirmed on
full shingle sets, and links joined to components. Where that leaves the other
members of a bucket in several components, these are compared with each other,
block against block, so every two members are compared or known to belong together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.graph import components
from msgflow.llm.tables import broadcast_ids, join_grouped, keeping_columns, staged
from msgflow.llm.words import mix, shingle_rows, word_hashes

BINS = 128
BAND_BINS = 4
HUBS = 4  # at most so many hubs in a bucket
BLOCK_SHINGLES = 1 << 19  # compared with as many at a time
LEAST_SHARE = 512  # a document takes at least so many of a block's shingles
COLUMNS = 4096  # shingles counted at a time
SIMILARITY_PERCENT = 75
#: Sets smaller than this repeat hashes over many bins, so the share of equal bins says little.
FULL_SIGNATURE_SHINGLES = 512
#: Equal bins out of BINS below which a pair of full signatures is not worth an exact look:
#: five standard deviations under the threshold.
LEAST_EQUAL_BINS = 70

_BORROW = np.stack([np.random.default_rng(bin_).permutation(BINS) for bin_ in range(BINS)])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS hashes for each non-empty sorted hash set."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    values = np.concatenate(sets)
    cells = np.repeat(np.arange(len(sets)), sizes) * BINS + (values >> np.uint64(57)).astype(np.int64)
    smallest = np.flatnonzero(np.diff(cells, prepend=-1))
    filled = np.zeros(len(sets) * BINS, dtype=bool)
    filled[cells[smallest]] = True
    out = np.zeros(len(sets) * BINS, dtype=np.uint64)
    out[cells[smallest]] = values[smallest]
    row, bin_ = np.divmod(np.flatnonzero(~filled), BINS)
    for step in range(BINS):
        if not len(row):
            break
        source = row * BINS + _BORROW[bin_, step]
        found = filled[source]
        out[(row * BINS + bin_)[found]] = out[source[found]]
        row, bin_ = row[~found], bin_[~found]
    return out.reshape(-1, BINS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 1000):
            part = batch.slice(low, 1000)
            sets = list(shingle_rows(*word_hashes(part.column("text"))))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = [s for s in sets if len(s)]
            prints, bands, bins = [None] * len(sets), [None] * len(sets), [None] * len(sets)
            if full:
                found = signatures(full)
                factors = mix(np.arange(1, BINS + 1, dtype=np.uint64)) | np.uint64(1)
                keyed = mix((found * factors).reshape(len(full), -1, BAND_BINS).sum(axis=2, dtype=np.uint64)).view(np.int64)
                short = (mix(found) & np.uint64(255)).astype(np.uint8)
                for at, row in enumerate(np.flatnonzero(sizes)):
                    other = mix(full[at] ^ np.uint64(0x5851F42D4C957F2D))
                    prints[row] = np.array([full[at].sum(dtype=np.uint64), other.sum(dtype=np.uint64)]).tobytes()
                    bands[row], bins[row] = keyed[at], short[at].tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(bins, pa.binary())],
                ["doc_id", "n_shingles", "print", "bands", "bins"],
            )


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures leave the threshold within reach."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(-1, BINS) for c in ("bins_a", "bins_b"))
        keep = ((a == b).sum(axis=1) >= LEAST_EQUAL_BINS) | (batch.column("least").to_numpy() < FULL_SIGNATURE_SHINGLES)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for low in range(0, len(batch), 500):
            part = batch.slice(low, 500)
            keep = []
            for a, b in zip(*(shingle_rows(*word_hashes(part.column(c))) for c in ("text_a", "text_b"))):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= SIMILARITY_PERCENT * (len(a) + len(b) - both))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 500):
            part = batch.slice(low, 500)
            sets = [s.tobytes() for s in shingle_rows(*word_hashes(part.column("text")))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _compare(table: pa.Table) -> pa.Table:
    """Links between two blocks of a bucket, or inside one, that join what is not joined yet."""
    table = table.sort_by("side")
    ids, groups, side = (np.asarray(table.column(c)) for c in ("doc_id", "component", "side"))
    sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    same = values[1:] == values[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    row, column = row[shared], np.cumsum(~np.concatenate([[False], same])[shared]) - 1
    half = int(np.searchsorted(side, 1))
    left, right = slice(0, half or len(ids)), slice(half if half < len(ids) else 0, len(ids))
    both = np.zeros((left.stop, right.stop - right.start), dtype=np.float32)
    for low in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        held = np.zeros((len(ids), min(COLUMNS, column[-1] + 1 - low)), dtype=np.float32)
        held[row[part], column[part] - low] = 1
        both += held[left] @ held[right].T
    close = 100 * both.astype(np.int64) >= SIMILARITY_PERCENT * (sizes[left, None] + sizes[None, right] - both.astype(np.int64))
    links, joined = [], groups.copy()
    for at in np.flatnonzero(close.any(axis=1)):
        near = np.flatnonzero(close[at]) + right.start
        for other in near[np.unique(joined[near], return_index=True)[1]]:
            if joined[other] != joined[at]:
                links.append((ids[at], ids[other]))
                joined[joined == joined[other]] = joined[at]
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*links) if links else ((), ()))], ["a", "b"])


def _buckets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of every bucket that has several, and its hubs."""
    buckets = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    met = staged(join_grouped(buckets, shared, "bucket"), "buckets")
    weight = met.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    ranked = join_grouped(met, weight, "doc_id")
    slot = F.pmod(F.hash("doc_id"), F.lit(HUBS))
    hubs = ranked.groupBy("bucket", slot.alias("slot")).agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("hub"))
    return met, staged(hubs.groupBy("bucket").agg(F.collect_list("hub").alias("hubs")), "hubs")


def _candidates(met: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of every member of a bucket with the bucket's hubs."""
    pairs = join_grouped(met, hubs, "bucket").select("doc_id", F.explode("hubs").alias("hub")).where("doc_id <> hub")
    return pairs.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()


def _other_links(documents: DataFrame, unique: DataFrame, met: DataFrame, hubs: DataFrame, found: DataFrame) -> DataFrame | None:
    """Links between members of a bucket that are no hubs and that ``found`` has in different components."""
    rest = join_grouped(met.where("members > 2"), hubs, "bucket").where(~F.array_contains("hubs", F.col("doc_id"))).select("bucket", "doc_id")
    rest = join_grouped(rest, found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rest = staged(join_grouped(rest, unique.select("doc_id", "n_shingles"), "doc_id"), "other-members")
    share = F.greatest("n_shingles", F.lit(LEAST_SHARE))
    mixed = rest.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("ids"), F.ceil(F.sum(share) / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    once = mixed.where("low < high").groupBy("ids", "n", "low", "high").agg(F.min(F.struct("bucket", "blocks")).alias("one")).select("one.*")
    rest = staged(join_grouped(rest, once, "bucket").select("bucket", "blocks", "doc_id", "component"), "open-members")
    wanted = staged(rest.select("doc_id").distinct(), "open-ids")
    if wanted.isEmpty():
        return None
    texts = documents.join(broadcast_ids(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = staged(texts.mapInArrow(_shingles, "doc_id long, shingles binary"), "shingles")
    rest = rest.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("side", (F.col("block") > F.col("other")).cast("int"))
    blocks = rest.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "side", "doc_id", "component")
    return join_grouped(blocks, sets, "doc_id").groupBy("bucket", "low", "high").applyInArrow(_compare, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Component of near-duplicates of every document.

    Reads ``doc_id`` and ``text``, other columns are ignored. Returns a row per
    input row: ``doc_id``, ``n_shingles`` (distinct five-word shingles, or 1 for
    a shorter text), ``component_id`` (smallest ``doc_id`` reachable over links
    of at least 75% Jaccard similarity) and ``kept`` (whether that is the
    document itself). NULL, empty and blank texts have no shingles and link with
    nothing. Rows that repeat a ``doc_id`` get the same component if their texts
    are linked. A row without ``doc_id`` has a NULL component and is kept.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_shingles long, print binary, bands array<long>, bins binary"
    sketches = staged(documents.mapInArrow(_sketch, schema), "signatures")
    known = sketches.where("doc_id is not null and print is not null")
    first = known.groupBy("print").agg(F.min_by(F.struct("doc_id", "n_shingles", "bands", "bins"), "doc_id").alias("first"))
    unique = staged(first.select("print", "first.*"), "distinct-texts")

    side = lambda n: unique.select(F.col("doc_id").alias(n), F.col("bins").alias(f"bins_{n}"), F.col("n_shingles").alias(f"size_{n}"))
    met, hubs = _buckets(unique)
    pairs = join_grouped(join_grouped(_candidates(met, hubs), side("a"), "a"), side("b"), "b")
    close = F.expr(f"100 * least(size_a, size_b) >= {SIMILARITY_PERCENT} * greatest(size_a, size_b)")
    pairs = pairs.where(close).select("a", "b", "bins_a", "bins_b", F.least("size_a", "size_b").alias("least"))
    pairs = staged(pairs.mapInArrow(_alike, "a long, b long"), "pairs")

    wanted = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-ids")
    texts = staged(documents.join(broadcast_ids(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    text = lambda n: texts.select(F.col("doc_id").alias(n), F.col("text").alias(f"text_{n}"))
    links = join_grouped(join_grouped(pairs, text("a"), "a"), text("b"), "b").mapInArrow(_confirm, "a long, b long")

    found = components(links)
    others = _other_links(documents, unique, met, hubs, found)
    if others is not None:
        found = components(others.union(found.select("id", "component")))
    found = found.withColumnRenamed("id", "first")
    classes = unique.select("print", F.col("doc_id").alias("first"))
    classes = classes.join(found, "first", "left").select("print", F.coalesce("component", "first").alias("component"))
    rows = join_grouped(sketches.select("doc_id", "n_shingles", "print"), classes, "print", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each group of near-duplicates, by default that of the smallest ``doc_id``.

    Rows that share a ``doc_id`` are told apart by their texts: each text is judged by itself, and one
    row stays of those that have both in common. Rows without ``doc_id`` all stay.
    """
    return keeping_columns(_one_of_each_text, documents, "doc_id", "text")


def _one_of_each_text(documents: DataFrame) -> DataFrame:
    repeated = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    repeated = staged(repeated.select(F.col("doc_id").alias("_repeated")), "repeated-ids")
    if repeated.isEmpty():
        return _one_of_each_group(documents)
    rows = documents.join(broadcast_ids(repeated), F.col("doc_id") == F.col("_repeated"), "left")
    own = F.when(F.col("_repeated").isNotNull(), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    kept = _one_of_each_group(rows.select(own.alias("doc_id"), "text", F.struct("doc_id", "_rest").alias("_row")))
    return kept.select("_row.doc_id", "text", "_row._rest")


def _one_of_each_group(documents: DataFrame) -> DataFrame:
    found = near_duplicates(documents).where("doc_id is not null")
    rows = found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.first("kept").alias("kept")).where("rows > 1 or not kept")
    other = staged(rows.select(F.col("doc_id").alias("_other"), "kept"), "duplicates")
    same = F.col("doc_id") == F.col("_other")
    once = documents.join(broadcast_ids(other.where("kept")), same, "left_semi").dropDuplicates(["doc_id"])
    return documents.join(broadcast_ids(other), same, "left_anti").unionByName(once)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
