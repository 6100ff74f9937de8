"""Removing passages that an earlier document, or earlier text, already has.

Every window of 100 bytes is represented by the smallest hash of the short
grams inside it. Equal windows have equal representatives, and neighbouring
windows mostly share theirs, so a text becomes a short list of runs. Only runs
whose representative occurs more than once can hold repeated windows; only
their bytes are brought together, by representative, and compared window by
window. A representative with very many runs, such as that of a line which
stands in a large share of all documents, would bring too much together; its
windows are spread by their own hashes instead. The outcome is exact up to
equal 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.tables import join_grouped
from msgflow.llm.words import gather, gram_hashes, utf8

WINDOW = 100
GRAM = 24
KEY_BITS = 48  # of a representative; equal ones only make windows meet, which are then compared in full
SEGMENT = 1 << 20  # windows represented at a time
COMMON = 100_000  # runs from which on the windows of a representative are spread


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :]) if width > reach else values


def _recurring(grams: np.ndarray, smallest: np.ndarray) -> np.ndarray:
    """Representatives that stand at several places in a row, as in text that repeats itself at once."""
    margin = np.zeros(WINDOW - GRAM, dtype=np.uint64)
    largest = ~_smallest(~np.concatenate([margin, smallest, margin]), WINDOW - GRAM + 1)
    chosen = grams[grams == largest]
    return np.unique(chosen[1:][chosen[1:] == chosen[:-1]])


def window_runs(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Representative, first window and number of windows of all runs, and whether a run may repeat itself.

    No window reaches over the end of a row.
    """
    whole = np.diff(first) >= WINDOW
    begins, ends = first[:-1][whole], first[1:][whole] - WINDOW + 1
    keys, starts, sizes, again = [], [], [], []
    for low in range(0, max(len(data) - WINDOW + 1, 0), SEGMENT):
        high = min(low + SEGMENT, len(data) - WINDOW + 1)
        grams = gram_hashes(data[low : high + WINDOW - 1], GRAM)
        smallest = _smallest(grams, WINDOW - GRAM + 1)
        edges = np.concatenate([begins, ends]) - low
        change = np.zeros(high - low + 1, dtype=bool)
        change[[0, -1]] = True
        change[edges[(edges > 0) & (edges < high - low)]] = True
        change[1:-1] |= smallest[1:] != smallest[:-1]
        cuts = np.flatnonzero(change)
        row = np.searchsorted(begins, cuts[:-1] + low, side="right") - 1
        inside = (row >= 0) & (cuts[:-1] + low < ends[np.maximum(row, 0)]) if len(begins) else np.zeros(len(cuts) - 1, dtype=bool)
        keys.append(smallest[cuts[:-1]][inside])
        starts.append(cuts[:-1][inside] + low)
        sizes.append(np.diff(cuts)[inside])
        again.append(np.isin(keys[-1], _recurring(grams, smallest)))
    empty = np.zeros(0, dtype=np.int64)
    return np.concatenate([empty.view(np.uint64), *keys]), np.concatenate([empty, *starts]), np.concatenate([empty, *sizes]), np.concatenate([empty.astype(bool), *again])


def _keys(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - KEY_BITS)).view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 500):
            part = batch.slice(low, 500)
            data, first = utf8(part.column("text"))
            keys, starts, _, again = window_runs(data, first)
            row = np.searchsorted(first, starts, side="right") - 1
            ids = pa.array(part.column("id").to_numpy()[row], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(_keys(keys), pa.int64()), ids, pa.array(again)], ["key", "id", "again"])


def _spread_windows(found: list[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of the rows for windows given by hash, document and start.

    Of equal windows the first goes on under its hash, to be compared with those of other tasks. The
    others are repeats already; a frequent passage thus costs one row per window and batch. Their
    starts are passed on with empty content.
    """
    hashes, ids, starts = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((starts, ids, hashes))
    hashes, ids, starts = hashes[order], ids[order], starts[order]
    first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    yield _keys(hashes[first]), ids[first], starts[first], np.ones(first.sum(), dtype=np.int64), [h.tobytes() for h in hashes[first]]
    order = np.lexsort((starts[~first], ids[~first]))
    ids, starts = ids[~first][order], starts[~first][order]
    begins = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)])[: len(ids)])
    yield ids[begins], ids[begins], starts[begins], np.diff(np.append(begins, len(ids))), [b""] * len(begins)


def _bytes_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs with a shared representative: their bytes, or their windows if it is a common one.

    ``shared`` holds representatives, common ones as negative numbers. Finding runs anew is cheaper than shuffling their places.
    """
    rows = lambda *columns: pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.binary())], ["key", "id", "start", "windows", "content"])
    for batch in batches:
        common = []
        for doc_id, text, shared in zip(*(batch.column(c) for c in ("id", "text", "shared"))):
            if not shared.is_valid:
                continue
            data = text.as_py().encode()
            flat = np.frombuffer(data, dtype=np.uint8)
            keys, starts, windows, _ = window_runs(flat, np.array([0, len(data)]))
            keys, wanted = _keys(keys), shared.values.to_numpy()
            held = np.isin(keys, wanted)
            content = [data[a : a + n + WINDOW - 1] for a, n in zip(starts[held].tolist(), windows[held].tolist())]
            yield rows(keys[held], np.full(len(content), doc_id.as_py()), starts[held], windows[held], content)
            spread = np.isin(~keys, wanted)
            for a, n in zip(starts[spread].tolist(), windows[spread].tolist()):
                common.append((gram_hashes(flat[a : a + n + WINDOW - 1], WINDOW), np.full(n, doc_id.as_py()), np.arange(a, a + n)))
        if common:
            yield from (rows(*columns) for columns in _spread_windows(common))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of windows seen before; rows come by key, document and start."""
    last, seen = None, np.zeros(0, dtype=np.uint64)  # windows of the key that may go on in the next rows
    for whole in batches:
        for low in range(0, len(whole), 10_000):
            batch = whole.slice(low, 10_000)
            known = np.asarray(pc.binary_length(batch.column("content"))) == 0
            if known.any():
                ids, start, windows = (batch.column(c).to_numpy()[known] for c in ("id", "start", "windows"))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, start, start + windows + WINDOW - 1)], ["id", "low", "high"])
                batch = batch.filter(pa.array(~known))
                if not len(batch):
                    continue
            data, first = utf8(batch.column("content"))
            hashed = np.diff(first) < WINDOW
            counts = np.where(hashed, 1, np.diff(first) - WINDOW + 1)
            at = gather(np.arange(len(data)), first[:-1], counts)
            row = np.repeat(np.arange(len(batch)), counts)
            keys = batch.column("key").to_numpy()
            found = gram_hashes(np.concatenate([data, np.zeros(WINDOW, dtype=np.uint8)]), WINDOW)[at]
            found[hashed[row]] = gather(data, first[:-1][hashed], np.diff(first)[hashed]).view(np.uint64)
            order = np.argsort(found, kind="stable")
            repeated = np.zeros(len(found), dtype=bool)
            repeated[order[1:]] = found[order[1:]] == found[order[:-1]]
            if len(seen) and keys[0] == last:
                repeated |= np.isin(found, seen)
            else:
                seen = seen[:0]
            own = found[(keys == keys[-1])[row] & ~repeated]
            seen, last = np.concatenate([seen, own]) if keys[0] == keys[-1] else own, keys[-1]
            edge = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
            edge_row = np.concatenate([[True], row[1:] != row[:-1], [True]]) if len(row) else np.ones(1, dtype=bool)
            both = np.concatenate([[False], repeated]) & np.concatenate([repeated, [False]]) & edge_row
            begins, ends = np.flatnonzero((edge == 1) | both), np.flatnonzero((edge == -1) | both)
            of = row[begins]
            start = batch.column("start").to_numpy()[of] + at[begins] - first[of]
            columns = [batch.column("id").to_numpy()[of], start, start + (ends - begins) + WINDOW - 1]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "low", "high"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            data, merged = (text.as_py() or "").encode(), []
            for low, high in sorted((r["low"], r["high"]) for r in ranges.as_py() or []):
                if merged and low <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], high)
                else:
                    merged.append([low, high])
            edges = [0, *(x for span in merged for x in span), len(data)]
            rows.append((b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), len(data), [{"low": a, "high": b} for a, b in merged]))
        kept, sizes, spans = zip(*rows) if rows else ((), (), ())
        kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, kind)], ["doc_id", "kept", "n_bytes", "spans"])


def without_repeats(documents: DataFrame, common: int = COMMON) -> DataFrame:
    """Texts without what earlier text already has.

    A byte goes if it lies in 100 bytes that also start earlier: in a document
    with a smaller ``doc_id``, or further up in the same one. Returns ``doc_id``,
    ``kept`` (the remaining bytes), ``n_bytes`` (of the whole text) and ``spans``
    (``low`` and ``high`` of every removed stretch). A NULL text is empty. A
    ``doc_id`` that occurs in several rows is one document, and is returned once;
    rows without ``doc_id`` have no place in the order and stay whole. Other
    columns are ignored. ``common`` is the number of runs from which on those of
    one representative are spread; it does not change the result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = rows.where("id is not null")
    texts = known.groupBy("id").agg(F.max("text").alias("text"))  # read twice below in the same form, so shuffled once
    runs = known.mapInArrow(_runs, "key long, id long, again boolean")
    shared = runs.groupBy("key").agg(F.count("*").alias("n"), F.max("again").alias("inside")).where("n > 1 or inside")
    shared = shared.select("key", F.when(F.col("n") > common, -1 - F.col("key")).otherwise(F.col("key")).alias("shared"))
    shared = join_grouped(runs.select("key", "id"), shared, "key").groupBy("id").agg(F.collect_set("shared").alias("shared"))
    content = texts.join(shared, "id", "left").mapInArrow(_bytes_of_runs, "key long, id long, start long, windows long, content binary")
    ordered = content.repartition("key").sortWithinPartitions("key", "id", "start")
    ranges = ordered.mapInArrow(_repeats, "id long, low long, high long").groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    none = rows.where("id is null").withColumn("ranges", F.lit(None).cast("array<struct<low: long, high: long>>"))
    joined = texts.join(ranges, "id", "left").unionByName(none)
    return joined.mapInArrow(_remove, "doc_id long, kept binary, n_bytes long, spans array<struct<low: long, high: long>>")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every text of the ``documents`` table, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["high"] - span["low"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
