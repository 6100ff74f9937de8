"""Scoring texts with a bigram model held in a log-frequency Bloom filter.

Word counts of the training texts are kept exactly. Counts of word pairs are
rounded down to powers of two and go into a Bloom filter: a pair at level n is
entered n times, once for each level up to its own, and a look-up asks for
level after level until one is missing. The probability of a word mixes its
share after the word before it with its smoothed share of all words.

Counts are gathered in parts by hash, and every machine gets a file with as many
parts at a time as fit the broadcast bound, which its workers map into memory
and share. Texts pass once for every such group of parts, so memory stays
bounded however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.tables import staged
from msgflow.llm.words import mix, word_hashes
from msgflow.session import new_run_dir

END = np.uint64(0x1F0D3804A0C1A5E7)  # stands for the end of a text
BITS_PER_ENTRY = 12
PROBES = 8
ADDED_COUNT = 0.1
PAIR_SHARE = 0.2  # of a word's probability, the part that depends on the word before
PART_BYTES = 8 << 20  # of text, for each part of the counts
BROADCAST_BYTES = 256 << 20
ROWS = 1000
COUNTED_ROWS = 3000


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every text, each text closed by an end; and where each text starts."""
    hashes, first = word_hashes(column)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def pairs(words: np.ndarray) -> np.ndarray:
    """A hash for every word with the one before it; before the first word of a text stands an end."""
    before = np.concatenate([[END], words[:-1]])
    return mix(before * np.uint64(0x9FB21C651E98DF25) + words)


def _part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - parts.bit_length() + 1)).astype(np.int64) if parts > 1 else np.zeros(len(hashes), dtype=np.int64)


def _counter(parts: int) -> object:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(low, COUNTED_ROWS) for whole in batches for low in range(0, len(whole), COUNTED_ROWS)):
            words, _ = tokens(batch.column("text"))
            rows = []
            for kind, hashes in (("word", words), ("pair", pairs(words))):
                found, counts = np.unique(hashes, return_counts=True)
                cuts = np.searchsorted(_part_of(found, parts), np.arange(parts + 1))
                rows += [
                    {"kind": kind, "part": part, "hashes": found[low:high].tobytes(), "counts": counts[low:high].astype(np.uint32).tobytes()}
                    for part, (low, high) in enumerate(zip(cuts[:-1], cuts[1:]))
                    if high > low
                ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("kind", pa.string()), ("part", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())]))

    return count


def add_up(hashes: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes and the sums of their counts."""
    every = np.concatenate([np.frombuffer(h, dtype=np.uint64) for h in hashes])
    numbers = np.concatenate([np.frombuffer(c, dtype=np.uint32) for c in counts])
    order = np.argsort(every)
    every = every[order]
    begins = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    return every[begins], np.add.reduceat(numbers[order].astype(np.int64), begins)


class LogFrequencyFilter:
    """Bloom filter of hashes with a level from 1 to 63 each."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def _place(hashes: np.ndarray, level: int, probe: int, size: int | np.ndarray) -> np.ndarray:
        own = mix(hashes + np.array([level], dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
        return ((own + np.uint64(probe) * (mix(own) | np.uint64(1))) >> np.uint64(8)) % np.asarray(size, dtype=np.uint64)

    @classmethod
    def build(cls, hashes: np.ndarray, levels: np.ndarray) -> LogFrequencyFilter:
        flags = np.zeros(-(-max(int(levels.sum()) * BITS_PER_ENTRY, 64) // 8) * 8, dtype=bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for probe in range(PROBES):
                flags[cls._place(hashes[levels >= level], level, probe, len(flags))] = True
        return cls(np.packbits(flags, bitorder="little"))

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """Level of each hash, 0 if it was not entered; rarely too high, never too low."""
        return self.levels_in(self.bits, hashes, np.zeros(len(hashes), dtype=np.int64), np.full(len(hashes), 8 * len(self.bits)))

    @classmethod
    def levels_in(cls, held: np.ndarray, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """``levels`` of hashes whose filters lie side by side: for each hash its filter's first byte in ``held`` and size in bits."""
        found, asked, level = np.zeros(len(hashes), dtype=np.uint8), np.flatnonzero(sizes), 0
        while len(asked):
            level += 1
            for probe in range(PROBES):
                place = cls._place(hashes[asked], level, probe, sizes[asked])
                asked = asked[(held[starts[asked] + (place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            found[asked] = level
        return found


def _merge(table: pa.Table) -> pa.Table:
    kind, part = table.column("kind")[0].as_py(), table.column("part")[0].as_py()
    hashes, counts = add_up(table.column("hashes").to_pylist(), table.column("counts").to_pylist())
    row = {"kind": kind, "part": part, "total": int(counts.sum()), "distinct": len(hashes), "hashes": None, "data": None}
    if kind == "word":
        row |= {"hashes": hashes.tobytes(), "data": counts.tobytes()}
    else:
        row |= {"data": LogFrequencyFilter.build(hashes, np.frexp(counts.astype(float))[1]).bits.tobytes()}
    kinds = [("kind", pa.string()), ("part", pa.int32()), ("total", pa.int64()), ("distinct", pa.int64()), ("hashes", pa.binary()), ("data", pa.binary())]
    return pa.Table.from_pylist([row], pa.schema(kinds))


def train(texts: DataFrame) -> DataFrame:
    """Counts of all words and word pairs in ``text``, a stored row per part of each kind."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << (size // PART_BYTES).bit_length()
    counted = texts.select("text").mapInArrow(_counter(parts), "kind string, part int, hashes binary, counts binary")
    schema = "kind string, part int, total long, distinct long, hashes binary, data binary"
    return staged(counted.groupBy("kind", "part").applyInArrow(_merge, schema), "language-model")


def _share(rows: DataFrame) -> tuple[str, list[tuple[str, int, list[int]]], int]:
    """Send parts of a model to all machines as one file.

    Returns the file's name, for each part its kind, number and the edges of its
    hashes and data in the file, and how often a text ended in training if these parts know it.
    """
    spark, layout, at, ends = rows.sparkSession, [], 0, 0
    folder = new_run_dir(spark, "shared-counts")
    name = folder.rsplit("/", 1)[-1]
    files, base = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(base)
    with files.open_output_stream(f"{base}/{name}") as out:
        for row in rows.select("kind", "part", "hashes", "data").toLocalIterator():
            hashes, data = bytes(row.hashes or b""), bytes(row.data)
            if row.kind == "word":
                ends += int(np.frombuffer(data, dtype=np.int64)[np.frombuffer(hashes, dtype=np.uint64) == END].sum())
            layout.append((row.kind, row.part, [at, at + len(hashes), at + len(hashes) + len(data)]))
            fill = -(len(hashes) + len(data)) % 8  # so that every part starts at a whole number
            out.write(hashes + data + bytes(fill))
            at = layout[-1][2][-1] + fill
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name, layout, ends


def _look_up(name: str, layout: list[tuple[str, int, list[int]]], parts: int) -> object:
    """Fill in what the shared parts know of each token: its count, and the level of its pair."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.memmap(SparkFiles.get(name), dtype=np.uint8, mode="r").view(np.ndarray) if layout else None
        words = {part: (held[a:b].view(np.uint64), held[b:c].view(np.int64)) for kind, part, (a, b, c) in layout if kind == "word"}
        starts, bits = np.zeros((2, parts), dtype=np.int64)
        for kind, part, (_, low, high) in layout:
            if kind == "pair":
                starts[part], bits[part] = low, 8 * (high - low)
        for whole in batches:
            for low in range(0, len(whole), ROWS):
                batch = whole.slice(low, ROWS)
                own, first = tokens(batch.column("text"))
                counts, levels = np.zeros(len(own), dtype=np.int64), np.zeros(len(own), dtype=np.uint8)
                if len(batch) and batch.column("counts").null_count == 0:
                    counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), dtype=np.int64).copy()
                    levels = np.frombuffer(b"".join(batch.column("levels").to_pylist()), dtype=np.uint8).copy()
                distinct, which = np.unique(own, return_inverse=True)
                cuts, found = np.searchsorted(_part_of(distinct, parts), np.arange(parts + 1)), np.zeros(len(distinct), dtype=np.int64)
                for part, (known, counted) in words.items():
                    asked = distinct[cuts[part] : cuts[part + 1]]
                    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                    found[cuts[part] : cuts[part + 1]] = np.where(known[at] == asked, counted[at], 0)
                counts += found[which]
                # Frequent pairs have many levels to ask for, so each distinct pair is asked once.
                distinct, which = np.unique(pairs(own), return_inverse=True)
                part = _part_of(distinct, parts)
                levels = np.maximum(levels, LogFrequencyFilter.levels_in(held, distinct, starts[part], bits[part])[which])
                cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), cut(counts), cut(levels)], ["doc_id", "text", "counts", "levels"])

    return look_up


def _scorer(total: int, distinct: int, ends: int) -> object:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for counts, levels in zip(batch.column("counts").to_pylist(), batch.column("levels").to_pylist()):
                count, level = np.frombuffer(counts, dtype=np.int64), np.frombuffer(levels, dtype=np.uint8)
                alone = (count + ADDED_COUNT) / (total + ADDED_COUNT * (distinct + 1))
                before = np.concatenate([[ends], count[:-1]])
                after = np.where((level > 0) & (before > 0) & (count > 0), np.exp2(level - 1.0) / np.maximum(before, 1), 0.0)
                mixed = PAIR_SHARE * np.minimum(after, 1.0) + (1 - PAIR_SHARE) * alone
                rows.append((len(count), int((count > 0).sum()), float(np.log10(alone).sum()), float(np.log10(mixed).sum())))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_texts(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Log10 probability of every text under a stored model of ``train``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (words taken alone) and
    ``score``. A NULL text is an empty one.
    """
    totals = model.where("kind = 'word'").agg(F.sum("total"), F.sum("distinct")).first()
    total, distinct = totals[0] or 0, totals[1] or 0
    sizes = model.select("kind", "part", (F.octet_length("data") + F.coalesce(F.octet_length("hashes"), F.lit(0))).alias("bytes")).orderBy(F.desc("kind"), "part").collect()
    parts = 1 << max((r.part for r in sizes), default=0).bit_length()
    groups, room = [[]], BROADCAST_BYTES
    for row in sizes:
        if groups[-1] and row.bytes > room:
            groups.append([])
            room = BROADCAST_BYTES
        groups[-1].append(f"{row.kind}{row.part}")
        room -= row.bytes
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(None).cast("binary").alias("counts"), F.lit(None).cast("binary").alias("levels"))
    ends = 0
    for at, group in enumerate(groups):
        name, layout, found = _share(model.where(F.concat("kind", "part").isin(group)))
        ends += found
        look_up = _look_up(name, layout, parts)
        if at < len(groups) - 1:
            rows = staged(rows.mapInArrow(look_up, rows.schema), "token-counts")
    # The last parts are looked up by the workers that score, so a task has one worker and not two.
    score = _scorer(total, distinct, ends)
    scored = rows.mapInArrow(lambda batches: score(look_up(batches)), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table under a model of nine tenths of it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0, F.lit(False))
    scored = score_texts(documents, train(documents.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
