"""Token ids of a corpus, written once in training order.

All documents, each closed by an end mark, form one stream of token ids that is
cut into sequences of equal length. A keyed Feistel network permutes the
numbers of the sequences; numbers that fall outside are sent through again
until they fall inside (cycle-walking). So every sequence knows its slot in
training order without a sort, and any slot can be traced back. Slots lie in
shard files at a fixed stride: a reader seeks to any slot, reads on from there
and can stop and resume at will.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.tables import staged
from msgflow.llm.words import EXACT, gather, mix, run_hashes, utf8
from msgflow.session import new_run_dir

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
ROUNDS = 4
TOKEN = np.dtype("<u2")
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How a text splits into pieces before byte pairs are merged; belongs to the vocabulary.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 8 << 20  # of text encoded together

_GAP = np.zeros(256, dtype=bool)  # white space, and first bytes of characters that may be
_GAP[[0x20, *range(0x09, 0x0E), 0xC2, 0xE1, 0xE2, 0xE3]] = True


class TokenEncoder:
    """Token ids of whole text columns.

    No piece of a text reaches over a single space into the word before it, so
    texts are cut at such spaces, and each distinct word of a batch is encoded
    once. The result is that of encoding every text by itself.
    """

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line)
        ranked = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end = len(ranked)
        self.sizes = np.zeros(self.end, dtype=np.int64)
        self.sizes[list(ranked.values())] = [len(token) for token in ranked]
        self.model = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranked, special_tokens={})

    def _encode(self, data: np.ndarray) -> np.ndarray:
        return np.array(self.model.encode_ordinary(data.tobytes().decode()), dtype=TOKEN)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all rows, an end mark after each, and at which token each row starts."""
        data, first = utf8(column)
        cut = data == 0x20
        cut[:1] = cut[-1:] = False
        cut[1:] &= ~_GAP[data[:-1]]
        cut[:-1] &= ~_GAP[data[1:]]
        cut[2:] &= data[:-2] != 0xC2
        cut[3:] &= ~np.isin(data[:-3], [0xE1, 0xE2, 0xE3])
        filled = first[:-1][np.diff(first) > 0]
        last = first[first > 0] - 1
        cut[last] = False
        cut[filled] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        opening = np.isin(starts, filled, assume_unique=True)
        keys = run_hashes(data, starts, ends, EXACT) ^ opening.astype(np.uint64)
        which = pa.array(keys).dictionary_encode().indices.to_numpy()
        one = np.empty(which.max(initial=-1) + 1, dtype=np.int64)
        one[which[::-1]] = np.arange(len(which))[::-1]  # where each distinct word stands first
        opens = opening[one]
        tokens, sizes = [], np.zeros(len(one) + 1, dtype=np.int64)
        for word in np.flatnonzero(opens):  # a text's first word has no space before it that keeps it apart
            tokens.append(self._encode(data[starts[one[word]] : ends[one[word]]]))
            sizes[word] = len(tokens[-1])
        inner = np.flatnonzero(~opens)
        lengths = (ends - starts)[one[inner]]
        together = self._encode(gather(data, starts[one[inner]], lengths))
        upto = np.searchsorted(np.cumsum(self.sizes[together]), np.cumsum(lengths), side="right")
        sizes[inner] = np.diff(upto, prepend=0)
        sizes[-1] = 1
        flat = np.concatenate([*tokens, together, np.array([self.end], dtype=TOKEN)])
        order = np.concatenate([np.flatnonzero(opens), inner, [len(one)]])
        begins = np.empty(len(sizes), dtype=np.int64)
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        words = np.insert(which, np.searchsorted(starts, first[1:]), len(one))
        ending = np.searchsorted(starts, first[1:]) + np.arange(1, len(first))
        upto = np.concatenate([[0], np.cumsum(sizes[words])])
        return gather(flat, begins[words], sizes[words]), np.concatenate([[0], upto[ending]])


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slots of sequence numbers below ``size``: a keyed permutation of 0 to ``size`` - 1."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots, walking = numbers.astype(np.uint64), np.ones(len(numbers), dtype=bool)
    while walking.any():
        left, right = slots[walking] >> half, slots[walking] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mix(right + mix(np.array([key * ROUNDS + turn + 1], dtype=np.uint64))) & mask)
        slots[walking] = (left << half) | right
        walking = slots >= size
    return slots.astype(np.int64)


def _local(folder: str) -> str:
    return re.sub(r"^file:/+", "/", folder)


def _streams(encoder: TokenEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids, tokens and the start of each row's tokens, for runs of rows of about BATCH_BYTES."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(upto, (upto[low - 1] if low else 0) + BATCH_BYTES, side="right")))
            yield batch.column("doc_id").slice(low, high - low).to_pylist(), *encoder.encode(batch.column("text").slice(low, high - low))
            low = high


def write_training_shards(documents: DataFrame, ranks: bytes, key: int = 1, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Write the token ids of ``documents`` in training order; returns the index of the shards.

    ``ranks`` holds the vocabulary: a line per token with its bytes in base64 and
    its rank. ``documents`` is read twice and must give the same rows in the
    same partitions both times, as a stored table does; the second pass fails
    if it does not. Empty and NULL texts are an end mark only. End marks fill
    the last sequence. The index has a row per sequence: ``slot``, ``shard``
    (file), ``byte_offset``, ``n_tokens`` (without the filling) and ``doc_ids``
    in the order of their tokens.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    vocabulary = spark.sparkContext.broadcast(ranks)
    width = sequence_tokens

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = sum(len(tokens) for _, tokens, _ in _streams(TokenEncoder(vocabulary.value), batches))
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "size": pa.array([size], pa.int64())})

    sizes = dict(texts.mapInArrow(count, "part int, size long").collect())
    begins = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[p] for p in sorted(sizes))]).tolist()))
    sequences = -(-sum(sizes.values()) // width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        at, rows = begins.get(part, 0), []

        def batch_of(rows: list) -> pa.RecordBatch:
            ids, numbers, starts, tokens = zip(*rows)
            slots = permute(np.array(numbers), sequences, key)
            columns = [pa.array(slots // SHARD_SEQUENCES), pa.array(slots), pa.array(starts, pa.int64()), pa.array(ids, pa.int64()), pa.array(tokens, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["shard", "slot", "start", "doc_id", "tokens"])

        for ids, tokens, first in _streams(TokenEncoder(vocabulary.value), batches):
            for doc_id, done, upto in zip(ids, first[:-1].tolist(), first[1:].tolist()):
                while done < upto:
                    number, start = divmod(at, width)
                    piece = tokens[done : min(upto, done + width - start)]
                    rows.append((doc_id, number, start, piece.tobytes()))
                    done, at = done + len(piece), at + len(piece)
                    if len(rows) == 1000:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)
        if at != begins.get(part, 0) + sizes.get(part, 0):
            raise RuntimeError("The documents changed between two reads: store them as a table first")

    folder = _local(new_run_dir(spark, "training-shards"))
    end = np.array([len(ranks.splitlines())], dtype=TOKEN).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        attempt = TaskContext.get().taskAttemptId()
        out, shard, slot, filled, index = None, None, None, 0, []

        def close_sequence() -> None:
            if slot is not None and filled < width:
                out.write(end * (width - filled))

        def close_shard() -> None:
            out.close()
            files.move(f"{base}/.{shard}-{attempt}", f"{base}/{shard}.bin")

        for batch in batches:
            for new_shard, new_slot, _, doc_id, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                if new_slot != slot:
                    close_sequence()
                    if new_shard != shard:
                        if out:
                            close_shard()
                        shard, out = new_shard, files.open_output_stream(f"{base}/.{new_shard}-{attempt}")
                    slot, filled = new_slot, 0
                    index.append({"slot": slot, "shard": f"{folder}/{shard}.bin", "byte_offset": slot % SHARD_SEQUENCES * width * TOKEN.itemsize, "n_tokens": 0, "doc_ids": []})
                out.write(tokens)
                filled += len(tokens) // TOKEN.itemsize
                index[-1]["n_tokens"] = filled
                index[-1]["doc_ids"].append(doc_id)
        if out:
            close_sequence()
            close_shard()
            kinds = pa.schema([("slot", pa.int64()), ("shard", pa.string()), ("byte_offset", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_pylist(index, kinds)

    pieces = texts.mapInArrow(cut, "shard long, slot long, start long, doc_id long, tokens binary")
    ordered = pieces.repartition("shard").sortWithinPartitions("shard", "slot", "start")
    return staged(ordered.mapInArrow(write, "slot long, shard string, byte_offset long, n_tokens long, doc_ids array<long>"), "training-index")


def read_training_shards(index: DataFrame) -> DataFrame:
    """``index`` with the ``tokens`` that the shard files hold for each of its sequences, without the filling."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            for low in range(0, len(batch), 500):
                part, tokens = batch.slice(low, 500), []
                for shard, offset, size in zip(*(part.column(c).to_pylist() for c in ("shard", "byte_offset", "n_tokens"))):
                    if shard != name:
                        files, path = pyarrow.fs.FileSystem.from_uri(shard)
                        name, source = shard, files.open_input_file(path)
                    tokens.append(np.frombuffer(source.read_at(size * TOKEN.itemsize, offset), dtype=TOKEN).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(tokens, pa.list_(pa.int32()))], [*part.schema.names, "tokens"])

    return index.mapInArrow(read, f"{index.select('slot', 'shard', 'byte_offset', 'n_tokens', 'doc_ids').schema.simpleString()[7:-1]}, tokens array<int>")


def training_sequences(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Write ``documents`` in training order and read the sequences back with their token ids.

    The vocabulary comes from ``tokenizer_folder``, by default the folder that
    the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as ranks:
        return read_training_shards(write_training_shards(documents, ranks.read()))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Token sequences of the ``documents`` table in training order."""
    return training_sequences(spark.read.parquet(f"{folder}/documents.parquet"))
