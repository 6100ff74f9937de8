"""Aligning the tokens that two tokenizers cut the same texts into.

Every token covers a run of bytes of its text. Where a token of the one and a
token of the other tokenizer end at the same byte, the two are linked, and the
text falls into groups of tokens that cover the same bytes. How often the two
ids of a link are linked in the whole corpus tells how well they correspond.

The work on tokens runs on Arrow columns: lists of ids are flattened, segmented
cumulative sums of token lengths give the byte at which each token ends, and an
inner join on text and end finds the links. Every text hands on its distinct id
pairs with their counts, which Spark adds up over the corpus.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.tables import BROADCAST_IDS, staged
from msgflow.llm.training_order import PIECES

FIRST_FILE = "byte_bpe_50k.json"
SECOND_FILE = "piece_bpe_32k.model"
BATCH_BYTES = 8 << 20  # of text aligned together
RUN_WORDS = 2000  # encoded in one call
PAIRS = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
#: A space after anything but white space. Neither tokenizer has tokens that reach over it from the word before.
WORD_START = r"([^\s\v\x1c-\x1f\x{85}\p{Z}]) "
#: Words that end in white space, or hold the sign that stands for a space in sentence pieces.
OPEN_WORD = r"[\s\v\x1c-\x1f\x{85}\p{Z}]$|▁"


class Vocabulary:
    """A tokenizer with the bytes of its tokens."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]):
        self._encode = encode
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = pc.binary_length(self.tokens)
        self.names = pa.array([str(at) for at in range(len(tokens))], pa.large_string())

    def encode(self, words: pa.Array) -> pa.Array:
        """Token ids of words that start with a space; NULL where the tokens do not give the word back.

        Words are encoded many at a time, but for those that could change their neighbours' tokens.
        """
        alone = pc.match_substring_regex(words, OPEN_WORD)
        order = pc.sort_indices(alone)
        words = words.take(order)
        together = len(words) - (pc.sum(alone).as_py() or 0)
        runs = [words[low : min(low + RUN_WORDS, together)] for low in range(0, together, RUN_WORDS)] + [words[at : at + 1] for at in range(together, len(words))]
        found = [np.array(self._encode("".join(run.to_pylist())), dtype=np.int64) for run in runs]
        flat = pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *found]))
        # A run whose tokens have other bytes than its words must not shift the words after it.
        lengths = pc.binary_length(words).to_numpy()
        token_ends = [np.cumsum(self.sizes.take(pa.array(ids)).to_numpy()) for ids in found]
        word_ends = [np.cumsum(lengths[low : low + len(run)]) for run, low in zip(runs, np.cumsum([0, *map(len, runs)]))]
        first = np.cumsum([0, *map(len, found)])
        upto = [low + np.searchsorted(ends, wanted, side="right") for low, ends, wanted in zip(first, token_ends, word_ends)]
        ids = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], *upto]).astype(np.int64)), flat)
        joined = pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets, self.tokens.take(flat)), pa.scalar(b"", pa.large_binary()))
        right = pc.equal(joined, words.cast(pa.large_binary()))
        back = np.empty(len(words), dtype=np.int64)
        back[order.to_numpy()] = np.arange(len(words))
        return ids.take(pa.array(back, mask=~right.to_numpy(zero_copy_only=False)[back]))


def byte_pair_vocabulary(definition: str) -> Vocabulary:
    """A byte-level tokenizer from the JSON text that defines it; its ids rank the merges."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    # Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + at): b for at, b in enumerate(sorted({*range(256)} - {*printable}))}
    ranks = {bytes(byte_of[c] for c in token): at for token, at in vocabulary.items() if all(c in byte_of for c in token)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, at in ranks.items():
        tokens[at] = token
    return Vocabulary(tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, tokens)


def piece_vocabulary(model: bytes) -> Vocabulary:
    """A sentence-piece tokenizer from its model file; it puts a space before each text by itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    space = pieces.piece_to_id("▁")

    def bytes_of(at: int) -> bytes:
        piece = pieces.id_to_piece(at)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(at) else piece.replace("▁", " ").encode()

    tokens = [b"" if pieces.is_control(at) else bytes_of(at) for at in range(len(pieces))]
    return Vocabulary(lambda text: pieces.encode(text[1:]) if len(text) > 1 else [space], tokens)


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def split_words(texts: pa.Array) -> pa.Array:
    """Texts cut before every single space that stands between two words, as lists of pieces."""
    marks = (f"\x00{at}\x00" for at in itertools.count())
    mark = next(m for m in marks if not pc.any(pc.match_substring(texts, m)).as_py())
    return pc.split_pattern(pc.replace_substring_regex(texts, WORD_START, rf"\1{mark} "), mark)


def _ends(vocabulary: Vocabulary, ids: pa.Array, starts: pa.Array, side: str) -> pa.Table:
    """A row per token: its word, the byte of the word at which it ends, its id and its place in the column."""
    flat, word = ids.flatten(), pc.list_parent_indices(ids)
    upto = pc.cumulative_sum(vocabulary.sizes.take(flat).cast(pa.int64()))
    return pa.table({"word": word, "end": pc.subtract(upto, starts.take(word)), side: flat, f"{side}_at": np.arange(len(flat))})


def _lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int64)), values)


def align_words(words: pa.Array, first: Vocabulary, second: Vocabulary) -> pa.Table:
    """Tokens ``n_a`` and ``n_b``, linked id ``pairs`` and ``groups`` of each word; NULL if its tokens do not give it back."""
    a, b = first.encode(words), second.encode(words)
    usable = pc.and_(a.is_valid(), b.is_valid())
    a, b, sizes = a.filter(usable), b.filter(usable), pc.binary_length(words).filter(usable).cast(pa.int64())
    starts = pc.subtract(pc.cumulative_sum(sizes), sizes)
    links = _ends(first, a, starts, "a").join(_ends(second, b, starts, "b"), ["word", "end"], join_type="inner", use_threads=False).sort_by("a_at").combine_chunks()
    ids_of = lambda side, names: pc.binary_join(_lists(links[f"{side}_at"].to_numpy() + 1, names), _text(","))
    groups = pc.binary_join_element_wise(ids_of("a", first.names.take(a.flatten())), ids_of("b", second.names.take(b.flatten())), _text("|"))
    pairs = pc.add(pc.multiply(links["a"], len(second.tokens)), links["b"]).combine_chunks()
    upto = np.searchsorted(links["word"].to_numpy(), np.arange(1, len(a) + 1))
    found = pa.table({"n_a": pc.list_value_length(a), "n_b": pc.list_value_length(b), "pairs": _lists(upto, pairs), "groups": pc.binary_join(_lists(upto, groups), _text(";"))})
    place = np.cumsum(usable.to_numpy(zero_copy_only=False)) - 1
    return found.take(pa.array(place, mask=~usable.to_numpy(zero_copy_only=False)))


def align(texts: pa.Array, first: Vocabulary, second: Vocabulary) -> pa.Table:
    """Alignment of a column of texts: counts, groups and the distinct linked id pairs of each.

    Both tokenizers end a token where a word ends, so each distinct word of the column is aligned
    once. A pair is the first id times the size of the second vocabulary, plus the second id.
    Texts that are NULL or empty, or that the tokens of either do not give back, have no tokens.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    pieces = split_words(pc.binary_join_element_wise(_text(" "), texts, _text("")))
    coded = pieces.flatten().dictionary_encode()
    words, text = align_words(coded.dictionary, first, second), pc.list_parent_indices(pieces)
    held = words.take(coded.indices).combine_chunks()

    usable = pc.not_equal(texts, "").to_numpy(zero_copy_only=False).copy()
    usable[text.filter(held["n_a"].is_null()).to_numpy()] = False
    begins = np.searchsorted(text.to_numpy(), np.arange(len(texts) + 1))
    totals = [np.diff(np.concatenate([[0], np.cumsum(pc.fill_null(column, 0).to_numpy())])[begins]) for column in (held["n_a"], held["n_b"], pc.list_value_length(held["pairs"]))]
    joined = pc.binary_join(_lists(begins[1:], held["groups"].combine_chunks()), _text(";")).to_pylist()
    digests = [hashlib.sha256(groups.encode()).hexdigest() if good else "" for groups, good in zip(joined, usable)]

    linked = pa.table({"text": text.take(pc.list_parent_indices(held["pairs"])), "pair": pc.list_flatten(held["pairs"])})
    counted = linked.filter(pa.array(usable).take(linked["text"])).group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("text").combine_chunks()
    kept = pa.StructArray.from_arrays([counted[name].combine_chunks() for name in ("pair", "count_all")], ["pair", "times"])
    pairs = _lists(np.searchsorted(counted["text"].to_numpy(), np.arange(1, len(texts) + 1)), kept)
    n_a, n_b, n_links = (pa.array(np.where(usable, total, 0), pa.int64()) for total in totals)
    columns = {"n_a": n_a, "n_b": n_b, "n_groups": n_links, "n_links": n_links, "groups_sha256": pa.array(digests, pa.string()), "pairs": pairs.cast(PAIRS)}
    return pa.table(columns)


def linked_pairs(documents: DataFrame, first: str, second: bytes) -> DataFrame:
    """``align`` for every row of ``documents``, stored: a row number ``row``, ``doc_id`` and the alignment."""
    files = documents.sparkSession.sparkContext.broadcast((first, second))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = byte_pair_vocabulary(files.value[0]), piece_vocabulary(files.value[1])
        for batch in batches:
            upto, low = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()), 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(upto, (upto[low - 1] if low else 0) + BATCH_BYTES, side="right")))
                part = batch.slice(low, high - low)
                aligned = align(part["text"], one, other).combine_chunks()
                yield from aligned.add_column(0, "doc_id", part["doc_id"]).to_batches()
                low = high

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<struct<pair: long, times: long>>"
    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
    return staged(found.select(F.monotonically_increasing_id().alias("row"), "*"), "token-links")


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """How many links of the corpus hold each id pair, and whether no pair with the same second id has more."""
    counts = aligned.select(F.inline("pairs")).groupBy("pair").agg(F.sum("times").alias("count"))
    second = F.pmod("pair", F.lit(second_size))
    counts = staged(counts, "pair-counts")
    highest = counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    joined = counts.withColumn("second", second).join(highest, "second")
    return staged(joined.select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair-counts")


def align_tokens(documents: DataFrame, first: str, second: bytes, broadcast_pairs: int = BROADCAST_IDS) -> DataFrame:
    """Alignment of every row's ``text`` between a byte-level and a sentence-piece tokenizer.

    ``first`` is the JSON text, ``second`` the model file that defines them.
    Returns a row per row of ``documents``: ``doc_id``, tokens ``n_a`` and ``n_b``,
    ``n_groups`` and ``n_links``; ``n_best``, the links whose pair is the most frequent
    one of its second id; ``count_sum``, the corpus counts of all links added up; and
    ``groups_sha256`` of the groups' text. Texts that are NULL, empty or not given back by
    the tokens count zero. Rows that share an id, or have none, are kept apart.

    The most frequent ``broadcast_pairs`` id pairs at most are looked up by
    broadcast. The pairs beyond them are rare, so the links left for a shuffle are few.
    """
    aligned = linked_pairs(documents, first, second)
    counts = pair_counts(aligned, len(piece_vocabulary(second).tokens))
    links = aligned.select("row", F.inline("pairs"))
    level = F.floor(F.log2("count"))
    room, least = broadcast_pairs, 0
    for number, pairs in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= pairs
        if room < 0:
            least = number + 1
            break
    frequent, rare = F.broadcast(counts.where(level >= least)), counts.where(level < least)
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")]
    found = links.join(frequent, "pair").groupBy("row").agg(*sums)
    if least:
        rest = links.join(frequent, "pair", "left_anti").join(rare, "pair").groupBy("row").agg(*sums)
        found = found.unionByName(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    whole = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return aligned.drop("pairs").join(found, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", whole("n_best"), whole("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token alignment of the ``documents`` table.

    The tokenizers come from ``tokenizer_folder``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    place = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(place, FIRST_FILE), encoding="utf-8") as first, open(os.path.join(place, SECOND_FILE), "rb") as second:
        return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), first.read(), second.read())
