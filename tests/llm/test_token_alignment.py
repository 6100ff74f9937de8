"""Token alignment against tokenizing every text by itself."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from msgflow.llm.token_alignment import FIRST_FILE, SECOND_FILE, align, align_tokens, aligned_documents, byte_pair_vocabulary, piece_vocabulary

# Texts made up for the test, with all kinds of white space and signs that tokenizers treat in their own way.
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "  x  y ", "tab\tb \n c", "▁x", "q ▁ r", "<|endoftext|> <s> </s> <0x41>", "Ünï cödé 　 here\xa0 z",
    "a b c d e", "x" * 3000, "line\r\n  indented\n", "\x000\x00 q r", "é é ﬁ 😀 ok", "'s it's  don't", "0 12 3 4.5", "a b c d e",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{FIRST_FILE}", encoding="utf-8") as first, open(f"{folder}/{SECOND_FILE}", "rb") as second:
        return first.read(), second.read()


def brute_force(texts, files):
    model, pieces = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    model.encode_special_tokens = True
    known = [v.tokens.to_pylist() for v in (byte_pair_vocabulary(files[0]), piece_vocabulary(files[1]))]
    found, counts = [], Counter()
    for text in texts:
        ids = [model.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        if any(b"".join(tokens[i] for i in part) != f" {text}".encode() for tokens, part in zip(known, ids)):
            ids = [[], []]
        ends = [{end: at for at, end in enumerate(accumulate(len(tokens[i]) for i in part))} for tokens, part in zip(known, ids)]
        shared, links, groups, begun = sorted(ends[0].keys() & ends[1].keys()), [], [], [0, 0]
        for end in shared:
            upto = [ends[0][end] + 1, ends[1][end] + 1]
            links.append((ids[0][upto[0] - 1], ids[1][upto[1] - 1]))
            groups.append("|".join(",".join(map(str, part[low:high])) for part, low, high in zip(ids, begun, upto)))
            begun = upto
        counts.update(links)
        found.append((len(ids[0]), len(ids[1]), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    highest = Counter()
    for (_, second), count in counts.items():
        highest[second] = max(highest[second], count)
    return [(a, b, len(x), len(x), sum(counts[p] == highest[p[1]] for p in x), sum(counts[p] for p in x), digest) for a, b, x, digest in found]


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 20])
def test_equals_brute_force(spark, files, broadcast_pairs):
    texts = ODD + ["made up words for the test, words and more words"] * 3
    # Two rows share an id, one has none, and a column is called like one of the operator's own.
    rows = [(None if i == 3 else max(i, 1), t, i) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pair int")
    found = align_tokens(documents, *files, broadcast_pairs=broadcast_pairs).collect()
    expected = [(doc_id, *counts) for (doc_id, _, _), counts in zip(rows, brute_force(texts, files))]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_documents_table(spark, files, data_root):
    for folder in ("sf0.001", "odd"):
        table = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
        found = {tuple(r) for r in aligned_documents(spark, f"{data_root}/{folder}").collect()}
        assert found == {(row.doc_id, *counts) for row, counts in zip(table, brute_force([r.text for r in table], files))}


def test_empty_table(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(empty, *files).count() == 0


def test_part_of_a_column(files):
    known = byte_pair_vocabulary(files[0]), piece_vocabulary(files[1])
    column = pa.array(ODD)
    rows_of = lambda table: [r | {"pairs": {(p["pair"], p["times"]) for p in r["pairs"]}} for r in table.to_pylist()]
    assert rows_of(align(column.slice(5, 9), *known)) == rows_of(align(column, *known))[5:14]
