"""Vector codes against comparing every part with every entry."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from msgflow.llm.vector_codes import choose_pivots, encoded_vectors, nearest_entries, squares, vector_codes, with_label_errors


def brute_force(rows, parts, entries, rounds):
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[at * width : (at + 1) * width] for at in range(parts)]
    books = [[cut(v)[p] for _, v, _ in sorted(kept, key=lambda r: r[0])[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((distance(part, entry), at) for at, entry in enumerate(book))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v, _ in kept:
            for p, part in enumerate(cut(v)):
                members[p, nearest(part, books[p])[1]].append(part)
        for (p, at), own in members.items():
            books[p][at] = [sum(column) // len(own) for column in zip(*own)]
    found, by_label = [], defaultdict(int)
    for i, v, label in kept:
        chosen = [nearest(part, books[p]) for p, part in enumerate(cut(v))]
        found.append((i, bytes(at for _, at in chosen), sum(d for d, _ in chosen), label))
        by_label[label] += found[-1][2]
    return [(i, code, error, by_label[label]) for i, code, error, label in found], books


def made_up(size, length, rng):
    # A third of the vectors are copies of one.
    common = [rng.gauss(0, 1) for _ in range(length)]
    rows = [(i, common if i % 3 == 0 else [rng.gauss(0, 1) for _ in range(length)], rng.choice([None, 1, 2])) for i in range(size)]
    return rows + [(size, None, 1), (size + 1, [math.nan] * length, 1), (size + 2, [None] * length, 1), (size + 3, [math.inf] * length, None)]


@pytest.mark.parametrize("size,length,parts,entries", [(300, 12, 4, 16), (5, 4, 2, 16), (1, 4, 4, 3), (200, 4, 4, 8)])
def test_equals_brute_force(spark, size, length, parts, entries):
    rows = made_up(size, length, random.Random(size))
    codes, books = vector_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3), parts, entries)
    expected, expected_books = brute_force(rows, parts, entries, 2)
    found = with_label_errors(codes).select("vec_id", "code", "error", "label_error").collect()
    assert sorted((i, bytes(c), e, t) for i, c, e, t in found) == sorted(expected)
    assert books.tolist() == expected_books


def test_embeddings_table(spark, data_root):
    for folder in ("sf0.001", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
        expected, books = brute_force(rows, 16, 64, 2)
        digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
        found = sorted(map(tuple, encoded_vectors(spark, f"{data_root}/{folder}").collect()))
        assert found == sorted((i, code.hex(), error, total, digest) for i, code, error, total in expected)


def test_odd_rows(spark):
    schema = "vec_id long, embedding array<float>, label string, code string"
    codes, books = vector_codes(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books.size == 0
    # Lengths that differ, repeated and missing ids, and a component too large to square.
    rows = [(1, [0.5], None, "x"), (1, [0.5, 0.25, 1.0], "a", "x"), (None, [], "a", "x"), (2, [3e38, -3e38], "a", "x")]
    codes, _ = vector_codes(spark.createDataFrame(rows, schema))
    assert sorted(map(str, (r.vec_id for r in codes.collect()))) == ["1", "1", "2", "None"]


def test_pruned_search_finds_the_first_nearest_entry():
    rng = np.random.default_rng(5)
    for spread in (2, 50, 1 << 20):
        parts, book = rng.integers(-spread, spread, (400, 3)), rng.integers(-spread, spread, (30, 3))
        pivots = choose_pivots(book)
        entry, distance = nearest_entries(parts, np.sqrt(squares(parts[:, None], pivots[None])), book, pivots)
        every = squares(parts[:, None], book[None])
        assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
