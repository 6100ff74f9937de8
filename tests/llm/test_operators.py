"""Every training-data operator on small rows made up for the tests, odd rows and empty tables."""

import functools
import gzip
import math
import operator
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from msgflow.llm import (
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    near_vectors,
    quality_rules,
    repeated_passages,
    toxicity,
    training_order,
    web_archive,
)

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll lagoon marsh north ocean plain quarry ridge shore tarn".split()
DOCUMENTS = "doc_id long, text string, source string, _key string, size string, terms string"
ODD = [None, "", " \n\t ", "one", "two words", "x" * 70_000, "Ünï cödé  wide   gaps 　 here"]


def made_up(rng, size):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 30)) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [made_up(rng, rng.choice([3, 8, 40, 120])) for _ in range(30)]
    for text in texts[:12]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts += [text.upper(), " ".join(words)]
    texts += ODD + ODD
    return [(i, t, [None, "b", "a"][i % 3], "k", "s", "t") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text, size=5):
    words = words_of(text)
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def components(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_near_duplicates_equal_brute_force(documents, rows, empty):
    sets = {r[0]: shingles(r[1]) for r in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = components(sets, linked)
    got = near_duplicates.near_duplicates(documents).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, len(s), group[i], group[i] == i) for i, s in sets.items())
    kept = near_duplicates.without_near_duplicates(documents.union(documents.limit(3)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({*group.values()})
    assert near_duplicates.near_duplicates(empty).collect() == []


def test_near_duplicates_among_alike_texts(spark):
    rng = random.Random(7)
    # Made-up pages of 15 sections in two versions each. Two pages of the code differ in four
    # sections or more, a page and its near copy in one, so only these two are linked.
    sections = [[made_up(rng, 12), made_up(rng, 12)] for _ in range(15)]
    top, end = made_up(rng, 5), made_up(rng, 5)
    page = lambda bits: " ".join([top, *(versions[bits >> at & 1] for at, versions in enumerate(sections)), end])
    check = lambda bits: functools.reduce(operator.xor, (16 + at + 1 for at in range(15) if bits >> at & 1), 0)
    code = [bits for bits in range(1 << 15) if check(bits) == 0]
    pages = [page(bits) for bits in code] + [page(bits ^ 1 << rng.randrange(15)) for bits in code]
    got = near_duplicates.near_duplicates(spark.createDataFrame(enumerate(pages), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {i: i % len(code) for i in range(len(pages))}


def test_contained_items_equal_brute_force(spark, documents, rows, empty):
    long = [r[1] for r in rows if r[1] and len(words_of(r[1])) > 60][0].split()
    items = [(0, " ".join(long[10:30]), "x"), (1, " ".join([*long[30:52], "other", "end"]), "x"), (2, "two words", "x"), (3, None, "x"), (4, "", "x"), (5, "not there at all in any text", "x")]
    items += [(6, " ".join(long[5:10]), "x"), (0, items[0][1], "x")]
    expected = set()
    for i, text, *_ in rows:
        for item, short, _ in items:
            width = min(5, len(words_of(short)))
            own = shingles(short)
            if own and len(words_of(text)) >= width:
                both = len(own & shingles(text, width))
                if 100 * both >= 75 * len(own):
                    expected.add((i, item, len(own), both))
    benchmark = spark.createDataFrame(items, "item_id long, text string, doc_id string")
    assert len(expected) > 4
    assert sorted(tuple(r) for r in decontamination.contained_items(documents, benchmark).collect()) == sorted(expected)
    assert decontamination.without_benchmark_items(documents, benchmark).count() == len(rows) - len({e[0] for e in expected})
    unnamed = spark.createDataFrame([(None, long_text := " ".join(long)), (None, "clean text of its own"), (None, None), (7, long_text), (8, "clean")], "doc_id long, text string")
    kept = decontamination.without_benchmark_items(unnamed, benchmark).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [(0, ""), (0, "clean text of its own"), (8, "clean")]
    assert decontamination.contained_items(empty, benchmark).collect() == []
    assert decontamination.contained_items(documents, benchmark.limit(0)).collect() == []


def test_mix_meets_targets(documents, rows, empty):
    got = {r["doc_id"]: r for r in mixing.mix_sources(documents).collect()}
    own_key = {r["doc_id"]: r["_key"] for r in documents.collect()}
    sizes = Counter()
    for i, text, source, *_ in rows:
        assert got[i]["size"] == len(words_of(text)) and got[i]["taken"] <= 2 * got[i]["size"]
        assert got[i]["_key"] == own_key[i]
        sizes[source] += len(words_of(text))
    free, left, target = dict(zip(["a", "b", None], (5, 2, 1))), 1.5 * sum(sizes.values()), {}
    while full := [s for s in free if left * free[s] / sum(free.values()) > 2 * sizes[s]]:
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free = {s: w for s, w in free.items() if s not in full}
    target |= {s: left * w / sum(free.values()) for s, w in free.items()}
    for source in sizes:
        own = [r for r in got.values() if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target[source]) and own[0]["source_size"] == sizes[source]
        assert abs(sum(r["taken"] for r in own) - target[source]) <= 1
    assert mixing.mix_sources(empty).collect() == []


def test_token_shards_round_trip(documents, rows, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], training_order.RANKS_FILE), "rb") as file:
        ranks = file.read()
    index = training_order.write_training_shards(documents.repartition(3, "doc_id"), ranks, sequence_tokens=64)
    sequences = sorted(training_order.read_training_shards(index).collect())
    assert [s["slot"] for s in sequences] == list(range(len(sequences)))
    slots = training_order.permute(np.arange(len(sequences)), len(sequences), 1)
    stream = [token for slot in slots for token in sequences[slot]["tokens"]]
    encoder = training_order.TokenEncoder(ranks)
    texts, begin = [], 0
    for at, token in enumerate(stream):
        if token == encoder.end:
            texts.append(encoder.model.decode(stream[begin:at]))
            begin = at + 1
    assert Counter(texts) == Counter(r[1] or "" for r in rows)
    assert training_order.read_training_shards(training_order.write_training_shards(empty, ranks)).collect() == []


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((20, 16))
    vectors = [v for b in base for v in (b, b, 3 * b, b + 0.2 * rng.standard_normal(16), b + 0.35 * rng.standard_normal(16))]
    odd = [None, [], [0.0] * 16, [None] * 16, [math.nan] + [1.0] * 15, [math.inf] * 16, [1.0, 2.0]]
    data = [(i, None if v is None else [x if x is None else float(x) for x in v], 1) for i, v in enumerate([*vectors, *odd])]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    linked = [(a, b) for a, b in zip(*np.nonzero(close)) if a < b]
    group = components(range(len(data)), linked)
    links = [*(close.sum(axis=1) - 1), *[0] * len(odd)]
    got = near_vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, turn int"))
    assert sorted(tuple(r) for r in got.collect()) == [(i, links[i], group[i], group[i] == i) for i in range(len(data))]
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_near_vectors_in_a_crowded_direction(spark):
    # A third of the vectors point much the same way, and far more of them than a window holds.
    rng = np.random.default_rng(8)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1)[:, None]
    crowd = unit(0.35 * unit(rng.standard_normal((1000, 32))) + unit(rng.standard_normal((1, 32))))
    base = np.concatenate([crowd, unit(rng.standard_normal((2000, 32)))])
    side = rng.standard_normal(base.shape)
    side = unit(side - (side * base).sum(axis=1)[:, None] * base)
    near = 0.952 * base + math.sqrt(1 - 0.952**2) * side
    rows = np.concatenate([base, near])
    close = unit(rows) @ unit(rows).T >= 0.95
    data = [(i, row.tolist()) for i, row in enumerate(rows)]
    got = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>"), window=64).collect()}
    found = sum(got[i]["component_id"] == got[i + len(base)]["component_id"] for i in range(len(base)))
    assert found >= 0.999 * len(base)
    assert sum(r["n_links"] for r in got.values()) >= 0.999 * (close.sum() - len(rows))


def test_archives_round_trip(spark):
    page = "<p>é\r\n\r\nWARC/1.1</p>"
    data = [(1, "http://www.b.org:80/x#y", page, "z"), (2, None, None, "z"), (3, "https://a.b.org/", page, "z"), (4, "b.org", "", "z"), (5, "http://b.org/x", page * 90_000, "z"), (6, "http://b.org/a\nb", page, "z")]
    archives = web_archive.write_archives(spark.createDataFrame(data, "page_id long, url string, html string, digest string"))
    got = web_archive.capture_index(archives).collect()
    assert [r["url_key"] for r in got] == sorted(r["url_key"] for r in got)
    assert {r["page_id"]: r["refers_to"] for r in got} == {1: 6, 2: 4, 3: 6, 4: None, 5: None, 6: None}
    assert {r["page_id"]: r["payload_bytes"] for r in got} == {i: len((h or "").encode()) for i, _, h, _ in data}
    one = next(r for r in got if r["page_id"] == 5)
    with open(one["file"], "rb") as file:
        file.seek(one["file_offset"])
        assert gzip.decompress(file.read(one["file_bytes"])).endswith((page * 90_000).encode() + b"\r\n\r\n")
    assert web_archive.capture_index(web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).collect() == []


def test_merge_runs():
    rng = random.Random(1)
    for count in range(9):
        runs = [sorted(rng.choices(range(40), k=rng.randint(0, 9))) for _ in range(count)]
        assert list(web_archive.merge_runs([iter(r) for r in runs])) == sorted(sum(runs, []))


@pytest.mark.parametrize("common", [repeated_passages.COMMON, 5, 0])
def test_repeats_equal_brute_force(spark, rows, empty, common):
    rng = random.Random(2)
    source = made_up(rng, 300)
    cut = lambda: source[(a := rng.randint(0, 1500)) : a + rng.choice([40, 99, 100, 101, 250])]
    data = [(i, "".join(rng.choice([cut(), "ab " * 60, "é", made_up(rng, 9)]) for _ in range(rng.randint(0, 8)))) for i in range(80)]
    data += [(i + 100, r[1]) for i, r in enumerate(rows)]
    seen, expected = set(), {}
    for i, text in data:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for at in range(len(raw) - 99):
            if (window := raw[at : at + 100]) in seen:
                gone[at : at + 100] = True
            seen.add(window)
        expected[i] = (np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes(), len(raw))
    got = repeated_passages.without_repeats(spark.createDataFrame(data, "doc_id long, text string"), common).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"]) for r in got} == expected
    assert repeated_passages.without_repeats(empty).collect() == []


def test_text_scores(documents, rows, empty):
    counts = Counter(w for r in rows for w in [*words_of(r[1]), None])
    total = sum(counts.values())
    model = language_model.train(documents)
    for row in language_model.score_texts(documents, model).collect():
        own = [*words_of(rows[row["doc_id"]][1]), None]
        alone = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert row["base_score"] == pytest.approx(alone) and (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), len(own), total)
        assert row["score"] <= 0
    assert language_model.score_texts(empty, model).collect() == []
    assert all(math.isfinite(r["score"]) for r in language_model.score_texts(documents, language_model.train(empty)).collect())


def test_classifiers_learn_and_handle_odd_rows(spark, documents, empty):
    rng = random.Random(3)
    # Made-up labels: shouted texts are of poor quality, texts with one of two words are toxic.
    data, labels = [], []
    for i in range(400):
        poor, toxic = i % 4 == 0, i % 5 == 0
        text = made_up(rng, 30) + (f" {rng.choice(['vexing', 'odious'])}" if toxic else "")
        data.append((i, text.upper() if poor else text))
        labels.append((i, int(not poor), int(toxic)))
    texts, labels = spark.createDataFrame(data, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    held = {i for i in range(400) if zlib.crc32(str(i).encode()) % 4 == 2}
    quality = {r["doc_id"]: r["quality_score"] for r in quality_rules.score_quality(texts, labels).collect()}
    assert all((quality[i] >= 0.7) == (i % 4 != 0) for i in held)
    poison = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(texts, labels).collect()}
    assert np.mean([(poison[i] >= 0.3) == (i % 5 == 0) for i in held]) > 0.98
    for found, column in ((quality_rules.score_quality(documents, labels.limit(0)), "quality_score"), (toxicity.score_toxicity(documents, labels.limit(0)), "score")):
        scores = [r[column] for r in found.collect()]
        assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    assert toxicity.score_toxicity(empty, labels).collect() == [] and quality_rules.score_quality(empty, labels).collect() == []


def test_block_max_search_is_exact():
    rng = np.random.default_rng(6)
    dense = rng.random((300, 40)) * (rng.random((300, 40)) < 0.2)
    dense /= np.maximum(np.linalg.norm(dense, axis=1), 1e-9)[:, None]
    term, example = np.nonzero(dense.T)
    weights = dense.T[term, example]
    bounds = np.zeros((40, 300 // toxicity.BLOCK + 1))
    np.maximum.at(bounds, (term, example // toxicity.BLOCK), weights)
    index = toxicity.ExampleIndex(np.arange(40, dtype=np.uint64), np.ones(40), np.searchsorted(term, np.arange(41)), example, weights, bounds, np.zeros(300), np.arange(300), 0.1)
    for _ in range(50):
        terms = np.sort(rng.choice(40, 5, replace=False)).astype(np.uint64)
        best, cosine = index.nearest(terms, np.ones(5))
        every = dense[:, terms.astype(int)].sum(axis=1) / math.sqrt(5)
        assert np.allclose(cosine, np.sort(every)[::-1][: len(cosine)]) and np.allclose(every[best], cosine)
