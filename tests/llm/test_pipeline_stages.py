"""Stages of the corpus pipeline keep their input's columns and judge every row by its own text. All rows are made up for the tests."""

import random

import pytest

from msgflow.llm.decontamination import without_benchmark_items
from msgflow.llm.mixing import mixed_documents
from msgflow.llm.near_duplicates import without_near_duplicates
from msgflow.llm.quality_rules import accepted_documents

# Names that the stages use for columns of their own, and one that needs quoting.
CLASHING = ["_stats", "_text", "quality_score", "size", "target", "taken", "source_size", "_copy", "_hit", "_other", "_rest", "_row", "_repeated", "row", "label", "a.b"]


def words(seed, size=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(500)}" for _ in range(size))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, words(i), "ab"[i % 2], *[f"{name} {i}" for name in CLASHING]) for i in range(40)]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", *CLASHING])


@pytest.fixture(scope="module")
def stages(spark):
    benchmark = spark.createDataFrame([(1, words(3)[30:200])], "item_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    return {
        "quality": lambda rows: accepted_documents(rows, labels),
        "near duplicates": without_near_duplicates,
        "benchmark": lambda rows: without_benchmark_items(rows, benchmark),
        "mix": mixed_documents,
    }


@pytest.mark.parametrize("name", ["quality", "near duplicates", "benchmark", "mix"])
def test_columns_stay_as_they_were(documents, stages, name):
    found = stages[name](documents)
    assert found.columns == documents.columns
    before = {r.doc_id: tuple(r) for r in documents.collect()}
    after = found.collect()
    assert after and all(tuple(r) == before[r.doc_id] for r in after)
    if name != "mix":
        assert len(after) == len(before) - (name == "benchmark")


def test_rows_that_share_an_id(spark):
    one, other = words(1), words(2)
    near = " ".join(["changed", *one.split()[1:]])
    rows = [(7, one, "x"), (7, other, "y"), (7, other, "y"), (8, near, "z"), (None, one, "n"), (9, words(3), "v")]
    found = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, note string")).collect()
    notes = sorted(r.note for r in found)
    assert notes in (["n", "v", "x", "y"], ["n", "v", "y", "z"])
    assert all(r.doc_id == {"x": 7, "y": 7, "z": 8, "n": None, "v": 9}[r.note] for r in found)
