"""Messages read from text files, and reference tables of which only a part is read."""

import json

import pytest

from msgflow.plans import declarations, receipts
from msgflow.sources.tables import Catalog, ClusteredTable, write_clustered
from msgflow.sources.topics import Topic, scan_topic
from tests.brute import as_multiset
from tests.test_edge_cases import receipt
from tests.test_streams import rows


def test_documents_and_lines(spark, tmp_path):
    # Made-up receipts: one over several lines, one on a single line, one cut off, one empty file.
    message = receipt()
    message = message if isinstance(message, str) else json.dumps(message)
    (tmp_path / "a.json").write_text(json.dumps(json.loads(message), indent=2))
    (tmp_path / "b.json").write_text(message)
    (tmp_path / "bad.json").write_text(message[:40] + "\n")
    (tmp_path / "empty.json").write_text("")
    documents = Catalog(spark, topics={"receipt_msgs": Topic.documents(f"{tmp_path}/*.json")})
    found = receipts.flatten_receipts(spark, "", documents)
    one = receipts.flatten_receipts(spark, "", Catalog(spark, topics={"receipt_msgs": Topic.lines(f"{tmp_path}/b.json")}))
    assert as_multiset(rows(found)) == as_multiset(rows(one) * 2) and one.count() > 0
    rejected = receipts.quarantine_bad_receipts(spark, "", documents).collect()
    assert sorted(r.topic.rsplit("/", 1)[1] for r in rejected if r.value) == ["bad.json"]
    streamed = receipts.flatten_receipts_stream(spark, "", catalog=documents)
    assert as_multiset(rows(streamed)) == as_multiset(rows(found))


def test_documents_that_are_not_compressed(spark, tmp_path):
    # Made-up receipts: one over several lines, one cut off, one empty file, one that is not UTF-8.
    message = receipt()
    message = message if isinstance(message, str) else json.dumps(message)
    (tmp_path / "a.json").write_text(json.dumps(json.loads(message), indent=2))
    (tmp_path / "bad.json").write_text(message[:40] + "\n")
    (tmp_path / "empty.json").write_text("")
    (tmp_path / "bytes.json").write_bytes(b"\xff\xfe{")
    any_files, plain = (Catalog(spark, topics={"receipt_msgs": Topic.documents(f"{tmp_path}/*.json", **how)}) for how in ({}, {"compressed": False}))
    for job in (receipts.flatten_receipts, receipts.quarantine_bad_receipts, receipts.flatten_receipts_stream):
        found = rows(job(spark, "", catalog=plain))
        assert as_multiset(found) == as_multiset(rows(job(spark, "", catalog=any_files))) and found


@pytest.mark.parametrize("compressed", [True, False])
def test_a_task_reads_many_small_documents(spark, tmp_path, compressed):
    for i in range(400):
        (tmp_path / f"{i}.json").write_text(f'{{"n": {i}}}')
    changed = {"spark.sql.files.maxPartitionBytes": "8m", "spark.sql.files.openCostInBytes": "4m"}
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        found = scan_topic(spark, Topic.documents(str(tmp_path), compressed=compressed))
        assert found.rdd.getNumPartitions() <= 8
        assert {bytes(r["value"]) for r in found.collect()} == {f'{{"n": {i}}}'.encode() for i in range(400)}
        assert {key: spark.conf.get(key) for key in changed} == changed
        assert not [t for t in spark.catalog.listTables("global_temp") if t.name.startswith("documents_")]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_clustered_tables_give_the_same_checks(spark, data_root, run_dir):
    for name in ("sf0.001", "odd"):
        folder = f"{data_root}/{name}"
        clustered = declarations.cluster_reference_tables(spark, folder, f"{run_dir}/{name}", clusters=8)
        streamed = declarations.validate_declarations_stream(spark, folder, catalog=Catalog(spark, folder, clustered=clustered))
        assert as_multiset(rows(streamed)) == as_multiset(rows(declarations.validate_declarations(spark, folder)))


def test_few_keys_read_few_files(spark, run_dir):
    table = spark.range(5000).selectExpr("cast(id as string) AS a", "if(id % 3 = 0, 'hot', cast(id as string)) AS b")
    write_clustered(table, ["b"], f"{run_dir}/by-b", clusters=32)
    stored = ClusteredTable(spark, {("b",): f"{run_dir}/by-b"}, clusters=32)
    wanted = spark.createDataFrame([("7",), ("7",), (None,), ("unknown",)], "k string")
    part = stored.matching(["b"], wanted, ["k"])
    assert part.where("b = '7'").count() == 1 and part.columns == table.columns
    assert part.count() < 2500  # the folders of three keys, of 32
    assert stored.matching(["b"], wanted.where("k = 'none'"), ["k"]).count() == 0
    every = stored.matching(["b"], table, ["b"])
    assert as_multiset(rows(every)) == as_multiset(rows(table))
