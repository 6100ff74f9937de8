"""Streams give the batch result, and a restart neither loses nor repeats rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from msgflow.plans import declarations, messages, receipts, tracking
from msgflow.session import new_run_dir
from msgflow.sources.tables import Catalog
from msgflow.sources.topics import Topic
from tests.brute import as_multiset


def rows(df):
    return [tuple(r) for r in df.collect()]


def write_parts(folder, name, target, parts, first):
    """Cut a topic table into ``parts`` files and write the first ``first``."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    size = -(-table.num_rows // parts)
    for i in range(first):
        pq.write_table(table.slice(i * size, size), f"{target}/part-{i:03d}.parquet")
    return lambda: [
        pq.write_table(table.slice(i * size, size), f"{target}/part-{i:03d}.parquet") for i in range(first, parts)
    ]


@pytest.fixture
def small(data_root):
    return f"{data_root}/sf0.001"


def test_validate_stream_restart(spark, small, tmp_path):
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    rest = write_parts(small, "declaration_msgs", topic_dir, parts=3, first=2)
    catalog = Catalog(spark, small, topics={"declaration_msgs": Topic.files(str(topic_dir))})
    run = new_run_dir(spark, "restart")
    first = declarations.validate_declarations_stream(spark, small, run_dir=run, catalog=catalog)
    first_rows = rows(first)
    rest()
    final = declarations.validate_declarations_stream(spark, small, run_dir=run, catalog=catalog)
    expected = rows(declarations.validate_declarations(spark, small))
    assert 0 < len(first_rows) < len(expected)
    assert as_multiset(rows(final)) == as_multiset(expected)


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        (receipts.flatten_receipts_stream, receipts.flatten_receipts),
        (receipts.flatten_receipt_cargo_stream, receipts.flatten_receipt_cargo),
        (receipts.flatten_receipt_appendices_stream, receipts.flatten_receipt_appendices),
        (tracking.flatten_tracking_stream, tracking.flatten_tracking_events),
        (messages.parse_metrics_stream, messages.parse_metrics),
    ],
)
def test_stream_equals_batch(spark, small, stream_job, batch_job):
    streamed = stream_job(spark, small)
    assert as_multiset(rows(streamed)) == as_multiset(rows(batch_job(spark, small)))


def test_publish_streams(spark, small):
    from msgflow.sinks.topics import messages_of_rows

    published = declarations.publish_certificate_checks(spark, small)
    expected = messages_of_rows(declarations.check_certificate(spark, small))
    assert as_multiset(rows(published)) == as_multiset(rows(expected))
    validations = declarations.publish_validations(spark, small)
    expected = messages_of_rows(declarations.validate_declarations(spark, small))
    assert as_multiset(rows(validations)) == as_multiset(rows(expected))


def test_group_receipts_stream_per_batch(spark, small, tmp_path):
    topic_dir = tmp_path / "receipts"
    topic_dir.mkdir()
    write_parts(small, "receipt_msgs", topic_dir, parts=2, first=2)
    catalog = Catalog(spark, small, topics={"receipt_msgs": Topic.files(str(topic_dir))})
    streamed = receipts.group_receipts_stream(spark, small, catalog=catalog)
    batch = receipts.group_receipts(spark, small)
    # Each micro-batch groups its own rows; the element counts add up.
    assert element_count(streamed) == element_count(batch)


def element_count(df):
    return sum(len(r["values"]) for r in df.collect())


def test_tabulated_batches_follow_their_own_schema(spark):
    from msgflow.plans.tracking import infer_and_tabulate

    # Two made-up batches with different keys.
    first = spark.createDataFrame([('{"a": "1", "b": {"c": 2}}',), ("not json",)], "value string")
    second = spark.createDataFrame([('{"a": "x", "d": [1, 2]}',)], "value string")
    one, two = infer_and_tabulate(first), infer_and_tabulate(second)
    assert set(one.columns) == {"a", "b"} and set(two.columns) == {"a", "d"}
    assert one.count() == 1 and two.first()["d"] == "[1,2]"


def test_publish_stream_writes_every_row(spark, small, run_dir):
    from msgflow.sinks.topics import publish_stream
    from msgflow.streaming.runner import finish

    lines = spark.read.parquet(f"{small}/person_lines.parquet")
    # The record files of this table hold text lines, not topic records, so
    # read them with their own schema for this test.
    stream = spark.readStream.schema(lines.schema).parquet(Topic.files(f"{small}/person_lines.parquet").stream_path())
    sink = Topic.files(f"{run_dir}/topic")
    finish(publish_stream(stream, sink, f"{run_dir}/checkpoint", trigger=None))
    published = spark.read.parquet(sink.path)
    assert published.count() == lines.count()
    assert published.where("key IS NOT NULL").count() == 0


def test_batch_sql_runs_per_micro_batch(spark, small, tmp_path, run_dir):
    from msgflow.sources.topics import stream_topic
    from msgflow.streaming.runner import BatchOutputs, finish, stream_batch_sql

    topic_dir = tmp_path / "metrics"
    topic_dir.mkdir()
    write_parts(small, "metric_msgs", topic_dir, parts=3, first=3)
    stream = stream_topic(spark, Topic.files(str(topic_dir)), starting="earliest", max_per_trigger=1)
    outputs = BatchOutputs(f"{run_dir}/out")
    statement = "SELECT `partition`, count(*) AS n FROM batch GROUP BY `partition`"
    finish(stream_batch_sql(stream, "batch", statement, outputs, "counts", f"{run_dir}/checkpoint", trigger=None))
    counts = spark.read.parquet(outputs.path("counts"))
    # One file per micro-batch, so three batches, each grouped on its own.
    assert counts.select("batch_id").distinct().count() == 3
    total = sum(r["n"] for r in outputs.read(spark, "counts", ["partition", "n"]).collect())
    assert total == spark.read.parquet(f"{small}/metric_msgs.parquet").count()


def test_stream_transform(spark, small, run_dir):
    from msgflow.plans.messages import METRICS, parse_records
    from msgflow.sources.topics import stream_topic
    from msgflow.streaming.runner import finish, read_outputs, stream_transform

    stream = stream_topic(spark, Topic.files(f"{small}/metric_msgs.parquet"), starting="earliest")
    query = stream_transform(stream, lambda s: parse_records(s, METRICS), f"{run_dir}/rows", f"{run_dir}/ck", None)
    finish(query)
    streamed = read_outputs(spark, f"{run_dir}/rows", METRICS.columns)
    assert as_multiset(rows(streamed)) == as_multiset(rows(messages.parse_metrics(spark, small)))


def test_stream_quarantine_equals_batch_quarantine(spark, small):
    streamed = declarations.declaration_stream_quarantine(spark, small)
    batch = declarations.quarantine_bad_declarations(spark, small)
    assert as_multiset(rows(streamed)) == as_multiset(rows(batch))
    assert streamed.columns == batch.columns


def test_bounded_batches_give_the_same_rows(spark, small, tmp_path):
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    write_parts(small, "declaration_msgs", topic_dir, parts=3, first=3)
    catalog = Catalog(spark, small, topics={"declaration_msgs": Topic.files(str(topic_dir))})
    run = new_run_dir(spark, "bounded")
    streamed = declarations.validate_declarations_stream(
        spark, small, run_dir=run, catalog=catalog, max_per_trigger=1
    )
    assert spark.read.parquet(f"{run}/out/rows").select("batch_id").distinct().count() == 3
    assert as_multiset(rows(streamed)) == as_multiset(rows(declarations.validate_declarations(spark, small)))


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        (declarations.validate_declarations_stream, declarations.validate_declarations),
        (declarations.declaration_stream_quarantine, declarations.quarantine_bad_declarations),
        (receipts.flatten_receipts_stream, receipts.flatten_receipts),
        (tracking.flatten_tracking_stream, tracking.flatten_tracking_events),
    ],
)
def test_streams_on_odd_rows(spark, data_root, stream_job, batch_job):
    odd = f"{data_root}/odd"
    streamed = stream_job(spark, odd)
    assert as_multiset(rows(streamed)) == as_multiset(rows(batch_job(spark, odd)))


def test_batch_outputs_read_one_committed_attempt(spark, run_dir):
    from msgflow.streaming.runner import BatchOutputs

    def rows_of(n):
        return spark.createDataFrame([(i,) for i in range(n)], "x int")

    # A first attempt at batch 0 wrote part of its output and failed before committing.
    failed = BatchOutputs(run_dir)
    failed.write("out", rows_of(2), 0)
    # Restarted: batch 0 is done again and committed, and so is batch 1.
    again = BatchOutputs(run_dir)
    again.write("out", rows_of(3), 0)
    again.commit(0)
    again.write("out", rows_of(1), 1)
    again.commit(1)
    # Batch 1 is replayed once more after its commit: a second complete attempt.
    replay = BatchOutputs(run_dir)
    replay.write("out", rows_of(1), 1)
    replay.commit(1)
    got = again.read(spark, "out")
    assert sorted((r["batch_id"], r["x"]) for r in got.collect()) == [(0, 0), (0, 1), (0, 2), (1, 0)]


@pytest.mark.parametrize("name", ["declaration_stream_quarantine", "publish_certificate_checks", "publish_validations", "validate_declarations_stream"])
def test_batches_hold_accepted_messages_without_their_text(spark, data_root, monkeypatch, name):
    held, persist = [], DataFrame.persist

    def watched(batch, *args):
        held.append(tuple(batch.where("_status = 'ok'").selectExpr("count(_msg) > 0", "count(_text)", "count(value)").first()))
        return persist(batch, *args)

    monkeypatch.setattr(DataFrame, "persist", watched)
    getattr(declarations, name)(spark, f"{data_root}/sf0.001").count()
    assert held == [(True, 0, 0)]


@pytest.mark.parametrize("name", ["validate_declarations_stream", "publish_validations"])
def test_no_task_holds_most_of_a_batch(spark, sf001, tmp_path, monkeypatch, name):
    # One file holds nearly all records; there are as many input splits as cores.
    table = pq.read_table(f"{sf001}/declaration_msgs.parquet")
    for i in range(16):
        pq.write_table(table.slice(i, 1) if i else pa.concat_tables([table.slice(0, 1), table.slice(16)]), f"{tmp_path}/part-{i}.parquet")
    held, persist = [], DataFrame.persist

    def watched(batch, *args):
        stored = persist(batch, *args)
        held.extend(r["count"] for r in stored.groupBy(F.spark_partition_id()).count().collect())
        return stored

    monkeypatch.setattr(DataFrame, "persist", watched)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    try:
        catalog = Catalog(spark, sf001, topics={"declaration_msgs": Topic.files(str(tmp_path))})
        getattr(declarations, name)(spark, sf001, catalog=catalog)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    assert sum(held) == table.num_rows and max(held) < table.num_rows / 2
