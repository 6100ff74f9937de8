"""The archive of topic records over many small micro-batches, on made-up records."""

import datetime

from msgflow.streaming.archive import RecordArchive
from tests.test_event_jobs import RECORDS

START = datetime.datetime(2026, 3, 1, 23, 59, 58)


def record(offset, topic="t", value=b"x"):
    at = START + datetime.timedelta(seconds=offset)
    return (None if offset % 2 else bytearray(), value if value is None else bytearray(value), topic, offset % 2, offset, at, 0)


def test_records_stay_single_and_parts_few(spark, tmp_path):
    root = str(tmp_path)
    archive = RecordArchive(root, fan=2, keep_seconds=0)
    batches = [[record(n), record(n), record(max(n - 5, 0)), record(n, "u", None)] for n in range(7)] + [[]]
    for batch_id, rows in enumerate(batches):
        if batch_id == 4:
            archive = RecordArchive(root, fan=2, keep_seconds=0)  # a restart
            archive.add(spark.createDataFrame(batches[3], RECORDS), 3)  # its last batch comes again
        archive.add(spark.createDataFrame(rows, RECORDS), batch_id)
        expected = {(r[2], r[3], r[4]): (r[5].date(), r[5], r[0], r[1]) for part in batches[: batch_id + 1] for r in part}
        found = archive.read(spark).collect()
        assert len(found) == len(expected)
        assert {(r.topic, r.partition, r.offset): (r.day, r.timestamp, r.key, r.value) for r in found} == expected
    parts = archive.newest(spark).parts
    assert len(parts) == len({tier for _, tier in parts})  # at most one part of each tier
    named, stored = {f"part={name}" for name, _ in parts}, {path.name for path in (tmp_path / "parts").iterdir()}
    assert named <= stored and len(stored) <= len(named) + 3  # what an earlier run wrote stays
