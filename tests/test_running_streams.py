"""Streams that keep running: results while they run, late records, stops and restarts."""

import math
import time

import pytest

from msgflow.plans import messages
from msgflow.session import new_run_dir
from msgflow.sources.tables import Catalog
from msgflow.sources.topics import Topic
from tests.test_streams import write_parts


def soon(condition, seconds=90):
    """Wait until ``condition`` holds; False if it does not in time."""
    end = time.monotonic() + seconds
    while time.monotonic() < end:
        if condition():
            return True
        time.sleep(0.5)
    return False


def close(found, expected):
    """Equal rows but for the last bits of means, which depend on the order of additions."""
    key = lambda row: tuple(map(str, row[:4]))
    pairs = list(zip(sorted(found, key=key), sorted(expected, key=key), strict=True))
    return all(a[:7] == b[:7] and math.isclose(a[7], b[7], rel_tol=1e-12) for a, b in pairs)


def readings_by_hand(spark, folder):
    """The statistics of all readings at once, in plain Python."""
    import datetime

    groups = {}
    for time_, namespace, id_, _, value, kind in map(tuple, messages.parse_metrics(spark, folder).collect()):
        try:
            taken, number = datetime.datetime.strptime(time_ or "", "%Y-%m-%d %H:%M:%S"), float((value or "").strip(" "))
        except ValueError:
            continue
        if math.isfinite(number):
            groups.setdefault((taken.replace(minute=0, second=0), namespace, id_, kind), []).append(number)
    return [(*key, len(n), min(n), max(n), sum(n) / len(n)) for key, n in groups.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_metric_hours(spark, data_root, folder):
    found = [tuple(r) for r in messages.metric_hours_stream(spark, f"{data_root}/{folder}").collect()]
    assert found and close(found, readings_by_hand(spark, f"{data_root}/{folder}"))


def test_metric_hours_do_not_depend_on_batches_or_restarts(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    (tmp_path / "topic").mkdir()
    rest = write_parts(folder, "metric_msgs", tmp_path / "topic", parts=5, first=2)
    catalog = Catalog(spark, folder, topics={"metric_msgs": Topic.files(str(tmp_path / "topic"))})
    run = new_run_dir(spark, "hours")
    job = lambda: messages.metric_hours_job(spark, folder, run, catalog, max_per_trigger=1)
    live = job()
    query = live.start("1 second")
    try:
        assert soon(lambda: live.result().count() > 0)
        assert query.isActive
        before = live.result().count()
        rest()  # later files hold readings of hours that are there already
        assert soon(lambda: live.result().count() > before)
    finally:
        query.stop()
    found = [tuple(r) for r in job().run().collect()]
    assert close(found, readings_by_hand(spark, folder))
    assert sorted(job().run().collect()) == sorted(live.result().collect())  # nothing new: nothing changes


def test_which_readings_count(spark):
    # Made-up readings.
    good = ["1", "-2.5", " 3 ", "1e3", ".5", "+7.", "0012"]
    bad = [None, "", " ", "x", "1f", "NaN", "Infinity", "1e999", "1 2", "0x1", "1,5", "\t1"]
    at = "2026-01-31 23:59:59"
    times = ["2026-02-30 00:00:00", "2026-01-01", "2026-01-01 24:00:00", " 2026-01-01 00:00:00", None]
    rows = [(at, "n", "i", v, "t") for v in good + bad] + [(t, "n", "i", "1", "t") for t in times]
    found = messages.metric_readings(spark.createDataFrame(rows, "time string, namespace string, id string, value string, valueType string"))
    assert sorted(r.number for r in found.collect()) == sorted(map(float, good))
    assert {str(r.hour) for r in found.selectExpr("cast(hour as string) hour").collect()} == {"2026-01-31 23:00:00"}
