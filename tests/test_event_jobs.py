"""Sessions, waiting times, defects and tracked bills on small messages made up for the tests."""

import datetime
import json
import random

import pytest

from msgflow.plans import monitoring, receipts, tracking
from msgflow.session import new_run_dir
from msgflow.sources.tables import Catalog
from msgflow.sources.topics import Topic
from tests.test_followups import stored
from tests.test_running_streams import soon
from tests.test_streams import write_parts

RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
START = datetime.datetime(2026, 3, 1)


def topic(spark, folder, name, values, times=None):
    """Store messages as the records of a topic; ``times`` has the second of each record's arrival."""
    encoded = [v if v is None or isinstance(v, str) else json.dumps(v) for v in values]
    arrival = [START + datetime.timedelta(seconds=t) for t in times or range(len(values))]
    rows = [(None, v if v is None else bytearray(v.encode()), name, 0, i, at, 0) for i, (v, at) in enumerate(zip(encoded, arrival))]
    stored(spark, folder, name, rows, RECORDS)


def tracked(seconds, users):
    return {"header": {"sysTime": str(START + datetime.timedelta(seconds=seconds))}, "body": [{"userId": u} for u in users]}


def sessions_by_hand(events, gap):
    found = []
    for user, second in sorted(events):
        if found and found[-1][0] == user and second - found[-1][2] < gap:
            found[-1][2:] = [second, found[-1][3] + 1]
        else:
            found.append([user, second, second, 1])
    at = lambda second: START + datetime.timedelta(seconds=second)
    return sorted((user, at(first), at(last), count) for user, first, last, count in found)


@pytest.mark.parametrize("gap", [1, 1800, 50_000, 200_000])
def test_sessions_equal_brute_force(spark, tmp_path, gap):
    rng = random.Random(gap)
    # One user is always there; others come and go over five days, often around midnight.
    events = [("busy", second) for second in range(0, 432_000, 600)]
    events += [(f"u{rng.randrange(5)}", 86_400 * rng.randrange(5) + rng.choice([0, 1, 1799, 1800, 43_200, 86_399])) for _ in range(150)]
    by_second = {}
    for n, (user, second) in enumerate(events):
        by_second.setdefault((second, n % 3), []).append(user)
    messages = [tracked(second, users) | {"n": n} for n, ((second, _), users) in enumerate(by_second.items())]
    rng.shuffle(messages)
    topic(spark, tmp_path, "tracking_msgs", messages + messages[:40])  # some are delivered again
    found = tracking.tracking_sessions(spark, str(tmp_path), gap=datetime.timedelta(seconds=gap))
    assert sorted(map(tuple, found.collect())) == sessions_by_hand(events, gap)


def test_events_without_user_or_time(spark, tmp_path):
    good = tracked(5, ["a", None, "null", "a"])
    late = {"header": {"sysTime": "2026-02-30 00:00:00"}, "body": [{"userId": "a"}]}
    topic(spark, tmp_path, "tracking_msgs", [good, late, {"header": {}, "body": [{"userId": "a"}]}, "{", None, {"body": []}])
    found = tracking.tracking_sessions(spark, str(tmp_path)).collect()
    at = START + datetime.timedelta(seconds=5)
    assert [tuple(r) for r in found] == [("a", at, at, 2)]


def declaration(parse_data):
    return {"bizId": "EDSCLR3", "msgType": "message_data", "parseData": parse_data}


def element(*cargoes, **other):
    return {"HeadRecord": {}, "VesselAndVoyageInformation": {}, "BillOfLadingInformation": [{"DangerousCargoInformation": list(cargoes)}]} | other


def cargo(number, **other):
    return {"MsaDeclAudtNo": number, "UnitInformation": []} | other


def test_waits_for_the_first_receipt(spark, tmp_path):
    declared = [
        declaration([element(cargo("A"), cargo("B"), cargo(""), cargo(None))]),
        declaration([element(cargo("A"), cargo("C"), cargo(12))]),
        declaration([element(cargo("D"), None)]),  # cannot be flattened
    ]
    answer = lambda *numbers: {"BillOfLadingInformation": [{"DangerousCargoInformation": [{"DgrgdAuditRcpNo": n} for n in numbers]}]}
    defective = {"HeadRecord": 7, "BillOfLadingInformation": [None, 5, {"DangerousCargoInformation": {}}, {"DangerousCargoInformation": [None, "x", {"DgrgdAuditRcpNo": "B"}]}]}
    twice = '{"x":1,"x":2,"BillOfLadingInformation":[{"DangerousCargoInformation":[{"DgrgdAuditRcpNo":12}]}]}'
    received = [answer("A"), json.dumps(answer("A", "D"), indent=2), defective, twice, "[1]", "{", None]
    topic(spark, tmp_path, "declaration_msgs", declared, [10, 20, 30])
    topic(spark, tmp_path, "receipt_msgs", received, [100.5, 8.5, 9, 21, 1, 1, 1])
    found = receipts.cargo_response_times(spark, str(tmp_path)).collect()
    seconds = {r.MsaDeclAudtNo: ((r.declared_at - START).total_seconds(), r.answered_at and (r.answered_at - START).total_seconds(), r.response_seconds) for r in found}
    assert seconds == {"A": (10, 8.5, -1), "B": (10, 9, -1), "C": (20, None, None), "12": (20, 21, 1)}


DEFECTS = {
    "malformed": [None, "", "{", "[1]", '{"bizId":"EDSCLR3"} x'],
    "missing array": [
        declaration(None), declaration(5), declaration("x"), declaration("{}"), {"bizId": "EDSCLR3", "msgType": "message_data"},
        declaration([element(BillOfLadingInformation={})]), declaration([element(BillOfLadingInformation=[{}])]), declaration([element({"UnitInformation": None})]),
        declaration([element(BillOfLadingInformation=[5])]), declaration(json.dumps([element({})])),
    ],
    "missing section": [declaration([element(HeadRecord=None)]), declaration([element(VesselAndVoyageInformation=[])]), declaration([element(HeadRecord="x")])],
    "null element": [declaration([None]), declaration("[null]"), declaration([element(None)]), declaration([element(BillOfLadingInformation=[None])]), declaration([element(cargo("A", UnitInformation=[None]))])],
    "missing array,missing section": [declaration([{}]), declaration(["x"])],
    "missing array,missing section,null element": [declaration([None, {"HeadRecord": {}}]), declaration([element(5, None, HeadRecord=1)])],
    "": [declaration([]), declaration([element()]), declaration([element(cargo("A"))]), {"bizId": "other"}, declaration("[]")],
}


def test_every_kind_of_defect(spark, tmp_path):
    for name in ("declaration_msgs", "trial_declaration_msgs"):
        values = [v for group in DEFECTS.values() for v in group]
        topic(spark, tmp_path, name, values, [86_400 * at for at, group in enumerate(DEFECTS.values()) for _ in group])
    found = monitoring.declaration_rejection_reasons(spark, str(tmp_path)).collect()
    expected = [
        ((START + datetime.timedelta(days=at)).date(), name, reason, len(group))
        for name in ("declaration_msgs", "trial_declaration_msgs") for at, (reasons, group) in enumerate(DEFECTS.items()) for reason in reasons.split(",") if reason
    ]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_tracked_bills_after_a_restart(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    (tmp_path / "topic").mkdir()
    rest = write_parts(folder, "receipt_msgs", tmp_path / "topic", parts=4, first=2)
    catalog = Catalog(spark, folder, topics={"receipt_msgs": Topic.files(str(tmp_path / "topic"))})
    run = new_run_dir(spark, "tracked")
    live = receipts.tracked_bills_job(spark, folder, run, catalog, max_per_trigger=1)
    query = live.start("1 second")
    try:
        assert soon(lambda: live.result().count() > 0) and query.isActive
    finally:
        query.stop()
    rest()
    found = receipts.tracked_bills_job(spark, folder, run, catalog, max_per_trigger=1).run()
    expected = receipts.tracked_bill_receipts_stream(spark, folder)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_own_statement_on_every_batch(spark, data_root):
    folder = f"{data_root}/sf0.001"
    counted = receipts.tracked_bills_job(spark, folder, statement="SELECT count(*) AS bills FROM receipt_bills").run()
    records = spark.read.parquet(f"{folder}/receipt_msgs.parquet")
    assert sum(r.bills for r in counted.collect()) == receipts.bills_in_receipts(records).count()
