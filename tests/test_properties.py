"""Property tests: random nested messages flattened by Spark and by plain
nested loops give the same rows.

The messages are generated here and mean nothing; they only vary shape:
array sizes (empty included), missing or null arrays and objects, null
elements, numbers instead of text and stray non-object payloads.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from msgflow.operators.flatten import flatten, quarantine
from msgflow.operators.layouts import RECEIPT_APPENDICES, RECEIPT_CARGO, RECEIPT_DOCUMENTS, RECEIPTS
from tests import brute

text = st.one_of(st.text(alphabet="ab},{\"顺 ", max_size=4), st.integers(-5, 99), st.none())


def maybe(strategy):
    """The value, JSON null, or the key left out (ABSENT)."""
    return st.one_of(strategy, strategy, st.none(), st.just("ABSENT"))


def obj(**fields):
    return st.fixed_dictionaries({k: maybe(v) for k, v in fields.items()}).map(
        lambda d: {k: v for k, v in d.items() if v != "ABSENT"}
    )


def array(element):
    return st.lists(st.one_of(element, element, element, st.none()), max_size=3)


package = obj(RecId=text, PackagesNo=text)
unit = obj(RecId=text, TypeOfUnit=text)
cargo = obj(RecId=text, DgrgdAuditRcpNo=text, PackagesInformation=array(package), UnitInformation=array(unit))
bill = obj(RecId3=text, BlNo=text, DangerousCargoInformation=array(cargo))
receipt = obj(
    VesselVoyageInformation=obj(RecId1=text, VesselNo=text),
    HeadRecord=obj(RecId2=text, MsgType=text),
    BillOfLadingInformation=array(bill),
    AppeneixInformation=array(obj(RecId=text, AppendixType=text)),
    TailRecord=obj(RecId=text, RecTtlQty=text),
)
payload = st.one_of(receipt.map(json.dumps), receipt.map(json.dumps), st.sampled_from(["", "[1]", '"x"', "{", None]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload, min_size=1, max_size=12))
def test_receipt_flattens_match_nested_loops(spark, values):
    rows = [("t", 0, i, None if v is None else v.encode()) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    records = records.withColumn("timestamp", records["offset"].cast("timestamp"))
    plain = [{"topic": r[0], "partition": r[1], "offset": r[2], "timestamp": None, "value": r[3]} for r in rows]
    for layout, kind in ((RECEIPT_APPENDICES, "appendices"), (RECEIPT_CARGO, "cargo"), (RECEIPTS, "receipts")):
        got = [tuple(r) for r in flatten(records, layout).collect()]
        assert brute.as_multiset(got) == brute.as_multiset(brute.flatten_receipts(plain, kind)), kind
    got = [tuple(r) for r in flatten(records, RECEIPT_DOCUMENTS).collect()]
    assert brute.as_multiset(got) == brute.as_multiset(brute.receipt_documents(plain))
    set_aside = sorted(r["offset"] for r in quarantine(records, RECEIPTS).collect())
    assert set_aside == sorted(r[2] for r in brute.quarantine_receipts(plain))


decl_unit = obj(UnitIdNo=text, UnitType=text, CertCtnrztnNo=text, CtnrGrossWt=text, PkgQtyInCtnr=text, CtnrSizeType=text)
decl_cargo = obj(MsaDeclAudtNo=text, UnitInformation=array(decl_unit))
decl_bill = obj(VslVoyageBlNo=text, DangerousCargoInformation=array(decl_cargo))
element = obj(
    HeadRecord=obj(FileFun=text, SenderCode=text, RecipientCode=text, FileCreateTime=text, MsgType=text, FileDesp=text),
    VesselAndVoyageInformation=obj(VslName=text, Voyage=text, VslImoNo=text),
    BillOfLadingInformation=array(decl_bill),
)
route_values = st.sampled_from([("EDSCLR3", "message_data"), ("EDSCLR3", "message_data"), ("edsclr3", "message_data"),
                                ("EDSCLR3", "other"), ("OTHER", "message_data")])


@st.composite
def declaration(draw):
    biz, kind = draw(route_values)
    message = draw(obj(msgId=text, bizUniqueId=text, destination=text))
    message.update(bizId=biz, msgType=kind)
    elements = draw(array(element))
    form = draw(st.sampled_from(["array", "array", "string", "absent", "object"]))
    if form == "array":
        message["parseData"] = elements
    elif form == "string":
        message["parseData"] = json.dumps(elements)
    elif form == "object":
        message["parseData"] = {"not": "an array"}
    return json.dumps(message)


decl_payload = st.one_of(declaration(), declaration(), declaration(), st.sampled_from(["", "{}", "[{}]", None]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(decl_payload, min_size=1, max_size=12))
def test_declaration_flatten_matches_nested_loops(spark, values):
    from msgflow.operators.layouts import DECLARATION_ROUTE, DECLARATION_UNITS

    rows = [("t", 0, i, None if v is None else v.encode()) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    plain = [{"topic": r[0], "partition": r[1], "offset": r[2], "timestamp": None, "value": r[3]} for r in rows]
    got = [tuple(r) for r in flatten(records, DECLARATION_UNITS, DECLARATION_ROUTE).collect()]
    assert brute.as_multiset(got) == brute.as_multiset(brute.flatten_declarations(plain))
    set_aside = sorted(r["offset"] for r in quarantine(records, DECLARATION_UNITS, DECLARATION_ROUTE).collect())
    assert set_aside == sorted(r[2] for r in brute.quarantine_declarations(plain))


keys = st.sampled_from(["A", "B", "C", None])
statuses = st.sampled_from(["1", "2", "3", None])
times = st.sampled_from([None, 1, 2, 3])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    units=st.lists(st.tuples(keys, keys, keys), min_size=1, max_size=8),
    certs=st.lists(st.tuples(keys, keys, st.sampled_from(["f", "", None])), max_size=8),
    schedule=st.lists(st.tuples(keys, keys, st.sampled_from(["0", "1", None])), max_size=8),
    receipts=st.lists(st.tuples(keys, keys, statuses, times), max_size=10),
    narrow=st.booleans(),
)
def test_checks_match_plain_left_joins(spark, units, certs, schedule, receipts, narrow):
    from datetime import datetime

    from msgflow.operators import checks

    # Made-up units: only the certificate, container and audit numbers vary.
    unit_rows = []
    for i, (cert, ctn, audit) in enumerate(units):
        row = [f"m{i}"] + [None] * 21
        row[15], row[16], row[18] = audit, ctn, cert
        unit_rows.append(tuple(row))
    unit_df = spark.createDataFrame(unit_rows, ", ".join(f"{c} string" for c in brute.UNIT_COLUMNS))
    cert_df = spark.createDataFrame(certs, "CTNR_PACKING_CERT_NO string, CTNR_NO string, FILE_NAME string")
    sched_df = spark.createDataFrame(schedule, "CONTAIN_CERT string, CTN_NO string, CHECK_STATE string")
    receipt_rows = [
        (org, no, status, None if t is None else datetime(2026, 1, t), None) for org, no, status, t in receipts
    ]
    receipt_df = spark.createDataFrame(
        receipt_rows, "ORG_MSG_NO string, AA_RCP_NO string, RCP_DESC string, CREATE_TIME timestamp, FILE_CREATE_TIME string"
    )
    got = [tuple(r) for r in checks.validate_declarations(unit_df, cert_df, sched_df, receipt_df, narrow=narrow).collect()]
    expected = brute.validate(
        unit_rows,
        [dict(zip(["CTNR_PACKING_CERT_NO", "CTNR_NO", "FILE_NAME"], c)) for c in certs],
        [dict(zip(["CONTAIN_CERT", "CTN_NO", "CHECK_STATE"], c)) for c in schedule],
        [dict(zip(["ORG_MSG_NO", "AA_RCP_NO", "RCP_DESC", "CREATE_TIME", "FILE_CREATE_TIME"], r)) for r in receipt_rows],
    )
    assert brute.as_multiset(got) == brute.as_multiset(expected)


header = st.one_of(obj(traceId=text, appName=text, ip=text, sysTime=text), st.none(), st.just("not an object"))
event = obj(
    txnType=st.one_of(st.integers(0, 9), text),
    txnCode=text,
    event=st.integers(0, 9),
    event_track=text,
    subEvent=text,
    extend=st.one_of(st.none(), st.fixed_dictionaries({"page": text, "ms": st.integers(0, 9999)})),
)
body = st.one_of(array(event), array(event), st.none(), st.just({"not": "an array"}))


@st.composite
def tracking_message(draw):
    message = {}
    h, b = draw(header), draw(body)
    if draw(st.booleans()) or h is not None:
        message["header"] = h
    if draw(st.booleans()) or b is not None:
        message["body"] = b
    return json.dumps(message)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(tracking_message(), tracking_message(), st.sampled_from(["", "{", "[]"])), min_size=1, max_size=12))
def test_tracking_flatten_matches_nested_loops(spark, values):
    from msgflow.operators.layouts import TRACKING_EVENTS

    rows = [("t", 0, i, v.encode()) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    plain = [{"topic": r[0], "partition": r[1], "offset": r[2], "timestamp": None, "value": r[3]} for r in rows]
    got = [tuple(r) for r in flatten(records, TRACKING_EVENTS).collect()]
    assert brute.as_multiset(got) == brute.as_multiset(brute.flatten_tracking(plain))
    set_aside = sorted(r["offset"] for r in quarantine(records, TRACKING_EVENTS).collect())
    assert set_aside == sorted(r[2] for r in brute.quarantine_tracking(plain))


part = obj(code=text, uname=text, extra=st.lists(st.integers(0, 3), max_size=2))
action = obj(
    username=text,
    actionInfo=obj(id=st.integers(0, 2**63 - 1), age=st.one_of(text, st.integers(0, 99)), partList=array(part)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(action.map(json.dumps), action.map(json.dumps), st.sampled_from(["", "{", "[1]"])), min_size=1, max_size=10))
def test_user_actions_match_nested_loops(spark, lines):
    from msgflow.operators.layouts import USER_ACTIONS
    from msgflow.plans.users import split_parts

    df = spark.createDataFrame([(line,) for line in lines], "value string")
    plain = [{"value": line} for line in lines]
    got = [tuple(r) for r in flatten(df, USER_ACTIONS).collect()]
    assert brute.as_multiset(got) == brute.as_multiset(brute.user_actions(plain))
    pieces = [(r[0], tuple(r[1])) for r in split_parts(df).collect()]
    assert sorted(pieces, key=repr) == sorted(brute.bracket_parts(plain), key=repr)


metric = obj(time=text, namespace=text, id=text, region=text, value=st.one_of(text, st.floats(0, 999, allow_nan=False)), valueType=text)
changed_row = obj(VSL_IMO_NO=text, VSL_NAME=text, BL_NO=text)
change = obj(
    APP_NAME=text,
    TABLE_NAME=text,
    SUBSCRIBE_TYPE=text,
    DATA=st.one_of(changed_row, changed_row.map(json.dumps), st.just("[1]"), st.just("x"), st.none()),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.one_of(metric.map(json.dumps), st.sampled_from(["", "{", "[1]"])), min_size=1, max_size=10),
    st.lists(st.one_of(change.map(json.dumps), st.sampled_from(["", "{", "7"])), min_size=1, max_size=10),
)
def test_flat_messages_match_nested_loops(spark, metric_values, change_values):
    from msgflow.plans.messages import METRICS, parse_records, unwrap_changes

    def records(values):
        rows = [("t", 0, i, v.encode()) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
        return df, [{"topic": r[0], "partition": r[1], "offset": r[2], "value": r[3]} for r in rows]

    df, plain = records(metric_values)
    got = [tuple(r) for r in parse_records(df, METRICS).collect()]
    assert brute.as_multiset(got) == brute.as_multiset(brute.parse_metrics(plain))
    df, plain = records(change_values)
    got = [tuple(r) for r in unwrap_changes(df).collect()]
    assert brute.as_multiset(got) == brute.as_multiset(brute.unwrap_changes(plain))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(decl_payload, min_size=1, max_size=12))
def test_declaration_report_matches_nested_loops(spark, values):
    from msgflow.operators.layouts import DECLARATION_REPORT, OTHER_DECLARATIONS_ROUTE

    rows = [("t", 0, i, None if v is None else v.encode()) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    plain = [{"topic": r[0], "partition": r[1], "offset": r[2], "timestamp": None, "value": r[3]} for r in rows]
    got = [tuple(r) for r in flatten(records, DECLARATION_REPORT, OTHER_DECLARATIONS_ROUTE).collect()]
    assert brute.as_multiset(got) == brute.as_multiset(brute.report(plain))
