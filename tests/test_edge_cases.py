"""Edge cases of the operators on small rows built here.

All message contents below are made up for the tests.
"""

import pytest
import json
from datetime import datetime

from pyspark.sql import functions as F

from msgflow.functions.json import pack_json, row_json, row_json_with_defaults, split_bracketed
from msgflow.functions.time import epoch_seconds, parse_date, start_of_day
from msgflow.operators import checks
from msgflow.operators.flatten import flatten, quarantine
from msgflow.operators.layouts import (
    DECLARATION_ROUTE,
    DECLARATION_UNITS,
    RECEIPT_CARGO,
    RECEIPTS,
    TRACKING_EVENTS,
)
from msgflow.operators.relational import collect_json, group_totals, latest_per_key
from msgflow.sources.files import scan_delimited


def unit(no="C1", cert="P1", **extra):
    return {"UnitIdNo": no, "UnitType": "2.1", "CertCtnrztnNo": cert, "CtnrGrossWt": "10", "PkgQtyInCtnr": "2",
            "CtnrSizeType": "22G1", **extra}


def declaration(units=None, vessel=None, parse_data=None, **envelope):
    element = {
        "HeadRecord": {"FileFun": "9", "SenderCode": "S", "RecipientCode": "R", "FileCreateTime": "202601010000",
                       "MsgType": "EDSCLR", "FileDesp": "D"},
        "VesselAndVoyageInformation": vessel if vessel is not None else {"VslName": "V", "Voyage": "1E", "VslImoNo": "9"},
        "BillOfLadingInformation": [{"VslVoyageBlNo": "B1", "DangerousCargoInformation": [
            {"MsaDeclAudtNo": "R1", "UnitInformation": units if units is not None else [unit()]}]}],
    }
    msg = {"msgId": "m1", "bizId": "EDSCLR3", "msgType": "message_data", "bizUniqueId": "u", "destination": "d",
           "parseData": parse_data if parse_data is not None else [element], **envelope}
    return json.dumps(msg)


def records(spark, *values):
    rows = [("t", 0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value string")


def units_of(spark, *values):
    return flatten(records(spark, *values), DECLARATION_UNITS, DECLARATION_ROUTE)


def test_vessel_defaults_and_unit_types(spark):
    out = units_of(
        spark,
        declaration(vessel={"VslImoNo": "9"}),
        declaration(vessel={"VslName": "", "Voyage": "2W"}, units=[unit(UnitType="3")]),
    ).orderBy("voyage").collect()
    assert (out[0]["vslName"], out[0]["voyage"]) == ("null", None)
    assert (out[1]["vslName"], out[1]["UnitType"]) == ("", "3")


def test_rejections_and_quarantine(spark):
    element = json.loads(declaration())["parseData"][0]
    values = [
        declaration(units=[]),  # empty units: no row, not rejected
        declaration()[:-5],  # truncated
        "",
        declaration().replace('"parseData"', '"other"'),
        declaration(units=[unit(), None]),
        declaration(parse_data=json.dumps([element])),  # array held in a string: accepted
        declaration(bizId="edsclr3"),  # not routed: neither rows nor quarantine
        declaration(parse_data=[element, None]),
        declaration() + " trailing text",  # not valid JSON as a whole
    ]
    recs = records(spark, *values)
    rows = flatten(recs, DECLARATION_UNITS, DECLARATION_ROUTE).collect()
    assert len(rows) == 1 and rows[0]["ctnNo"] == "C1"
    bad = sorted(r["offset"] for r in quarantine(recs, DECLARATION_UNITS, DECLARATION_ROUTE).collect())
    assert bad == [1, 2, 3, 4, 7, 8]


def test_bare_numbers_keep_their_text(spark):
    out = units_of(spark, declaration(units=[unit(CtnrGrossWt=17203.95, PkgQtyInCtnr=803)])).collect()
    assert (out[0]["CtnrGrossWt"], out[0]["PkgQtyInCtnr"]) == ("17203.95", "803")


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_certificate_flags(spark):
    units = units_of(spark, declaration(units=[unit("C1", "P1"), unit("C2", "P2"), unit("C3", "P3"), unit("C4", "P4"),
                                               unit("C5", "P5"), unit(None, "P6")]))
    certs = table(spark, [("P1", "C1", "f"), ("P2", "C2", ""), ("P3", "C3", None), ("P5", "C5", "f"),
                          ("P5", "C5", ""), ("P6", None, "f")],
                  "CTNR_PACKING_CERT_NO string, CTNR_NO string, FILE_NAME string")
    got = sorted((r["ctnNo"] or "", r["res_1"]) for r in checks.check_certificate(units, certs).collect())
    assert got == [("", "N"), ("C1", "Y"), ("C2", "N"), ("C3", "N"), ("C4", "N"), ("C5", "N"), ("C5", "Y")]


def test_clearance_flags(spark):
    units = units_of(spark, declaration(units=[unit("C1", "P1"), unit("C2", "P2"), unit("C3", "P3"), unit("C4", "P4")]))
    sched = table(spark, [("C1", "P1", "0"), ("C2", "P2", "1"), ("C3", "P3", None)],
                  "CTN_NO string, CONTAIN_CERT string, CHECK_STATE string")
    got = sorted((r["ctnNo"], r["res_2"]) for r in checks.check_clearance(units, sched).collect())
    assert got == [("C1", "Y"), ("C2", "N"), ("C3", "N"), ("C4", "N")]


RECEIPT_SCHEMA = "ORG_MSG_NO string, AA_RCP_NO string, RCP_DESC string, CREATE_TIME timestamp, FILE_CREATE_TIME string"


def receipts_for(spark, statuses):
    """One declaration number per case; statuses listed oldest first, a
    tuple meaning a tie at the same time."""
    rows = []
    for case, seq in statuses.items():
        for i, status in enumerate(seq):
            for s in status if isinstance(status, tuple) else (status,):
                rows.append((f"M{case}", f"R{case}", s, datetime(2026, 1, 1 + i), None))
    return table(spark, rows, RECEIPT_SCHEMA)


def test_approval_cases(spark):
    cases = {1: ["2", "1"], 2: ["2", None], 3: ["2", "3"], 4: ["1"], 5: ["1", ("2", "3")]}
    decls = [declaration(units=[unit(f"C{c}")]).replace('"R1"', f'"R{c}"') for c in cases]
    units = units_of(spark, *decls)
    receipts = receipts_for(spark, cases)
    out = checks.validate_declarations(
        units,
        table(spark, [], "CTNR_PACKING_CERT_NO string, CTNR_NO string, FILE_NAME string"),
        table(spark, [], "CTN_NO string, CONTAIN_CERT string, CHECK_STATE string"),
        receipts,
    ).collect()
    got = sorted((r["ctnNo"], r["ORG_MSG_NO"], r["res_3"]) for r in out)
    # Case 1 and 2: a newer '1' or NULL status does not hide the approval.
    # Case 4: only '1', the number is resolved but nothing is decided.
    # Case 5: '2' and '3' tie for newest: one row each. Every receipt of a
    # case shares the receipt number, so each unit matches them all.
    expected = []
    for c, seq in cases.items():
        n = sum(len(s) if isinstance(s, tuple) else 1 for s in seq)
        flags = {1: ["Y"], 2: ["Y"], 3: ["N"], 4: ["N"], 5: ["N", "Y"]}[c]
        expected += [(f"C{c}", f"M{c}", f) for f in flags for _ in range(n)]
    assert got == sorted(expected)


def test_latest_per_key_prefers_real_time(spark):
    df = table(spark, [("k", None, "a"), ("k", datetime(2026, 1, 1), "b"), (None, None, "c")],
               "k string, t timestamp, v string")
    assert sorted(r["v"] for r in latest_per_key(df, ["k"], "t").collect()) == ["b", "c"]


def test_rank_ties_leave_gaps(spark):
    receipts = table(spark, [("M", "A", "2", datetime(2026, 1, 2), None), ("M", "B", "3", datetime(2026, 1, 2), None),
                             ("M", "C", "2", datetime(2026, 1, 1), None), ("M", "D", "2", None, None)], RECEIPT_SCHEMA)
    ranks = {r["AA_RCP_NO"]: r["rk"] for r in checks.rank_receipts_by_recency(receipts).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3, "D": 4}


def test_group_totals_skip_unreadable(spark):
    df = table(spark, [("k", "1.5"), ("k", ""), ("k", "2"), ("j", "x"), ("h", "0.005"), ("h", "0.005")],
               "k string, w string")
    got = {r["k"]: r["total"] for r in group_totals(df, ["k"], {"total": "w"}).collect()}
    assert str(got["k"]) == "3.50" and got["j"] is None
    # Summed exactly, then rounded once: 0.010, not 0.01 + 0.01.
    assert str(got["h"]) == "0.01"


def test_json_writers(spark):
    df = table(spark, [("x", None)], "a string, b string")
    row = df.select(pack_json("a", "b").alias("p"), row_json(df).alias("r"), row_json_with_defaults(df).alias("d")).first()
    assert (row["p"], row["r"], row["d"]) == ('{"a":"x"}', '{"a":"x","b":null}', '{"a":"x","b":""}')


def test_time_functions(spark):
    df = table(spark, [("2024-03-05 11:30:00",), ("2024-02-30 00:00:00",), ("",)], "t string")
    fmt = "yyyy-MM-dd HH:mm:ss"
    out = df.select(epoch_seconds("t", fmt).alias("e"), parse_date("t", fmt).alias("d"),
                    start_of_day("t", fmt).alias("s")).collect()
    assert out[0]["e"] == 1709596800 + 11 * 3600 + 30 * 60
    assert str(out[0]["d"]) == "2024-03-05" and out[0]["s"] == datetime(2024, 3, 5)
    assert out[1]["e"] is None and out[2]["e"] is None and out[2]["s"] is None


def receipt(cargo_packages=2, cargo_units=3, appendices=2):
    return json.dumps({
        "VesselVoyageInformation": {"RecId1": "9", "VesselNo": "1E"},
        "HeadRecord": {"RecId2": "202601010000", "MsgType": "DANACK"},
        "BillOfLadingInformation": [{"RecId3": "50", "BlNo": "B", "DangerousCargoInformation": [{
            "RecId": "54", "DgrgdAuditRcpNo": "R",
            "PackagesInformation": [{"RecId": f"p{i}", "PackagesNo": "1"} for i in range(cargo_packages)],
            "UnitInformation": [{"RecId": f"u{i}", "TypeOfUnit": "2.1"} for i in range(cargo_units)]}]}],
        "AppeneixInformation": [{"RecId": "18", "AppendixType": str(i)} for i in range(appendices)],
        "TailRecord": {"RecId": "99", "RecTtlQty": "1"},
    })


def test_sibling_arrays_multiply(spark):
    full = records(spark, receipt())
    assert flatten(full, RECEIPTS).count() == 12
    no_appendix = records(spark, receipt(appendices=0))
    assert flatten(no_appendix, RECEIPT_CARGO).count() == 6
    assert flatten(no_appendix, RECEIPTS).count() == 0


def test_tracking_event_track_and_numbers(spark):
    msg = {"header": {"traceId": "t"}, "body": [{"txnType": 1, "subEvent": "s", "extend": {"a": 1}}]}
    row = flatten(records(spark, json.dumps(msg)), TRACKING_EVENTS).first()
    assert (row["txnType"], row["subEvent"], row["appName"]) == ("1", "null", "null")
    assert json.loads(row["extend"]) == {"a": 1}


def test_split_bracketed_cuts_inside_names(spark):
    df = table(spark, [('[{"code":"1","uname":"a},{b"},{"code":"2"}]',)], "t string")
    parts = df.select(split_bracketed("t").alias("p")).first()["p"]
    assert parts == ['{"code":"1","uname":"a}', '{b"}', '{"code":"2"}']


def test_collect_json_keeps_duplicates_sorted(spark):
    df = table(spark, [("k", "b", "T"), ("k", "a", "T"), ("k", "b", "T")], "k string, RecId1 string, MsgType string")
    values = collect_json(df, "k", ["RecId1", "MsgType"]).first()["values"]
    assert values == ['{"RecId1":"a","MsgType":"T"}', '{"RecId1":"b","MsgType":"T"}', '{"RecId1":"b","MsgType":"T"}']


def test_scan_delimited(spark):
    lines = table(spark, [("a,1",), (" b , 2 ,x",), ("c,",), ("d",), ("",)], "value string")
    got = [tuple(r) for r in scan_delimited(lines, ["name", "age"]).collect()]
    assert got == [("a", "1"), (" b ", " 2 "), ("c", ""), ("d", None), ("", None)]


def test_quantity_check(spark):
    units = units_of(spark, declaration(units=[unit("C1", "P1", CtnrGrossWt="1.5", PkgQtyInCtnr="12.0"),
                                               unit("C1", "P1", CtnrGrossWt="", PkgQtyInCtnr="3"),
                                               unit("C2", "P2")]))
    certs = table(
        spark,
        [("V", "1E", "9", "B1", "C1", 15, 1.5, "22G1"), ("V", "1E", "9", "B1", "C2", 2, 99.0, "22G1")],
        "VSL_NAME string, VOYAGE string, VSL_IMO_NO string, BL_NO string, CTNR_NO string, "
        "PKG_TTL_NBR int, TTL_WT double, CTNR_SIZE_TYPE string",
    ).select("*", F.col("PKG_TTL_NBR").cast("decimal(18,0)").alias("p"))
    certs = certs.drop("PKG_TTL_NBR").withColumnRenamed("p", "PKG_TTL_NBR")
    certs = certs.withColumn("TTL_WT", F.col("TTL_WT").cast("decimal(18,2)"))
    got = {r["ctnNo"]: r["res_4"] for r in checks.check_quantities(units, certs).collect()}
    assert got == {"C1": "Y", "C2": "N"}


def test_run_sql_chains_named_steps(spark):
    from msgflow.operators.sql import run_sql

    base = table(spark, [("a", 1), ("b", 2), ("b", 3)], "k string, v int")
    out = run_sql(
        spark,
        [("totals", "SELECT k, sum(v) AS s FROM base GROUP BY k"), ("big", "SELECT k FROM totals WHERE s > 2")],
        {"base": base},
    )
    assert [r["k"] for r in out.collect()] == ["b"]


def test_conform_and_fill(spark):
    from msgflow.operators.relational import conform, fill_missing
    from pyspark.sql import types as T

    raw = table(spark, [("ann", "31"), ("bo", "x")], "_1 string, _2 string")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    people = conform(raw, schema).collect()
    assert [(r["name"], r["age"]) for r in people] == [("ann", 31), ("bo", None)]
    filled = fill_missing(table(spark, [(None, None)], "a string, b string"), ["a"]).first()
    assert (filled["a"], filled["b"]) == ("null", None)


def test_json_files(spark, tmp_path):
    from msgflow.sources.files import scan_json_documents, scan_json_lines

    lines = tmp_path / "lines.json"
    lines.write_text('{"username":"u1","actionInfo":{"id":1}}\n{"username":"u2","actionInfo":{"id":2}}\n')
    doc = tmp_path / "doc.json"
    doc.write_text('{\n  "VesselVoyageInformation": {\n    "RecId1": "9"\n  }\n}\n')
    assert scan_json_lines(spark, str(lines)).count() == 2
    row = scan_json_documents(spark, str(doc)).first()
    assert row["VesselVoyageInformation"]["RecId1"] == "9"


def test_topic_offset_range(spark, data_root):
    from msgflow.sources.topics import Topic, scan_topic

    topic = Topic.files(f"{data_root}/sf0.001/declaration_msgs.parquet")
    got = scan_topic(spark, topic, starting={0: 2, 1: 0}, ending={0: 5, 1: 1}).collect()
    assert {r["partition"] for r in got} <= {0, 1}
    assert all(2 <= r["offset"] < 5 for r in got if r["partition"] == 0)
    assert all(r["offset"] < 1 for r in got if r["partition"] == 1)
    everything = scan_topic(spark, topic).count()
    assert everything == spark.read.parquet(topic.path).count()
    assert scan_topic(spark, topic, starting={0: 5}, ending={0: 5}).count() == 0


def test_kafka_options():
    import json as _json

    from msgflow.sinks.topics import kafka_write_options
    from msgflow.sources.topics import Topic, kafka_batch_options, kafka_stream_options

    topic = Topic.kafka("broker:9092", "dg_declarations")
    whole = kafka_batch_options(topic, min_partitions=8)
    assert whole["subscribe"] == "dg_declarations" and whole["startingOffsets"] == "earliest"
    assert whole["endingOffsets"] == "latest" and whole["minPartitions"] == "8"
    ranged = kafka_batch_options(topic, {0: 5, 1: 9, 2: 3}, {0: 10, 1: 9, 3: 4})
    assert "subscribe" not in ranged
    assert _json.loads(ranged["assign"]) == {"dg_declarations": [0]}
    assert _json.loads(ranged["startingOffsets"]) == {"dg_declarations": {"0": 5}}
    assert _json.loads(ranged["endingOffsets"]) == {"dg_declarations": {"0": 10}}
    assert kafka_batch_options(topic, {0: 7}, {0: 7}) is None
    stream = kafka_stream_options(topic, "earliest", 1000)
    assert stream["startingOffsets"] == "earliest" and stream["maxOffsetsPerTrigger"] == "1000"
    out = kafka_write_options(Topic.kafka("broker:9092", "dg_checked"))
    assert out == {"kafka.bootstrap.servers": "broker:9092", "topic": "dg_checked"}


def test_rank_across_buckets(spark):
    from datetime import timedelta

    from msgflow.operators.relational import rank_by_recency

    base = datetime(2026, 1, 1)
    # Made-up receipts of one hot key over many hours, with ties and NULL times.
    rows = [("M", base + timedelta(minutes=37 * i)) for i in range(200)]
    rows += [("M", base + timedelta(minutes=37 * 5))] * 3 + [("M", None)] * 2 + [(None, base)]
    df = table(spark, rows, "k string, t timestamp")
    got = sorted((r["t"] is None, r["t"], r["rk"]) for r in rank_by_recency(df, ["k"], "t").collect() if r["k"])
    expected = []
    for key, t in rows:
        if key is None:
            continue
        later = sum(1 for k2, t2 in rows if k2 == key and t2 is not None and (t is None or t2 > t))
        expected.append((t is None, t, 1 + later))
    assert got == sorted(expected)


def test_route_and_explode_json_array(spark):
    from msgflow.functions.json import explode_json_array
    from msgflow.operators.flatten import route_messages

    recs = records(spark, declaration(), declaration(bizId="OTHER"), "{", declaration(msgType=" message_data"))
    assert [r["offset"] for r in route_messages(recs, DECLARATION_ROUTE).collect()] == [0]
    arrays = table(spark, [("a", '[{"x":1},null,"t",[2]]'), ("b", "{}"), ("c", None), ("d", "[]")], "k string, j string")
    got = [tuple(r) for r in explode_json_array(arrays, "j", keep=["k"]).orderBy("k", "pos").collect()]
    assert got == [("a", 0, '{"x":1}'), ("a", 1, None), ("a", 2, '"t"'), ("a", 3, "[2]")]


def test_lookup_many_columns_keeps_copies(spark):
    from msgflow.operators.relational import lookup

    rows = table(spark, [("k1",), ("k2",), (None,)], "k string")
    ref = table(spark, [("k1", "a", 1), ("k1", "a", 1), ("k1", "b", 2), (None, "z", 9)], "key string, v string, n int")
    got = sorted((r["k"] or "", r["value"] or "", r["n"] or 0) for r in lookup(rows, ["k"], ref, ["key"], {"v": "value", "n": "n"}).collect())
    assert got == [("", "", 0), ("k1", "a", 1), ("k1", "a", 1), ("k1", "b", 2), ("k2", "", 0)]


def test_rows_to_json(spark):
    from msgflow.functions.json import rows_to_json, rows_to_json_defaults

    df = table(spark, [("x", None, None)], "a string, b string, n int")
    assert rows_to_json(df).first()["value"] == '{"a":"x","b":null,"n":null}'
    assert rows_to_json_defaults(df).first()["json"] == '{"a":"x","b":"","n":0}'


def test_command_line_runs_a_job(spark, data_root, tmp_path):
    from msgflow.cli import jobs, main

    assert {"validate_declarations", "list_users", "flatten_receipts"} <= set(jobs())
    out = tmp_path / "users"
    assert main(["list_users", "--tables", f"{data_root}/sf0.001", "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == spark.read.parquet(f"{data_root}/sf0.001/user_info.parquet").count()


def test_only_whole_json_objects_are_accepted(spark):
    from msgflow.operators.flatten import is_one_object, route_messages

    whole = declaration()
    bad = [whole + whole, whole + "}", whole.replace('"', "'"), whole + "],[" + whole, whole + ',"n":{}']
    assert [r["offset"] for r in route_messages(records(spark, whole, *bad), DECLARATION_ROUTE).collect()] == [0]
    texts = spark.createDataFrame([(t,) for t in ['{"a":1}', ' {"a":[1,{}]} ', "[1]", "", None, '{"a":1}}', "{}],[{}"]], "t string")
    assert [r[0] for r in texts.select(is_one_object(texts["t"])).collect()] == [True, True, False, False, False, False, False]


def test_conform_refuses_another_number_of_columns(spark):
    from pyspark.sql import types as T

    from msgflow.operators.relational import conform

    with pytest.raises(ValueError):
        conform(spark.range(1).selectExpr("id", "id AS other"), T.StructType([T.StructField("id", T.LongType())]))


def test_tabulate_keeps_objects_of_mixed_batches(spark):
    from msgflow.plans.tracking import infer_and_tabulate

    # Made-up values: objects among other JSON values, keys that differ in case, an empty object.
    batch = spark.createDataFrame([('{"a":1,"b":{}}',), ('{"A":"x"}',), ("[1]",), ("2",), ("{",)], "value string")
    assert sorted(tuple(r) for r in infer_and_tabulate(batch).collect()) == [("1", "{}"), ("x", None)]


def test_two_writers_share_a_root(spark, run_dir):
    from msgflow.streaming.runner import BatchOutputs

    for writer in ("one", "two"):
        outputs = BatchOutputs(run_dir, writer=writer)
        outputs.write("messages", spark.createDataFrame([(writer,)], "value string"), 0)
        outputs.commit(0)
    assert sorted(r["value"] for r in outputs.read(spark, "messages", ["value"]).collect()) == ["one", "two"]


def test_kafka_streams_keep_the_data_loss_check():
    from msgflow.sources.topics import Topic, kafka_stream_options

    assert "failOnDataLoss" not in kafka_stream_options(Topic.kafka("broker:9092", "t"))
