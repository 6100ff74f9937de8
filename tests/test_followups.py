"""Lines, actions and changes that the tables may not hold, against results written by hand."""

import datetime

from msgflow.plans import followups
from msgflow.sources.tables import Catalog, TableSource


def stored(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_every_people_line_is_loaded_or_set_aside(spark, tmp_path):
    # Made-up lines of a text file.
    good = ["ann,31", " bo , 7 ", ",+5", "cy,-3,more", "ann,31", "max,2147483647"]
    bad = ["dee", "", "eve,", "fay,abc", "gus,12.5", "hal,2147483648", "ida,1 2", "jo,\t4"]
    path = tmp_path / "people.txt"
    path.write_text("\n".join(good + bad) + "\n")
    catalog = Catalog(spark, tables={"person_lines": TableSource("text", str(path))})
    loaded = followups.load_people(spark, "", catalog)
    assert loaded.dtypes == [("name", "string"), ("age", "int")]
    expected = [("", 5), (" bo ", 7), ("ann", 31), ("ann", 31), ("cy", -3), ("max", 2147483647)]
    assert sorted(map(tuple, loaded.collect())) == expected
    assert sorted(r[0] for r in followups.quarantine_people_lines(spark, "", catalog).collect()) == sorted(bad)


def test_user_activity_counts_odd_lines(spark, tmp_path):
    # Made-up users and actions.
    big = 2**63 - 1
    lines = [
        f'{{"actionInfo":{{"id":{big},"partList":[{{"code":"1"}},null]}}}}',
        f'{{"actionInfo":{{"id":"{big}","partList":"[1,2]"}}}}',
        '{"actionInfo":{"id":7}}', '{"actionInfo":{"id":7,"partList":[]}}', '{"actionInfo":{"id":7,"partList":{"a":1}}}',
        '{"actionInfo":{"id":8}}', '{"actionInfo":{"id":"x"}}', '{"actionInfo":null}', "", "[1]", '{"actionInfo":{"id":7}}}',
    ]
    stored(spark, tmp_path, "action_lines", [(v,) for v in lines], "value string")
    stored(spark, tmp_path, "user_info", [(big, "a"), (7, "b"), (9, None)], "id long, login_name string")
    found = followups.user_activity(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [(7, "b", 3, 0), (9, None, 0, 0), (big, "a", 2, 2)]


def test_only_the_last_change_of_a_bill_counts(spark, tmp_path):
    # Made-up bills and change messages.
    def change(at, kind, data, table="TRACK_BIZ_STATUS_BILL"):
        value = f'{{"TABLE_NAME":"{table}","SUBSCRIBE_TYPE":"{kind}","DATA":{data}}}'
        return (None, bytearray(value.encode()), "t", 0, at, datetime.datetime(2026, 1, 1, 0, 0, at // 2), 0)

    changes = [
        change(5, "DELETE", '{"BL_NO":"A"}'), change(1, "INSERT", '{"BL_NO":"A","VSL_NAME":"x"}'),
        change(2, "DELETE", '{"BL_NO":"B"}'), change(3, "UPDATE", r'"{\"BL_NO\":\"B\",\"VSL_NAME\":\" y \"}"'),
        change(3, "UPDATE", r'"{\"BL_NO\":\"B\",\"VSL_NAME\":\" y \"}"'),
        change(4, "UPDATE", '{"BL_NO":null}'), change(6, "DELETE", '{"BL_NO":"C"}', "OTHER"), change(7, "delete", '{"BL_NO":"C"}'),
        (None, bytearray(b"{"), "t", 0, 9, datetime.datetime(2026, 1, 1), 0),
    ]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    stored(spark, tmp_path, "change_msgs", changes, schema)
    bills = [("1", "a", "A"), ("1", "b", "B"), ("1", "b", "B"), ("1", "c", "C"), ("1", "c", "C")]
    stored(spark, tmp_path, "bl_status", bills, "VSL_IMO_NO string, VSL_NAME string, BL_NO string")
    found = followups.apply_bill_changes(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == [("1", "c", "C"), ("1", "c", "C"), (None, " y ", "B")]
    assert [r["offset"] for r in followups.quarantine_bad_changes(spark, str(tmp_path)).collect()] == [9]
