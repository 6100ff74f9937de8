"""Numbers keep their digits, and odd JSON is treated alike wherever it is read. All messages are made up for the tests."""

import json

import pytest

from msgflow.operators.flatten import flatten, quarantine
from msgflow.operators.layouts import DECLARATION_ROUTE, DECLARATION_UNITS
from msgflow.plans import declarations, messages
from tests.test_edge_cases import declaration, records, unit, units_of
from tests.test_event_jobs import topic

LONG = "12345678901234567.89"


@pytest.mark.parametrize("number", [LONG, "-0.12345678901234567", "1e400", "98765432109876543210", "1.5", "-7"])
def test_bare_numbers_survive_flattening(spark, number):
    pattern = declaration(units=[unit(CtnrGrossWt="#", UnitType=f'{LONG}, "{LONG}')])
    whole, held = pattern.replace('"#"', number), json.dumps(json.loads(pattern)["parseData"]).replace('"#"', number)
    as_text = json.dumps(json.loads(declaration()) | {"parseData": held})
    for message in (whole, as_text):
        row = units_of(spark, message).first()
        assert (row["CtnrGrossWt"], row["UnitType"]) == (number, f'{LONG}, "{LONG}')


def test_bare_numbers_survive_elsewhere(spark, tmp_path):
    message = f'{{"msgId":{LONG},"parseData":[{{"HeadRecord":{{"FileCreateTime":{LONG}}},"n":{LONG}}}]}}'
    topic(spark, tmp_path, "declaration_msgs", [message])
    topic(spark, tmp_path, "metric_msgs", [f'{{"value":{LONG}}}'])
    fields = declarations.extract_envelope_fields(spark, str(tmp_path)).first()
    assert fields.msgId == LONG and fields.parseData.startswith('[{"HeadRecord":')
    assert declarations.declaration_head_paths(spark, str(tmp_path)).first().FileCreateTime == LONG
    element = declarations.explode_parse_data(spark, str(tmp_path)).first()
    assert element.element.count(LONG) == 2
    assert messages.parse_metrics(spark, str(tmp_path)).first().value == LONG


def test_repeated_keys_lose_nothing(spark, tmp_path):
    topic(spark, tmp_path, "declaration_msgs", ['{"msgId":"1","parseData":[{"a":1,"a":2},{"b":3},"x",null]}'])
    found = declarations.explode_parse_data(spark, str(tmp_path)).collect()
    assert [(r.pos, r.element) for r in sorted(found, key=lambda r: r.pos)][1:] == [(1, '{"b":3}'), (2, "x"), (3, None)]
    # A message that repeats a key is flattened, whether its array is written as such or as a string.
    plain, text = declaration(), declaration(parse_data=json.dumps(json.loads(declaration())["parseData"]))
    both = records(spark, *[m.replace('"msgId":', '"msgId": "old", "msgId":', 1) for m in (plain, text)])
    assert flatten(both, DECLARATION_UNITS, DECLARATION_ROUTE).count() == 2
    assert quarantine(both, DECLARATION_UNITS, DECLARATION_ROUTE).count() == 0


def test_single_quotes_are_not_json(spark, tmp_path):
    topic(spark, tmp_path, "declaration_msgs", ["{'msgId':'1','parseData':[{}]}", """{"msgId":"it's","parseData":[{"a":1}]}"""])
    assert sorted(str(r.msgId) for r in declarations.extract_envelope_fields(spark, str(tmp_path)).collect()) == ["None", "it's"]
    assert [r.msgId for r in declarations.explode_parse_data(spark, str(tmp_path)).collect()] == ["it's"]
