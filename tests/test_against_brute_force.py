"""Spark jobs against the plain-Python versions in ``brute``, on the
standard tables and on the small tables with nulls, copies and bad rows."""

import pytest

from msgflow.plans import declarations, messages, receipts, tracking, users
from tests import brute


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(actual, expected):
    a, e = brute.as_multiset(actual), brute.as_multiset(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:2]}; {sum(extra.values())} extra, e.g. {list(extra)[:2]}"
    )


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_flatten_declarations(spark, folder):
    expected = brute.flatten_declarations(brute.load(folder, "declaration_msgs"))
    same(rows(declarations.flatten_declarations(spark, folder)), expected)


def test_quarantine_declarations(spark, folder):
    expected = brute.quarantine_declarations(brute.load(folder, "declaration_msgs"))
    actual = declarations.quarantine_bad_declarations(spark, folder)
    same([r[:3] + (r[4],) for r in rows(actual)], [r[:3] + (r[4],) for r in expected])


def test_validate_declarations(spark, folder):
    units = brute.flatten_declarations(brute.load(folder, "declaration_msgs"))
    expected = brute.validate(
        units,
        brute.load(folder, "packing_certs"),
        brute.load(folder, "cert_schedule"),
        brute.load(folder, "danack_receipts"),
    )
    same(rows(declarations.validate_declarations(spark, folder)), expected)


@pytest.mark.parametrize(
    "kind,job",
    [
        ("appendices", receipts.flatten_receipt_appendices),
        ("cargo", receipts.flatten_receipt_cargo),
        ("receipts", receipts.flatten_receipts),
    ],
)
def test_flatten_receipts(spark, folder, kind, job):
    expected = brute.flatten_receipts(brute.load(folder, "receipt_msgs"), kind)
    same(rows(job(spark, folder)), expected)


def test_receipt_documents(spark, folder):
    expected = brute.receipt_documents(brute.load(folder, "receipt_msgs"))
    same(rows(receipts.flatten_receipt_documents(spark, folder)), expected)


def test_quarantine_receipts(spark, folder):
    expected = brute.quarantine_receipts(brute.load(folder, "receipt_msgs"))
    actual = receipts.quarantine_bad_receipts(spark, folder)
    same([r[:3] + (r[4],) for r in rows(actual)], [r[:3] + (r[4],) for r in expected])


def test_tracking(spark, folder):
    records = brute.load(folder, "tracking_msgs")
    same(rows(tracking.flatten_tracking_events(spark, folder)), brute.flatten_tracking(records))
    q = rows(tracking.quarantine_bad_tracking_events(spark, folder))
    same([r[:3] + (r[4],) for r in q], [r[:3] + (r[4],) for r in brute.quarantine_tracking(records)])


def test_metrics_and_changes(spark, folder):
    same(rows(messages.parse_metrics(spark, folder)), brute.parse_metrics(brute.load(folder, "metric_msgs")))
    same(rows(messages.unwrap_change_events(spark, folder)), brute.unwrap_changes(brute.load(folder, "change_msgs")))


def test_users_and_people(spark, folder):
    same(rows(users.flatten_user_actions(spark, folder)), brute.user_actions(brute.load(folder, "action_lines")))
    same(rows(users.scan_delimited_people(spark, folder)), brute.people(brute.load(folder, "person_lines")))


def test_rank_receipts(spark, folder):
    expected = brute.rank_receipts(brute.load(folder, "danack_receipts"))
    same(rows(declarations.rank_receipts_by_recency(spark, folder)), expected)


def test_envelope_and_paths(spark, folder):
    records = brute.load(folder, "declaration_msgs")
    same(rows(declarations.extract_envelope_fields(spark, folder)), brute.envelope_fields(records))
    same(rows(declarations.declaration_head_paths(spark, folder)), brute.head_paths(records))
    same(rows(declarations.explode_parse_data(spark, folder)), brute.parse_data_elements(records))


def test_file_times(spark, folder):
    expected = brute.file_times(brute.load(folder, "declaration_msgs"))
    same(rows(declarations.declaration_file_times(spark, folder)), expected)


def test_bracket_parts(spark, folder):
    actual = [(r[0], tuple(r[1])) for r in rows(users.split_bracketed_parts(spark, folder))]
    assert brute.Counter(actual) == brute.Counter(brute.bracket_parts(brute.load(folder, "action_lines")))


def test_receipt_matches(spark, folder):
    records, table = brute.load(folder, "receipt_msgs"), brute.load(folder, "danack_receipts")
    same(rows(receipts.match_receipt_file_times(spark, folder)), brute.receipt_file_time_matches(records, table))
    grouped = [(r[0], tuple(r[1])) for r in rows(receipts.group_receipts(spark, folder))]
    assert brute.Counter(grouped) == brute.Counter(brute.grouped_receipts(records, table))


def test_match_bills(spark, folder):
    actual = [r[:3] + (r[4],) for r in rows(receipts.match_bills(spark, folder))]
    expected = brute.matched_bills(brute.load(folder, "bl_status"), brute.load(folder, "receipt_msgs"))
    same(actual, expected)


def test_check_quantities(spark, folder):
    units = brute.flatten_declarations(brute.load(folder, "declaration_msgs"))
    expected = brute.quantities(units, brute.load(folder, "packing_certs"))
    same(rows(declarations.check_quantities(spark, folder)), expected)


def test_json_renderings(spark, folder):
    units = brute.flatten_declarations(brute.load(folder, "declaration_msgs"))
    packed = [
        (brute.json.dumps({k: v for k, v in zip(brute.UNIT_COLUMNS, u) if v is not None}),) for u in units
    ]
    same(rows(declarations.pack_units_json(spark, folder)), packed)


def test_declaration_report(spark, folder):
    expected = brute.report(brute.load(folder, "declaration_msgs"))
    same(rows(declarations.declaration_report(spark, folder)), expected)


def test_narrowed_validation_matches(spark, folder):
    from msgflow.operators import checks
    from msgflow.sources.tables import Catalog

    cat = Catalog(spark, folder)
    units = declarations.units_of(spark.read.parquet(f"{folder}/declaration_msgs.parquet"))
    narrowed = checks.validate_declarations(
        units, cat.table("packing_certs"), cat.table("cert_schedule"), cat.table("danack_receipts"), narrow=True
    )
    expected = brute.validate(
        brute.flatten_declarations(brute.load(folder, "declaration_msgs")),
        brute.load(folder, "packing_certs"),
        brute.load(folder, "cert_schedule"),
        brute.load(folder, "danack_receipts"),
    )
    same(rows(narrowed), expected)


VALIDATION_COLUMNS = brute.UNIT_COLUMNS + ["res_1", "res_2", "ORG_MSG_NO", "res_3"]


def expected_validations(folder):
    return brute.validate(
        brute.flatten_declarations(brute.load(folder, "declaration_msgs")),
        brute.load(folder, "packing_certs"),
        brute.load(folder, "cert_schedule"),
        brute.load(folder, "danack_receipts"),
    )


def test_validation_json_outputs(spark, folder):
    expected = expected_validations(folder)
    with_defaults = [
        (brute.json.dumps({k: ("" if v is None else v) for k, v in zip(VALIDATION_COLUMNS, row)}),) for row in expected
    ]
    same(rows(declarations.validations_json_defaults(spark, folder)), with_defaults)
    keyed = rows(declarations.publish_keyed_declarations(spark, folder))
    units = brute.flatten_declarations(brute.load(folder, "declaration_msgs"))
    certs = brute.load(folder, "packing_certs")
    checked = [
        u + ("Y" if t is not None and t["FILE_NAME"] not in (None, "") else "N",)
        for u, t in brute.left_match(
            units, lambda u: (u[18], u[16]), certs, lambda t: (t["CTNR_PACKING_CERT_NO"], t["CTNR_NO"])
        )
    ]
    columns = brute.UNIT_COLUMNS + ["res_1"]
    messages = [(u[0], brute.json.dumps(dict(zip(columns, u)))) for u in checked]
    same(keyed, messages)


def test_bills_with_fixed_time(spark, folder):
    from datetime import datetime

    at = datetime(2026, 3, 1, 12, 0, 0)
    actual = rows(receipts.bills_with_vessel(spark, folder, at=at))
    expected = [
        (b["VSL_IMO_NO"], b["VSL_NAME"], b["BL_NO"], at)
        for b in brute.load(folder, "bl_status")
        if b["VSL_IMO_NO"] is not None and b["VSL_IMO_NO"] != "N/A"
    ]
    same(actual, expected)


def test_rejection_summary(spark, folder):
    from collections import Counter

    from msgflow.plans import monitoring

    expected = Counter()
    for name, bad in (
        ("declaration_msgs", brute.quarantine_declarations),
        ("receipt_msgs", brute.quarantine_receipts),
        ("tracking_msgs", brute.quarantine_tracking),
    ):
        for topic, _, _, ts, _ in bad(brute.load(folder, name)):
            expected[(topic, ts.date())] += 1
    actual = Counter()
    for r in monitoring.rejection_summary(spark, folder).collect():
        actual[(r["topic"], r["day"])] += r["records"]
    assert actual == expected
