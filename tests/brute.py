"""Plain-Python versions of the jobs, written with nested loops over
``json.loads`` results, to check the Spark plans row for row."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def text_of(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bytes):
        return value.decode("utf-8", errors="replace")
    return value


def parse_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def leaf(value):
    """A JSON value as the text a flattened column holds."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def get(obj, key):
    return obj.get(key) if isinstance(obj, dict) else None


def norm(cell):
    """Compare texts that are equal as numbers or as JSON documents, and
    times as naive UTC."""
    if isinstance(cell, datetime) and cell.tzinfo is not None:
        return cell.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(cell, (list, tuple)):
        return ("list", tuple(norm(c) for c in cell))
    if not isinstance(cell, str):
        return cell
    s = cell.strip()
    if s[:1] in "{[":
        try:
            return ("json", json.dumps(json.loads(s), sort_keys=True, ensure_ascii=False))
        except ValueError:
            return cell
    if re.fullmatch(r"-?\d+(\.\d+)?([eE][+-]?\d+)?", s) and cell == s:
        f = float(s)
        if math.isfinite(f):
            return ("num", f)
    return cell


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(c) for c in r) for r in rows)


# -- declarations --------------------------------------------------------------

UNIT_COLUMNS = [
    "msgId", "bizId", "msgType", "bizUniqueId", "destination", "FunctionCode", "SenderCode",
    "ReceiverCode", "FileCreateTime", "MessageType", "Description", "vslName", "voyage", "VslImoNo",
    "billNo", "vesselDeclarationPreNo", "ctnNo", "UnitType", "CertCtnrztnNo", "CtnrGrossWt",
    "PkgQtyInCtnr", "CtnrSizeType",
]


def parse_data(msg):
    pd = msg.get("parseData")
    if isinstance(pd, str):
        try:
            pd = json.loads(pd)
        except ValueError:
            return None
    return pd if isinstance(pd, list) else None


def routed(msg) -> bool:
    return msg.get("bizId") == "EDSCLR3" and msg.get("msgType") == "message_data"


def declaration_units_of(msg):
    """Rows of one routed message, or None when it is unusable."""
    elements = parse_data(msg)
    if elements is None:
        return None
    rows = []
    for p in elements:
        if not isinstance(p, dict):
            return None
        head, vessel, bills = p.get("HeadRecord"), p.get("VesselAndVoyageInformation"), p.get("BillOfLadingInformation")
        if not isinstance(head, dict) or not isinstance(vessel, dict) or not isinstance(bills, list):
            return None
        for b in bills:
            if not isinstance(b, dict) or not isinstance(b.get("DangerousCargoInformation"), list):
                return None
            for c in b["DangerousCargoInformation"]:
                if not isinstance(c, dict) or not isinstance(c.get("UnitInformation"), list):
                    return None
                for u in c["UnitInformation"]:
                    if not isinstance(u, dict):
                        return None
                    vsl = leaf(vessel.get("VslName"))
                    rows.append((
                        leaf(msg.get("msgId")), leaf(msg.get("bizId")), leaf(msg.get("msgType")),
                        leaf(msg.get("bizUniqueId")), leaf(msg.get("destination")),
                        leaf(head.get("FileFun")), leaf(head.get("SenderCode")), leaf(head.get("RecipientCode")),
                        leaf(head.get("FileCreateTime")), leaf(head.get("MsgType")), leaf(head.get("FileDesp")),
                        "null" if vsl is None else vsl, leaf(vessel.get("Voyage")), leaf(vessel.get("VslImoNo")),
                        leaf(b.get("VslVoyageBlNo")), leaf(c.get("MsaDeclAudtNo")),
                        leaf(u.get("UnitIdNo")), leaf(u.get("UnitType")), leaf(u.get("CertCtnrztnNo")),
                        leaf(u.get("CtnrGrossWt")), leaf(u.get("PkgQtyInCtnr")), leaf(u.get("CtnrSizeType")),
                    ))
    return rows


def flatten_declarations(records):
    out = []
    for r in records:
        msg = parse_object(text_of(r["value"]))
        if msg is None or not routed(msg):
            continue
        out.extend(declaration_units_of(msg) or [])
    return out


def quarantine_declarations(records):
    out = []
    for r in records:
        text = text_of(r["value"])
        msg = parse_object(text)
        if msg is None or (routed(msg) and declaration_units_of(msg) is None):
            out.append((r["topic"], r["partition"], r["offset"], r["timestamp"], text))
    return out


def left_match(rows, key_of, table, table_key_of):
    index = defaultdict(list)
    for t in table:
        k = table_key_of(t)
        if None not in k:
            index[k].append(t)
    for row in rows:
        k = key_of(row)
        matches = index.get(k, []) if None not in k else []
        if matches:
            for t in matches:
                yield row, t
        else:
            yield row, None


def latest_decided(receipts):
    """Per ORG_MSG_NO (NULL included), the newest decided receipts."""
    groups = defaultdict(list)
    for r in receipts:
        if r["RCP_DESC"] is not None and r["RCP_DESC"] != "1":
            groups[r["ORG_MSG_NO"]].append(r)
    out = []
    for rows in groups.values():
        times = [r["CREATE_TIME"] for r in rows if r["CREATE_TIME"] is not None]
        best = max(times) if times else None
        out.extend(r for r in rows if r["CREATE_TIME"] == best)
    return out


def validate(units, certs, schedule, receipts):
    col = {c: i for i, c in enumerate(UNIT_COLUMNS)}
    out = []
    s1 = [
        (u + ("Y" if t is not None and t["FILE_NAME"] not in (None, "") else "N",))
        for u, t in left_match(
            units, lambda u: (u[col["CertCtnrztnNo"]], u[col["ctnNo"]]),
            certs, lambda t: (t["CTNR_PACKING_CERT_NO"], t["CTNR_NO"]),
        )
    ]
    s2 = [
        (u + ("Y" if t is not None and t["CHECK_STATE"] == "0" else "N",))
        for u, t in left_match(
            s1, lambda u: (u[col["CertCtnrztnNo"]], u[col["ctnNo"]]),
            schedule, lambda t: (t["CONTAIN_CERT"], t["CTN_NO"]),
        )
    ]
    s3 = [
        (u + (t["ORG_MSG_NO"] if t is not None else None,))
        for u, t in left_match(s2, lambda u: (u[col["vesselDeclarationPreNo"]],), receipts, lambda t: (t["AA_RCP_NO"],))
    ]
    latest = latest_decided(receipts)
    for u, t in left_match(s3, lambda u: (u[24],), latest, lambda t: (t["ORG_MSG_NO"],)):
        out.append(u + ("Y" if t is not None and t["RCP_DESC"] == "2" else "N",))
    return out


# -- receipts --------------------------------------------------------------------


def _d(x):
    return "null" if x is None else x


def receipt_rows(msg, kind):
    """Rows of one receipt message for the strict layouts, None if unusable."""
    vessel, head, tail = msg.get("VesselVoyageInformation"), msg.get("HeadRecord"), msg.get("TailRecord")
    bills, appendices = msg.get("BillOfLadingInformation"), msg.get("AppeneixInformation")
    if kind in ("appendices", "receipts"):
        if not (isinstance(vessel, dict) and isinstance(head, dict) and isinstance(tail, dict)):
            return None
        if not isinstance(appendices, list) or any(not isinstance(a, dict) for a in appendices):
            return None
    if kind in ("cargo", "receipts"):
        if not isinstance(vessel, dict) or not isinstance(bills, list):
            return None
        cargo_rows = []
        for b in bills:
            if not isinstance(b, dict) or not isinstance(b.get("DangerousCargoInformation"), list):
                return None
            for c in b["DangerousCargoInformation"]:
                if not isinstance(c, dict):
                    return None
                pk, un = c.get("PackagesInformation"), c.get("UnitInformation")
                if not isinstance(pk, list) or not isinstance(un, list):
                    return None
                if any(not isinstance(x, dict) for x in pk + un):
                    return None
                for p in pk:
                    for u in un:
                        cargo_rows.append((b, c, p, u))
    if kind == "appendices":
        return [
            tuple(_d(leaf(x)) for x in (
                vessel.get("RecId1"), vessel.get("VesselNo"), head.get("RecId2"), head.get("MsgType"),
                tail.get("RecId"), tail.get("RecTtlQty"), a.get("RecId"), a.get("AppendixType"),
            ))
            for a in appendices
        ]
    if kind == "cargo":
        return [
            (
                _d(leaf(vessel.get("RecId1"))), _d(leaf(vessel.get("VesselNo"))),
                leaf(b.get("RecId3")), leaf(b.get("BlNo")), leaf(c.get("RecId")), leaf(c.get("DgrgdAuditRcpNo")),
                _d(leaf(p.get("RecId"))), _d(leaf(p.get("PackagesNo"))),
                _d(leaf(u.get("RecId"))), _d(leaf(u.get("TypeOfUnit"))),
            )
            for b, c, p, u in cargo_rows
        ]
    return [
        tuple(_d(leaf(x)) for x in (
            head.get("RecId2"), head.get("MsgType"), vessel.get("RecId1"), vessel.get("VesselNo"),
            tail.get("RecId"), tail.get("RecTtlQty"), b.get("RecId3"), b.get("BlNo"), c.get("RecId"),
            c.get("DgrgdAuditRcpNo"), p.get("RecId"), p.get("PackagesNo"), u.get("RecId"), u.get("TypeOfUnit"),
            a.get("RecId"), a.get("AppendixType"),
        ))
        for b, c, p, u in cargo_rows
        for a in appendices
    ]


def flatten_receipts(records, kind):
    out = []
    for r in records:
        msg = parse_object(text_of(r["value"]))
        if msg is not None:
            out.extend(receipt_rows(msg, kind) or [])
    return out


def quarantine_receipts(records):
    out = []
    for r in records:
        text = text_of(r["value"])
        msg = parse_object(text)
        if msg is None or receipt_rows(msg, "receipts") is None:
            out.append((r["topic"], r["partition"], r["offset"], r["timestamp"], text))
    return out


def _items(x):
    """Elements of an array for SQL unnesting: absent or non-array gives none."""
    return x if isinstance(x, list) else []


def receipt_documents(records):
    out = []
    for r in records:
        msg = parse_object(text_of(r["value"]))
        if msg is None:
            continue
        vessel, head, tail = get(msg, "VesselVoyageInformation"), get(msg, "HeadRecord"), get(msg, "TailRecord")
        for a in _items(msg.get("AppeneixInformation")):
            for b in _items(msg.get("BillOfLadingInformation")):
                for c in _items(get(b, "DangerousCargoInformation")):
                    for p in _items(get(c, "PackagesInformation")):
                        for u in _items(get(c, "UnitInformation")):
                            out.append(tuple(leaf(x) for x in (
                                get(vessel, "RecId1"), get(vessel, "VesselNo"), get(head, "RecId2"),
                                get(head, "MsgType"), get(a, "RecId"), get(a, "AppendixType"), get(c, "RecId"),
                                get(p, "RecId"), get(u, "RecId"), get(tail, "RecId"), get(tail, "RecTtlQty"),
                            )))
    return out


# -- tracking, metrics, changes, users ---------------------------------------------

TRACKING_HEADER = ["traceId", "appName", "deviceType", "version", "ip", "sysTime", "userAgent"]
TRACKING_BODY = ["txnType", "txnCode", "txnSubCode", "refCode", "txnValue", "event", "event_track", "userId", "extend"]


def tracking_rows(msg):
    header, body = msg.get("header"), msg.get("body")
    if not isinstance(header, dict) or not isinstance(body, list) or any(not isinstance(e, dict) for e in body):
        return None
    return [
        tuple(_d(leaf(header.get(k))) for k in TRACKING_HEADER) + tuple(_d(leaf(e.get(k))) for k in TRACKING_BODY)
        for e in body
    ]


def flatten_tracking(records):
    out = []
    for r in records:
        msg = parse_object(text_of(r["value"]))
        if msg is not None:
            out.extend(tracking_rows(msg) or [])
    return out


def quarantine_tracking(records):
    out = []
    for r in records:
        text = text_of(r["value"])
        msg = parse_object(text)
        if msg is None or tracking_rows(msg) is None:
            out.append((r["topic"], r["partition"], r["offset"], r["timestamp"], text))
    return out


def parse_metrics(records):
    keys = ["time", "namespace", "id", "region", "value", "valueType"]
    out = []
    for r in records:
        msg = parse_object(text_of(r["value"]))
        if msg is not None:
            out.append(tuple(leaf(msg.get(k)) for k in keys))
    return out


def unwrap_changes(records):
    out = []
    for r in records:
        msg = parse_object(text_of(r["value"]))
        if msg is None:
            continue
        data = msg.get("DATA")
        if isinstance(data, str):
            data = parse_object(data)
        if not isinstance(data, dict):
            data = {}
        out.append((
            r["topic"], leaf(msg.get("APP_NAME")), leaf(msg.get("TABLE_NAME")), leaf(msg.get("SUBSCRIBE_TYPE")),
            leaf(data.get("VSL_IMO_NO")), leaf(data.get("VSL_NAME")),
        ))
    return out


def user_actions(lines):
    out = []
    for r in lines:
        msg = parse_object(r["value"])
        if msg is None:
            continue
        info = get(msg, "actionInfo")
        for part in _items(get(info, "partList")):
            out.append((
                leaf(msg.get("username")), leaf(get(info, "id")), leaf(get(info, "age")),
                leaf(get(part, "uname")), leaf(get(part, "code")),
            ))
    return out


def people(lines):
    out = []
    for r in lines:
        fields = r["value"].split(",", 2)
        out.append((fields[0], fields[1] if len(fields) > 1 else None))
    return out


def rank_receipts(receipts):
    groups = defaultdict(list)
    for r in receipts:
        groups[r["ORG_MSG_NO"]].append(r)
    out = []
    for rows in groups.values():
        for r in rows:
            later = sum(
                1
                for o in rows
                if o["CREATE_TIME"] is not None and (r["CREATE_TIME"] is None or o["CREATE_TIME"] > r["CREATE_TIME"])
            )
            out.append((r["ORG_MSG_NO"], r["AA_RCP_NO"], r["RCP_DESC"], r["CREATE_TIME"], r["FILE_CREATE_TIME"], 1 + later))
    return out


# -- further declaration and receipt outputs ---------------------------------------

ENVELOPE = ["msgId", "bizId", "msgType", "bizUniqueId", "destination", "parseData"]


def envelope_fields(records):
    out = []
    for r in records:
        msg = parse_object(text_of(r["value"])) or {}
        out.append((r["partition"], r["offset"]) + tuple(leaf(msg.get(k)) for k in ENVELOPE))
    return out


def parse_data_elements(records):
    out = []
    for r in records:
        msg = parse_object(text_of(r["value"]))
        if msg is None:
            continue
        for pos, element in enumerate(parse_data(msg) or []):
            out.append((r["partition"], r["offset"], leaf(msg.get("msgId")), pos, json.dumps(element, ensure_ascii=False) if isinstance(element, str) else leaf(element)))
    return out


def head_paths(records):
    out = []
    for r in records:
        msg = parse_object(text_of(r["value"])) or {}
        pd = msg.get("parseData")
        first = pd[0] if isinstance(pd, list) and pd else None
        bills = get(first, "BillOfLadingInformation")
        bill = bills[0] if isinstance(bills, list) and bills else None
        out.append((
            r["partition"], r["offset"], leaf(msg.get("msgId")), leaf(msg.get("bizId")),
            leaf(get(get(first, "HeadRecord"), "FileCreateTime")),
            leaf(get(get(first, "VesselAndVoyageInformation"), "VslName")),
            leaf(get(get(first, "VesselAndVoyageInformation"), "VslImoNo")),
            leaf(get(bill, "VslVoyageBlNo")),
        ))
    return out


def file_times(records):
    out = []
    for r in records:
        msg = parse_object(text_of(r["value"]))
        if msg is None or not routed(msg) or declaration_units_of(msg) is None:
            continue
        for p in parse_data(msg):
            text = leaf(p["HeadRecord"].get("FileCreateTime"))
            when = None
            if text is not None and re.fullmatch(r"\d{12}", text):
                try:
                    when = datetime.strptime(text, "%Y%m%d%H%M")
                except ValueError:
                    when = None
            epoch = int(when.replace(tzinfo=timezone.utc).timestamp()) if when else None
            day = when.date() if when else None
            start = datetime(day.year, day.month, day.day) if day else None
            out.append((leaf(msg.get("msgId")), text, epoch, day, start))
    return out


def bracket_parts(lines):
    out = []
    for r in lines:
        msg = parse_object(r["value"])
        parts = get(get(msg, "actionInfo"), "partList")
        if not isinstance(parts, list) or not parts:
            continue
        members = []
        for p in parts:
            item = {}
            for k in ("code", "uname"):
                v = leaf(get(p, k))
                if v is not None:
                    item[k] = v
            members.append(item)
        text = json.dumps(members, separators=(",", ":"), ensure_ascii=False)
        out.append((leaf(msg.get("username")), tuple(re.split(r"(?<=\}),(?=\{)", text[1:-1]))))
    return out


def receipt_file_time_matches(records, receipts):
    """Full receipt rows (RecId8, MsgType, RecId1) per matching receipt record."""
    units = [(row[12], row[1], row[2]) for row in flatten_receipts(records, "receipts")]
    return [u for u, _ in left_match(units, lambda u: (u[0],), receipts, lambda t: (t["FILE_CREATE_TIME"],))]


def grouped_receipts(records, receipts):
    groups = defaultdict(list)
    for rec8, msg_type, rec1 in receipt_file_time_matches(records, receipts):
        groups[rec8].append(json.dumps({"RecId1": rec1, "MsgType": msg_type}, separators=(",", ":"), ensure_ascii=False))
    return [(k, tuple(sorted(v))) for k, v in groups.items()]


def matched_bills(bills, records):
    named = [b for b in bills if b["VSL_IMO_NO"] is not None and b["VSL_IMO_NO"] != "N/A"]
    vessels = Counter(row[0] for row in receipt_documents(records) if row[0] is not None)
    return [
        (b["VSL_IMO_NO"], b["VSL_NAME"], b["BL_NO"], b["VSL_IMO_NO"])
        for b in named
        for _ in range(vessels.get(b["VSL_IMO_NO"], 0))
    ]


def _dec(text):
    from decimal import Decimal, InvalidOperation

    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    return value if value.is_finite() else None


def _round2(value):
    from decimal import ROUND_HALF_UP, Decimal

    return None if value is None else value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def quantities(units, certs):
    col = {c: i for i, c in enumerate(UNIT_COLUMNS)}
    keys = ["vslName", "voyage", "VslImoNo", "billNo", "ctnNo"]
    declared = defaultdict(lambda: {"p": [], "w": [], "t": set()})
    for u in units:
        g = declared[tuple(u[col[k]] for k in keys)]
        g["p"].append(_dec(u[col["PkgQtyInCtnr"]]))
        g["w"].append(_dec(u[col["CtnrGrossWt"]]))
        if u[col["CtnrSizeType"]] is not None:
            g["t"].add(u[col["CtnrSizeType"]])
    cert_groups = defaultdict(lambda: {"p": [], "w": [], "t": set()})
    for c in certs:
        g = cert_groups[(c["VSL_NAME"], c["VOYAGE"], c["VSL_IMO_NO"], c["BL_NO"], c["CTNR_NO"])]
        g["p"].append(c["PKG_TTL_NBR"])
        g["w"].append(c["TTL_WT"])
        if c["CTNR_SIZE_TYPE"] is not None:
            g["t"].add(c["CTNR_SIZE_TYPE"])

    def total(values):
        present = [v for v in values if v is not None]
        return _round2(sum(present)) if present else None

    out = []
    for k, g in declared.items():
        dp, dw = total(g["p"]), total(g["w"])
        c = cert_groups.get(k) if None not in k else None
        cp, cw = (total(c["p"]), total(c["w"])) if c else (None, None)
        types = g["t"] | (c["t"] if c else set())
        ok = c is not None and None not in (dp, dw, cp, cw) and dp == cp and dw == cw and len(types) == 1
        out.append(k + (dp, dw, cp, cw, "Y" if ok else "N"))
    return out


def report(records):
    """Units of declarations whose bizId is a string other than 'EDSCLR3',
    with SQL unnesting rules."""
    out = []
    for r in records:
        msg = parse_object(text_of(r["value"]))
        if msg is None or msg.get("bizId") is None or msg.get("bizId") == "EDSCLR3":
            continue
        for p in parse_data(msg) or []:
            head, vessel = get(p, "HeadRecord"), get(p, "VesselAndVoyageInformation")
            for b in _items(get(p, "BillOfLadingInformation")):
                for c in _items(get(b, "DangerousCargoInformation")):
                    for u in _items(get(c, "UnitInformation")):
                        out.append(tuple(leaf(x) for x in (
                            msg.get("msgId"), msg.get("bizId"), msg.get("msgType"), msg.get("bizUniqueId"),
                            msg.get("destination"), get(head, "FileFun"), get(head, "SenderCode"),
                            get(head, "RecipientCode"), get(head, "FileCreateTime"), get(head, "MsgType"),
                            get(head, "FileDesp"), get(vessel, "VslName"), get(vessel, "Voyage"),
                            get(c, "MsaDeclAudtNo"), get(u, "UnitIdNo"), get(u, "UnitType"),
                            get(u, "CertCtnrztnNo"), get(u, "CtnrGrossWt"), get(u, "PkgQtyInCtnr"),
                        )))
    return out
