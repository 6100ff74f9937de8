"""Layouts of the message families the jobs read.

Keys are case-sensitive and their spellings, misspellings included
(``AppeneixInformation``), are part of the message formats.
"""

from __future__ import annotations

from msgflow.operators.layout import Layout, Leaf, Route

# Text that stands for an absent value in the flattened outputs that need one.
NULL_TEXT = "null"

_HEAD = "parseData[].HeadRecord"
_VESSEL = "parseData[].VesselAndVoyageInformation"
_BILL = "parseData[].BillOfLadingInformation[]"
_CARGO = f"{_BILL}.DangerousCargoInformation[]"
_UNIT = f"{_CARGO}.UnitInformation[]"

# Dangerous-goods declarations handled by the checks.
DECLARATION_ROUTE = Route(equals={"bizId": "EDSCLR3", "msgType": "message_data"})
# Declarations of every other business type, for the report.
OTHER_DECLARATIONS_ROUTE = Route(differs={"bizId": "EDSCLR3"})

# One row per declared transport unit, 22 text columns; only the vessel name
# has a text default.
DECLARATION_UNITS = Layout(
    leaves=(
        Leaf("msgId", "msgId"),
        Leaf("bizId", "bizId"),
        Leaf("msgType", "msgType"),
        Leaf("bizUniqueId", "bizUniqueId"),
        Leaf("destination", "destination"),
        Leaf("FunctionCode", f"{_HEAD}.FileFun"),
        Leaf("SenderCode", f"{_HEAD}.SenderCode"),
        Leaf("ReceiverCode", f"{_HEAD}.RecipientCode"),
        Leaf("FileCreateTime", f"{_HEAD}.FileCreateTime"),
        Leaf("MessageType", f"{_HEAD}.MsgType"),
        Leaf("Description", f"{_HEAD}.FileDesp"),
        Leaf("vslName", f"{_VESSEL}.VslName", NULL_TEXT),
        Leaf("voyage", f"{_VESSEL}.Voyage"),
        Leaf("VslImoNo", f"{_VESSEL}.VslImoNo"),
        Leaf("billNo", f"{_BILL}.VslVoyageBlNo"),
        Leaf("vesselDeclarationPreNo", f"{_CARGO}.MsaDeclAudtNo"),
        Leaf("ctnNo", f"{_UNIT}.UnitIdNo"),
        Leaf("UnitType", f"{_UNIT}.UnitType"),
        Leaf("CertCtnrztnNo", f"{_UNIT}.CertCtnrztnNo"),
        Leaf("CtnrGrossWt", f"{_UNIT}.CtnrGrossWt"),
        Leaf("PkgQtyInCtnr", f"{_UNIT}.PkgQtyInCtnr"),
        Leaf("CtnrSizeType", f"{_UNIT}.CtnrSizeType"),
    ),
    required=(_HEAD, _VESSEL),
    strict=True,
    text_arrays=("parseData",),
)

# The number of each declared cargo, also of those without units.
DECLARED_CARGOES = Layout(leaves=(Leaf("MsaDeclAudtNo", f"{_CARGO}.MsaDeclAudtNo"),), strict=False)

# Declared units with the ship's times in port. Accepts the same messages as the 22 columns
# above; the parts below it are read from messages parsed with it.
PORT_UNITS = Layout(
    leaves=(
        Leaf("VslImoNo", f"{_VESSEL}.VslImoNo"),
        Leaf("voyage", f"{_VESSEL}.Voyage"),
        Leaf("ArrivalDate", f"{_VESSEL}.ArrivalDate"),
        Leaf("EstDeptDate", f"{_VESSEL}.EstDeptDate"),
        Leaf("billNo", f"{_BILL}.VslVoyageBlNo"),
        Leaf("MsaDeclAudtNo", f"{_CARGO}.MsaDeclAudtNo"),
        Leaf("DgClass", f"{_CARGO}.DgClass"),
        Leaf("ctnNo", f"{_UNIT}.UnitIdNo"),
        Leaf("CtnrGrossWt", f"{_UNIT}.CtnrGrossWt"),
    ),
    required=DECLARATION_UNITS.required,
    text_arrays=DECLARATION_UNITS.text_arrays,
)


def _part(*columns: str) -> Layout:
    return Layout(leaves=tuple(leaf for leaf in PORT_UNITS.leaves if leaf.name in columns), strict=False)


# Bills and cargoes, also those without units.
PORT_BILLS = _part("VslImoNo", "billNo")
PORT_CARGOES = _part("VslImoNo", "voyage", "EstDeptDate", "MsaDeclAudtNo")

# The report's 19 columns: SQL unnesting semantics, no defaults.
DECLARATION_REPORT = Layout(
    leaves=(
        Leaf("msgId", "msgId"),
        Leaf("bizId", "bizId"),
        Leaf("msgType", "msgType"),
        Leaf("bizUniqueId", "bizUniqueId"),
        Leaf("destination", "destination"),
        Leaf("FileFun", f"{_HEAD}.FileFun"),
        Leaf("SenderCode", f"{_HEAD}.SenderCode"),
        Leaf("RecipientCode", f"{_HEAD}.RecipientCode"),
        Leaf("FileCreateTime", f"{_HEAD}.FileCreateTime"),
        Leaf("MessageType", f"{_HEAD}.MsgType"),
        Leaf("FileDesp", f"{_HEAD}.FileDesp"),
        Leaf("VslName", f"{_VESSEL}.VslName"),
        Leaf("Voyage", f"{_VESSEL}.Voyage"),
        Leaf("MsaDeclAudtNo", f"{_CARGO}.MsaDeclAudtNo"),
        Leaf("UnitIdNo", f"{_UNIT}.UnitIdNo"),
        Leaf("UnitType", f"{_UNIT}.UnitType"),
        Leaf("CertCtnrztnNo", f"{_UNIT}.CertCtnrztnNo"),
        Leaf("CtnrGrossWt", f"{_UNIT}.CtnrGrossWt"),
        Leaf("PkgQtyInCtnr", f"{_UNIT}.PkgQtyInCtnr"),
    ),
    strict=False,
    text_arrays=("parseData",),
)

_R_VESSEL = "VesselVoyageInformation"
_R_HEAD = "HeadRecord"
_R_TAIL = "TailRecord"
_R_BILL = "BillOfLadingInformation[]"
_R_CARGO = f"{_R_BILL}.DangerousCargoInformation[]"
_R_PACKAGE = f"{_R_CARGO}.PackagesInformation[]"
_R_UNIT = f"{_R_CARGO}.UnitInformation[]"
_R_APPENDIX = "AppeneixInformation[]"

# Receipts: one row per appendix with vessel, head and tail.
RECEIPT_APPENDICES = Layout(
    leaves=(
        Leaf("RecId1", f"{_R_VESSEL}.RecId1", NULL_TEXT),
        Leaf("VesselNo", f"{_R_VESSEL}.VesselNo", NULL_TEXT),
        Leaf("RecId2", f"{_R_HEAD}.RecId2", NULL_TEXT),
        Leaf("MsgType", f"{_R_HEAD}.MsgType", NULL_TEXT),
        Leaf("RecId3", f"{_R_TAIL}.RecId", NULL_TEXT),
        Leaf("RecTtlQty", f"{_R_TAIL}.RecTtlQty", NULL_TEXT),
        Leaf("RecId", f"{_R_APPENDIX}.RecId", NULL_TEXT),
        Leaf("AppendixType", f"{_R_APPENDIX}.AppendixType", NULL_TEXT),
    ),
    required=(_R_VESSEL, _R_HEAD, _R_TAIL),
)

# Receipts: one row per bill, cargo, package and unit; packages and units of
# a cargo multiply. Bill and cargo fields keep NULL.
RECEIPT_CARGO = Layout(
    leaves=(
        Leaf("RecId1", f"{_R_VESSEL}.RecId1", NULL_TEXT),
        Leaf("VesselNo", f"{_R_VESSEL}.VesselNo", NULL_TEXT),
        Leaf("RecId3", f"{_R_BILL}.RecId3"),
        Leaf("BlNo", f"{_R_BILL}.BlNo"),
        Leaf("RecId", f"{_R_CARGO}.RecId"),
        Leaf("DgrgdAuditRcpNo", f"{_R_CARGO}.DgrgdAuditRcpNo"),
        Leaf("RecId7", f"{_R_PACKAGE}.RecId", NULL_TEXT),
        Leaf("PackagesNo", f"{_R_PACKAGE}.PackagesNo", NULL_TEXT),
        Leaf("RecId8", f"{_R_UNIT}.RecId", NULL_TEXT),
        Leaf("TypeOfUnit", f"{_R_UNIT}.TypeOfUnit", NULL_TEXT),
    ),
    required=(_R_VESSEL,),
)

# Receipts fully flattened: the cargo rows times every appendix.
RECEIPTS = Layout(
    leaves=(
        Leaf("RecId2", f"{_R_HEAD}.RecId2", NULL_TEXT),
        Leaf("MsgType", f"{_R_HEAD}.MsgType", NULL_TEXT),
        Leaf("RecId1", f"{_R_VESSEL}.RecId1", NULL_TEXT),
        Leaf("VesselNo", f"{_R_VESSEL}.VesselNo", NULL_TEXT),
        Leaf("RecId4", f"{_R_TAIL}.RecId", NULL_TEXT),
        Leaf("RecTtlQty", f"{_R_TAIL}.RecTtlQty", NULL_TEXT),
        Leaf("RecId3", f"{_R_BILL}.RecId3", NULL_TEXT),
        Leaf("BlNo", f"{_R_BILL}.BlNo", NULL_TEXT),
        Leaf("RecId", f"{_R_CARGO}.RecId", NULL_TEXT),
        Leaf("DgrgdAuditRcpNo", f"{_R_CARGO}.DgrgdAuditRcpNo", NULL_TEXT),
        Leaf("RecId7", f"{_R_PACKAGE}.RecId", NULL_TEXT),
        Leaf("PackagesNo", f"{_R_PACKAGE}.PackagesNo", NULL_TEXT),
        Leaf("RecId8", f"{_R_UNIT}.RecId", NULL_TEXT),
        Leaf("TypeOfUnit", f"{_R_UNIT}.TypeOfUnit", NULL_TEXT),
        Leaf("RecId5", f"{_R_APPENDIX}.RecId", NULL_TEXT),
        Leaf("AppendixType", f"{_R_APPENDIX}.AppendixType", NULL_TEXT),
    ),
    required=(_R_VESSEL, _R_HEAD, _R_TAIL),
)

# Whole receipt documents with SQL unnesting semantics and NULLs kept.
RECEIPT_DOCUMENTS = Layout(
    leaves=(
        Leaf("RecId1", f"{_R_VESSEL}.RecId1"),
        Leaf("VesselNo", f"{_R_VESSEL}.VesselNo"),
        Leaf("RecId2", f"{_R_HEAD}.RecId2"),
        Leaf("MsgType", f"{_R_HEAD}.MsgType"),
        Leaf("RecId3", f"{_R_APPENDIX}.RecId"),
        Leaf("AppendixType", f"{_R_APPENDIX}.AppendixType"),
        Leaf("RecId5", f"{_R_CARGO}.RecId"),
        Leaf("RecId6", f"{_R_PACKAGE}.RecId"),
        Leaf("RecId7", f"{_R_UNIT}.RecId"),
        Leaf("RecId8", f"{_R_TAIL}.RecId"),
        Leaf("RecTtlQty", f"{_R_TAIL}.RecTtlQty"),
    ),
    strict=False,
)

# What a receipt says of its bills and cargoes, read whatever else is wrong with it.
RECEIPT_BILLS = Layout(
    leaves=(
        Leaf("RecId2", f"{_R_HEAD}.RecId2"),
        Leaf("MsgType", f"{_R_HEAD}.MsgType"),
        Leaf("BlNo", f"{_R_BILL}.BlNo"),
        Leaf("DgrgdAuditRcpNo", f"{_R_CARGO}.DgrgdAuditRcpNo"),
    ),
    strict=False,
)

# App tracking: one row per body event with the header fields. The sub-event
# is read from the key event_track.
TRACKING_EVENTS = Layout(
    leaves=tuple(
        Leaf(name, f"header.{name}", NULL_TEXT)
        for name in ("traceId", "appName", "deviceType", "version", "ip", "sysTime", "userAgent")
    )
    + tuple(
        Leaf(name, f"body[].{key}", NULL_TEXT)
        for name, key in (
            ("txnType", "txnType"),
            ("txnCode", "txnCode"),
            ("txnSubCode", "txnSubCode"),
            ("refCode", "refCode"),
            ("txnValue", "txnValue"),
            ("event", "event"),
            ("subEvent", "event_track"),
            ("userId", "userId"),
            ("extend", "extend"),
        )
    ),
    required=("header",),
)

# User actions: one row per listed part, SQL unnesting semantics.
USER_ACTIONS = Layout(
    leaves=(
        Leaf("username", "username"),
        Leaf("id", "actionInfo.id"),
        Leaf("age", "actionInfo.age"),
        Leaf("uname", "actionInfo.partList[].uname"),
        Leaf("code", "actionInfo.partList[].code"),
    ),
    strict=False,
)
