"""Checks of declared transport units against the reference tables.

Every check is a left match: a unit row is repeated once per matching
reference row and kept once without a match, so counts multiply as the
reference tables dictate. Keys compare as exact text; NULL never matches.
Internally each reference table is first reduced to counts per key, the
counts are joined to the units, and the repetition is replayed at the end;
the output is the same multiset of rows as the plain left joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgflow.operators.layouts import DECLARATION_UNITS
from msgflow.operators.relational import (
    as_decimal,
    attach_counts,
    attach_flag_counts,
    expand_flag,
    flag,
    latest_per_key,
    lookup_value,
    rank_by_recency,
    reduce_and,
    replay_copies,
    with_lookup_keys,
)
from msgflow.sources.tables import ClusteredTable

UNIT_COLUMNS = DECLARATION_UNITS.columns
CHECK_COLUMNS = ["res_1", "res_2", "ORG_MSG_NO", "res_3"]
UNIT_KEYS = ["CertCtnrztnNo", "ctnNo"]
CERTIFICATE_KEYS = ["CTNR_PACKING_CERT_NO", "CTNR_NO"]
SCHEDULE_KEYS = ["CONTAIN_CERT", "CTN_NO"]
# Grouping of units and certificates for the quantity comparison.
QUANTITY_KEYS = ["vslName", "voyage", "VslImoNo", "billNo", "ctnNo"]
CERTIFICATE_GROUP_KEYS = ["VSL_NAME", "VOYAGE", "VSL_IMO_NO", "BL_NO", "CTNR_NO"]


def has_filed_document() -> Column:
    """A certificate counts when its document file name is set and not empty."""
    return F.col("FILE_NAME").isNotNull() & (F.col("FILE_NAME") != F.lit(""))


def clearance_passed() -> Column:
    """Clearance state '0' is a pass; every other state or NULL is not."""
    return F.col("CHECK_STATE") == F.lit("0")


def decided_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts with a decision: status present and not '1' (received)."""
    return receipts.where(F.col("RCP_DESC").isNotNull() & (F.col("RCP_DESC") != F.lit("1")))


def check_certificate(units: DataFrame, certificates: DataFrame) -> DataFrame:
    """Units with ``res_1``: 'Y' per matching certificate with a filed document."""
    counted = attach_flag_counts(units, UNIT_KEYS, certificates, CERTIFICATE_KEYS, has_filed_document(), "cert")
    return expand_flag(counted, "cert", "res_1")


def check_clearance(units: DataFrame, schedule: DataFrame) -> DataFrame:
    """Units with ``res_2``: 'Y' per matching clearance result that passed."""
    counted = attach_flag_counts(units, UNIT_KEYS, schedule, SCHEDULE_KEYS, clearance_passed(), "clear")
    return expand_flag(counted, "clear", "res_2")


def resolve_cargo_declaration(units: DataFrame, receipts: DataFrame) -> DataFrame:
    """Units with the ``ORG_MSG_NO`` of every receipt whose number matches the
    unit's cargo audit number; no status filter."""
    return lookup_value(units, ["vesselDeclarationPreNo"], receipts, ["AA_RCP_NO"], "ORG_MSG_NO", "ORG_MSG_NO", "rcpt")


def latest_decision_counts(receipts: DataFrame, name: str = "appr") -> DataFrame:
    """Per declaration number, how many of its newest decided receipts are
    approvals ('2') and how many are not.

    Receipts are first counted per (number, time); the newest time is then
    picked per number with ``max_by``, a NULL time counting as oldest. Both
    steps aggregate partially before shuffling.
    """
    time = F.col("CREATE_TIME")
    per_time = (
        decided_receipts(receipts)
        .where(F.col("ORG_MSG_NO").isNotNull())
        .groupBy("ORG_MSG_NO", "CREATE_TIME")
        .agg(
            F.count_if(F.col("RCP_DESC") == F.lit("2")).alias("y"),
            F.count_if(F.col("RCP_DESC") != F.lit("2")).alias("n"),
        )
    )
    newest = per_time.groupBy("ORG_MSG_NO").agg(
        F.max_by(F.struct("y", "n"), F.struct(time.isNotNull(), time)).alias("s")
    )
    return newest.select(
        F.col("ORG_MSG_NO").alias(f"{name}_r0"),
        F.col("s.y").alias(f"{name}_y"),
        F.col("s.n").alias(f"{name}_n"),
    )


def check_approval(rows: DataFrame, receipts: DataFrame) -> DataFrame:
    """Rows with ``res_3``: 'Y' per newest decided receipt of the row's
    ``ORG_MSG_NO`` that is an approval, 'N' otherwise or without one."""
    counted = attach_counts(rows, ["ORG_MSG_NO"], latest_decision_counts(receipts), "appr")
    return expand_flag(counted, "appr", "res_3")


def narrowed(table: DataFrame | ClusteredTable, table_keys: list[str], rows: DataFrame, row_keys: list[str]) -> DataFrame:
    """The rows of ``table`` whose keys occur in ``rows`` (a semi-join against
    the non-NULL keys of ``rows``; repeated keys do no harm to a semi-join,
    so they are not removed first).

    For a small batch of units against large reference tables this keeps
    the aggregation of the reference side to the keys the batch can match. Of a
    clustered table only the parts that hold such keys are read.
    """
    if isinstance(table, ClusteredTable):
        table = table.matching(table_keys, rows, row_keys)
    keys = rows.select(*[F.col(r).alias(t) for r, t in zip(row_keys, table_keys)]).where(
        reduce_and([F.col(t).isNotNull() for t in table_keys])
    )
    return table.join(keys, on=table_keys, how="left_semi")


def validate_declarations(
    units: DataFrame,
    certificates: DataFrame,
    schedule: DataFrame,
    receipts: DataFrame,
    narrow: bool = False,
) -> DataFrame:
    """The flagship checks on every declared unit.

    Columns: the unit's columns, then ``res_1`` (certificate with a filed
    document), ``res_2`` (clearance passed), ``ORG_MSG_NO`` (cargo
    declaration of the unit's audit receipt) and ``res_3`` (newest decided
    receipt is an approval). Columns of ``units`` beyond the 22 unit columns
    are carried to the end.

    Each lookup shuffles the units by its keys. Receipts get the decisions on their
    declarations before they are looked up, so that the wide rows of the units move once for both. The
    repetitions of all lookups are replayed in one final step. With ``narrow`` (for micro-batches) each
    reference table is first cut down to the keys the units can match.
    """
    extra = [c for c in units.columns if c not in UNIT_COLUMNS]
    if narrow:
        certificates = narrowed(certificates, CERTIFICATE_KEYS, units, UNIT_KEYS)
        schedule = narrowed(schedule, ["CONTAIN_CERT", "CTN_NO"], units, UNIT_KEYS)
    keyed, unit_keys = with_lookup_keys(units, UNIT_KEYS, "unit")
    counted = attach_flag_counts(
        keyed, UNIT_KEYS, certificates, CERTIFICATE_KEYS, has_filed_document(), "cert", unit_keys
    )
    counted = attach_flag_counts(counted, UNIT_KEYS, schedule, SCHEDULE_KEYS, clearance_passed(), "clear", unit_keys)
    counted = counted.drop(*unit_keys)
    by_number = narrowed(receipts, ["AA_RCP_NO"], units, ["vesselDeclarationPreNo"]) if narrow else receipts
    # Narrowed by declaration number, not receipt number, so that the newest
    # decided receipt is chosen among all receipts of that declaration.
    by_declaration = narrowed(receipts, ["ORG_MSG_NO"], by_number, ["ORG_MSG_NO"]) if narrow else receipts
    # Repeated receipt rows are kept as a count and replayed with the flags at the end.
    numbers = by_number.where(F.col("AA_RCP_NO").isNotNull()).groupBy(F.col("AA_RCP_NO").alias("rcpt_r0"), "ORG_MSG_NO").agg(F.count(F.lit(1)).alias("rcpt_c"))
    decided = attach_counts(numbers, ["ORG_MSG_NO"], latest_decision_counts(by_declaration), "appr")
    approved = attach_counts(counted, ["vesselDeclarationPreNo"], decided, "rcpt").withColumn("rcpt_c", F.coalesce("rcpt_c", F.lit(1)))
    out = expand_flag(expand_flag(expand_flag(approved, "cert", "res_1"), "clear", "res_2"), "appr", "res_3")
    return replay_copies(out, "rcpt").select(*UNIT_COLUMNS, *CHECK_COLUMNS, *extra)


def latest_approval_receipts(receipts: DataFrame) -> DataFrame:
    """Per declaration number, its newest decided receipts, ties included."""
    latest = latest_per_key(decided_receipts(receipts), ["ORG_MSG_NO"], "CREATE_TIME")
    return latest.select(
        "ORG_MSG_NO", "RCP_DESC", "AA_RCP_NO", "CREATE_TIME", F.lit(1).cast(T.IntegerType()).alias("rk")
    )


def rank_receipts_by_recency(receipts: DataFrame) -> DataFrame:
    """Every receipt with its rank among its declaration's receipts, newest first."""
    cols = ["ORG_MSG_NO", "AA_RCP_NO", "RCP_DESC", "CREATE_TIME", "FILE_CREATE_TIME"]
    return rank_by_recency(receipts.select(*cols), ["ORG_MSG_NO"], "CREATE_TIME")


def declared_totals(units: DataFrame, keys: list[str]) -> DataFrame:
    """Declared gross weight and package count per key group: each text is
    read as a decimal number at full precision, summed, and the sum rounded
    to two places."""
    dec = T.DecimalType(38, 2)
    return units.groupBy(*keys).agg(
        F.sum(as_decimal(F.col("PkgQtyInCtnr"))).cast(dec).alias("decl_packages"),
        F.sum(as_decimal(F.col("CtnrGrossWt"))).cast(dec).alias("decl_weight"),
        F.min("CtnrSizeType").alias("_decl_min_type"),
        F.max("CtnrSizeType").alias("_decl_max_type"),
    )


def certificate_totals(certificates: DataFrame) -> DataFrame:
    """Certificate package and weight totals per vessel, voyage, IMO, bill and container."""
    dec = T.DecimalType(38, 2)
    return certificates.groupBy(*[F.col(c).alias(f"_cert_{c}") for c in CERTIFICATE_GROUP_KEYS]).agg(
        F.sum("PKG_TTL_NBR").cast(dec).alias("cert_packages"),
        F.sum("TTL_WT").cast(dec).alias("cert_weight"),
        F.min("CTNR_SIZE_TYPE").alias("_cert_min_type"),
        F.max("CTNR_SIZE_TYPE").alias("_cert_max_type"),
        F.lit(True).alias("_cert_found"),
    )


def check_quantities(units: DataFrame, certificates: DataFrame) -> DataFrame:
    """Declared totals per (vslName, voyage, VslImoNo, billNo, ctnNo) against
    certificate totals of the same vessel, voyage, IMO, bill and container.

    ``res_4`` is 'Y' when the certificate group exists, package and weight
    sums are equal and non-NULL on both sides, and the non-NULL container
    types of both groups are one single value.
    """
    declared = declared_totals(units, QUANTITY_KEYS)
    certs = certificate_totals(certificates)
    cond = None
    for unit_key, cert_key in zip(QUANTITY_KEYS, ["VSL_NAME", "VOYAGE", "VSL_IMO_NO", "BL_NO", "CTNR_NO"]):
        term = declared[unit_key] == certs[f"_cert_{cert_key}"]
        cond = term if cond is None else cond & term
    joined = declared.join(certs, cond, "left")
    low = F.least("_decl_min_type", "_cert_min_type")
    high = F.greatest("_decl_max_type", "_cert_max_type")
    agrees = (
        F.col("_cert_found")
        & (F.col("decl_packages") == F.col("cert_packages"))
        & (F.col("decl_weight") == F.col("cert_weight"))
        & low.isNotNull()
        & (low == high)
    )
    return joined.select(
        *QUANTITY_KEYS, "decl_packages", "decl_weight", "cert_packages", "cert_weight", flag(agrees).alias("res_4")
    )


def with_quantity_check(units: DataFrame, quantities: DataFrame) -> DataFrame:
    """Units with the ``res_4`` of their quantity group (NULL keys compare
    equal here, so every unit finds its group)."""
    q = quantities.select(*[F.col(k).alias(f"_q_{k}") for k in QUANTITY_KEYS], "res_4")
    cond = None
    for k in QUANTITY_KEYS:
        term = units[k].eqNullSafe(q[f"_q_{k}"])
        cond = term if cond is None else cond & term
    return units.join(q, cond, "left").select(*[units[c] for c in units.columns], q["res_4"])
