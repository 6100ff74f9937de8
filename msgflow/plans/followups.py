"""Jobs for the people who act on checks, certificates, bills and user actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgflow.operators.flatten import OK, STATUS, is_one_object, parse_messages, quarantine
from msgflow.operators.relational import conform, own_shuffle
from msgflow.operators.sql import run_sql
from msgflow.plans.declarations import CERTIFICATES, flatten_declarations, validate_declarations
from msgflow.plans.messages import CHANGE_ENVELOPE, CHANGE_TOPIC
from msgflow.plans.users import ACTION_LINES, PERSON_LINES, USERS
from msgflow.session import new_run_dir
from msgflow.sources.files import scan_delimited
from msgflow.sources.tables import Catalog
from msgflow.sources.topics import RECORD_COLUMNS, scan_topic

UNIT = ["VslImoNo", "voyage", "billNo", "vesselDeclarationPreNo", "ctnNo", "CertCtnrztnNo"]
CHECKS = ["res_1", "res_2", "res_3"]

BILLS = "bl_status"
BILL_TABLE = "TRACK_BIZ_STATUS_BILL"
BILL_COLUMNS = ["VSL_IMO_NO", "VSL_NAME", "BL_NO"]
POSITION = ["timestamp", "topic", "partition", "offset"]

PERSON = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])

ACTION = "actionInfo struct<id: string, partList: array<string>>"


def _catalog(spark: SparkSession, folder: str, catalog: Catalog | None) -> Catalog:
    return catalog or Catalog(spark, folder)


def held_units(validated: DataFrame) -> DataFrame:
    """One row per unit that does not pass every check, from rows of the declaration checks.

    A check counts as passed only if all rows of the unit pass it. Rows are
    combined before the shuffle, so a unit declared very often costs one row per task.
    """
    passed = [F.bool_and(F.coalesce(F.col(c) == "Y", F.lit(False))).alias(c) for c in CHECKS]
    units = validated.groupBy(*UNIT).agg(*passed).where(~(F.col("res_1") & F.col("res_2") & F.col("res_3")))
    return units.select(*UNIT, *[F.when(F.col(c), "Y").otherwise("N").alias(c) for c in CHECKS])


def blocked_units(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Declared units that must be held, with the checks they do not pass."""
    return held_units(validate_declarations(spark, folder, catalog))


def undeclared_certificates(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Packing certificates whose container no accepted declaration mentions.

    The declared units are joined as they are: an anti-join does not multiply
    rows, and without an aggregation before it Spark can split a hot certificate.
    """
    certificates = _catalog(spark, folder, catalog).table(CERTIFICATES)
    units = flatten_declarations(spark, folder, catalog).select("CertCtnrztnNo", "ctnNo")
    same = (F.col("CTNR_PACKING_CERT_NO") == F.col("CertCtnrztnNo")) & (F.col("CTNR_NO") == F.col("ctnNo"))
    return certificates.join(units, same, "left_anti")


def _fits(age: Column) -> Column:
    """True for a whole number of 32 bits, spaces around it aside."""
    digits = F.trim(age)
    return F.coalesce(digits.rlike(r"^[+-]?[0-9]+\z") & digits.try_cast("int").isNotNull(), F.lit(False))


def load_people(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """People lines as a table of names and ages; lines without a whole number as age are left out.

    The lines may be any table with a text column ``value``, such as a text file
    read by ``TableSource("text", path)``.
    """
    people = scan_delimited(_catalog(spark, folder, catalog).table(PERSON_LINES), ["name", "age"])
    return conform(people.where(_fits(F.col("age"))).select("name", F.trim("age")), PERSON)


def quarantine_people_lines(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """The people lines that ``load_people`` leaves out, unchanged."""
    lines = _catalog(spark, folder, catalog).table(PERSON_LINES).select("value")
    return lines.where(~_fits(F.get(F.split("value", ","), F.lit(1))))


def user_activity(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Actions of every user, and the parts these list.

    Actions are counted per id before they meet the users, so a very active user
    costs one row per task.
    """
    cat = _catalog(spark, folder, catalog)
    lines = cat.table(ACTION_LINES)
    action = F.from_json(F.when(is_one_object(F.col("value")), F.col("value")), ACTION, {"allowSingleQuotes": "false"})
    steps = [
        (
            "actions_by_user",
            r"""SELECT try_cast(action.id AS bigint) AS id, count(*) AS actions,
                       sum(CASE WHEN action.partList IS NULL THEN 0 ELSE size(action.partList) END) AS parts
                FROM user_actions WHERE action.id RLIKE '^-?[0-9]+$' GROUP BY 1""",
        ),
        (
            "activity",
            """SELECT u.id, u.login_name, coalesce(a.actions, 0) AS actions, coalesce(a.parts, 0) AS parts
               FROM users u LEFT JOIN actions_by_user a ON u.id = a.id""",
        ),
    ]
    actions = lines.select(F.inline(F.array(action)).alias("action"))
    return run_sql(spark, steps, {"user_actions": actions, "users": cat.table(USERS)})


def latest_bill_changes(records: DataFrame) -> DataFrame:
    """The last change of each tracked bill: its columns and ``SUBSCRIBE_TYPE``."""
    parsed = parse_messages(records, CHANGE_ENVELOPE).where(F.col(STATUS) == OK)
    data = F.col("_msg.DATA")
    row = F.from_json(F.when(is_one_object(data), data), ", ".join(f"{c} string" for c in BILL_COLUMNS))
    kind = F.col("_msg.SUBSCRIBE_TYPE")
    changes = parsed.where((F.col("_msg.TABLE_NAME") == BILL_TABLE) & kind.isin("INSERT", "UPDATE", "DELETE"))
    changes = changes.select(*POSITION, kind.alias("SUBSCRIBE_TYPE"), F.inline(F.array(row))).where("BL_NO IS NOT NULL")
    last = F.max_by(F.struct("VSL_IMO_NO", "VSL_NAME", "SUBSCRIBE_TYPE"), F.struct(*POSITION)).alias("last")
    return changes.groupBy("BL_NO").agg(last).select("last.VSL_IMO_NO", "last.VSL_NAME", "BL_NO", "last.SUBSCRIBE_TYPE")


def apply_bill_changes(
    spark: SparkSession, folder: str, target: str | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """Write the table of tracked bills as the change messages leave it, and return it.

    A bill whose last change is a deletion has no row, one that was inserted or
    updated exactly one; bills without a change keep their rows. The table goes
    to the new folder ``target``, by default one in the shared folder.
    """
    cat = _catalog(spark, folder, catalog)
    bills, changes = cat.table(BILLS).select(*BILL_COLUMNS), latest_bill_changes(scan_topic(spark, cat.topic(CHANGE_TOPIC)))
    changed = changes.select(F.col("BL_NO").alias("changed"))
    same = (F.col("BL_NO") == F.col("changed")) & own_shuffle("bills", [F.col("BL_NO")], [F.col("changed")])
    updated = bills.join(changed, same, "left_anti").union(changes.where("SUBSCRIBE_TYPE <> 'DELETE'").select(*BILL_COLUMNS))
    path = target or f"{new_run_dir(spark, 'bills')}/bills"
    updated.write.parquet(path)
    return spark.read.parquet(path)


def quarantine_bad_changes(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Table-change records that cannot be read, payload as text."""
    records = scan_topic(spark, _catalog(spark, folder, catalog).topic(CHANGE_TOPIC))
    return quarantine(records, CHANGE_ENVELOPE).select(*RECORD_COLUMNS)


# Jobs that take a session and a table folder.
JOBS = (
    "blocked_units",
    "undeclared_certificates",
    "load_people",
    "quarantine_people_lines",
    "user_activity",
    "apply_bill_changes",
    "quarantine_bad_changes",
)
