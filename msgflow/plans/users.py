"""User actions, people lines and user-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.json import split_bracketed
from msgflow.operators.flatten import OK, STATUS, flatten, parse_messages
from msgflow.operators.layouts import USER_ACTIONS
from msgflow.session import new_run_dir
from msgflow.sinks.topics import messages_of_rows, publish_lines, write_messages
from msgflow.sources.files import scan_delimited
from msgflow.sources.tables import Catalog
from msgflow.sources.topics import Topic

ACTION_LINES = "action_lines"
PERSON_LINES = "person_lines"
USERS = "user_info"


def _catalog(spark: SparkSession, folder: str, catalog: Catalog | None) -> Catalog:
    return catalog or Catalog(spark, folder)


def flatten_user_actions(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """JSON-lines user actions, one row per listed part."""
    lines = _catalog(spark, folder, catalog).table(ACTION_LINES)
    return flatten(lines, USER_ACTIONS)


def split_parts(lines: DataFrame) -> DataFrame:
    """Per action with a non-empty part list, the list's compact JSON text
    cut at every ``},{`` (the legacy rule, which also cuts inside names)."""
    parsed = parse_messages(lines, USER_ACTIONS).where(F.col(STATUS) == OK)
    parts = F.col("_msg.actionInfo.partList")
    text = F.to_json(F.transform(parts, lambda p: F.struct(p["code"].alias("code"), p["uname"].alias("uname"))))
    return parsed.where(F.size(parts) > 0).select(
        F.col("_msg.username").alias("username"), split_bracketed(text).alias("parts")
    )


def split_bracketed_parts(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Each action's part list text cut at every ``},{``."""
    return split_parts(_catalog(spark, folder, catalog).table(ACTION_LINES))


def scan_delimited_people(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Headerless ``name,age`` lines as text columns, no trimming."""
    lines = _catalog(spark, folder, catalog).table(PERSON_LINES)
    return scan_delimited(lines, ["name", "age"])


def list_users(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """User ids and login names from the operational database's user table."""
    return _catalog(spark, folder, catalog).table(USERS).select("id", "login_name")


def _sink(spark: SparkSession, sink: Topic | None, name: str) -> Topic:
    return sink or Topic.files(new_run_dir(spark, name))


def _published(spark: SparkSession, sink: Topic, columns: list[str]) -> DataFrame:
    return spark.read.format(sink.format).load(sink.path).select(*columns)


def publish_users_json(
    spark: SparkSession, folder: str, sink: Topic | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """Every user row as one JSON message; returns the messages written."""
    users = list_users(spark, folder, catalog)
    target = _sink(spark, sink, "users_json")
    write_messages(messages_of_rows(users).select("value"), target)
    if target.is_kafka:
        return messages_of_rows(users).select("value")
    return _published(spark, target, ["value"])


def publish_text_lines(
    spark: SparkSession, folder: str, sink: Topic | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """Every line of the people file as one unkeyed message, unchanged."""
    lines = _catalog(spark, folder, catalog).table(PERSON_LINES)
    target = _sink(spark, sink, "text_lines")
    publish_lines(lines, target)
    if target.is_kafka:
        return lines.select("value")
    return _published(spark, target, ["value"])


# Jobs that take a session and a table folder.
JOBS = (
    "flatten_user_actions",
    "split_bracketed_parts",
    "scan_delimited_people",
    "list_users",
    "publish_users_json",
    "publish_text_lines",
)
