"""Monitoring of the message topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.operators.flatten import MALFORMED, STATUS, TEXT, UNUSABLE, defects, message_value, parse_messages
from msgflow.operators.layout import Layout, Route
from msgflow.operators.layouts import DECLARATION_ROUTE, DECLARATION_UNITS, RECEIPTS, TRACKING_EVENTS
from msgflow.sources.tables import Catalog
from msgflow.sources.topics import scan_topic

# Topics whose records are set aside when they cannot be flattened, with the
# layout and route that decide it.
CHECKED_TOPICS: dict[str, tuple[Layout, Route | None]] = {
    "declaration_msgs": (DECLARATION_UNITS, DECLARATION_ROUTE),
    "receipt_msgs": (RECEIPTS, None),
    "tracking_msgs": (TRACKING_EVENTS, None),
}


def rejections_by_day(records: DataFrame, layout: Layout, route: Route | None = None) -> DataFrame:
    """Set-aside records counted per topic, broker day and reason
    ('malformed' or 'unusable')."""
    parsed = parse_messages(records, layout, route)
    return (
        parsed.where(F.col(STATUS).isin(MALFORMED, UNUSABLE))
        .groupBy("topic", F.to_date("timestamp").alias("day"), F.col(STATUS).alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def rejection_summary(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Daily counts of set-aside records of every checked topic."""
    cat = catalog or Catalog(spark, folder)
    parts = [
        rejections_by_day(scan_topic(spark, cat.topic(name)), layout, route)
        for name, (layout, route) in CHECKED_TOPICS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def rejection_reasons(records: DataFrame, layout: Layout, route: Route | None = None) -> DataFrame:
    """Set-aside records counted per broker day, topic and defect.

    A malformed record has that one reason; any other counts once under each
    kind of defect it shows. Only the few records set aside are looked into.
    """
    parsed = parse_messages(records, layout, route).where(F.col(STATUS).isin(MALFORMED, UNUSABLE))
    shown = F.when(F.col(STATUS) == MALFORMED, F.array(F.lit(MALFORMED))).otherwise(defects(message_value(F.col(TEXT), layout), layout))
    reasons = parsed.select(F.to_date("timestamp").alias("day"), "topic", F.explode(shown).alias("reason"))
    return reasons.groupBy("day", "topic", "reason").agg(F.count("*").alias("records"))


def declaration_rejection_reasons(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Why declarations of known and of newly connected senders are set aside, per day, so that the senders can be told."""
    cat = catalog or Catalog(spark, folder)
    topics = [scan_topic(spark, cat.topic(name)) for name in ("declaration_msgs", "trial_declaration_msgs")]
    return rejection_reasons(topics[0].unionByName(topics[1]), DECLARATION_UNITS, DECLARATION_ROUTE)


# Jobs that take a session and a table folder.
JOBS = (
    "rejection_summary",
    "declaration_rejection_reasons",
)
