"""Dangerous goods by the times at which their ships arrive and leave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow.functions.time import epoch_seconds
from msgflow.operators.checks import decided_receipts
from msgflow.operators.flatten import OK, STATUS, parse_messages, unnest
from msgflow.operators.layout import Layout
from msgflow.operators.layouts import DECLARATION_ROUTE, PORT_CARGOES, PORT_UNITS
from msgflow.operators.relational import as_decimal, own_shuffle
from msgflow.sources.tables import Catalog
from msgflow.sources.topics import scan_topic

DECLARATIONS = "declaration_msgs"
RECEIPTS = "danack_receipts"

CARGO = ["VslImoNo", "voyage", "MsaDeclAudtNo", "departure"]
WEIGHT = "decimal(38,2)"
ORIGIN = 2**30  # minutes counted before 1970, so that those of every year from 1 on are positive
LEVELS = 33  # spans of 1, 2, 4 ... minutes, up to more than half of all years until 9999
DAY = 86_400_000_000  # microseconds


def declared(spark: SparkSession, folder: str, catalog: Catalog | None, layout: Layout) -> DataFrame:
    """The part ``layout`` of every declaration that the checks accept."""
    records = scan_topic(spark, (catalog or Catalog(spark, folder)).topic(DECLARATIONS))
    return unnest(parse_messages(records, PORT_UNITS, DECLARATION_ROUTE).where(F.col(STATUS) == OK), layout)


def _seconds(text: str) -> Column:
    """Epoch seconds of exactly 12 digits, year to minute in UTC; NULL for other text."""
    return F.when(F.col(text).rlike(r"\A[0-9]{12}\z"), epoch_seconds(text))


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on non-NULL ``keys``, with a shuffle of its own so that a hot key can be split."""
    spread = F.pmod(F.hash(*keys), F.lit(2)).alias("_spread")
    return left.select("*", spread).join(right.select("*", spread), [*keys, "_spread"], how).drop("_spread")


# -- goods in port --------------------------------------------------------------


def _spans(start: Column, end: Column) -> Column:
    """The fewest aligned spans of 1, 2, 4 ... minutes that fill ``start`` to ``end``, the latter left out."""

    def at_level(level: Column) -> Column:
        size = F.pow(F.lit(2), level)
        first, last = F.ceil(start / size), F.floor(end / size)
        span = lambda edge, taken: F.when((first < last) & (edge % 2 == 1), F.struct(level.alias("level"), taken.cast("long").alias("span")))
        return F.array(span(first, first), span(last, last - 1))

    found = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), at_level))
    return F.filter(found, lambda span: span.isNotNull())


def unit_changes(stays: DataFrame) -> DataFrame:
    """How the stays of each unit change the number of units and the weight in port.

    ``stays`` has ``unit``, ``start`` and ``end`` in minutes, and ``weight``, each unit and pair of times once.
    A unit with a single stay comes and goes with its weight. One with several weighs as much as the
    heaviest stay that covers the minute: stays are cut into aligned spans of time, and for every minute
    at which something may change the spans around it, and around the minute before, are looked up.
    So no task needs all stays of a unit, however many and long they are.
    """
    counts = stays.groupBy("unit").agg(F.count("*").alias("stays"), F.min(F.struct("start", "end", "weight")).alias("only"))
    weight = F.col("only.weight")
    step = lambda minute, units, weight: F.struct(F.col(minute).alias("minute"), F.lit(units).alias("units"), weight.cast(WEIGHT).alias("weight"))
    single = counts.where("stays = 1").select("unit", F.inline(F.array(step("only.start", 1, weight), step("only.end", -1, -weight))))

    several = _joined(stays, counts.where("stays > 1").select("unit"), ["unit"], "left_semi")
    spans = several.select("unit", "weight", F.inline(_spans(F.col("start"), F.col("end"))))
    heaviest = spans.groupBy("unit", "level", "span").agg(F.max("weight").alias("held"))
    minutes = several.select("unit", F.explode(F.array("start", "end")).alias("minute")).distinct()
    asked = minutes.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("back"))
    asked = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
    asked = asked.withColumn("span", F.floor((F.col("minute") - F.col("back")) / F.pow(F.lit(2), F.col("level"))))
    held = lambda back: F.max(F.when(F.col("back") == back, F.col("held")))
    found = _joined(asked, heaviest, ["unit", "level", "span"], "inner").groupBy("unit", "minute").agg(held(0).alias("now"), held(1).alias("before"))
    units = F.col("now").isNotNull().cast("int") - F.col("before").isNotNull().cast("int")
    change = F.coalesce("now", F.lit(0)) - F.coalesce("before", F.lit(0))
    return single.unionByName(found.select("unit", "minute", units.alias("units"), change.cast(WEIGHT).alias("weight")))


def dangerous_goods_in_port(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Units and gross weight of each hazard class in port, from every moment at which they change.

    A unit is a container of a vessel. It is in port from its ship's arrival until before its
    departure; declared several times for overlapping stays, it counts once, with its greatest
    weight. Changes are summed per class and minute before they are added up over time, so a
    class costs one row per minute at most.
    """
    units = declared(spark, folder, catalog, PORT_UNITS)
    minute = lambda text: (_seconds(text) / 60).cast("long") + ORIGIN
    stays = units.select(
        F.struct("DgClass", "VslImoNo", "ctnNo").alias("unit"),
        minute("ArrivalDate").alias("start"),
        minute("EstDeptDate").alias("end"),
        F.coalesce(F.round(as_decimal(F.col("CtnrGrossWt")), 2), F.lit(0)).cast(WEIGHT).alias("weight"),
    )
    stays = stays.where("start < end").groupBy("unit", "start", "end").agg(F.max("weight").alias("weight"))
    changes = unit_changes(stays).groupBy(F.col("unit.DgClass").alias("DgClass"), "minute")
    changes = changes.agg(F.sum("units").alias("units"), F.sum("weight").cast(WEIGHT).alias("weight")).where("units <> 0 OR weight <> 0")
    until_now = Window.partitionBy("DgClass").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "DgClass",
        F.timestamp_seconds((F.col("minute") - ORIGIN) * 60).alias("since"),
        F.sum("units").over(until_now).alias("units"),
        F.sum("weight").over(until_now).cast(WEIGHT).alias("gross_weight"),
    )


# -- departures and approvals ---------------------------------------------------


def decisions_around(asked: DataFrame, decisions: DataFrame) -> DataFrame:
    """For each ``number`` and moment ``at`` of ``asked``: the last decision until then, and the first approval after.

    ``decisions`` has ``number``, ``at`` and ``refused``. Returns ``last`` (``at`` and ``refused``, true
    if any of those that tie is no approval) and ``approved_at``. Moments are in microseconds. Each
    day of a number is looked at alone, and then the days, each one row; a number with very many decisions is thus spread over tasks.
    """
    told = decisions.groupBy("number", "at").agg(F.max("refused").alias("refused"), F.min("refused").alias("only_refused"))
    told = told.select("number", "at", F.struct("at", "refused").alias("told"), F.when(~F.col("only_refused"), F.col("at")).alias("approval"), F.lit(False).alias("asked"))
    events = told.unionByName(asked.select("number", "at", F.lit(True).alias("asked")), allowMissingColumns=True)
    events = events.withColumn("day", F.floor(F.col("at") / DAY))
    in_day = Window.partitionBy("number", "day")
    until = in_day.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    after = in_day.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    near = events.select("*", F.max("told").over(until).alias("last"), F.min("approval").over(after).alias("next")).where("asked")
    days = events.groupBy("number", "day").agg(F.max("told").alias("told"), F.min("approval").alias("approval"))
    by_day = Window.partitionBy("number").orderBy("day")
    back = Window.partitionBy("number").orderBy(F.desc("day"))
    others = days.select(
        "number",
        "day",
        F.max("told").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("last_before"),
        F.min("approval").over(back.rowsBetween(Window.unboundedPreceding, -1)).alias("next_after"),
    )
    found = _joined(near, others, ["number", "day"], "inner")
    return found.select("number", "at", F.coalesce("last", "last_before").alias("last"), F.coalesce("next", "next_after").alias("approved_at"))


def departures_without_approval(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Cargoes whose ship was due to leave before they held a valid approval.

    The receipts of a cargo's number name the declarations that were decided on. The latest
    decision by departure counts; where several tie, all must be approvals. ``status`` is
    'refused' or, without a decision by then, 'undecided'; ``approved_at`` is the first
    approval that came too late. Cargoes without a readable time of departure are left out.
    """
    receipts = (catalog or Catalog(spark, folder)).table(RECEIPTS)
    leaving = declared(spark, folder, catalog, PORT_CARGOES).withColumn("departure", F.timestamp_seconds(_seconds("EstDeptDate")))
    cargoes = leaving.where("departure IS NOT NULL").select(*CARGO).distinct()
    moments = cargoes.where("MsaDeclAudtNo IS NOT NULL").select("MsaDeclAudtNo", F.unix_micros("departure").alias("at")).distinct()
    named = receipts.where("AA_RCP_NO IS NOT NULL AND ORG_MSG_NO IS NOT NULL").select(F.col("AA_RCP_NO").alias("MsaDeclAudtNo"), F.col("ORG_MSG_NO").alias("number")).distinct()
    asked = _joined(moments, named, ["MsaDeclAudtNo"], "inner")
    decided = decided_receipts(receipts).where("CREATE_TIME IS NOT NULL AND ORG_MSG_NO IS NOT NULL")
    decisions = decided.select(F.col("ORG_MSG_NO").alias("number"), F.unix_micros("CREATE_TIME").alias("at"), (F.col("RCP_DESC") != "2").alias("refused"))
    answers = _joined(asked, decisions_around(asked.select("number", "at").distinct(), decisions), ["number", "at"], "inner")
    answers = answers.groupBy("MsaDeclAudtNo", "at").agg(F.max("last").alias("last"), F.min("approved_at").alias("approved_at"))

    answers = answers.select(F.col("MsaDeclAudtNo").alias("_number"), F.timestamp_micros("at").alias("_departure"), "last", F.timestamp_micros("approved_at").alias("approved_at"))
    keys = [F.col("MsaDeclAudtNo"), F.col("departure")], [F.col("_number"), F.col("_departure")]
    same = (keys[0][0] == keys[1][0]) & (keys[0][1] == keys[1][1]) & own_shuffle("departures", *keys)
    status = F.when(F.col("last").isNull(), "undecided").otherwise("refused").alias("status")
    late = cargoes.join(answers, same, "left").where(F.col("last").isNull() | F.col("last.refused"))
    return late.select(*CARGO, status, "approved_at")


# Jobs that take a session and a table folder.
JOBS = ("dangerous_goods_in_port", "departures_without_approval")
