"""Dangerous-goods declaration jobs.

Every job takes a Spark session and the folder of its tables; ``catalog``
can point single names elsewhere (a Kafka topic, a JDBC table). The
message-level work is in :mod:`msgflow.operators`; these functions wire
sources, operators and sinks together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.json import array_text, exact_numbers, explode_json_array, extract_json_paths, pack_json, rows_to_json_defaults
from msgflow.functions.time import epoch_seconds, parse_date, start_of_day
from msgflow.operators import checks
from msgflow.operators.flatten import (
    OK,
    STATUS,
    is_one_object,
    flatten,
    parse_messages,
    quarantine,
    rejected,
    route_messages,
    slim,
    unnest,
)
from msgflow.operators.layout import Layout, Leaf
from msgflow.operators.layouts import (
    DECLARATION_REPORT,
    DECLARATION_ROUTE,
    DECLARATION_UNITS,
    OTHER_DECLARATIONS_ROUTE,
)
from msgflow.operators.relational import partition_totals, preview
from msgflow.session import new_run_dir
from msgflow.sinks.topics import messages_of_rows, publish_keyed, write_messages
from msgflow.sources.tables import Catalog, ClusteredTable, write_clustered
from msgflow.sources.topics import RECORD_COLUMNS, Topic, decode_records, scan_topic, stream_topic, topic_table
from msgflow.streaming.jobs import batch_job
from msgflow.streaming.runner import BatchOutputs, StreamJob

DECLARATIONS = "declaration_msgs"
CERTIFICATES = "packing_certs"
SCHEDULE = "cert_schedule"
RECEIPTS = "danack_receipts"

ENVELOPE_KEYS = ["msgId", "bizId", "msgType", "bizUniqueId", "destination", "parseData"]
# Fields picked by JSON path from declaration messages.
HEAD_PATHS = {
    "msgId": "$.msgId",
    "bizId": "$.bizId",
    "FileCreateTime": "$.parseData[0].HeadRecord.FileCreateTime",
    "VslName": "$.parseData[0].VesselAndVoyageInformation.VslName",
    "VslImoNo": "$.parseData[0].VesselAndVoyageInformation.VslImoNo",
    "billNo": "$.parseData[0].BillOfLadingInformation[0].VslVoyageBlNo",
}


def _catalog(spark: SparkSession, folder: str, catalog: Catalog | None) -> Catalog:
    return catalog or Catalog(spark, folder)


def _records(spark: SparkSession, folder: str, catalog: Catalog | None) -> DataFrame:
    cat = _catalog(spark, folder, catalog)
    return scan_topic(spark, cat.topic(DECLARATIONS))


def units_of(records: DataFrame) -> DataFrame:
    """Routed declarations flattened to one row per declared unit (22 columns)."""
    return flatten(records, DECLARATION_UNITS, DECLARATION_ROUTE)


# -- topic records -----------------------------------------------------------


def decode_declaration_records(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Declaration records with their position, broker time and payload text."""
    return decode_records(_records(spark, folder, catalog))


def read_declaration_range(
    spark: SparkSession,
    folder: str,
    starting: Mapping[int, int] | None = None,
    ending: Mapping[int, int] | None = None,
    catalog: Catalog | None = None,
) -> DataFrame:
    """A bounded slice of the declaration topic, all seven record columns.

    Without bounds the slice runs from the earliest to the latest offset.
    """
    cat = _catalog(spark, folder, catalog)
    return scan_topic(spark, cat.topic(DECLARATIONS), starting, ending)


def route_declarations(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Records of the declaration type the checks handle, payload as text."""
    return decode_records(route_messages(_records(spark, folder, catalog), DECLARATION_ROUTE))


def extract_envelope_fields(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """The envelope's top-level keys as text, the payload left as JSON text."""
    records = _records(spark, folder, catalog)
    text = F.col("value").cast("string")
    whole = records.select("partition", "offset", F.inline(F.array(F.struct(F.when(is_one_object(text), text).alias("text")))))
    fields = F.json_tuple(exact_numbers(F.col("text")), *ENVELOPE_KEYS[:-1]).alias(*ENVELOPE_KEYS[:-1])
    return whole.select("partition", "offset", fields, array_text(F.col("text"), ENVELOPE_KEYS[-1]).alias(ENVELOPE_KEYS[-1]))


def explode_parse_data(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """One row per ``parseData`` element, as JSON text, with its position.

    ``parseData`` is read as text, which gives the array's JSON text whether
    the message holds the array itself or a string containing it.
    """
    records = _records(spark, folder, catalog)
    text = F.col("value").cast("string")
    whole = F.when(is_one_object(text), text)
    parsed = records.select(
        "partition",
        "offset",
        F.inline(F.array(F.struct(F.get_json_object(exact_numbers(whole), "$.msgId").alias("msgId"), array_text(whole, "parseData").alias("parseData")))),
    )
    return explode_json_array(parsed, "parseData", keep=["partition", "offset", "msgId"])


def declaration_head_paths(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Named head, vessel and bill fields of each message by JSON path."""
    records = _records(spark, folder, catalog)
    text = F.col("value").cast("string")
    whole = F.when(is_one_object(text), exact_numbers(text))
    return records.select("partition", "offset", *extract_json_paths(whole, HEAD_PATHS))


# -- flattening ----------------------------------------------------------------


def flatten_declarations(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Routed declarations, one row per declared transport unit."""
    return units_of(_records(spark, folder, catalog))


def quarantine_bad_declarations(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Records that are malformed, or routed but impossible to flatten."""
    records = _records(spark, folder, catalog)
    return quarantine(records, DECLARATION_UNITS, DECLARATION_ROUTE).select(*RECORD_COLUMNS)


def declaration_file_times(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """File creation time of every accepted declaration element as epoch
    seconds, date and midnight."""
    layout = Layout(
        leaves=(Leaf("msgId", "msgId"), Leaf("FileCreateTime", "parseData[].HeadRecord.FileCreateTime")),
        strict=False,
    )
    parsed = parse_messages(_records(spark, folder, catalog), DECLARATION_UNITS, DECLARATION_ROUTE)
    rows = unnest(parsed.where(F.col(STATUS) == OK), layout)
    return rows.select(
        "msgId",
        "FileCreateTime",
        epoch_seconds("FileCreateTime").alias("epoch_seconds"),
        parse_date("FileCreateTime").alias("file_date"),
        start_of_day("FileCreateTime").alias("day_start"),
    )


def pack_units_json(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Each declared unit as one compact JSON object without NULL members."""
    units = units_of(_records(spark, folder, catalog))
    return units.select(pack_json(*units.columns).alias("json"))


def declaration_report(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Units of every declaration that is not of the checked business type.

    The topic is exposed as a SQL table and decoded with SQL, then flattened
    with SQL unnesting semantics (no defaults, no rejections).
    """
    cat = _catalog(spark, folder, catalog)
    topic_table(spark, "declaration_records", cat.topic(DECLARATIONS))
    decoded = spark.sql(
        "SELECT topic, `partition`, `offset`, `timestamp`, CAST(value AS STRING) AS value "
        "FROM declaration_records"
    )
    return flatten(decoded, DECLARATION_REPORT, OTHER_DECLARATIONS_ROUTE)


# -- checks --------------------------------------------------------------------


def check_certificate(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Declared units with ``res_1``: whether a packing certificate with a
    filed document covers the unit (one row per matching certificate)."""
    cat = _catalog(spark, folder, catalog)
    units = units_of(_records(spark, folder, catalog))
    return checks.check_certificate(units, cat.table(CERTIFICATES))


def check_clearance(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Declared units with ``res_2``: whether the maritime clearance check of
    the unit's certificate passed (one row per matching result)."""
    cat = _catalog(spark, folder, catalog)
    units = units_of(_records(spark, folder, catalog))
    return checks.check_clearance(units, cat.table(SCHEDULE))


def resolve_cargo_declaration(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Declared units with the cargo declaration number (``ORG_MSG_NO``) of
    every receipt carrying the unit's audit number."""
    cat = _catalog(spark, folder, catalog)
    units = units_of(_records(spark, folder, catalog))
    return checks.resolve_cargo_declaration(units, cat.table(RECEIPTS))


def check_approval(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Resolved units with ``res_3``: whether the newest decided receipt of
    their cargo declaration is an approval."""
    cat = _catalog(spark, folder, catalog)
    units = units_of(_records(spark, folder, catalog))
    receipts = cat.table(RECEIPTS)
    return checks.check_approval(checks.resolve_cargo_declaration(units, receipts), receipts)


def validate_declarations(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """The flagship batch job: units with the certificate, clearance,
    declaration-number and approval checks (26 columns)."""
    cat = _catalog(spark, folder, catalog)
    units = units_of(_records(spark, folder, catalog))
    return checks.validate_declarations(
        units, cat.table(CERTIFICATES), cat.table(SCHEDULE), cat.table(RECEIPTS)
    )


def check_quantities(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Declared package and weight totals per vessel, voyage, bill and
    container against certificate totals, with the agreement flag ``res_4``."""
    cat = _catalog(spark, folder, catalog)
    units = units_of(_records(spark, folder, catalog))
    return checks.check_quantities(units, cat.table(CERTIFICATES))


def validate_declarations_with_quantities(
    spark: SparkSession, folder: str, catalog: Catalog | None = None
) -> DataFrame:
    """The flagship checks plus ``res_4``, the quantity comparison.

    The units feed both the quantity totals and the row-level checks, so they
    are written once as a Parquet table in the shared folder and read back,
    instead of parsing every message twice. The table also cuts the lineage:
    a lost executor re-reads it rather than re-parsing the topic.
    """
    cat = _catalog(spark, folder, catalog)
    staged = f"{new_run_dir(spark, 'declared_units')}/units"
    units_of(_records(spark, folder, catalog)).write.parquet(staged)
    units = spark.read.parquet(staged)
    certificates = cat.table(CERTIFICATES)
    quantities = checks.check_quantities(units, certificates)
    with_res4 = checks.with_quantity_check(units, quantities)
    return checks.validate_declarations(with_res4, certificates, cat.table(SCHEDULE), cat.table(RECEIPTS))


def declared_unit_totals(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Declared gross weight and package totals per vessel, voyage, bill and container."""
    units = units_of(_records(spark, folder, catalog))
    totals = checks.declared_totals(units, ["vslName", "voyage", "billNo", "ctnNo"])
    return totals.select(
        "vslName",
        "voyage",
        "billNo",
        "ctnNo",
        F.col("decl_weight").alias("total_weight"),
        F.col("decl_packages").alias("total_packages"),
    )


def certificate_partition_totals(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Every certificate row with its group's package and weight totals."""
    cat = _catalog(spark, folder, catalog)
    return partition_totals(
        cat.table(CERTIFICATES),
        ["VSL_NAME", "VOYAGE", "VSL_IMO_NO", "CTNR_NO", "BL_NO"],
        ["PKG_TTL_NBR", "TTL_WT"],
    )


def rank_receipts_by_recency(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Every receipt ranked among its declaration's receipts, newest first."""
    cat = _catalog(spark, folder, catalog)
    return checks.rank_receipts_by_recency(cat.table(RECEIPTS))


def latest_approval_receipts(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Per declaration number, its newest receipts that carry a decision."""
    cat = _catalog(spark, folder, catalog)
    return checks.latest_approval_receipts(cat.table(RECEIPTS))


# -- presenting and publishing -------------------------------------------------


def preview_validations(spark: SparkSession, folder: str, n: int = 20, catalog: Catalog | None = None) -> DataFrame:
    """The first ``n`` check results in ascending order of all columns.

    ``orderBy`` + ``limit`` is planned as a top-k: each task keeps its best
    ``n`` rows and only those are merged, with no full sort.
    """
    return preview(validate_declarations(spark, folder, catalog), n)


def validations_json_defaults(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Each check result as JSON with NULL text written as ""."""
    return rows_to_json_defaults(validate_declarations(spark, folder, catalog))


def publish_keyed_declarations(
    spark: SparkSession, folder: str, sink: Topic | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """Publish certificate-checked units keyed by message id; returns the
    messages as written. Without a sink, a new topic folder in the shared
    folder receives them."""
    checked = check_certificate(spark, folder, catalog)
    target = sink or Topic.files(new_run_dir(spark, "keyed_declarations"))
    publish_keyed(checked, target, "msgId")
    return _read_back(spark, target, messages_of_rows(checked, "msgId"))


def _read_back(spark: SparkSession, sink: Topic, written: DataFrame) -> DataFrame:
    if sink.is_kafka:
        return written
    return spark.read.format(sink.format).load(sink.path).select("key", "value")


# -- streams -------------------------------------------------------------------


RECORD_DDL = "topic string, partition int, offset bigint, timestamp timestamp, value string"


# The keys by which the checks look up each reference table.
LOOKUP_KEYS = {
    CERTIFICATES: [checks.CERTIFICATE_KEYS],
    SCHEDULE: [checks.SCHEDULE_KEYS],
    RECEIPTS: [["AA_RCP_NO"], ["ORG_MSG_NO"]],
}


def cluster_reference_tables(spark: SparkSession, folder: str, target: str, clusters: int = 256) -> dict[str, ClusteredTable]:
    """Store the reference tables of the checks by their lookup keys under ``target``.

    Pass the result as ``Catalog(clustered=...)`` to a streaming job, whose micro-batches
    then read what can match them instead of whole tables.
    """
    found = {}
    for name, key_sets in LOOKUP_KEYS.items():
        copies = {tuple(keys): f"{target}/{name}-by-{'-'.join(keys)}" for keys in key_sets}
        for keys, path in copies.items():
            write_clustered(Catalog(spark, folder).table(name), keys, path, clusters)
        found[name] = ClusteredTable(spark, copies, clusters)
    return found


def validation_job(
    spark: SparkSession,
    folder: str,
    run_dir: str | None = None,
    catalog: Catalog | None = None,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
    output: str = "rows",
) -> StreamJob:
    """The flagship checks on the declaration topic, micro-batch by micro-batch.

    Each batch is parsed once (cached for the batch), its routed units are
    checked against reference tables read afresh for that batch and cut down
    to the batch's keys, and its check rows (output ``rows``) and set-aside
    records (output ``quarantine``) are written to per-batch folders under
    ``run_dir``; the job's result is the ``output`` asked for. Running again with
    the same ``run_dir`` resumes from the checkpoint. ``max_per_trigger`` bounds a
    batch (offsets for Kafka, files for record files) so that each one finishes
    within the trigger interval.
    """
    cat = _catalog(spark, folder, catalog)
    root = run_dir or new_run_dir(spark, "validate_declarations_stream")
    outputs = BatchOutputs(f"{root}/out")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = slim(parse_messages(batch, DECLARATION_UNITS, DECLARATION_ROUTE)).persist()
        try:
            units = unnest(parsed.where(F.col(STATUS) == OK), DECLARATION_UNITS)
            checked = checks.validate_declarations(
                units, *[cat.lookup_table(name) for name in (CERTIFICATES, SCHEDULE, RECEIPTS)], narrow=True
            )
            outputs.write("rows", checked, batch_id)
            outputs.write("quarantine", rejected(parsed).select(*RECORD_COLUMNS), batch_id)
            outputs.commit(batch_id)
        finally:
            parsed.unpersist()

    def result() -> DataFrame:
        if output == "quarantine":
            return outputs.read(spark, output, RECORD_COLUMNS, empty_schema=RECORD_DDL)
        return outputs.read(spark, output, checks.UNIT_COLUMNS + checks.CHECK_COLUMNS)

    stream = stream_topic(spark, cat.topic(DECLARATIONS), starting=starting, max_per_trigger=max_per_trigger)
    return batch_job(stream, process, root, result)


def validate_declarations_stream(
    spark: SparkSession,
    folder: str,
    run_dir: str | None = None,
    catalog: Catalog | None = None,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """The check rows of all micro-batches of the declarations that have arrived by now."""
    return validation_job(spark, folder, run_dir, catalog, starting, max_per_trigger).run()


def declaration_stream_quarantine(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """The records the flagship stream set aside (malformed, or routed but
    impossible to flatten), as written batch by batch."""
    return validation_job(spark, folder, run_dir, catalog, output="quarantine").run()


def _publishing_job(
    spark: SparkSession,
    cat: Catalog,
    check: Callable[[DataFrame], DataFrame],
    sink: Topic | None,
    root: str,
) -> StreamJob:
    """Flatten arriving declarations, ``check`` their units and publish every row as a JSON message.

    Kafka delivery is at least once: a batch interrupted at a stop is sent again on restart.
    """
    target = sink or Topic.files(f"{root}/topic")
    outputs = BatchOutputs(target.path or root, writer=root)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = slim(parse_messages(batch, DECLARATION_UNITS, DECLARATION_ROUTE)).persist()
        try:
            messages = messages_of_rows(check(unnest(parsed.where(F.col(STATUS) == OK), DECLARATION_UNITS)))
            if target.is_kafka:
                write_messages(messages, target)
            else:
                outputs.write("messages", messages, batch_id)
                outputs.commit(batch_id)
        finally:
            parsed.unpersist()

    def result() -> DataFrame:
        if target.is_kafka:
            return scan_topic(spark, target).select(*[F.col(c).cast("string").alias(c) for c in ("key", "value")])
        return outputs.read(spark, "messages", ["key", "value"], empty_schema="key string, value string")

    stream = stream_topic(spark, cat.topic(DECLARATIONS), starting="earliest")
    return batch_job(stream, process, root, result)


def validations_publishing_job(
    spark: SparkSession,
    folder: str,
    run_dir: str | None = None,
    catalog: Catalog | None = None,
    sink: Topic | None = None,
) -> StreamJob:
    """Publish the flagship check results of the declaration stream as JSON
    messages, re-reading the reference tables for every micro-batch. The
    result is all messages of the target topic."""
    cat = _catalog(spark, folder, catalog)

    def check(units: DataFrame) -> DataFrame:
        tables = [cat.lookup_table(name) for name in (CERTIFICATES, SCHEDULE, RECEIPTS)]
        return checks.validate_declarations(units, *tables, narrow=True)

    return _publishing_job(spark, cat, check, sink, run_dir or new_run_dir(spark, "publish_validations"))


def publish_validations(
    spark: SparkSession,
    folder: str,
    sink: Topic | None = None,
    run_dir: str | None = None,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Publish the check results of the declarations that have arrived by now; returns the published messages."""
    return validations_publishing_job(spark, folder, run_dir, catalog, sink).run()


def certificate_publishing_job(
    spark: SparkSession,
    folder: str,
    run_dir: str | None = None,
    catalog: Catalog | None = None,
    sink: Topic | None = None,
) -> StreamJob:
    """Topic to topic: flatten routed declarations as they arrive, add the
    certificate check and publish every row as a JSON message.

    The certificate table is cut down to the certificate and container numbers
    of each micro-batch before it is counted, so a small batch never aggregates
    the whole table. The result is all messages of the target topic.
    """
    cat = _catalog(spark, folder, catalog)

    def check(units: DataFrame) -> DataFrame:
        certificates = checks.narrowed(cat.lookup_table(CERTIFICATES), checks.CERTIFICATE_KEYS, units, checks.UNIT_KEYS)
        return checks.check_certificate(units, certificates)

    return _publishing_job(spark, cat, check, sink, run_dir or new_run_dir(spark, "publish_certificate_checks"))


def publish_certificate_checks(
    spark: SparkSession,
    folder: str,
    sink: Topic | None = None,
    run_dir: str | None = None,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Publish the certificate checks of the declarations that have arrived by now; returns the published messages."""
    return certificate_publishing_job(spark, folder, run_dir, catalog, sink).run()


# -- reports -------------------------------------------------------------------


def summarize_validations(validated: DataFrame) -> DataFrame:
    """Per vessel (IMO number and name) and voyage, how many check rows there
    are and how many pass each check and all three. Partial aggregation runs
    before the shuffle, so a busy vessel costs one row per task."""
    passed = [F.col(c) == F.lit("Y") for c in ("res_1", "res_2", "res_3")]
    return validated.groupBy("VslImoNo", "vslName", "voyage").agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(passed[0]).alias("certificate_y"),
        F.count_if(passed[1]).alias("clearance_y"),
        F.count_if(passed[2]).alias("approval_y"),
        F.count_if(passed[0] & passed[1] & passed[2]).alias("all_y"),
    )


def validation_summary(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Check outcomes of the flagship job counted per vessel and voyage."""
    return summarize_validations(validate_declarations(spark, folder, catalog))


# Jobs that take a session and a table folder.
JOBS = (
    "decode_declaration_records",
    "read_declaration_range",
    "route_declarations",
    "extract_envelope_fields",
    "explode_parse_data",
    "declaration_head_paths",
    "flatten_declarations",
    "quarantine_bad_declarations",
    "declaration_file_times",
    "pack_units_json",
    "declaration_report",
    "check_certificate",
    "check_clearance",
    "resolve_cargo_declaration",
    "check_approval",
    "validate_declarations",
    "check_quantities",
    "validate_declarations_with_quantities",
    "declared_unit_totals",
    "certificate_partition_totals",
    "rank_receipts_by_recency",
    "latest_approval_receipts",
    "preview_validations",
    "validations_json_defaults",
    "publish_keyed_declarations",
    "validate_declarations_stream",
    "declaration_stream_quarantine",
    "publish_validations",
    "publish_certificate_checks",
    "validation_summary",
)

# Streaming jobs that can be kept running, by the name of the job that runs them once.
STREAMS = {
    "validate_declarations_stream": validation_job,
    "publish_validations": validations_publishing_job,
    "publish_certificate_checks": certificate_publishing_job,
}
