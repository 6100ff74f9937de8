"""Receipt (cargo declaration response) jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.time import stamp_processing_time
from msgflow.operators.flatten import OK, STATUS, array_of, flatten, message_value, parse_messages, payload_text, quarantine, unnest
from msgflow.operators.layout import Layout
from msgflow.operators.layouts import DECLARATION_ROUTE, DECLARATION_UNITS, DECLARED_CARGOES, RECEIPT_APPENDICES, RECEIPT_BILLS, RECEIPT_CARGO, RECEIPT_DOCUMENTS, RECEIPTS
from msgflow.operators.relational import collect_json, lookup_value, own_shuffle
from msgflow.session import new_run_dir
from msgflow.sources.tables import Catalog, read_table
from msgflow.sources.topics import RECORD_COLUMNS, scan_topic, stream_topic
from msgflow.streaming.jobs import batch_job, flatten_job
from msgflow.streaming.runner import BatchOutputs, StreamJob, batch_sql

RECEIPT_TOPIC = "receipt_msgs"
RECEIPT_TABLE = "danack_receipts"
BILLS = "bl_status"


def _catalog(spark: SparkSession, folder: str, catalog: Catalog | None) -> Catalog:
    return catalog or Catalog(spark, folder)


def _records(spark: SparkSession, folder: str, catalog: Catalog | None) -> DataFrame:
    return scan_topic(spark, _catalog(spark, folder, catalog).topic(RECEIPT_TOPIC))


def flatten_receipt_appendices(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """One row per appendix with vessel, head and tail fields."""
    return flatten(_records(spark, folder, catalog), RECEIPT_APPENDICES)


def flatten_receipt_cargo(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """One row per bill, cargo, package and unit."""
    return flatten(_records(spark, folder, catalog), RECEIPT_CARGO)


def flatten_receipts(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Cargo rows times appendices, with head and tail."""
    return flatten(_records(spark, folder, catalog), RECEIPTS)


def flatten_receipt_documents(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Whole documents (compact or spread over lines), SQL unnesting, NULLs kept."""
    return flatten(_records(spark, folder, catalog), RECEIPT_DOCUMENTS)


def quarantine_bad_receipts(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Records that cannot be fully flattened."""
    return quarantine(_records(spark, folder, catalog), RECEIPTS).select(*RECORD_COLUMNS)


def _matched_units(units: DataFrame, receipts: DataFrame) -> DataFrame:
    """Flattened receipt rows left-matched to receipt records whose file
    creation time equals the unit record id (one row per match)."""
    return lookup_value(units, ["RecId8"], receipts, ["FILE_CREATE_TIME"], "FILE_CREATE_TIME", "_matched", "ft")


def match_receipt_file_times(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Fully flattened receipt rows matched to receipt records whose file
    creation time equals the unit record id (RecId8, MsgType, RecId1)."""
    cat = _catalog(spark, folder, catalog)
    units = flatten(_records(spark, folder, catalog), RECEIPTS).select("RecId8", "MsgType", "RecId1")
    return _matched_units(units, cat.table(RECEIPT_TABLE)).select("RecId8", "MsgType", "RecId1")


def group_units(units: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per unit record id, the sorted JSON texts {RecId1, MsgType} of every
    matched row."""
    matched = _matched_units(units.select("RecId8", "MsgType", "RecId1"), receipts)
    return collect_json(matched, "RecId8", ["RecId1", "MsgType"], "values")


def group_receipts(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """The whole receipt topic as one batch, grouped per unit record id."""
    cat = _catalog(spark, folder, catalog)
    units = flatten(_records(spark, folder, catalog), RECEIPTS)
    return group_units(units, cat.table(RECEIPT_TABLE))


def bills_of(bills: DataFrame, at: datetime | None = None) -> DataFrame:
    """Tracked bills that name a real vessel, stamped with the processing time."""
    named = bills.where(F.col("VSL_IMO_NO").isNotNull() & (F.col("VSL_IMO_NO") != F.lit("N/A")))
    return named.select("VSL_IMO_NO", "VSL_NAME", "BL_NO", stamp_processing_time(at).alias("processed_at"))


def bills_with_vessel(
    spark: SparkSession, folder: str, at: datetime | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """Bills from the operational database's bill table that name a vessel."""
    return bills_of(_catalog(spark, folder, catalog).table(BILLS), at)


def match_bills(
    spark: SparkSession, folder: str, at: datetime | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """Tracked bills paired with flattened receipt documents of the same vessel.

    Only the vessel number is taken from the documents, so they are counted
    per vessel before the join; the pairs are replayed after it. A vessel
    with many documents therefore moves one row through the shuffle.
    """
    cat = _catalog(spark, folder, catalog)
    bills = bills_of(cat.table(BILLS), at)
    docs = (
        flatten(_records(spark, folder, catalog), RECEIPT_DOCUMENTS)
        .where(F.col("RecId1").isNotNull())
        .groupBy("RecId1")
        .agg(F.count(F.lit(1)).alias("_docs"))
    )
    joined = bills.join(docs, (bills["VSL_IMO_NO"] == docs["RecId1"]) & own_shuffle("bills", [bills["VSL_IMO_NO"]], [docs["RecId1"]]), "inner")
    return joined.select(
        "VSL_IMO_NO",
        "VSL_NAME",
        "BL_NO",
        "processed_at",
        "RecId1",
        F.explode(F.array_repeat(F.lit(0), F.col("_docs").cast("int"))).alias("_copy"),
    ).drop("_copy")


def bills_in_receipts(records: DataFrame) -> DataFrame:
    """One row per bill of lading of each receipt record: its number, the head's fields,
    its cargoes (``cargo``) and the record's time (``received_at``)."""
    message = records.select(F.col("timestamp").alias("received_at"), message_value(payload_text(records), RECEIPT_BILLS).alias("message"))
    text = lambda value, path: F.try_variant_get(value, path, "string")
    head = [text(F.col("message"), f"$.HeadRecord.{key}").alias(key) for key in ("RecId2", "MsgType")]
    bills = message.select("received_at", *head, F.explode(array_of(F.col("message"), "BillOfLadingInformation")).alias("bill"))
    return bills.select("received_at", "RecId2", "MsgType", text(F.col("bill"), "$.BlNo").alias("BlNo"), array_of(F.col("bill"), "DangerousCargoInformation").alias("cargo"))


def cargo_response_times(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """When each declared dangerous cargo was first declared and first answered by a receipt, and the seconds between.

    Both topics are reduced to the earliest record per cargo number before they are joined.
    A cargo that still waits has no answer; one answered before its declaration arrived has negative seconds.
    """
    declarations = scan_topic(spark, _catalog(spark, folder, catalog).topic("declaration_msgs"))
    accepted = parse_messages(declarations, DECLARATION_UNITS, DECLARATION_ROUTE).where(F.col(STATUS) == OK)
    cargoes = unnest(accepted, DECLARED_CARGOES, keep=["timestamp"]).where(F.col("MsaDeclAudtNo") != "")
    declared = cargoes.groupBy("MsaDeclAudtNo").agg(F.min("timestamp").alias("declared_at"))
    named = bills_in_receipts(_records(spark, folder, catalog)).select("received_at", F.explode("cargo").alias("cargo"))
    number = F.try_variant_get("cargo", "$.DgrgdAuditRcpNo", "string").alias("MsaDeclAudtNo")
    answered = named.groupBy(number).agg(F.min("received_at").alias("answered_at"))
    seconds = F.expr("(unix_micros(answered_at) - unix_micros(declared_at)) div 1000000")
    return declared.join(answered, "MsaDeclAudtNo", "left").select("MsaDeclAudtNo", "declared_at", "answered_at", seconds.alias("response_seconds"))


# -- streams -------------------------------------------------------------------


def _stream(spark: SparkSession, folder: str, catalog: Catalog | None) -> DataFrame:
    return stream_topic(spark, _catalog(spark, folder, catalog).topic(RECEIPT_TOPIC), starting="earliest")


def receipt_appendices_job(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> StreamJob:
    """The appendix rows of receipt messages, micro-batch by micro-batch."""
    return flatten_job(_stream(spark, folder, catalog), RECEIPT_APPENDICES, run_dir or new_run_dir(spark, "receipt_appendices"))


def flatten_receipt_appendices_stream(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """The appendix rows of the receipt messages that have arrived by now."""
    return receipt_appendices_job(spark, folder, run_dir, catalog).run()


def receipt_cargo_job(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> StreamJob:
    """The bill, cargo, package and unit rows, micro-batch by micro-batch."""
    return flatten_job(_stream(spark, folder, catalog), RECEIPT_CARGO, run_dir or new_run_dir(spark, "receipt_cargo"))


def flatten_receipt_cargo_stream(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """The bill, cargo, package and unit rows of the messages that have arrived by now."""
    return receipt_cargo_job(spark, folder, run_dir, catalog).run()


def receipts_job(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> StreamJob:
    """The fully flattened receipt rows, micro-batch by micro-batch."""
    return flatten_job(_stream(spark, folder, catalog), RECEIPTS, run_dir or new_run_dir(spark, "receipts"))


def flatten_receipts_stream(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """The fully flattened rows of the receipt messages that have arrived by now."""
    return receipts_job(spark, folder, run_dir, catalog).run()


# Bills of the arriving receipts that are tracked; ``receipt_bills`` is the micro-batch.
TRACKED_BILLS_SQL = """
SELECT b.VSL_IMO_NO, b.VSL_NAME, b.BL_NO, r.RecId2, r.MsgType, r.received_at
FROM receipt_bills r JOIN tracked_bills b ON r.BlNo = b.BL_NO
"""
TRACKED_BILLS_DDL = "VSL_IMO_NO string, VSL_NAME string, BL_NO string, RecId2 string, MsgType string, received_at timestamp"


def tracked_bills_job(
    spark: SparkSession,
    folder: str,
    run_dir: str | None = None,
    catalog: Catalog | None = None,
    statement: str = TRACKED_BILLS_SQL,
    max_per_trigger: int | None = None,
) -> StreamJob:
    """Report each arriving receipt that concerns a tracked bill of lading.

    ``statement`` runs on every micro-batch over two views: ``receipt_bills``, the bills
    of the receipts that have just arrived, and ``tracked_bills``, the bill table as it is then.
    """
    cat = _catalog(spark, folder, catalog)
    root = run_dir or new_run_dir(spark, "tracked_bill_receipts")
    outputs = BatchOutputs(f"{root}/out")
    run = batch_sql("receipt_bills", statement, outputs, "rows", {"tracked_bills": lambda session: read_table(session, cat.source(BILLS))})
    columns = [part.split()[0] for part in TRACKED_BILLS_DDL.split(", ")] if statement == TRACKED_BILLS_SQL else None
    result = lambda: outputs.read(spark, "rows", columns, empty_schema=TRACKED_BILLS_DDL)
    stream = stream_topic(spark, cat.topic(RECEIPT_TOPIC), "earliest", max_per_trigger)
    return batch_job(stream, lambda batch, batch_id: run(bills_in_receipts(batch), batch_id), root, result)


def tracked_bill_receipts_stream(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """Tracked bills named by the receipts that have arrived by now."""
    return tracked_bills_job(spark, folder, run_dir, catalog).run()


def receipt_groups_job(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> StreamJob:
    """Per micro-batch, group the arriving receipt units by unit record id.

    Nothing carries between batches: a key arriving in two batches gives two
    rows, told apart by ``batch_id``. Receipt records are re-read per batch.
    """
    cat = _catalog(spark, folder, catalog)
    root = run_dir or new_run_dir(spark, "group_receipts_stream")
    outputs = BatchOutputs(f"{root}/out")

    def process(batch: DataFrame, batch_id: int) -> None:
        outputs.write("groups", group_units(flatten(batch, RECEIPTS), cat.table(RECEIPT_TABLE)), batch_id)
        outputs.commit(batch_id)

    schema = "batch_id int, RecId8 string, `values` array<string>"
    result = lambda: outputs.read(spark, "groups", ["batch_id", "RecId8", "values"], empty_schema=schema)
    return batch_job(_stream(spark, folder, catalog), process, root, result)


def group_receipts_stream(
    spark: SparkSession, folder: str, run_dir: str | None = None, catalog: Catalog | None = None
) -> DataFrame:
    """The groups of all micro-batches of the receipt messages that have arrived by now."""
    return receipt_groups_job(spark, folder, run_dir, catalog).run()


# Jobs that take a session and a table folder.
JOBS = (
    "flatten_receipt_appendices",
    "flatten_receipt_cargo",
    "flatten_receipts",
    "flatten_receipt_documents",
    "quarantine_bad_receipts",
    "match_receipt_file_times",
    "group_receipts",
    "bills_with_vessel",
    "match_bills",
    "cargo_response_times",
    "tracked_bill_receipts_stream",
    "flatten_receipt_appendices_stream",
    "flatten_receipt_cargo_stream",
    "flatten_receipts_stream",
    "group_receipts_stream",
)

# Streaming jobs that can be kept running, by the name of the job that runs them once.
STREAMS = {
    "flatten_receipt_appendices_stream": receipt_appendices_job,
    "flatten_receipt_cargo_stream": receipt_cargo_job,
    "flatten_receipts_stream": receipts_job,
    "group_receipts_stream": receipt_groups_job,
    "tracked_bill_receipts_stream": tracked_bills_job,
}
