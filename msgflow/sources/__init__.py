"""Where data comes from: topics, files and database tables."""

from msgflow.sources.files import scan_delimited, scan_json_documents, scan_json_lines, scan_text
from msgflow.sources.tables import Catalog, TableSource, read_table, scan_jdbc
from msgflow.sources.topics import (
    RECORD_SCHEMA,
    Topic,
    decode_records,
    scan_topic,
    stream_topic,
    topic_table,
)

__all__ = [
    "RECORD_SCHEMA",
    "Catalog",
    "TableSource",
    "Topic",
    "decode_records",
    "read_table",
    "scan_delimited",
    "scan_jdbc",
    "scan_json_documents",
    "scan_json_lines",
    "scan_text",
    "scan_topic",
    "stream_topic",
    "topic_table",
]
