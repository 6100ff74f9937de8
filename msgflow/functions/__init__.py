"""Column expressions used by the jobs; all run inside Spark's JVM."""

from msgflow.functions.json import (
    explode_json_array,
    extract_json_fields,
    extract_json_paths,
    pack_json,
    row_json,
    row_json_with_defaults,
    rows_to_json,
    rows_to_json_defaults,
    split_bracketed,
)
from msgflow.functions.time import epoch_seconds, parse_date, stamp_processing_time, start_of_day

__all__ = [
    "epoch_seconds",
    "explode_json_array",
    "extract_json_fields",
    "extract_json_paths",
    "pack_json",
    "parse_date",
    "row_json",
    "row_json_with_defaults",
    "rows_to_json",
    "rows_to_json_defaults",
    "split_bracketed",
    "stamp_processing_time",
    "start_of_day",
]
