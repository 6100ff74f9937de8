"""Web pages as WARC archives, and one index over all their captures.

Pages are written as records, each its own gzip member, so any record can be
read by its offset. A page whose content another page holds is written as a
revisit that refers to it. Every archive file yields a run of captures sorted
by URL key and time. The runs are cut at common keys, and each stretch is merged
with a loser tree: the capture histories of all URLs in global order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.tables import join_grouped, staged
from msgflow.session import new_run_dir

LEAST_PAYLOAD = 0  # bytes from which equal payloads are stored once
FIRST_CAPTURE = datetime(2026, 1, 1, tzinfo=timezone.utc)
CAPTURE = "url_key string, captured string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, file string, file_offset long, file_bytes long"
_CAPTURE = pa.schema(
    [("url_key", pa.string()), ("captured", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64())]
    + [("payload_digest", pa.string()), ("refers_to", pa.int64()), ("file", pa.string()), ("file_offset", pa.int64()), ("file_bytes", pa.int64())]
)
READ_BYTES = 1 << 20


def url_key(url: str) -> str:
    """Sort key of a URL: the host's labels from the right, then path and query; without scheme, port, www and fragment."""
    match = re.match(r"(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::\d*)?([^#]*)", url.strip().lower())
    host, rest = match.groups()
    return f"{','.join(reversed(host.split('.')))}){rest or '/'}"


def record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP head but not the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": (FIRST_CAPTURE + timedelta(seconds=(page_id or 0) % 10**9)).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def members(source) -> Iterator[tuple[int, int, bytes]]:
    """Offset, stored size and content of every gzip member of a stream."""
    offset, size, content, unzip = 0, 0, [], zlib.decompressobj(31)
    while data := source.read(READ_BYTES):
        while data:
            content.append(unzip.decompress(data))
            size += len(data) - len(unzip.unused_data)
            data = unzip.unused_data
            if unzip.eof:
                yield offset, size, b"".join(content)
                offset, size, content, unzip = offset + size, 0, [], zlib.decompressobj(31)


def parse(raw: bytes) -> dict:
    """What a record says of its capture; size and digest of a stored payload are taken from its bytes."""
    lines, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    head, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(v) if (v := fields.get(name, "")[10:-1]) else None
    found = {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "captured": fields["WARC-Date"], "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size, digest = int(re.search(rb"Content-Length: (\d+)", head)[1]), fields["WARC-Payload-Digest"][5:]
    return found | {"payload_bytes": size, "payload_digest": digest, "url_key": url_key(found["url"])}


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], [*batch.schema.names, "digest"])


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archive files; returns ``file`` and ``records`` of each.

    Of pages with equal content the one with the largest ``page_id`` is stored,
    the others refer to it. NULL content is empty, a NULL URL is an empty one.
    Pages carry no time of capture: seconds are counted by ``page_id``.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    rows = rows.mapInArrow(_digests, "page_id long, url string, html string, digest string")
    latest = rows.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= LEAST_PAYLOAD).groupBy("digest").agg(F.max("page_id").alias("latest"))
    folder = re.sub(r"^file:/+", "/", new_run_dir(pages.sparkSession, "archives"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        name = f"{TaskContext.get().partitionId():06d}-{TaskContext.get().taskAttemptId()}.warc.gz"
        count = 0
        with files.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, digest, latest_id in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "latest"))):
                    page_id, latest_id = page_id.as_py(), latest_id.as_py()
                    refers_to = latest_id if latest_id != page_id else None
                    out.write(gzip.compress(record(page_id, url.as_py() or "", (html.as_py() or "").encode(), digest.as_py(), refers_to), 6, mtime=0))
                    count += 1
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": pa.array([count], pa.int64())})

    # Only the files that this table names count: an attempt that was lost leaves a file nobody refers to.
    return staged(join_grouped(rows, latest, "digest", "left").mapInArrow(write, "file string, records long"), "archive-files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of each archive file."""
    for batch in batches:
        for name in batch.column("file").to_pylist():
            files, path = pyarrow.fs.FileSystem.from_uri(name)
            with files.open_input_stream(path, compression=None) as source:
                found = [parse(raw) | {"file": name, "file_offset": offset, "file_bytes": size} for offset, size, raw in members(source)]
            for low in range(0, len(found), 5000):
                yield pa.RecordBatch.from_pylist(found[low : low + 5000], _CAPTURE)


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the root."""
    size = len(runs)
    heads = [next(run, None) for run in runs]
    ahead = lambda a, b: heads[b] is None or heads[a] is not None and (heads[a], a) <= (heads[b], b)
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if ahead(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while size and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + size) // 2
        while node:
            if ahead(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One stretch of the keys: rows come run by run, each run in order."""
    rows = pa.Table.from_batches(batches, _CAPTURE)
    if not len(rows):
        return
    files = rows.column("file").to_numpy()
    begins = np.flatnonzero(np.concatenate([[True], files[1:] != files[:-1]])).tolist()
    page = [-1 if p is None else p for p in rows.column("page_id").to_pylist()]
    keys = list(zip(rows.column("url_key").to_pylist(), rows.column("captured").to_pylist(), page, range(len(rows))))
    order = [key[3] for key in merge_runs([iter(keys[low:high]) for low, high in zip(begins, [*begins[1:], len(keys)])])]
    yield from rows.take(pa.array(order)).to_batches(max_chunksize=10_000)


def capture_index(archives: DataFrame) -> DataFrame:
    """All captures of the archive files in global order of URL key and time, with the place of each record.

    Keys are cut into stretches by URL key, time and page, so a URL with very
    many captures spreads over several tasks.
    """
    spread = archives.repartition(max(archives.sparkSession.sparkContext.defaultParallelism, 1), "file")
    captures = staged(spread.mapInArrow(_read, CAPTURE), "capture-runs")
    stretches = captures.repartitionByRange("url_key", "captured", "page_id").sortWithinPartitions("file", "url_key", "captured", "page_id")
    return stretches.mapInArrow(_merge, CAPTURE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of the ``pages`` table after a round trip through archive files."""
    index = capture_index(write_archives(spark.read.parquet(f"{folder}/pages.parquet")))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "file", "file_offset", "file_bytes")
