"""Run one job from the command line and write its result.

    python -m msgflow validate_declarations --tables /data/tables --output /data/out/validations

The job reads its tables from ``--tables`` (``<name>.parquet`` each) and the
result is written with Spark's writer (``--format``, ``--mode``). Streaming
jobs process what has arrived by now and write the union of their batches. With
``--every "5 seconds"`` they keep running until they are stopped, and leave their
outputs and the checkpoint to go on from in ``--run-dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from msgflow.plans import archive, corrections, declarations, followups, messages, monitoring, receipts, tracking, users, voyages
from msgflow.session import build_session
from msgflow.streaming.runner import StreamJob

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that takes a session and a table folder, by name."""
    found: dict[str, Job] = {}
    for module in (declarations, receipts, tracking, messages, users, monitoring, followups, voyages, corrections, archive):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def streams() -> dict[str, Callable[..., StreamJob]]:
    """Every job that can be kept running, by name."""
    return {name: job for module in (declarations, receipts, tracking, messages, archive) for name, job in module.STREAMS.items()}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="msgflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists", help="Spark save mode")
    parser.add_argument("--every", help="keep a streaming job running, with a micro-batch at this interval")
    parser.add_argument("--run-dir", help="where a running stream keeps its outputs and checkpoint")
    args = parser.parse_args(argv)
    if args.every:
        if args.job not in streams() or not args.run_dir:
            parser.error("--every needs a streaming job and --run-dir")
        streams()[args.job](build_session(), args.tables, args.run_dir).start(args.every).awaitTermination()
        return 0
    if not args.output:
        parser.error("--output is missing")
    spark = build_session()
    result = jobs()[args.job](spark, args.tables)
    result.write.format(args.format).mode(args.mode).save(args.output)
    return 0
