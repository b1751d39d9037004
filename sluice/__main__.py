"""Run one job, or a live ingest, from the command line.

    python -m sluice ingests.tag_topic_ingest /data/folder --show 20
    python -m sluice audits.hot_key_report /data/folder --out /data/reports/hot_keys
    python -m sluice stream user-tags name:string,type:string --servers broker:9092
    python -m sluice stream user-tags name:string,type:string --files /data/staged --format orc

A job is named as ``<module>.<function>`` inside ``sluice.plans``; the
folder holds one Parquet dataset per table.  The result is shown, or written
as Parquet to ``--out`` (which must not exist yet).  ``stream`` ingests one
topic into a new run table until it gets SIGINT or SIGTERM, and lets the
batch being written finish.  Spark settings come from ``spark-submit`` or the
environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import importlib
import signal
import sys
import threading

from pyspark.sql import SparkSession

from sluice.operators.transforms import lowercase_column
from sluice.plans.ingests import BATCH_BYTES, TRIGGER_SECONDS, launch
from sluice.sources.messages import stream_message_files, stream_topic
from sluice.streaming.ingest import ON_BAD, TableIngest
from sluice.streaming.resent import FirstCopyIngest

MODULES = ("audits", "decoding", "ingests", "runs", "upkeep")


def resolve(name: str):
    module, _, func = name.partition(".")
    if module not in MODULES or not func:
        raise SystemExit(f"job must be one of {MODULES} followed by .<function>, not {name!r}")
    job = getattr(importlib.import_module(f"sluice.plans.{module}"), func, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {func!r} in sluice.plans.{module}")
    return job


def stream_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m sluice stream", description="Ingest a topic until stopped.")
    parser.add_argument("topic")
    parser.add_argument("spec", help="record layout, e.g. name:string,type:string")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers")
    source.add_argument("--files", help="folder where staged message files arrive")
    parser.add_argument("--format", default="parquet", choices=("parquet", "orc", "rcfile"))
    parser.add_argument("--on-bad", default="fail", choices=ON_BAD, help="what happens to unreadable messages")
    parser.add_argument("--trigger-seconds", type=int, default=TRIGGER_SECONDS)
    parser.add_argument("--max-offsets", type=int, help="most Kafka offsets in a micro-batch")
    parser.add_argument("--resume", metavar="RUN_ID", help="go on with an earlier run instead of a new one")
    parser.add_argument("--drop-resent", metavar="HEADER", help="write messages of a partition with an equal header once")
    parser.add_argument("--remember", metavar="TIME", help="with --drop-resent: forget messages after e.g. '2 days'")
    return parser


def stream(spark: SparkSession, args: argparse.Namespace, stopped: threading.Event) -> TableIngest:
    """Run a live ingest until ``stopped`` is set; a failed batch raises its error."""
    if args.servers:
        messages = stream_topic(spark, args.servers, args.topic, max_offsets_per_trigger=args.max_offsets)
    else:
        messages = stream_message_files(spark, args.files, max_bytes_per_trigger=BATCH_BYTES)
    once = {"writer": FirstCopyIngest, "header": args.drop_resent, "remember": args.remember} if args.drop_resent else {}
    ingest = launch(
        spark, messages, args.topic, args.spec, stages=[lowercase_column], fmt=args.format,
        on_bad=args.on_bad, trigger_seconds=args.trigger_seconds, bounded=False,
        run_id=args.resume, resume=args.resume is not None, **once,
    )
    print(f"ingesting {args.topic} into {ingest.table}", flush=True)
    while ingest.query.isActive and not stopped.wait(0.5):
        pass
    if ingest.query.isActive:
        ingest.stop()
    elif ingest.query.exception() is not None:
        raise ingest.query.exception()
    return ingest


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["stream"]:
        args = stream_parser().parse_args(argv[1:])
        spark = SparkSession.builder.appName(f"sluice stream {args.topic}").getOrCreate()
        stopped = threading.Event()
        for number in (signal.SIGINT, signal.SIGTERM):  # after Spark's own, which would cancel the batch
            signal.signal(number, lambda *_: stopped.set())
        stream(spark, args, stopped)
        return 0
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in sluice.plans, e.g. ingests.tag_topic_ingest")
    parser.add_argument("folder", help="folder holding messages.parquet and the other tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"sluice {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
