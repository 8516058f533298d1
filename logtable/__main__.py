"""Command line.

    python -m logtable list
    python -m logtable run NAME --base DIR --out DIR
    python -m logtable flagship-stream --topic DIR --dictionary PATH --field fieldName \
        --output DIR --checkpoint DIR [--continuous SECONDS]
    python -m logtable upsert-stream --topic DIR --output DIR --checkpoint DIR [--continuous SECONDS]
    python -m logtable compact --table DIR --target DIR

``run`` computes a batch job over the tables in ``--base`` and writes the
result as Parquet to the new folder ``--out``. ``flagship-stream`` processes
what has arrived in ``--topic`` and stops (or keeps running with
``--continuous``), resuming from ``--checkpoint`` on the next start;
``upsert-stream`` does the same for the latest-value table of a topic.
``--state-partitions`` sets how many partitions a new stream's keyed state
uses (fixed in its checkpoint from then on).
``compact`` writes the current contents of an upsert table to a new folder,
leaving the original untouched for readers still scanning it.
"""

from __future__ import annotations

import argparse
import sys

from logtable.session import build_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="logtable")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    r = sub.add_parser("run")
    r.add_argument("name")
    r.add_argument("--base", required=True)
    r.add_argument("--out", required=True)
    s = sub.add_parser("flagship-stream")
    for a in ("--topic", "--dictionary", "--output", "--checkpoint"):
        s.add_argument(a, required=True)
    s.add_argument("--field", default="fieldName")
    s.add_argument("--continuous", type=float, default=None)
    s.add_argument("--state-partitions", type=int, default=None)
    u = sub.add_parser("upsert-stream")
    for a in ("--topic", "--output", "--checkpoint"):
        u.add_argument(a, required=True)
    u.add_argument("--continuous", type=float, default=None)
    u.add_argument("--state-partitions", type=int, default=None)
    c = sub.add_parser("compact")
    c.add_argument("--table", required=True)
    c.add_argument("--target", required=True)
    args = p.parse_args(argv)

    from logtable.plans.catalog import batch_jobs
    if args.cmd == "list":
        print("\n".join(sorted(batch_jobs())))
        return 0
    spark = build_session()
    if args.cmd == "run":
        df = batch_jobs()[args.name](spark, args.base)
        df.write.parquet(args.out)
        return 0
    from logtable.streaming import jobs, upsert
    if args.cmd == "compact":
        upsert.compact(spark, args.table, args.target)
        return 0
    from logtable.streaming.sources import read_topic_stream
    trigger = {"processingTime": f"{args.continuous} seconds"} if args.continuous else None
    if args.cmd == "upsert-stream":
        q = jobs.start_upsert_table(read_topic_stream(spark, args.topic), args.output, args.checkpoint,
                                    trigger=trigger, state_partitions=args.state_partitions)
    else:
        q = jobs.run_rekey_lookup_stream(spark, args.topic, args.dictionary, args.field, args.output,
                                         args.checkpoint, trigger=trigger, state_partitions=args.state_partitions)
    q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
