"""Command line: run the report jobs over an input folder.

    python -m playledger daily    --input ROOT --out OUT [--ds YYYY-MM-DD]
    python -m playledger backfill --input ROOT --out OUT --start D --end D
    python -m playledger restart  --input ROOT --out OUT --start D --end D
    python -m playledger resume   --input ROOT --out OUT --ds YYYY-MM-DD --stage N
    python -m playledger statements --input ROOT --out OUT [--ds YYYY-MM-DD]
    python -m playledger tables   --source DATASET --target DATASET [--ds YYYY-MM-DD]
    python -m playledger refresh  --input ROOT --out OUT [--since 'YYYY-MM-DD HH:MM:SS']
    python -m playledger ingest   --shards SHARD_ROOT --out DATASET
    python -m playledger ingest-payouts --delivered PAYOUT_ROOT --out ROOT
    python -m playledger stream-ingest  --source FILES --out DATASET --checkpoint CKPT [--once]
    python -m playledger stream-refresh --source FILES --input ROOT --out OUT --checkpoint CKPT [--once]

``daily``, ``statements`` and ``tables`` default to today's UTC date, the scheduled daily run.  The
stream commands run until stopped, or with ``--once`` until the files
present at start are processed.
"""

from __future__ import annotations

import argparse
import datetime as dt

from playledger.plans import report_jobs, runs
from playledger.session import build_session
from playledger.sources import payout_folders, shards
from playledger.sources.tables import load_inputs
from playledger.streaming import listens as streams


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playledger")
    sub = parser.add_subparsers(dest="command", required=True)
    today = dt.datetime.now(dt.timezone.utc).date().isoformat()
    for name in ("daily", "backfill", "restart", "refresh", "resume", "statements"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help="folder holding the five input tables")
        p.add_argument("--out", required=True, help="root of the stored weekly outputs")
        if name in ("daily", "statements"):
            p.add_argument("--ds", default=today)
        if name == "resume":
            p.add_argument("--ds", required=True)
            p.add_argument("--stage", type=int, required=True, help="first stage to compute again, 1 to 5")
        if name in ("backfill", "restart"):
            p.add_argument("--start", required=True)
            p.add_argument("--end", required=True)
        if name == "refresh":
            p.add_argument("--since", default=None)
    p = sub.add_parser("tables")
    p.add_argument("--source", required=True, help="dataset holding the daily play tables and weekly payout tables")
    p.add_argument("--target", required=True, help="dataset for the week's five output tables")
    p.add_argument("--ds", default=today)
    p = sub.add_parser("ingest-payouts")
    p.add_argument("--delivered", required=True, help="folder of payout_yyyymmdd folders")
    p.add_argument("--out", required=True, help="input root whose payout tables are written")
    p = sub.add_parser("ingest")
    p.add_argument("--shards", required=True, help="folder of listen_yyyymmdd shard folders")
    p.add_argument("--out", required=True, help="day-partitioned listen dataset to write")
    p.add_argument("--master", default=None)
    for name in ("stream-ingest", "stream-refresh"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="folder where listen shard files arrive")
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True, help="streaming checkpoint folder (shared storage)")
        p.add_argument("--once", action="store_true", help="process the files present, then stop")
        p.add_argument("--interval", default="1 minute")
        if name == "stream-refresh":
            p.add_argument("--input", required=True, help="folder holding the other input tables")
    args = parser.parse_args(argv)

    spark = build_session(master=getattr(args, "master", None))
    if args.command == "daily":
        rows = report_jobs.daily_report_run(spark, args.input, args.ds, args.out).count()
        print(f"week of {args.ds}: {rows} report rows")
    elif args.command == "backfill":
        rows = report_jobs.report_backfill(spark, args.input, args.start, args.end, args.out).count()
        print(f"{rows} report rows stored")
    elif args.command == "restart":
        rows = report_jobs.backfill_restart(spark, args.input, args.start, args.end, args.out).count()
        print(f"{rows} report rows stored")
    elif args.command == "resume":
        rows = runs.resume_report_stage(spark, load_inputs(spark, args.input), args.ds, args.stage, args.out).count()
        print(f"week of {args.ds}: {rows} report rows")
    elif args.command == "statements":
        rows = report_jobs.export_holder_statements(spark, args.input, args.ds, args.out).count()
        print(f"week of {args.ds}: {rows} statement lines")
    elif args.command == "tables":
        rows = runs.named_table_report(spark, args.source, args.target, args.ds).count()
        print(f"week of {args.ds}: {rows} report rows")
    elif args.command == "ingest-payouts":
        rows = payout_folders.ingest_payout_tables(spark, args.delivered, args.out).count()
        print(f"{rows} payout rows stored")
    elif args.command == "refresh":
        weeks = runs.refresh_changed_weeks(spark, args.input, args.out, args.since).collect()
        print("recomputed weeks:", ", ".join(str(r.week_start) for r in weeks) or "none")
    elif args.command == "ingest":
        rows = shards.ingest_listen_shards(spark, args.shards, args.out).count()
        print(f"{rows} listen rows stored")
    elif args.command == "stream-ingest":
        streams.start_listen_ingest(
            spark, args.source, args.out, args.checkpoint, available_now=args.once, interval=args.interval
        ).awaitTermination()
    elif args.command == "stream-refresh":
        streams.start_report_refresh(
            spark, args.source, args.input, args.out, args.checkpoint, available_now=args.once, interval=args.interval
        ).awaitTermination()


if __name__ == "__main__":
    main()
