"""Run a job from the command line.

    python -m agriledger finance_mart --source /data/hub_tables --output /data/out/finance_global
    python -m agriledger ledger_refresh --source /data/hub_tables --target /data/reporting
    python -m agriledger --list

``--source`` is a folder holding one Parquet table per source (``sale_txn.parquet``, ...).
Without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from agriledger.jobs import JOBS, WRITING_JOBS
from agriledger.sources.tables import JdbcDatabase


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="agriledger", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--source", help="folder of source Parquet tables")
    parser.add_argument("--jdbc", help="read the sources from this JDBC URL instead of a folder")
    parser.add_argument("--year", type=int, help="calendar year of the yearly jobs")
    parser.add_argument("--day", type=dt.date.fromisoformat, action="append", dest="days",
                        help="day to load (default: yesterday); may be repeated")
    parser.add_argument("--limit", type=float, help="USD (or z-score) limit of the jobs that route or flag rows")
    parser.add_argument("--target", help="folder the writing jobs replace their tables in")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            print(f"{name:34s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not (args.source or args.jdbc):
        parser.error("give a known job and --source or --jdbc")
    if args.job in WRITING_JOBS and not args.target:
        parser.error(f"{args.job} writes tables: give --target")
    job = JOBS[args.job]
    known = inspect.signature(job).parameters
    given = {k: v for k in ("target", "year", "days", "limit") if (v := getattr(args, k)) is not None}
    if unknown := sorted(set(given) - set(known)):
        parser.error(f"{args.job} does not take: {', '.join(unknown)}")
    if "days" in known:
        given.setdefault("days", None)

    from agriledger.session import build_session, size_shuffle_partitions

    spark = build_session(f"agriledger-{args.job}", master=args.master)
    if args.source:
        size_shuffle_partitions(spark, args.source)
    result = job(spark, JdbcDatabase(args.jdbc) if args.jdbc else args.source, **given)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
