"""Command line: run one job over a folder of tables and store its result.

    python -m ledgermend validate /data/tables          # exit status 1 when invariants fail
    python -m ledgermend run plan_preview /data/tables --out /shared/review/preview

``run`` accepts the name of any job in :mod:`ledgermend.commands` and writes its result as
Parquet to ``--out`` (refusing an existing folder), or prints its first rows without one.
"""

from __future__ import annotations

import argparse
import sys

from ledgermend import commands
from ledgermend.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgermend")
    sub = parser.add_subparsers(dest="action", required=True)
    validate = sub.add_parser("validate", help="check payment, ledger and lineage invariants")
    validate.add_argument("data_dir")
    run = sub.add_parser("run", help="run one job and store its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out")
    for command in (validate, run):
        command.add_argument("--work", help="folder that keeps what jobs write, for later jobs to read")
    args = parser.parse_args(argv)
    work = {"work_dir": args.work} if args.work else {}

    spark = build_session()
    if args.action == "validate":
        row = commands.invariant_validation(spark, args.data_dir, **work).collect()[0]
        print(row.asDict())
        return 0 if row["valid"] else 1
    job = getattr(commands, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    result = job(spark, args.data_dir, **work)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
