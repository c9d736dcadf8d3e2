"""Run one job over a data folder and write its result as Parquet.

    python -m eventfuse --list
    python -m eventfuse normalize_raw_topic /data/events /data/out/normalized [--master local[*]]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventfuse", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one <table>.parquet per table")
    parser.add_argument("out", nargs="?", help="output folder for the result (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, for example local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list:
        for name, fn in sorted(table.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.data_dir and args.out):
        parser.error("job, data_dir and out are required")
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    table[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
