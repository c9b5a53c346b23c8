"""Command line: run one job over a data folder and write or show its result.

    python -m hazardlens JOB FOLDER [--out PATH] [--show N] [--master URL]

JOB is a job name such as region_profile, risk_outlook or refresh_dashboard_tables;
`python -m hazardlens --list` prints them all.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame

from hazardlens.plans import climate_jobs, event_jobs, forecast_jobs, ingest, reports
from hazardlens.session import build_session
from hazardlens.streaming import jobs as stream_jobs

MODULES = (event_jobs, climate_jobs, forecast_jobs, ingest, reports, stream_jobs)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not callable(fn) or name.startswith("_"):
                continue
            if getattr(fn, "__module__", "") != module.__name__:
                continue
            code = fn.__code__
            required = code.co_argcount - len(fn.__defaults__ or ())
            if code.co_varnames[:2] == ("spark", "folder") and required == 2:
                if fn.__annotations__.get("return") in ("DataFrame", DataFrame):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hazardlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
