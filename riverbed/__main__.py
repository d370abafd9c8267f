"""Run one job over a folder of tables: ``python -m riverbed JOB TABLES_DIR [--out PATH]``.

Jobs are the ``(spark, tables_dir)`` functions of ``riverbed.plans``.  The result is
written as Parquet to ``--out`` (recommended for large results) or its first rows are
shown.  Checkpoints and stream outputs go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from riverbed.plans import landing_jobs, store_jobs, topic_jobs
from riverbed.plans import table_jobs as stored_table_jobs
from riverbed.session import build_session


def table_jobs() -> dict:
    """Every plan function that takes exactly (spark, tables_dir) plus optional settings."""
    jobs = {}
    for module in (topic_jobs, landing_jobs, store_jobs, stored_table_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and len(required) == 2:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = table_jobs()
    parser = argparse.ArgumentParser(prog="python -m riverbed", description="Run one riverbed job over a folder of tables.")
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB", help="job name; see --list")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    if argv is None:
        argv = sys.argv[1:]
    if argv and argv[0] == "--list":
        print("\n".join(f"{n}: {(jobs[n].__doc__ or '').strip().splitlines()[0]}" for n in sorted(jobs)))
        return 0
    args = parser.parse_args(argv)
    spark = build_session("riverbed-" + args.job, master=args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
