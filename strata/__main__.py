"""Command line: refresh the warehouse, or run one job and show or save its result.

    python -m strata refresh --extracts DIR --warehouse PATH [--as-of TIME] [--format csv] [--resume]
    python -m strata run JOB --extracts DIR [--rows N | --output PATH]
    python -m strata list
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect

from strata import jobs
from strata.plans import pipeline
from strata.session import build_session
from strata.sources import Warehouse


def job_names() -> list[str]:
    """Jobs of ``strata.jobs`` that take (spark, source_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params == ["spark", "source_dir"] and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load bronze, silver and gold")
    refresh.add_argument("--extracts", required=True, help="folder holding the six source extracts")
    refresh.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    refresh.add_argument("--as-of", help="reference time, 'YYYY-MM-DD HH:MM:SS' (default: now, UTC)")
    refresh.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    refresh.add_argument("--resume", action="store_true", help="skip layers already completed for --as-of")
    run = sub.add_parser("run", help="run one job over the extracts")
    run.add_argument("job", choices=job_names())
    run.add_argument("--extracts", required=True)
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    run.add_argument("--output", help="write the result as Parquet here instead of showing it")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session(app_name=f"strata-{args.command}")
    if args.command == "refresh":
        as_of = args.as_of or _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        result = pipeline.warehouse_refresh(spark, args.extracts, Warehouse(spark, args.warehouse), as_of,
                                            fmt=args.format, resume=args.resume)
        result.show(truncate=False)
        return
    result = getattr(jobs, args.job)(spark, args.extracts)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
