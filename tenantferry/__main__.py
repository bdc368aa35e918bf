"""Command line: run one job or report over a folder of tables.

    python -m tenantferry list
    python -m tenantferry run restore_plan --tables /data/directory --plan 3
    python -m tenantferry run tenant_sizes --tables /data/directory --out /data/reports/sizes

With ``--out`` the result is written as Parquet; otherwise the first rows are printed.  Jobs that
write (backups, restores, the request queue) write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from tenantferry import queries
from tenantferry.session import build_session


#: Rows printed when no output folder is given.
SHOWN_ROWS = 50


def _registered() -> dict:
    return {
        name: fn for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tenantferry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and reports")
    run = sub.add_parser("run", help="run one job or report")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--plan", type=int, default=None, help="plan id (default 1)")
    run.add_argument("--backup", type=int, default=None, help="branch flag for migrate: 1 backs up")
    run.add_argument("--staging", default=None, help="staging store kept between backups and restores")
    run.add_argument("--live", default=None, help="live store that restores write new versions to")
    run.add_argument("--out", default=None, help="write the result here as Parquet")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    jobs = _registered()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    fn = jobs[args.name]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.plan is not None and "plan_id" in params:
        kwargs["plan_id"] = args.plan
    if args.backup is not None and "is_backup" in params:
        kwargs["is_backup"] = args.backup
    for store in ("staging", "live"):
        if getattr(args, store) is not None:
            if store not in params:
                parser.error(f"{args.name} takes no --{store}")
            kwargs[store] = getattr(args, store)
    spark = build_session(args.master)
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        shown = result.limit(SHOWN_ROWS + 1).collect()
        for row in shown[:SHOWN_ROWS]:
            print(row.asDict())
        if len(shown) > SHOWN_ROWS:
            print(f"... only the first {SHOWN_ROWS} rows are shown; --out writes all of them")


if __name__ == "__main__":
    main()
