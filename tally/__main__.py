"""Run one ledger query or job from the command line.

    python -m tally QUERY TABLES_ROOT [--output PATH] [--show N] [--master URL]

QUERY is the name of a function in ``tally.plans`` (for example
``account_balance`` or ``balance_aggregator_job``); TABLES_ROOT is the folder
holding the tables as ``<name>.parquet``.  With ``--output`` the result is
written as Parquet; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["balances", "reports", "log_audit", "changelog", "postings", "routing", "wire",
                "sql_views", "sinks", "streams", "jobs", "upkeep", "wire_balances"]


def find_query(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"tally.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == mod.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tally", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("tables_root")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    fn = find_query(args.query)
    if fn is None:
        print(f"no query named {args.query!r}", file=sys.stderr)
        return 2
    from tally.session import build_session
    spark = build_session(args.master)
    result = fn(spark, args.tables_root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
