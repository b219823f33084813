"""Command line: run a full refresh or one named query over a raw delivery folder.

    python -m salesstar refresh --raw /data/extracts/2024-12-31 --as-of 2025-01-01
    python -m salesstar query report_customers --raw /data/extracts/2024-12-31 --out /data/reports/customers

The session comes from the Spark defaults of the environment (master, cluster
settings).  ``spark.checkpoint.dir`` must name a folder every executor can
reach.  A query's result is written as
Parquet to ``--out``, a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesstar.plans import queries
from salesstar.session import build_session


def _query_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the command and return the exit status."""
    parser = argparse.ArgumentParser(prog="salesstar", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load bronze, silver and gold and print the audit")
    refresh.add_argument("--raw", required=True, help="folder holding the raw extract tables")
    refresh.add_argument("--as-of", default=None, help="reference date (YYYY-MM-DD), default today")
    refresh.add_argument("--root", default=None, help="warehouse folder, default under spark.checkpoint.dir")
    query = sub.add_parser("query", help="run one named query")
    query.add_argument("name", choices=_query_names())
    query.add_argument("--raw", required=True, help="folder holding the raw extract tables")
    query.add_argument("--as-of", default=None, help="reference date (YYYY-MM-DD), default today")
    query.add_argument("--out", required=True, help="new folder to write the result to as Parquet")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        audit = queries.warehouse_refresh(spark, args.raw, as_of=args.as_of, root=args.root)
        audit.show(audit.count(), truncate=False)
        return 0
    fn = getattr(queries, args.name)
    kwargs = {"as_of": args.as_of} if "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.raw, **kwargs)
    result.write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
