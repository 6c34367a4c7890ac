"""Command line: run the warehouse jobs or any query.

    python -m tallyhouse build   SOURCE_DIR [--as-of 2025-01-01] [--max-rejects N]
    python -m tallyhouse load    SOURCE_DIR [--max-rejects N]
    python -m tallyhouse load-files EXTRACTS_DIR [--max-rejects N]
    python -m tallyhouse load-star  EXTRACTS_DIR [--as-of 2025-01-01] [--max-rejects N]
    python -m tallyhouse refresh SOURCE_DIR [--as-of 2025-01-01]
    python -m tallyhouse query   NAME SOURCE_DIR [--output PATH]
    python -m tallyhouse list

``--as-of`` is today unless given. ``load-star`` carries delimited extracts all
the way to the Gold star. Jobs need a shared checkpoint folder: ``--checkpoints``
or the session's ``spark.checkpoint.dir``. The warehouse root is ``tallyhouse.warehouse.dir`` (``--warehouse`` sets it)
or the session's ``spark.sql.warehouse.dir``. ``query`` prints the result,
or writes it as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys


def query_catalog() -> dict:
    """Every query function ``(spark, source_dir, ...)`` of the plan modules, by name."""
    from tallyhouse import jobs
    from tallyhouse.plans import (
        bronze, checks, customers, gold, inspection, marts, models, profiling, reports, silver,
        sketches)
    catalog = {}
    for module in (bronze, silver, gold, checks, marts, reports, profiling, inspection, customers,
                   sketches, models, jobs):
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_source = [p.name for p in params[:2]] == ["spark", "source_dir"]
            rest_optional = all(p.default is not p.empty for p in params[2:])
            if takes_source and rest_optional and sig.return_annotation == "DataFrame":
                catalog[name] = fn
    return catalog


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__.split("\n")[0])
    parser.add_argument("--warehouse", help="root folder of the warehouse tables")
    parser.add_argument("--checkpoints", help="shared folder for checkpoints")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    for cmd in ("build", "load", "load-files", "load-star", "refresh"):
        p = sub.add_parser(cmd)
        p.add_argument("source")
        p.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
        p.add_argument("--max-rejects", type=int)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("source")
    q.add_argument("--output")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(query_catalog())))
        return 0

    from tallyhouse import jobs
    from tallyhouse.session import build_session
    spark = build_session(args.master)
    if args.checkpoints:
        spark.sparkContext.setCheckpointDir(args.checkpoints)
    if args.warehouse:
        spark.conf.set("tallyhouse.warehouse.dir", args.warehouse)
    if args.command == "build":
        result = jobs.build_warehouse(spark, args.source, args.as_of, args.max_rejects)
    elif args.command == "load":
        result = jobs.load_bronze(spark, args.source, args.max_rejects)
    elif args.command == "load-files":
        result = jobs.load_bronze_files(spark, args.source, args.max_rejects)
    elif args.command == "load-star":
        result = jobs.extracts_to_star(spark, args.source, args.as_of, args.max_rejects)
    elif args.command == "refresh":
        result = jobs.refresh_warehouse(spark, args.source, args.as_of)
    else:
        catalog = query_catalog()
        if args.name not in catalog:
            parser.error(f"unknown query {args.name!r}; see 'list'")
        result = catalog[args.name](spark, args.source)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
            return 0
    result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
