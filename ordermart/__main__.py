"""Run one query from the command line.

    python -m ordermart region_performance /data/retail --show 20
    python -m ordermart kpi_cards /data/retail --out /shared/out/kpi_cards --format csv
    python -m ordermart --list

The query names are the functions of ``ordermart.plans.queries``. Settings
such as the master, ``spark.checkpoint.dir`` and shuffle partitions come from
``spark-submit`` or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ordermart.plans import queries


def available() -> dict[str, object]:
    """Query name -> function of (spark, path), as defined in ``plans.queries``."""
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ordermart", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("path", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result to this folder instead of showing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)

    found = available()
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.query or not args.path:
        parser.error("a query name and a tables path are needed (or --list)")
    if args.query not in found:
        parser.error(f"unknown query {args.query!r}; see --list")

    from ordermart.session import build_session
    from ordermart.sources.layout import export_report

    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, app_name=f"ordermart {args.query}", extra=extra)
    result = found[args.query](spark, args.path)
    if args.out:
        export_report(result, args.out, args.format)
        print(f"wrote {args.query} to {args.out} ({args.format})")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
