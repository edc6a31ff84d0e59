"""Command line: refresh the warehouse or write one report.

    python -m spokehouse refresh --source DIR [--root DIR] [--as-of 2026-01-01T00:00:00]
                                 [--require check_customer_id,check_product_cost]
    python -m spokehouse report NAME --source DIR --output DIR [--format parquet|csv]

Under spark-submit the cluster's session settings apply; run locally, a
``local[*]`` session is started.  ``refresh`` prints the load audit, one line
per table, and exits non-zero if a load fails; with ``--require``, silver and
gold are published only if the named checks return no rows.  ``report`` writes the report
to ``--output`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib
import sys

from .session import AS_OF_CONF, build_session

REPORT_MODULES = ("warehouse", "profile", "reports", "trends", "segments", "scorecards", "checks",
                  "orders", "reconcile", "cube", "deliveries", "people", "forecast")


def _report(name: str):
    for module in REPORT_MODULES:
        found = getattr(importlib.import_module(f"spokehouse.plans.{module}"), name, None)
        if callable(found):
            return found
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the process exit code."""
    parser = argparse.ArgumentParser(prog="spokehouse")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load bronze, silver and gold")
    refresh.add_argument("--require", help="checks that must return no rows, comma-separated")
    report = sub.add_parser("report", help="write one report")
    report.add_argument("name")
    report.add_argument("--output", required=True)
    report.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    for p in (refresh, report):
        p.add_argument("--source", required=True, help="folder of the six raw extracts")
        p.add_argument("--root", help="warehouse folder (default: under spark.checkpoint.dir)")
        p.add_argument("--as-of", help="run instant, ISO format")
        p.add_argument("--source-format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    conf = {AS_OF_CONF: args.as_of} if args.as_of else {}
    spark = build_session("spokehouse", **conf)

    from .plans.warehouse import LoadError, Warehouse, use_warehouse
    wh = use_warehouse(Warehouse(spark, args.source, root=args.root,
                                 source_format=args.source_format))
    if args.command == "refresh":
        try:
            if args.require:
                from .plans.gate import refresh_if_checks_pass
                checked = refresh_if_checks_pass(wh, args.require.split(","))
                for layer, check, rows, _, status, reason in checked.audit():
                    print(f"{layer}\t{check}\t{rows}\t{status}\t{reason or ''}")
                return 0 if checked.published else 1
            audit = wh.refresh()
        except LoadError as exc:
            audit = exc.audit
            code = 1
        else:
            code = 0
        for layer, table, rows, seconds, status, error in audit:
            print(f"{layer}\t{table}\t{rows}\t{seconds:.1f}s\t{status}\t{error or ''}")
        return code

    df = _report(args.name)(spark, args.source)
    writer = df.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        # Padding is data: keep leading and trailing spaces.
        writer = writer.options(header=True, ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
