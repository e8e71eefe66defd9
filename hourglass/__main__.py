"""Command line: ``python -m hourglass <command> ...`` (run it with spark-submit on a cluster).

Commands
  refresh      rebuild one report snapshot or all three
  utilization  publish employee utilization for a period given as two dates
  export-csv   publish the blank-filled project summary as CSV
  extract      copy the four source tables from a database into Parquet
  stream       consume new time entry files and publish running totals
"""

from __future__ import annotations

import argparse
import sys

from hourglass.functions.periods import DEFAULT_PERIOD, PeriodError, parse_period
from hourglass.plans import publish, reports
from hourglass.plans.extract import extract_sources
from hourglass.session import build_session
from hourglass.sources.jdbc import Database
from hourglass.sources.tables import load_tables
from hourglass.streaming import totals


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hourglass", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    p.add_argument("--master", help="Spark master, for runs outside spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh", help="rebuild report snapshots")
    r.add_argument("--tables", required=True, help="folder of <table>.parquet extracts")
    r.add_argument("--snapshots", required=True, help="folder holding the report snapshots")
    r.add_argument("--report", default="all", choices=[*publish.REPORT_ORDER, "all"])
    r.add_argument("--start", default=DEFAULT_PERIOD[0].isoformat(), help="YYYY-MM-DD")
    r.add_argument("--end", default=DEFAULT_PERIOD[1].isoformat(), help="YYYY-MM-DD")

    u = sub.add_parser("utilization", help="publish employee utilization for a period")
    u.add_argument("--tables", required=True)
    u.add_argument("--snapshots", required=True)
    u.add_argument("dates", nargs="*", help="start and end, YYYY-MM-DD")

    c = sub.add_parser("export-csv", help="publish the project summary as CSV")
    c.add_argument("--tables", required=True)
    c.add_argument("--out", required=True)

    e = sub.add_parser("extract", help="copy the source tables from a database into Parquet")
    e.add_argument("--url", required=True, help="JDBC URL")
    e.add_argument("--driver", required=True, help="JDBC driver class")
    e.add_argument("--user")
    e.add_argument("--password")
    e.add_argument("--quote", default='"', help="identifier quote: \" (ANSI) or ` (MySQL)")
    e.add_argument("--slices", type=int, default=64)
    e.add_argument("--out", required=True)

    s = sub.add_parser("stream", help="consume new time entry files and publish totals")
    s.add_argument("--source", required=True, help="folder or glob of time entry Parquet files")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--sink", required=True)
    s.add_argument("--totals", choices=["project_hours", "employee_utilization"], default="project_hours")
    s.add_argument("--start", default=DEFAULT_PERIOD[0].isoformat())
    s.add_argument("--end", default=DEFAULT_PERIOD[1].isoformat())
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    try:
        if args.command == "utilization":
            start, end = parse_period(*args.dates)
        elif args.command in ("refresh", "stream"):
            start, end = parse_period(args.start, args.end)
    except PeriodError as exc:
        print(f"hourglass: {exc}", file=sys.stderr)
        return 2
    spark = build_session(master=args.master)
    if args.command == "refresh":
        result = publish.refresh(load_tables(spark, args.tables), args.snapshots, args.report, start, end)
        result.show(truncate=False)
    elif args.command == "utilization":
        report = reports.employee_utilization(load_tables(spark, args.tables), start, end)
        print(publish.publish_snapshot(report, args.snapshots, "employee_utilization"))
    elif args.command == "export-csv":
        report = reports.blank_filled_project_summary(load_tables(spark, args.tables))
        print(publish.export_csv(report, args.out, "project_summary"))
    elif args.command == "extract":
        props = {"driver": args.driver}
        if args.user:
            props["user"] = args.user
        if args.password:
            props["password"] = args.password
        db = Database(url=args.url, properties=props, quote=args.quote)
        extract_sources(spark, db, args.out, args.slices).show(truncate=False)
    elif args.command == "stream":
        if args.totals == "project_hours":
            totals.update_project_hours(spark, args.source, args.checkpoint, args.sink)
        else:
            totals.update_employee_utilization(spark, args.source, start, end, args.checkpoint, args.sink)
    return 0


if __name__ == "__main__":
    sys.exit(main())
