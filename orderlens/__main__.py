"""Command-line entry: ``python -m orderlens report --orders ... --payments ... --output ...``.

Runs the report job on a session created by ``spark-submit`` (or a local one
when none is configured), shows the report's first rows and prints the audit row as JSON.
"""

from __future__ import annotations

import argparse
import json
import sys

from orderlens.operators.report import report_preview
from orderlens.plans.report_job import run_report_job
from orderlens.session import build_session
from orderlens.sources.text import ORDER_SEPARATOR


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="raw order and payment files to a published, audited report")
    report.add_argument("--orders", required=True, help="folder of ';'-separated order files (plain or gzip)")
    report.add_argument("--payments", required=True, help="folder of payment JSON Lines files (plain or gzip)")
    report.add_argument("--output", required=True, help="target folder of the published Parquet report")
    report.add_argument("--year", type=int, default=2025, help="calendar year of order creation (UTC)")
    report.add_argument("--separator", default=ORDER_SEPARATOR, help="field separator of the order files")
    report.add_argument("--no-header", action="store_true", help="the order files start with data, not with a header line")
    report.add_argument("--order-files", help="pattern of the order file names to read, such as 'pedidos-2025-*'")
    report.add_argument("--preview", type=int, default=20, help="rows of the report to show (0: none)")
    args = parser.parse_args(argv)

    spark = build_session()
    result = run_report_job(
        spark, args.orders, args.payments, args.output, args.year, args.separator, not args.no_header, args.order_files
    )
    if args.preview:
        report_preview(result.report, args.preview).show(args.preview, truncate=False)
    print(json.dumps(result.audit.asDict(), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
