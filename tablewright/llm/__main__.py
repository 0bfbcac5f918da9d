"""Command-line entry point: ``python -m tablewright.llm REPORT --input ... --output ...``."""

import inspect
import logging
from argparse import ArgumentParser, RawTextHelpFormatter
from collections.abc import Sequence

from tablewright.llm import queries
from tablewright.session import get_session
from tablewright.sources.files import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested corpus report and write its result as Parquet."""
    reports = dict(
        inspect.getmembers(queries, lambda member: inspect.getmodule(member) is queries)
    )
    parser = ArgumentParser(
        prog="tablewright.llm", formatter_class=RawTextHelpFormatter
    )
    report_help = "\n".join(
        f"{name}: {inspect.getdoc(report)}" for name, report in reports.items()
    )
    parser.add_argument("report", choices=reports, metavar="REPORT", help=report_help)
    parser.add_argument("--input", required=True, help="folder of NAME.parquet tables")
    parser.add_argument("--output", required=True, help="Parquet folder to replace")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark = get_session(f"tablewright {args.report}")
    write_parquet(reports[args.report](spark, args.input), args.output)


if __name__ == "__main__":
    main()
