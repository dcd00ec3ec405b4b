"""Command-line interface: ``python -m stocklens report | run | list``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from stocklens.plans import PLANS
from stocklens.plans.common import Outputs
from stocklens.plans.report_job import run_report
from stocklens.session import build_session
from stocklens.settings import Settings
from stocklens.sinks.report_runs import SaveError, checked_stamp

log = logging.getLogger(__name__)

EXIT_FAILED = 1
EXIT_REFUSED = 3
EXIT_INCOMPLETE = 4


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stocklens").setLevel(logging.INFO)
    return arguments.command(arguments)


def _report_command(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    try:
        result = run_report(
            spark,
            arguments.input,
            arguments.output,
            _settings(arguments),
            stamp=arguments.stamp,
            with_sheet=arguments.sheet,
        )
    except SaveError:
        log.exception("the run failed")
        return EXIT_FAILED
    if not result.succeeded:
        return EXIT_REFUSED
    return EXIT_INCOMPLETE if result.unreadable_pieces else 0


def _run_command(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    plan = PLANS[arguments.plan]
    optional_kwargs = {
        "output_dir": arguments.output,
        "run_time": datetime.now().time(),
    }
    plan_kwargs = {
        k: v
        for k, v in optional_kwargs.items()
        if k in inspect.signature(plan).parameters
    }
    result_df = plan(spark, arguments.data, _settings(arguments), **plan_kwargs)
    if arguments.output:
        Outputs(spark, arguments.output).save(f"{arguments.plan}_result", result_df)
    else:
        result_df.show(truncate=40)
    return 0


def _list_command(_: argparse.Namespace) -> int:
    for name, plan in PLANS.items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")
    return 0


def _settings(arguments: argparse.Namespace) -> Settings:
    return Settings(
        as_of=arguments.as_of,
        decimal_comma=arguments.decimal_comma,
        long_purchase_years=arguments.long_purchase_years,
    )


def _folder(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("the path must not be blank")
    return text.strip()


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="report date (today)",
    )
    common_parser.add_argument(
        "--decimal-comma", action="store_true", help="read 1.234,5 as 1234"
    )
    common_parser.add_argument(
        "--long-purchase-years",
        action="store_true",
        help="lot dates have four-digit years",
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="stocklens", description="Inventory analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    report_parser = subparsers.add_parser(
        "report", parents=[common_parser], help="report on a folder of exports"
    )
    report_parser.add_argument(
        "input", type=_folder, help="folder with the four export files"
    )
    report_parser.add_argument(
        "output", type=_folder, help="folder that keeps the runs"
    )
    report_parser.add_argument("--stamp", type=checked_stamp, help="run stamp (now)")
    report_parser.add_argument(
        "--sheet", action="store_true", help="also write the buyers' sheet"
    )
    report_parser.set_defaults(command=_report_command)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one plan on Parquet tables"
    )
    run_parser.add_argument(
        "plan", choices=PLANS, metavar="plan", help="a name from 'list'"
    )
    run_parser.add_argument("data", type=_folder, help="folder with the tables")
    run_parser.add_argument(
        "--output", type=_folder, help="store the result here instead of previewing"
    )
    run_parser.set_defaults(command=_run_command)

    subparsers.add_parser("list", help="list the plans").set_defaults(
        command=_list_command
    )
    return parser
