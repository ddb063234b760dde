"""Command-line interface: ``python -m ingotrisk report|query|list``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ingotrisk.jobs.database import RiskDatabase
from ingotrisk.plans.catalog import QUERIES
from ingotrisk.session import build_session
from ingotrisk.settings import DAILY_LEVELS, HISTORICAL, PARAMETRIC, VarSettings
from ingotrisk.sources import csv_files


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ingotrisk").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        result = options.run(spark, options)
    except ValueError as exc:
        parser.error(str(exc))
    result.show(options.show, truncate=40)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = VarSettings(
        method=options.method,
        levels=options.levels,
        confidence=options.confidence,
        lookback_days=options.lookback_days,
        horizon_days=options.horizon_days,
        as_of=options.as_of,
    )
    if options.books:
        positions = csv_files.read_book_folder(spark, options.books)
    else:
        positions = csv_files.read_position_csvs(spark, options.book)
    prices = csv_files.read_price_csv(spark, options.prices)
    database = RiskDatabase(
        spark, options.output, options.database, report_format=options.format
    )
    report = database.run(positions, prices, settings)
    return report.orderBy("section", "member").select(
        "title", "member", "var_text", "status"
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = QUERIES[options.name]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    if options.output and not writes_tables:
        raise ValueError(
            f"{options.name} keeps no tables; use --save to store its result"
        )
    result = query(
        spark, options.data, **({"output_dir": options.output} if writes_tables else {})
    )
    if options.save:
        result.write.parquet(options.save)
        return spark.read.parquet(options.save)
    return result


def _parse_book_arg(argument: str) -> tuple[str, str]:
    name, _, path = argument.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, got {argument!r}")
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    common.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(
        "ingotrisk", description="Market risk of metal futures."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    defaults = VarSettings()
    report = subparsers.add_parser(
        "report", parents=[common], help="CSV files in, VaR report out"
    )
    report.set_defaults(run=_run_report)
    books = report.add_mutually_exclusive_group(required=True)
    books.add_argument(
        "--book",
        action="append",
        type=_parse_book_arg,
        metavar="NAME=PATH",
        help="one book",
    )
    books.add_argument("--books", metavar="FOLDER", help="a folder of <book>/*.csv")
    report.add_argument(
        "--prices", required=True, help="the price file, or a folder of them"
    )
    report.add_argument(
        "--output", required=True, help="folder for the raw tables and the report"
    )
    report.add_argument(
        "--database", help="the catalog database that names the published tables"
    )
    report.add_argument(
        "--method", choices=[HISTORICAL, PARAMETRIC], default=defaults.method
    )
    report.add_argument(
        "--levels", nargs="+", default=DAILY_LEVELS, help="Total, or columns"
    )
    report.add_argument("--confidence", type=float, default=defaults.confidence)
    report.add_argument("--lookback-days", type=int, default=defaults.lookback_days)
    report.add_argument("--horizon-days", type=int, default=defaults.horizon_days)
    report.add_argument(
        "--as-of", type=date.fromisoformat, help="ignore prices after this date"
    )
    report.add_argument("--format", choices=["csv", "parquet"], default="csv")

    query = subparsers.add_parser(
        "query", parents=[common], help="run a ready-made query"
    )
    query.set_defaults(run=_run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument("--data", required=True, help="the folder of input tables")
    query.add_argument("--output", help="folder for the tables that the query keeps")
    query.add_argument("--save", help="a new folder to write the result to, as Parquet")
    return parser
